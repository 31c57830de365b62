"""Numeric expressions: lenient parsing, exact rounding and salary range validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual salaries outside this range are placeholders, hourly rates or typos.
PLAUSIBLE_SALARY_RANGE = (20_000, 1_000_000)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double. Return null for other text, such as ``1,000`` or ``NaN``."""
    return F.when(
        text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"),
        text.try_cast("double"),
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio of two integers, rounded half up, or null if the denominator is zero.

    Decimal division avoids the floating-point error that would round exact ties such as 201/400 down.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(ratio, scale).cast("double")


def percentage(part: Column, total: Column, scale: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``."""
    return rounded_ratio(part * 100, total, scale)


def rounded_mean(column: str, scale: int) -> Column:
    """Aggregate an integer column to its mean, rounded half up."""
    return rounded_ratio(F.sum(column), F.count(column), scale)


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a range, or the non-null bound if only one is set."""
    return F.coalesce((low + high) / 2, low, high)


def plausible_salary(amount: Column) -> Column:
    """Return ``amount`` if it is a plausible annual salary, otherwise null."""
    return F.when(amount.between(*PLAUSIBLE_SALARY_RANGE), amount)


def salary_midpoint() -> Column:
    """Return the midpoint of ``salary_min`` and ``salary_max`` if plausible. The bounds are not validated."""
    return plausible_salary(midpoint(F.col("salary_min"), F.col("salary_max")))
