"""Compute salary statistics and backfill salaries missing from a role's latest snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.json_text import (
    with_pushdown_barrier,
    is_json_object,
    parse_json,
)
from rolewatch.functions.numbers import midpoint, plausible_salary, salary_midpoint
from rolewatch.functions.text import title_category
from rolewatch.operators.roles import latest_snapshot_order, resolve_postings
from rolewatch.operators.staging import posting_snapshots
from rolewatch.operators.statistics import describe

WORKING_HOURS_PER_YEAR = 2080
BAND_PERCENTILES = (10, 25, 50, 75, 90)

_SEGMENT_COLUMNS = ["role_category", "remote_bucket"]
_AMOUNT_PATTERN = r"\$\d++(?:,\d{3})*+[kK]?+"
_RANGE_PATTERN = rf"{_AMOUNT_PATTERN} *(?:-|–|to) *{_AMOUNT_PATTERN}"
_PAY_INTERVAL_SCHEMA = "MatchedObjectDescriptor STRUCT<PositionRemuneration: ARRAY<STRUCT<RateIntervalCode: STRING>>>"


def role_salary_basis(roles: DataFrame) -> DataFrame:
    """Derive each role's title category, remote bucket and plausible salary midpoint."""
    return roles.select(
        "posting_key",
        title_category("title").alias("role_category"),
        F.when(F.col("remote"), "Remote")
        .otherwise("Onsite/Hybrid/Unknown")
        .alias("remote_bucket"),
        salary_midpoint().alias("salary_mid"),
    )


def salary_benchmarks(role_salaries: DataFrame) -> DataFrame:
    """Compute exact salary statistics per title category and remote bucket, rounded to whole units."""
    return (
        describe(role_salaries, _SEGMENT_COLUMNS, "salary_mid")
        .select(
            *_SEGMENT_COLUMNS,
            F.col("n_rows").alias("n_postings"),
            F.col("n_values").alias("n_with_salary"),
            F.round("mean").alias("avg_salary"),
            F.round("median").alias("median_salary"),
            F.round("smallest").alias("min_salary"),
            F.round("largest").alias("max_salary"),
        )
        .orderBy(*_SEGMENT_COLUMNS)
    )


def salary_bands(role_salaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate salary percentiles per segment, with a relative rank error of at most 1/``accuracy``."""
    quantiles = [percentile / 100 for percentile in BAND_PERCENTILES]
    return (
        role_salaries.filter(F.isnotnull("salary_mid"))
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("n_with_salary"),
            F.percentile_approx("salary_mid", quantiles, accuracy).alias("bands"),
        )
        .withColumns(
            {f"p{p}": F.get("bands", index) for index, p in enumerate(BAND_PERCENTILES)}
        )
        .drop("bands")
    )


def _parse_dollars(amount: Column) -> Column:
    multiplier = F.when(amount.rlike("[kK]"), 1000).otherwise(1)
    return F.regexp_replace(amount, r"\D", "").cast("double") * multiplier


def _parse_salary_range(text: Column) -> Column:
    low, high = (
        _parse_dollars(F.split_part(text, F.lit("$"), F.lit(part))) for part in (2, 3)
    )
    return F.struct(low.alias("text_min"), high.alias("text_max"))


def salaries_from_text(staged: DataFrame) -> DataFrame:
    """Extract the first plausible annual dollar range from the description of each role with no salary.

    Hourly rates and bonuses are skipped because their midpoints are not plausible salaries. Takes staged
    rows so that each description is reduced to its matched ranges before any shuffle.
    """
    salary_missing = F.isnull("salary_min") & F.isnull("salary_max")
    range_matches = F.when(
        salary_missing, F.regexp_extract_all("description", F.lit(_RANGE_PATTERN), 0)
    )
    ranges = F.transform("written", _parse_salary_range)
    annual_ranges = F.filter(
        ranges,
        lambda pay: plausible_salary(midpoint(pay.text_min, pay.text_max)).isNotNull(),
    )
    return (
        resolve_postings(posting_snapshots(staged.withColumn("written", range_matches)))
        .select(
            "posting_key",
            "source",
            with_pushdown_barrier(F.get(annual_ranges, 0)).alias("pay"),
        )
        .filter(F.isnotnull("pay"))
        .select("posting_key", "source", "pay.*")
        .withColumn("salary_mid", midpoint(F.col("text_min"), F.col("text_max")))
    )


def _is_paid_hourly(payload: Column) -> Column:
    # Most payloads do not contain the rate code, literal or escaped, so prefilter to skip JSON parsing.
    may_be_hourly = (
        payload.contains('"PH"')
        | payload.contains("\\u0050")
        | payload.contains("\\u0048")
    )
    pay = parse_json(
        payload, _PAY_INTERVAL_SCHEMA
    ).MatchedObjectDescriptor.PositionRemuneration
    return (
        may_be_hourly
        & F.get(pay, 0).RateIntervalCode.eqNullSafe("PH")
        & is_json_object(payload)
    )


def backfill_salaries(staged: DataFrame) -> DataFrame:
    """Return each role's latest valid annual salary across all its snapshots, annualizing hourly pay.

    ``recovered`` flags roles whose latest snapshot alone yields no salary. Takes staged rows so that
    each payload is reduced to a boolean flag before any shuffle.
    """
    snapshots = posting_snapshots(
        staged.withColumn("hourly", _is_paid_hourly(F.col("raw_payload")))
    )
    raw_midpoint = midpoint(F.col("salary_min"), F.col("salary_max"))
    annual_midpoint = plausible_salary(
        raw_midpoint * F.when(F.col("hourly"), WORKING_HOURS_PER_YEAR).otherwise(1)
    )
    pay = F.struct("listing_id", "ingested_at", "hourly", "annual_mid")
    return (
        snapshots.withColumn("annual_mid", annual_midpoint)
        .groupBy("posting_key")
        .agg(
            F.min_by(
                pay, F.when(F.isnotnull("annual_mid"), latest_snapshot_order())
            ).alias("pay"),
            F.min_by(salary_midpoint().isNull(), latest_snapshot_order()).alias(
                "recovered"
            ),
        )
        .filter(F.isnotnull("pay"))
        .select("posting_key", "pay.*", "recovered")
    )
