"""Salary benchmark, coverage and backfill queries."""

from pyspark.sql import DataFrame, SparkSession

from rolewatch.operators import reports, salaries
from rolewatch.plans.market import Market


def role_salary_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's title category, remote bucket and plausible salary midpoint."""
    return Market.from_folder(spark, data_dir).role_salary_basis


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary statistics by title category and remote status, excluding implausible salaries."""
    return Market.from_folder(spark, data_dir).salary_benchmarks


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary benchmarks with the share of roles that list a valid salary."""
    return reports.salary_coverage(salary_benchmarks(spark, data_dir))


def salary_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a blended median salary for each title category."""
    return reports.salary_role_summary(salary_benchmarks(spark, data_dir))


def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary percentiles by title category and remote status."""
    return salaries.salary_bands(role_salary_basis(spark, data_dir))


def extract_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract salary ranges from the descriptions of roles with no structured salary."""
    return salaries.salaries_from_text(
        Market.from_folder(spark, data_dir).stage_postings
    )


def payload_salary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill annual salaries for roles whose latest snapshot has a missing or hourly salary."""
    return salaries.backfill_salaries(
        Market.from_folder(spark, data_dir).stage_postings
    )
