"""Prediction queries using models trained on historical job market data."""

from pyspark.sql import DataFrame, SparkSession

from rolewatch.learning import predictors
from rolewatch.operators.roles import earliest_snapshots
from rolewatch.operators.staging import fetch_full_rows
from rolewatch.plans.market import Market


def _earliest_snapshots(market: Market) -> DataFrame:
    return fetch_full_rows(
        market.stage_postings, earliest_snapshots(market.posting_snapshots)
    )


def ghost_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out role's probability of being flagged as a ghost job, using its earliest snapshot."""
    market = Market.from_folder(spark, data_dir)
    return predictors.predict_ghosts(_earliest_snapshots(market), market.roles())


def time_to_close_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days open for open and held-out roles, using each role's earliest snapshot."""
    market = Market.from_folder(spark, data_dir)
    return predictors.predict_days_open(
        _earliest_snapshots(market), market.role_lifecycle
    )


def role_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled and held-out roles without paid model calls."""
    return predictors.predict_categories(
        Market.from_folder(spark, data_dir).enrich_postings
    )


def fit_score_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fit scores for unscored and held-out roles."""
    market = Market.from_folder(spark, data_dir)
    return predictors.predict_fit_scores(market.enrich_postings, market.job_fit)


def salary_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual salaries for held-out roles and roles with no listed salary."""
    market = Market.from_folder(spark, data_dir)
    roles = market.current(
        "company", "title", "location", "remote", "salary_min", "salary_max"
    )
    return predictors.predict_salaries(market.with_extraction(roles))
