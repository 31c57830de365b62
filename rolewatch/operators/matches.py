"""Rank roles by their stored fit scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.functions.times import ntz_to_date
from rolewatch.operators.enrichment import latest_scores
from rolewatch.operators.keyed import top_per_key
from rolewatch.schemas import FIT_SCORE_RANGE


def with_scores(roles: DataFrame, fit_log: DataFrame) -> DataFrame:
    """Join each role to its latest score, dropping unscored roles. Scores are not validated."""
    return roles.join(latest_scores(fit_log), "posting_key")


def sort_by_score(scored: DataFrame) -> DataFrame:
    """Sort by score descending. ``posting_key`` breaks ties, which also spreads a frequent score over several tasks."""
    return scored.orderBy(F.desc("fit_score"), "posting_key")


def active_matches(open_roles: DataFrame, fit_log: DataFrame) -> DataFrame:
    """Return scored open roles, best fit first. ``open_roles`` must include the extraction and lifecycle columns."""
    role = ("company", "title", "role_category", "location", "remote_type", "seniority")
    offer = ("salary_min", "salary_max", "skills", "url")
    history = ("is_active", "first_seen", "repost_count", "days_span")
    scored = with_scores(open_roles, fit_log)
    return sort_by_score(
        scored.select(
            "posting_key", *role, *offer, "fit_score", "verdict", "reason", *history
        )
    )


def daily_digest(flagged: DataFrame, fit_log: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` roles by fit score for each first-seen date."""
    scored = with_scores(flagged, fit_log).withColumn(
        "digest_date", ntz_to_date("first_seen")
    )
    return top_per_key(
        scored, ["digest_date"], [F.desc("fit_score"), "posting_key"], count
    ).select(
        "digest_date",
        "place",
        "posting_key",
        "company",
        "title",
        "url",
        "fit_score",
        "verdict",
        "ghost_suspected",
    )


def score_ceilings(enriched: DataFrame, fit_log: DataFrame) -> DataFrame:
    """Compute the mode (``modal_fit``) and maximum (``max_fit``) of the latest scores per source and remote type.

    A high ``at_modal`` with a low ``above_modal`` suggests that descriptions lack the detail to score higher. Ties for
    the mode go to the highest score. Roles whose latest score is out of range are excluded.
    """
    segment = ["source", "remote_type"]
    score = F.col("fit_score")
    n_roles = F.col("count")
    valid_scores = latest_scores(fit_log).filter(score.between(*FIT_SCORE_RANGE))
    histogram = (
        enriched.join(valid_scores, "posting_key")
        .groupBy(*segment, "fit_score")
        .count()
    )
    modal_score = F.max_by(score, F.struct(n_roles, score)).over(
        Window.partitionBy(*segment)
    )  # One row per score
    return (
        histogram.withColumn("modal", modal_score)
        .groupBy(*segment)
        .agg(
            F.sum(n_roles).alias("roles"),
            (F.sum(score * n_roles) / F.sum(n_roles)).alias("avg_fit"),
            F.max(score).alias("max_fit"),
            F.max("modal").alias("modal_fit"),
            F.max(n_roles).alias("at_modal"),
            F.sum(F.when(score > F.col("modal"), n_roles).otherwise(0)).alias(
                "above_modal"
            ),
        )
    )
