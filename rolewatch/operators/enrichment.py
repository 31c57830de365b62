"""Enrich roles with the latest model results. Both logs are append-only and may have several rows per role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.operators.keyed import first_per_key
from rolewatch.operators.roles import resolve_postings
from rolewatch.operators.staging import posting_snapshots

_EXTRACTED_COLUMNS = (
    "seniority",
    "remote_type",
    "role_category",
    "min_years_experience",
    "skills",
)


def extraction_order() -> list[Column | str]:
    """Return the sort order for extractions: latest first, with the extracted values as deterministic tie-breakers."""
    return [F.desc("extracted_at"), *_EXTRACTED_COLUMNS]


def score_order() -> list[Column | str]:
    """Return the sort order for scores: latest first, with ties broken by the highest score."""
    return [F.desc("scored_at"), F.desc("fit_score"), "verdict", "reason"]


def latest_extractions(enrichment_log: DataFrame) -> DataFrame:
    """Return the latest extraction for each role."""
    return first_per_key(enrichment_log, ["posting_key"], extraction_order()).select(
        "posting_key", *_EXTRACTED_COLUMNS
    )


def latest_scores(fit_log: DataFrame) -> DataFrame:
    """Return the latest score for each role."""
    return first_per_key(fit_log, ["posting_key"], score_order()).select(
        "posting_key", "fit_score", "verdict", "reason"
    )


def logged_roles(log: DataFrame) -> DataFrame:
    """Return the posting keys in ``log``, deduplicated so that a hot key cannot skew downstream joins."""
    return log.select("posting_key").distinct()


def enrich_roles(roles: DataFrame, enrichment_log: DataFrame) -> DataFrame:
    """Add each role's latest extraction, if any.

    ``remote_type`` falls back to the source's flag only when no value was extracted. An extracted
    ``unknown`` is preserved.
    """
    extractions = latest_extractions(enrichment_log).withColumn(
        "is_enriched", F.lit(True)
    )
    return roles.join(extractions, "posting_key", "left").withColumns(
        {
            "remote_type": F.coalesce(
                "remote_type", F.when(F.col("remote"), "remote").otherwise("unknown")
            ),
            "is_enriched": F.isnotnull("is_enriched"),
        }
    )


def extraction_coverage(
    staged: DataFrame, enrichment_log: DataFrame, skills: DataFrame, fit_log: DataFrame
) -> DataFrame:
    """Compute average description length and extraction coverage metrics per source.

    Takes staged rows so that each description is reduced to its length before any shuffle.
    """
    with_lengths = staged.withColumn(
        "n_chars", F.coalesce(F.length("description"), F.lit(0))
    )
    enriched = enrich_roles(
        resolve_postings(posting_snapshots(with_lengths)), enrichment_log
    )
    skill_counts = skills.groupBy("posting_key").agg(F.count("*").alias("n_skills"))
    scored = logged_roles(fit_log).withColumn("is_scored", F.lit(True))
    is_enriched = F.col("is_enriched")
    is_unknown = (F.col("remote_type") == "unknown").cast("int")
    return (
        enriched.join(skill_counts, "posting_key", "left")
        .join(scored, "posting_key", "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("roles"),
            F.count_if(is_enriched).alias("enriched_roles"),
            F.count("is_scored").alias("scored_roles"),
            F.avg("n_chars").alias("avg_description_chars"),
            F.avg(F.when(is_enriched, F.coalesce("n_skills", F.lit(0)))).alias(
                "avg_skills"
            ),
            F.avg(F.when(is_enriched, is_unknown)).alias("unknown_remote_share"),
        )
    )
