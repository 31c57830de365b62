"""Data quality checks and audits for the ingested logs, message topic and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from rolewatch.functions.identity import snapshot_id
from rolewatch.functions.times import to_utc_ntz
from rolewatch.operators import quality, skills
from rolewatch.plans.market import Market
from rolewatch.sources import drift, health
from rolewatch.sources.messages import rejected_messages
from rolewatch.sources.tables import read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest write time of each ingested log."""
    timestamp_cols = {
        "job_postings": to_utc_ntz("loaded_at"),
        "job_enrichment": "extracted_at",
        "job_fit": "scored_at",
    }
    return quality.union_all(
        quality.load_audit(name, read_table(spark, data_dir, name), column)
        for name, column in timestamp_cols.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the ingested logs."""
    tables = ("job_postings", "job_enrichment", "job_fit")
    return quality.union_all(
        quality.null_counts(name, read_table(spark, data_dir, name)) for name in tables
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in each table's candidate key column."""
    market = Market.from_folder(spark, data_dir)
    candidate_keys = [
        ("job_postings", market.job_postings, "row_id"),
        (
            "stage_postings",
            market.stage_postings.withColumn("snapshot_id", snapshot_id()),
            "snapshot_id",
        ),
        ("job_enrichment", market.job_enrichment, "posting_key"),
        ("job_fit", market.job_fit, "posting_key"),
        ("skill_aliases", market.skill_aliases, "alias"),
    ]
    return quality.union_all(
        quality.find_duplicate_values(*key) for key in candidate_keys
    )


def invalid_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels and scores in the model logs that fall outside the allowed values."""
    checks = [
        ("job_enrichment", "extracted_at", quality.EXTRACTION_RULES),
        ("job_fit", "scored_at", quality.SCORE_RULES),
    ]
    return quality.union_all(
        quality.invalid_values(
            name, read_table(spark, data_dir, name), timestamp_col, rules
        )
        for name, timestamp_col, rules in checks
    )


def source_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and lateness per source to detect outages and sudden drops."""
    return quality.source_volume_monitor(read_table(spark, data_dir, "job_postings"))


def column_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fill rates per source and posting column to detect silent mapping failures."""
    return quality.column_anomalies(read_table(spark, data_dir, "job_postings"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's payload fields and types, with their frequency and first and last seen times."""
    return drift.profile_payload_fields(read_table(spark, data_dir, "job_postings"))


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic messages that ingestion would reject, with their rejection reasons."""
    return rejected_messages(read_table(spark, data_dir, "posting_messages")).select(
        "msg_partition", "msg_offset", "published_at", "reject_reason"
    )


def board_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registry entry's board is being polled and responding."""
    responses, registry = (
        read_table(spark, data_dir, name)
        for name in ("board_responses", "company_boards")
    )
    return health.board_health(responses, registry)


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skill aliases that are incomplete, ambiguous, chained or unused."""
    market = Market.from_folder(spark, data_dir)
    return skills.alias_audit(market.job_enrichment, market.skill_aliases)
