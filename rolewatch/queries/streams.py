"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from rolewatch.session import new_scratch_path
from rolewatch.sources.tables import read_table, stream_table
from rolewatch.streaming import live


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot table from a stream, including late-arriving rows and deduplicating replays."""
    snapshots = live.keep_snapshots(
        stream_table(spark, data_dir, "job_postings"), new_scratch_path(spark)
    )
    return snapshots.select(
        "snapshot_id",
        "listing_id",
        "ingested_at",
        "posting_key",
        "url",
        "salary_min",
        "salary_max",
    )


def stream_current_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per role, regardless of the order in which postings arrive."""
    return live.keep_current_roles(
        stream_table(spark, data_dir, "job_postings"), new_scratch_path(spark)
    )


def stream_ghost_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the list of suspected ghost jobs as postings arrive."""
    return live.keep_ghost_flags(
        stream_table(spark, data_dir, "job_postings"), new_scratch_path(spark)
    )


def stream_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily volume and remote share directly from the message topic."""
    return live.keep_market_trends(
        stream_table(spark, data_dir, "posting_messages"), new_scratch_path(spark)
    )


def stream_extraction_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated queue of roles pending extraction from the message topic."""
    messages = stream_table(spark, data_dir, "posting_messages")
    enrichment_log = read_table(spark, data_dir, "job_enrichment")
    return live.keep_extraction_queue(
        messages, new_scratch_path(spark), extracted=enrichment_log
    )
