"""Health checks for the board registry. Reports the invalid entries and failing boards that ingestion ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.operators.keyed import join_skewed
from rolewatch.sources.providers import BOARD_PREFIX, BOARD_PROVIDERS
from rolewatch.sources.scans import has_failed, usable_boards

_BOARD_KEY = ["ats", "slug"]


def board_health(responses_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return each registry entry with its board's poll statistics and its most severe ``finding``.

    An entry is ``unusable`` if it lacks a known provider or a slug. It is a ``duplicate`` if an earlier entry
    references the same board, which causes that board's postings to be published twice.
    """
    boards_df = (
        usable_boards(registry_df)
        .groupBy(*_BOARD_KEY)
        .agg(F.min("board_id").alias("first_entry"))
    )
    poll_stats_df = (
        responses_df.withColumn("source", F.concat(F.lit(BOARD_PREFIX), "ats"))
        .withColumn("failed", has_failed(BOARD_PROVIDERS))
        .groupBy(*_BOARD_KEY)
        .agg(
            F.count("*").alias("polls"),
            F.count_if("failed").alias("failed"),
            F.max(F.when(~F.col("failed"), F.col("polled_at"))).alias("last_answer_at"),
        )
    )
    finding = (
        F.when(F.isnull("first_entry"), "unusable")
        .when(F.col("board_id") != F.col("first_entry"), "duplicate")
        .when(F.col("polls") == 0, "never polled")
        .when(F.col("failed") == F.col("polls"), "dead")
        .when(F.col("failed") > 0, "flaky")
        .otherwise("healthy")
    )
    return (
        join_skewed(
            registry_df,
            boards_df.join(poll_stats_df, _BOARD_KEY, "left"),
            _BOARD_KEY,
            "left",
        )
        .fillna(0, ["polls", "failed"])
        .select(
            *registry_df.columns,
            "polls",
            "failed",
            "last_answer_at",
            finding.alias("finding")
        )
    )
