"""Compute daily and rolling market size metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.numbers import rounded_ratio
from rolewatch.functions.times import ntz_to_date

ROLLING_DAYS = 30

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def daily_members(observations: DataFrame) -> DataFrame:
    """Unpivot observations into rows of ``snapshot_date``, ``measure`` and ``member``.

    In long format, all daily distinct counts need only one deduplication, which also works in streaming queries.
    """
    members = {
        "active_postings": F.col("posting_key"),
        "remote_postings": F.when(F.col("remote"), F.col("posting_key")),
        "hiring_companies": F.col("company"),
        "sources": F.col("source"),
    }
    return (
        observations.withColumns(
            {"snapshot_date": ntz_to_date("ingested_at"), **members}
        )
        .unpivot("snapshot_date", list(members), "measure", "member")
        .filter(F.isnotnull("member"))
    )


def count_daily_members(distinct_members: DataFrame) -> DataFrame:
    """Aggregate deduplicated :func:`daily_members` into one row of metrics per day."""

    def count_members(measure: str) -> Column:
        return F.count_if(F.col("measure") == measure)

    return distinct_members.groupBy("snapshot_date").agg(
        count_members("active_postings").alias("active_postings"),
        count_members("remote_postings").alias("remote_postings"),
        rounded_ratio(
            count_members("remote_postings"), count_members("active_postings"), 3
        ).alias("remote_share"),
        count_members("hiring_companies").alias("hiring_companies"),
        count_members("sources").alias("sources"),
    )


def market_trends(snapshots: DataFrame) -> DataFrame:
    """Count distinct roles, remote roles, companies and sources for each day with a poll."""
    return count_daily_members(daily_members(snapshots).distinct()).orderBy(
        "snapshot_date"
    )


def rolling_market(
    observations: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct roles, listings and companies over the trailing ``window_days`` for each day with a poll.

    Rows are scanned once into daily HyperLogLog sketches; only the sketches are replicated across rolling windows.
    """
    measures = {
        "roles": "posting_key",
        "listings": "listing_id",
        "companies": "company",
    }

    def build_sketch(column: str) -> Column:
        # Sketches ignore empty strings, so hash the values first to count them.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_PRECISION
        )

    return (
        observations.groupBy(ntz_to_date("ingested_at").alias("day"))
        .agg(*(build_sketch(column).alias(name) for name, column in measures.items()))
        .withColumn(
            "snapshot_date",
            F.explode(F.sequence("day", F.date_add("day", window_days - 1))),
        )
        .groupBy("snapshot_date")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days_seen"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in measures
            ),
        )
        .filter(F.col("last_day") == F.col("snapshot_date"))
        .drop("last_day")
        .orderBy("snapshot_date")
    )
