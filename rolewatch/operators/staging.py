"""Add keys to canonical postings and deduplicate the raw log to one snapshot per listing and poll."""

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.functions import identity
from rolewatch.functions.text import has_text
from rolewatch.functions.times import as_utc, ntz_to_date, to_utc_ntz
from rolewatch.operators.bloom import prefilter_sharded
from rolewatch.operators.keyed import first_per_key
from rolewatch.session import create_local_dataframe, materialize

BROADCAST_MAX_IDS = 1_000_000
ROWS_PER_SLICE = 250_000
MAX_CROWDS = 10_000
CELLS_PER_DAY = 64


def normalize_postings(postings: DataFrame) -> DataFrame:
    """Add the normalized company, title and location. This is done once, before publishing."""
    return postings.withColumns(
        {
            "company_norm": identity.normalize_company("company"),
            "title_norm": identity.normalize_title("title"),
            "location_norm": identity.normalize_location("location"),
        }
    )


def with_keys(normalized: DataFrame) -> DataFrame:
    """Add ``posting_key`` and ``listing_id`` to rows that have the normalized columns."""
    return normalized.withColumns(
        {"posting_key": identity.posting_key(), "listing_id": identity.listing_id()}
    )


def is_usable() -> Column:
    """Check that a raw row's normalized company and title are both non-blank."""
    return has_text("company_norm") & has_text("title_norm")


def filter_ingested_since(raw: DataFrame, since: datetime) -> DataFrame:
    """Return raw rows ingested at or after ``since``, using partition pruning and row group skipping."""
    since = as_utc(since)
    if "ingest_date" in raw.columns:
        raw = raw.filter(F.col("ingest_date") >= since.date())
    return raw.filter(F.col("ingested_at") >= since)


def stage_postings(raw: DataFrame) -> DataFrame:
    """Filter to usable rows, convert their timestamps to UTC and add their keys."""
    utc_columns = {name: to_utc_ntz(name) for name in ("posted_at", "ingested_at")}
    return with_keys(raw.filter(is_usable()).withColumns(utc_columns))


def posting_snapshots(staged: DataFrame) -> DataFrame:
    """Deduplicate to the first ingested row per listing and poll, and add its ``snapshot_id``.

    This removes duplicates from reloads and from listings that match multiple keywords. Columns pass through,
    so column pruning limits the shuffle to those the caller uses.
    """
    # IDs share long prefixes; leading with a hash resolves most sort comparisons on a single number.
    dedup_keys = [F.xxhash64("listing_id", "ingested_at"), "ingested_at", "listing_id"]
    return first_per_key(staged, dedup_keys, ["row_id"]).withColumn(
        "snapshot_id", identity.snapshot_id()
    )


def _prededuplicate_hot_keys(staged: DataFrame) -> DataFrame:
    """Keep only the first row of each of the most duplicated snapshots, to avoid skew in the next shuffle."""
    hot_keys = (
        staged.groupBy("listing_id", "ingested_at")
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row"))
        .orderBy(F.desc("n_rows"), "first_row")
        .limit(MAX_CROWDS)
        .select(identity.snapshot_id().alias("crowd"), "first_row")
    )
    is_duplicate = (identity.snapshot_id() == F.col("crowd")) & (
        F.col("row_id") > F.col("first_row")
    )
    return staged.join(F.broadcast(hot_keys), is_duplicate, "left_anti")


def _snapshot_hash() -> Column:
    return F.xxhash64("listing_id", "ingested_at")


def day_counts(staged: DataFrame, **extra_keys: Column) -> DataFrame:
    """Compute ``n_rows`` and the size of the largest hash bucket (``fullest``) per ``day`` and ``extra_keys``."""
    keys = (key.alias(name) for name, key in extra_keys.items())
    buckets = staged.groupBy(
        ntz_to_date("ingested_at").alias("day"),
        F.pmod(_snapshot_hash(), F.lit(CELLS_PER_DAY)),
        *keys,
    )
    return (
        buckets.count()
        .groupBy("day", *extra_keys)
        .agg(F.sum("count").alias("n_rows"), F.max("count").alias("fullest"))
    )


def _plan_day_partitions(spark: SparkSession, days: list[Row]) -> tuple[DataFrame, int]:
    """Assign ``days`` in order to evenly sized partitions, targeting a multiple of the core count.

    Returns the plan (each day's ``start``, ``n_slices`` and slice ``width``, in partition units) and the partition count.
    """
    total_rows = sum(row.n_rows for row in days)
    cores = spark.sparkContext.defaultParallelism
    slice_counts = [math.ceil(row.n_rows / ROWS_PER_SLICE) for row in days]
    n_partitions = max(
        min(
            cores * math.ceil(total_rows / (cores * ROWS_PER_SLICE)), sum(slice_counts)
        ),
        1,
    )
    plan, row_offset = [], 0
    for row, n_slices in zip(days, slice_counts, strict=True):
        plan.append(
            (
                row.day,
                row_offset * n_partitions / total_rows,
                n_slices,
                row.n_rows * n_partitions / (total_rows * n_slices),
            )
        )
        row_offset += row.n_rows
    return (
        create_local_dataframe(
            spark,
            plan,
            StructType.fromDDL("day DATE, start DOUBLE, n_slices INT, width DOUBLE"),
        ),
        n_partitions,
    )


def snapshots_by_day(staged: DataFrame, days: list[Row] | None = None) -> DataFrame:
    """Return the rows of :func:`posting_snapshots`, with each day in as few partitions as its size allows.

    Intended for writing full rows: one shuffle both deduplicates and clusters by day, so descriptions are not
    shuffled twice. Large days are split into slices by snapshot hash, and the partition count scales with the row
    count, so partition size stays bounded as the log grows. Pass precomputed :func:`day_counts` for these rows,
    one per day, as ``days`` to avoid an extra scan.
    """
    with_day = staged.withColumn("day", ntz_to_date("ingested_at"))
    days = day_counts(staged).collect() if days is None else days
    # Duplicates of a snapshot share a hash bucket, so only check for hot keys if a bucket is far above the average size.
    if any(
        row.fullest - row.n_rows / CELLS_PER_DAY > ROWS_PER_SLICE / 10 for row in days
    ):
        with_day = _prededuplicate_hot_keys(with_day)
    plan, n_partitions = _plan_day_partitions(
        staged.sparkSession, sorted(days, key=lambda row: row.day or date.min)
    )
    slice_midpoint = F.col("start") + (
        F.pmod(_snapshot_hash(), "n_slices") + 0.5
    ) * F.col("width")
    partition_id = F.coalesce(slice_midpoint.cast("int"), F.lit(0)).alias("task")
    with_partition_id = with_day.join(F.broadcast(plan), "day", "left").select(
        *staged.columns, partition_id
    )
    partitioned = with_partition_id.repartitionById(n_partitions, "task").withColumn(
        "snapshot_id", identity.snapshot_id()
    )
    return first_per_key(partitioned, ["snapshot_id", "task"], ["row_id"]).drop("task")


def fetch_full_rows(
    df: DataFrame, selected: DataFrame, key: str = "row_id", shard_key: str = "row_id"
) -> DataFrame:
    """Semi-join ``df`` to ``selected`` on ``key``, which must be unique and short.

    Selecting one snapshot per role takes two shuffles. Running those on keys alone and fetching full rows here
    avoids shuffling long text as long as the keys fit in a broadcast. Above that limit, Bloom filters sharded by
    ``shard_key`` range drop nearly all non-matching rows before the one remaining shuffle.
    """
    ids = materialize(selected.select(sorted({key, shard_key})))
    if ids.count() <= BROADCAST_MAX_IDS:
        return df.join(F.broadcast(ids.select(key)), key, "left_semi")
    return prefilter_sharded(df, ids, key, shard_key).join(
        ids.select(key), key, "left_semi"
    )
