"""Salted joins and row numbering for skewed data, splitting large groups across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.session import stored

MAX_HOT_KEYS = 1 << 16
MIN_ROWS_PER_SALT = 16


def compute_salt_counts(key_counts: DataFrame, key: str) -> DataFrame:
    """Return the number of ``salts`` for each hot key, given the row ``count`` of every ``key``.

    A hot key must have more than ``1 / MAX_HOT_KEYS`` of all rows, which bounds the size of the broadcast.
    """
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(total_rows / MAX_HOT_KEYS))
    n_salts = F.ceil(F.col("count") / rows_per_salt).cast("int").alias("salts")
    return F.broadcast(
        key_counts.filter(F.col("count") > rows_per_salt).select(key, n_salts)
    )


def add_salt(
    df: DataFrame, salt_counts: DataFrame, hash_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a ``salt`` column: the hash of ``hash_cols`` modulo the salt count of the row's key."""
    salt = F.pmod(F.hash(*hash_cols), F.coalesce("salts", F.lit(1)))
    return (
        df.join(salt_counts, salt_counts.columns[0], "left")
        .withColumn("salt", salt)
        .drop("salts")
    )


def replicate_per_salt(lookup: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Replicate each lookup row once per ``salt`` of its key, so it joins to every salted row with that key."""
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
    return (
        lookup.join(salt_counts, salt_counts.columns[0], "left")
        .withColumn("salt", salt)
        .drop("salts")
    )


def add_group_index(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``index`` within its ``key`` group, sorted by ``order``, and the group's ``size``.

    Rows are range-partitioned and counted per partition, so the window only runs over those counts. Range
    partitioning samples ``df`` first, so it should be cheap to compute. The ``key`` column must not contain nulls.
    """
    ordered = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    indexed = stored(
        ordered.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(key)
    count = F.col("count")
    partition_stats = indexed.groupBy("_range", key).agg(
        F.count("*").alias("count"), F.min("_place").alias("first")
    )
    offsets = partition_stats.select(
        "_range",
        key,
        (
            F.sum(count).over(group_window.orderBy("_range")) - count - F.col("first")
        ).alias("_shift"),
        F.sum(count).over(group_window).alias("size"),
    )
    index = (F.col("_place") + F.col("_shift")).alias("index")
    return indexed.join(offsets, ["_range", key]).select(*df.columns, index, "size")
