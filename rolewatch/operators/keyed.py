"""Skew-resistant ranking and joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolewatch.session import materialize

NUM_SALTS = 256
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

Columns = Sequence[Column | str]


def top_per_key(df: DataFrame, keys: Columns, order: Columns, count: int) -> DataFrame:
    """Return the first ``count`` rows per key, ranked from 1 in the ``place`` column.

    Spark applies the limit in every map task before the shuffle, so even a hot key shuffles at most
    ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` with all of its columns."""
    return top_per_key(df, keys, order, 1).drop("place")


def upserted(target: DataFrame, updates: DataFrame, keys: Columns) -> DataFrame:
    """Return ``target`` with ``updates`` upserted, replacing any rows with matching ``keys``."""
    combined = updates.withColumn("_age", F.lit(0)).unionByName(
        target.withColumn("_age", F.lit(1))
    )
    return first_per_key(combined, keys, ["_age"]).drop("_age")


def top(df: DataFrame, order: Columns, count: int) -> DataFrame:
    """Return the first ``count`` rows overall, ranked from 1 in a leading ``place`` column."""
    top_rows = df.orderBy(*order).limit(count).coalesce(1)
    # The limited result is in a single partition, so the generated ids are consecutive from 0.
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def join_skewed(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle,
    which is not true of a lookup just aggregated on the same keys. Adding the key hash as a join key forces
    a shuffle on each side, and makes a downstream groupBy pre-aggregate instead of reusing this partitioning.
    """
    hash_col, existing_cols = "_key_hash", {
        column.lower() for column in facts.columns + lookup.columns
    }
    while hash_col in existing_cols:
        hash_col += "_"
    hashed_facts, hashed_lookup = (
        df.withColumn(hash_col, F.xxhash64(*keys)) for df in (facts, lookup)
    )
    return hashed_facts.join(hashed_lookup, [hash_col, *keys], how).drop(hash_col)


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """Return at most 100 values of ``key``, including every value that occurs in more than 1% of rows."""
    return materialize(
        df.freqItems([key], support=0.01).select(
            F.explode(f"{key}_freqItems").alias(key)
        )
    )


def join_salted(
    facts: DataFrame, lookup: DataFrame, hot_keys: DataFrame, salt_cols: Columns
) -> DataFrame:
    """Inner join ``facts`` to ``lookup``, salting the ``hot_keys`` returned by :func:`frequent_keys`.

    Hot keys are spread over many tasks regardless of Spark configuration. Only their lookup rows are replicated.
    """
    [key] = hot_keys.columns
    salt_counts = F.broadcast(hot_keys.withColumn("_salts", F.lit(NUM_SALTS)))
    facts, lookup = (
        df.join(salt_counts, key, "left").fillna(1, ["_salts"])
        for df in (facts, lookup)
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*salt_cols), "_salts"))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return join_skewed(salted_facts, replicated_lookup, [key, "_salt"]).drop(
        "_salt", "_salts"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within the limits; otherwise return it unchanged."""
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*")))).take(
        BROADCAST_MAX_ROWS + 1
    )
    is_small = (
        len(row_sizes) <= BROADCAST_MAX_ROWS
        and sum(size for (size,) in row_sizes) <= BROADCAST_MAX_BYTES
    )
    return F.broadcast(df) if is_small else df
