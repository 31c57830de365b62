"""A fixed-size Bloom filter that drops wide rows before the shuffle of a selective join.

Each key sets three bits in one 64-bit word. The filter is stored as a table of its non-zero words, so it has at most
``WORDS`` rows of two numbers regardless of the key count. There are no false negatives. The false positive rate is
about 1% at 5 million keys and 25% at 20 million, so an exact join must follow.
:func:`prefilter_sharded` scales the number of filters with the key count, so it never saturates.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rolewatch.session import materialize, run_concurrently, new_scratch_path, stored

WORDS = 1 << 20
BIT_SHIFTS = (40, 46, 52)

# At this load factor, a shard's false positive rate is below 1%.
KEYS_PER_WORD = 4
SHARDS_PER_SCAN = 8


def _word_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(WORDS - 1)


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in BIT_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from each row's 64-bit ``key_hash`` and return its non-zero words."""
    return df.groupBy(_word_index(key_hash).alias("word")).agg(
        F.bit_or(_bits(key_hash)).alias("bits")
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may occur in ``keys_df`` and all other rows.

    The key columns must have the same types on both sides.
    """
    bloom = F.broadcast(materialize(build_bloom_filter(keys_df, F.xxhash64(*keys))))
    key_hash = F.xxhash64(*(df[key] for key in keys))
    may_match = (bloom.word == _word_index(key_hash)) & (
        F.bitwise_not(bloom.bits).bitwiseAND(_bits(key_hash)) == 0
    )
    return df.join(bloom, may_match, "left_semi"), df.join(
        bloom, may_match, "left_anti"
    )


def prefilter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``df`` whose ``keys`` occur in ``keys_df``, plus any false positives."""
    return split_by_keys(df, keys_df, keys)[0]


def _in_range(place: Sequence[Column], low: Row, high: Row) -> Column:
    """Check that the (value, hash) pair ``place`` is within inclusive bounds. The value-only filter is pushed down."""
    value, key_hash = place
    hash_out_of_range = ((value == low[0]) & (key_hash < low[1])) | (
        (value == high[0]) & (key_hash > high[1])
    )
    return value.between(low[0], high[0]) & ~hash_out_of_range


def prefilter_sharded(
    df: DataFrame, keys_df: DataFrame, key: str, range_col: str
) -> DataFrame:
    """Like :func:`prefilter`, but with a false positive rate that does not grow with the size of ``keys_df``.

    The keys are counted and range-partitioned by ``range_col``, with one filter per shard. That column must be a
    non-null number or date, present on both sides and constant for each key. If the files of ``df`` are clustered by
    it, each shard scans only its own range. At most ``SHARDS_PER_SCAN`` filters are broadcast at once; if there are
    more, the output of each batch is written to storage. ``keys_df`` is read several times.
    """
    spark = df.sparkSession
    n_shards = math.ceil(keys_df.count() / (KEYS_PER_WORD * WORDS))
    if n_shards <= 1:
        return prefilter(df, keys_df, [key])

    # Including the hash lets a skewed value, such as a day with very many keys, span several shards.
    shard_cols = [F.col(range_col), F.xxhash64(key)]
    scratch_path = new_scratch_path(spark)
    sharded = keys_df.repartitionByRange(n_shards, *shard_cols).withColumn(
        "shard", F.spark_partition_id()
    )
    sharded.write.partitionBy("shard").parquet(scratch_path)
    sharded = spark.read.schema(sharded.schema).parquet(scratch_path)
    ranges = (
        sharded.groupBy("shard")
        .agg(F.min(F.struct(*shard_cols)), F.max(F.struct(*shard_cols)))
        .collect()
    )

    def probe_shard(shard: Row) -> DataFrame:
        shard_id, low, high = shard
        return prefilter(
            df.filter(_in_range(shard_cols, low, high)),
            sharded.filter(F.col("shard") == shard_id),
            [key],
        )

    scans = (
        reduce(DataFrame.union, run_concurrently(spark, probe_shard, b))
        for b in batched(ranges, SHARDS_PER_SCAN)
    )
    return reduce(
        DataFrame.union, map(stored, scans) if len(ranges) > SHARDS_PER_SCAN else scans
    )
