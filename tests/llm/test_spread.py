"""Tests for salting and row numbering on skewed data, where one key has a third of the rows."""

from pyspark.sql import functions as F

from rolewatch.llm import spread
from tests.llm.support import assert_rows_equal


def make_skewed_df(spark, count):
    return spark.range(count).select(
        "id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    )


def test_salted_join_matches_each_row_once_and_bounds_group_size(spark):
    skewed_df = make_skewed_df(spark, 3000)
    key_counts = skewed_df.groupBy("key").count()
    salt_counts = spread.compute_salt_counts(key_counts, "key")
    joined_df = spread.add_salt(skewed_df, salt_counts, ["id"]).join(
        spread.replicate_per_salt(key_counts, salt_counts), ["key", "salt"]
    )
    assert_rows_equal(joined_df.select("id", "key"), skewed_df.collect())
    assert (
        joined_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
        < 3 * spread.MIN_ROWS_PER_SALT
    )


def test_broadcast_salt_counts_are_capped_at_max_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(spread, "MAX_HOT_KEYS", 10)
    assert spread.compute_salt_counts(
        make_skewed_df(spark, 30_000).groupBy("key").count(), "key"
    ).collect() == [(-1, 4)]


def test_group_index_is_contiguous_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = spread.add_group_index(
            make_skewed_df(spark, 3000), "key", ["id"]
        ).filter("key = -1")
        assert_rows_equal(
            indexed_df, [(3 * index, -1, index, 1000) for index in range(1000)]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
