"""Tests for the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from rolewatch import schemas
from rolewatch.operators import bloom, keyed, roles, staging
from rolewatch.plans import model_stages
from rolewatch.plans.market import Market
from rolewatch.plans.snapshots import filter_newer_than
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries.catalog import QUERIES
from rolewatch.sources.tables import stream_parquet
from rolewatch.streaming import live
from tests.support import (
    assert_same_rows,
    at,
    query_reference,
    final_plan,
    make_df,
    posting,
    raw_log,
    settings,
    collect_tuples,
)

INGESTED_AT_FILTER = "GreaterThanOrEqual(ingested_at"


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def raw_log_scans(df) -> list[str]:
    """Return the plan line for each raw log scan, including its columns and pushed filters."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return re.findall(r"FileScan parquet .*company_norm.*", final_plan(df))


@pytest.mark.parametrize(
    "name",
    [
        "top_ghost_postings",
        "market_trends",
        "salary_benchmarks",
        "top_skills",
        "ghost_rate_history",
        "role_spells",
        "listing_change_history",
    ],
)
def test_reports_deduplicate_full_log_once_and_prune_large_text_columns(
    spark, tiny_dir, as_if_large, name
):
    scans = raw_log_scans(QUERIES[name](spark, tiny_dir))
    assert (
        sum("row_id" in scan and INGESTED_AT_FILTER not in scan for scan in scans) == 1
    )
    assert not re.search("description|raw_payload", "".join(scans))


@pytest.mark.parametrize("name", ["extract_attributes", "match_profiles"])
def test_rules_avoid_python_udfs_and_nested_loop_joins(
    spark, tiny_dir, as_if_large, name
):
    plan = final_plan(QUERIES[name](spark, tiny_dir))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["overview_summary", "match_profiles"])
def test_open_role_queries_push_down_ingested_at_filter(
    spark, tiny_dir, as_if_large, name
):
    [dedup_scan] = [
        scan
        for scan in raw_log_scans(QUERIES[name](spark, tiny_dir))
        if "row_id" in scan
    ]
    assert INGESTED_AT_FILTER in dedup_scan


def test_duplicate_keys_are_dropped_before_each_shuffle(spark, tiny_dir):
    plan = final_plan(
        roles.resolve_postings(Market.from_folder(spark, tiny_dir).posting_snapshots)
    )
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_top_ranks_stay_consecutive_when_limit_is_optimized_away(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_tuples(keyed.top(spark.range(4), [F.desc("id")], 10)) == [
            (1, 3),
            (2, 2),
            (3, 1),
            (4, 0),
        ]


def test_skew_join_splits_hot_key_when_joining_aggregate(spark, as_if_large):
    join_key = F.when(F.col("id") < 100_000, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(0, 120_000, 1, 8).select(
        join_key, F.md5(F.col("id").cast("string")).alias("text")
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, small_partition_conf):
        joined_df = keyed.join_skewed(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in final_plan(joined_df.agg(F.sum("count"), F.max("text")))


def test_salting_balances_hot_key_without_aqe(spark, as_if_large):
    facts_df = spark.range(0, 9000, 1, 4).withColumn(
        "key", F.when(F.col("id") < 6000, 0).otherwise(F.col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = keyed.join_salted(
            facts_df,
            facts_df.groupBy("key").count(),
            keyed.frequent_keys(facts_df, "key"),
            ["id"],
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_stream_writes_large_date_partition_with_multiple_tasks(spark, tmp_path):
    source_dir = str(tmp_path / "feed")
    raw_log(spark, [posting(listing=str(i)) for i in range(4000)]).repartition(
        4
    ).write.parquet(source_dir)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_partition_conf):
        snapshots_df = live.keep_snapshots(
            stream_parquet(spark, source_dir, schemas.JOB_POSTINGS),
            str(tmp_path / "job"),
        )
    assert len(snapshots_df.inputFiles()) > 2


def test_joins_fall_back_to_shuffle_above_broadcast_limits(
    spark, tiny_dir, as_if_large, monkeypatch
):
    assert "Broadcast" in final_plan(QUERIES["posting_skills"](spark, tiny_dir))
    monkeypatch.setattr(keyed, "BROADCAST_MAX_BYTES", 100)
    monkeypatch.setattr(staging, "BROADCAST_MAX_IDS", 10)
    for name, num_bloom_filters in {
        "posting_skills": 0,
        "resolve_postings": 1,
        "extract_attributes": 1,
    }.items():
        result_df = QUERIES[name](spark, tiny_dir)
        broadcast_joins = re.findall(r"Broadcast\w+Join.*", final_plan(result_df))
        assert len(broadcast_joins) == num_bloom_filters and all(
            ", [word#" in join for join in broadcast_joins
        )
        assert_same_rows(result_df, query_reference(tiny_dir, name))


def test_rows_are_prefiltered_before_shuffling_large_text_columns(
    spark, data_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_MAX_IDS", 0)
    resolved_df = QUERIES["resolve_postings"](spark, data_dir)
    resolved_count = len(resolved_df.collect())
    plan = spark._jvm.PythonSQLUtils.explainString(
        resolved_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]
    assert len(shuffle_row_counts) == 2 and max(
        shuffle_row_counts
    ) < 1.05 * resolved_count < 0.2 * len(query_reference(data_dir, "stage_postings"))


@pytest.mark.parametrize("count", [2_000, 8_000, 24_000])
def test_sharded_bloom_filter_false_positive_rate_stays_low_as_key_count_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(bloom, "WORDS", 64)
    day = F.least(F.col("id") / 100, F.lit(count // 150)).cast(
        "int"
    )  # Skew a third of the rows into the last day
    df = spark.range(count).withColumn("day", day)
    candidate_keys = [
        key
        for (key,) in collect_tuples(
            bloom.prefilter_sharded(df, df.where("id % 10 = 0"), "id", "day"), "id"
        )
    ]
    assert sorted(key for key in candidate_keys if key % 10 == 0) == list(
        range(0, count, 10)
    )
    assert len(set(candidate_keys)) == len(candidate_keys) < 0.115 * count


def test_each_shard_pushes_down_its_row_id_range(
    spark, tiny_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "WORDS", 8)
    monkeypatch.setattr(staging, "BROADCAST_MAX_IDS", 0)
    resolved_df = QUERIES["resolve_postings"](spark, tiny_dir)
    scans = raw_log_scans(resolved_df)
    assert len(scans) > 1 and all("GreaterThanOrEqual(row_id" in scan for scan in scans)
    assert_same_rows(resolved_df, query_reference(tiny_dir, "resolve_postings"))


def test_pending_roles_are_found_without_shuffling_stored_descriptions(
    spark, tmp_path, as_if_large, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, n_buckets=2)
    warehouse.raw_log.append(
        raw_log(
            spark,
            [
                posting(f"{company}|bi|remote", company, description="SQL")
                for company in "abc"
            ],
        )
    )
    warehouse.replace("resolve_postings", warehouse.market().resolve_postings)
    model_stages.run_extraction(warehouse, limit=2)
    warehouse.replace("enrich_postings", warehouse.market().enrich_postings)
    warehouse.fit_log.append(
        make_df(
            spark, [{"posting_key": "a|bi|remote", "fit_score": 50}], schemas.FIT_LOG
        )
    )
    monkeypatch.setattr(model_stages, "run_stage", lambda pending_df, *_: pending_df)
    pending_by_company = {
        "c": model_stages.run_extraction(warehouse),
        "b": model_stages.run_scoring(warehouse, None),
    }
    for company, pending_df in pending_by_company.items():
        assert [row.company for row in pending_df.collect()] == [company]
        plan = spark._jvm.PythonSQLUtils.explainString(
            pending_df._jdf.queryExecution(), "formatted"
        )
        exchanges = re.findall(r"\) Exchange\nInput.*", plan)
        assert exchanges and "description" not in "".join(exchanges)


def test_merge_prunes_old_partitions_and_row_groups(spark, tmp_path):
    log = Warehouse(spark, tmp_path).raw_log
    log.append(raw_log(spark, [posting(seen=at(day)) for day in range(3)]))
    plan = final_plan(filter_newer_than(log.read(), at(1)))
    assert re.search(r"PartitionFilters: \[[^\]]*ingest_date#\d+ >= 2025-01-02", plan)
    assert "GreaterThanOrEqual(ingested_at,2025-01-02 00:00:00.000001" in plan
