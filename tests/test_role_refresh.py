"""Tests for incremental role table refreshes, and for bucketing and data quality checks during builds."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rolewatch import cli, schemas
from rolewatch.operators import staging
from rolewatch.plans import build
from rolewatch.plans.build import CheckFailedError, TableSpec, build_tables
from rolewatch.plans.catch_up import compute_incremental_update
from rolewatch.plans.role_refresh import refresh_roles
from rolewatch.plans.snapshots import count_staged_batch, merge_new_snapshots
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries import DEFAULT_AS_OF
from rolewatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    executed_plans,
    final_plan,
    make_df,
    assign_row_ids,
    posting,
    raw_log,
    settings,
    collect_tuples,
    write_tables,
    naive_at,
)

STAYS = "acme|analyst|oslo"
LAPSES = "acme|analyst|rome"
LATER = "acme|tester|"
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_refresh_is_idempotent_and_preserves_changes_after_failures(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    original_replace = Warehouse.replace
    first_batch = [
        posting(STAYS, "1", at(5)),
        posting(LAPSES, "2", at(5)),
        posting(LATER, "3", at(1)),
    ]
    second_batch = [
        posting(STAYS, "1", at(9)),
        posting(LATER, "4", at(9)),
        posting("new|role|", "5", at(9)),
    ]
    second_batch.append(posting(LAPSES, "too late", at(4)))
    warehouse.raw_log.append(raw_log(spark, first_batch))
    cli.main(["roles", warehouse.root])
    assert set(collect_tuples(warehouse.read("role_changes"), "change")) == {("new",)}

    for failing_table in ("role_listings", "resolve_postings", "role_changes"):

        def replace_or_fail(self, name, *args, failing_table=failing_table, **kwargs):
            if name == failing_table:
                raise OSError("stopped")
            return original_replace(self, name, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Warehouse, "replace", replace_or_fail)
            refresh_roles(
                raw_log(spark, first_batch + second_batch),
                warehouse,
                at(9),
                f"stopped at {failing_table}",
            )

    for _ in range(2):
        state_df = refresh_roles(
            raw_log(spark, first_batch + second_batch), warehouse, at(9)
        )
        assert sorted(
            collect_tuples(
                state_df, "posting_key", "n_snapshots", "repost_count", "change"
            )
        ) == [
            (STAYS, 2, 0, None),
            (LAPSES, 1, 0, "closed"),
            (LATER, 2, 1, "reopened"),
            ("new|role|", 1, 0, "new"),
        ]


def test_refresh_scans_raw_log_twice_and_reads_watermark_once(spark, tmp_path):
    postings = [posting(seen=at(1, hours=hour)) for hour in (0, 4, 8, 8, 30)]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    refresh_roles(raw_log(spark, postings[:2]), warehouse, at(2))
    raw_df = read_table(
        spark,
        write_tables(tmp_path, job_postings=assign_row_ids(postings)),
        "job_postings",
    )
    plans = executed_plans(spark, lambda: refresh_roles(raw_df, warehouse, at(3)))
    assert sum("company_norm" in plan and "Scan parquet" in plan for plan in plans) == 2
    assert (
        sum("ReadSchema: struct<ingested_at:timestamp_ntz>" in plan for plan in plans)
        == 1
    )
    assert collect_tuples(warehouse.read("role_lifecycle"), "n_snapshots") == [(4,)]


@pytest.mark.parametrize(
    "mark", [None, at(1, hours=4), at(9)], ids=["all", "from a day on", "none"]
)
def test_batch_counts_match_row_level_checks_and_daily_counts(spark, mark):
    overrides = [
        {},
        {},
        {"location_norm": None},
        {"source": None},
        {"source_posting_id": None},
        {"title_norm": None},
    ]
    timestamps = [
        None,
        at(0, hours=23),
        at(1),
        at(1, hours=4),
        at(1, hours=4, microseconds=1),
        at(2),
    ]
    postings = [
        posting(seen=seen_at, **fields)
        for seen_at in timestamps
        for fields in overrides
    ]
    raw_df = raw_log(spark, postings)
    raw_df = raw_df.union(raw_df)
    spec = build.STAGING_TABLE
    recent_df = (
        raw_df.filter(F.col("ingested_at") >= mark.replace(hour=0)) if mark else raw_df
    )
    batch_stats = count_staged_batch(raw_df, mark, spec.not_null)
    assert spec.check(batch_stats.counts, weight="n_rows") == spec.check(
        staging.stage_postings(recent_df)
    )

    valid_df = raw_df.dropna(subset=["location_norm", "source", "source_posting_id"])
    new_df = staging.stage_postings(
        valid_df.filter(F.col("ingested_at") > mark) if mark else valid_df
    )
    actual = [
        (row.day, row.n_rows, row.fullest)
        for row in count_staged_batch(valid_df, mark, spec.not_null).new_days
    ]
    assert sorted(actual, key=str) == sorted(
        collect_tuples(staging.day_counts(new_df)), key=str
    )


@pytest.fixture(scope="module")
def built(spark, tiny_dir, tmp_path_factory):
    """Run a full build and return the warehouse and the executed query plans."""
    warehouse = Warehouse(
        spark, tmp_path_factory.mktemp("it's built"), tiny_dir, n_buckets=4
    )
    with settings(spark, NO_BROADCASTS):
        return warehouse, executed_plans(
            spark, lambda: build_tables(warehouse, as_of=DEFAULT_AS_OF)
        )


def test_full_build_shuffles_descriptions_twice(built):
    shuffled = [
        columns
        for plan in built[1]
        for columns in re.findall(r"\) ShuffleQueryStage\nOutput (.*)", plan)
    ]
    assert sum("description#" in columns for columns in shuffled) == 2


def test_full_build_scans_raw_log_twice(built):
    assert (
        sum("company_norm" in plan and "Scan parquet" in plan for plan in built[1]) == 2
    )


def test_matches_are_joined_once_before_sorting(built):
    [join_plan] = [
        plan for plan in built[1] if "fit_score" in plan and "SortMergeJoin" in plan
    ]
    [sort_plan] = [plan for plan in built[1] if "rangepartitioning(fit_score" in plan]
    assert "rangepartitioning" not in join_plan and "Scan parquet" not in sort_plan


def test_matches_are_stored_by_descending_score_with_empty_or_dirty_fit_log(
    spark, tmp_path
):
    def build_and_read_matches() -> list[tuple]:
        build_tables(warehouse, ["matches"])
        files = sorted(warehouse.read("active_matches").inputFiles())
        rows = (row for file in files for row in pq.read_table(file).to_pylist())
        return [(row["posting_key"], row["fit_score"], row["reason"]) for row in rows]

    postings = [posting(role, role) for role in (STAYS, LAPSES, LATER, "never|scored|")]
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        write_tables(tmp_path, job_postings=assign_row_ids(postings)),
    )
    warehouse.replace("enrich_postings", warehouse.market().enrich_postings)
    warehouse.replace("role_lifecycle", warehouse.market().role_lifecycle)
    assert build_and_read_matches() == []

    scores = [
        (LAPSES, 70, 1),
        (STAYS, 70, 1),
        (LATER, 10, 0),
        (LATER, 90, 1),
        (None, 99, 1),
        ("no|such|role", 99, 1),
    ]
    fit_rows = [
        {"posting_key": key, "fit_score": score, "scored_at": naive_at(day)}
        for key, score, day in scores
    ]
    warehouse.fit_log.append(make_df(spark, fit_rows * 2, schemas.FIT_LOG))
    assert build_and_read_matches() == [
        (LATER, 90, None),
        (STAYS, 70, None),
        (LAPSES, 70, None),
    ]


@pytest.mark.parametrize(
    ("name", "model_logs"),
    [("posting_lifecycle", 0), ("enrich_postings", 1), ("active_matches", 1)],
)
def test_bucketed_role_tables_join_without_shuffle(
    spark, tiny_dir, built, name, model_logs
):
    reopened = Warehouse(spark, built[0].root, tiny_dir, n_buckets=4)
    with settings(spark, NO_BROADCASTS):
        plan = final_plan(
            getattr(reopened.market(DEFAULT_AS_OF).with_tables({name: None}), name)
        )
    # Each model log is shuffled twice: once to select its latest rows, then to match the bucketing.
    assert (
        plan.count("Exchange hashpartitioning")
        == 2 * model_logs
        == 2 * plan.count("REPARTITION_BY_NUM")
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and "Bucketed: false" not in plan
    )


def test_bucketing_writes_one_file_per_bucket_and_leaves_no_catalog_tables(
    spark, built
):
    roles_df = built[0].read("resolve_postings")
    assert len(roles_df.inputFiles()) == 4 and not spark.catalog.listTables(
        pattern="rolewatch*"
    )


def test_incremental_update_does_not_shuffle_stored_descriptions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, n_buckets=4)
    postings = [posting(seen=at(day)) for day in (1, 2)]
    build_tables(warehouse, ["postings"], raw=raw_log(spark, postings[:1]))
    merge_new_snapshots(raw_log(spark, postings), warehouse.snapshots)
    market = warehouse.market().with_tables(
        {"role_listings": None, "resolve_postings": None}
    )
    plan = final_plan(
        warehouse.buckets.gather(
            compute_incremental_update("resolve_postings", market, warehouse)[0]
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_nulls_are_counted_during_write(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    spec = TableSpec("salary_benchmarks", not_null=("id", "gappy"))
    df = (
        spark.range(0, 100, 1, 4)
        .withColumn("gappy", F.when(F.col("id") % 10 > 0, 1))
        .orderBy("id")
    )
    results = []

    def assert_write_fails() -> None:
        with pytest.raises(CheckFailedError, match="gappy not_null: 10"):
            warehouse.replace(spec.name, df, spec.guard(results))

    assert len(executed_plans(spark, assert_write_fails)) == 1
    assert results == spec.check(df) and warehouse.read(spec.name) is None


def test_write_time_checks_match_standalone_checks(spark, built):
    warehouse = built[0]
    specs = [spec for group in build.TABLE_GROUPS.values() for spec in group]
    expected = [
        row
        for spec in specs
        for row in spec.check(getattr(warehouse.market(), spec.name))
    ]
    assert sorted(
        collect_tuples(warehouse.check_results.read().drop("load_id"))
    ) == sorted(map(tuple, expected))


def test_large_days_are_split_and_hot_keys_are_deduplicated_first(spark, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_SLICE", 100)
    monkeypatch.setattr(staging, "MAX_CROWDS", 2)
    postings = [posting(listing=str(i % 3 and i % 250), url=str(i)) for i in range(900)]
    staged_df = staging.stage_postings(
        raw_log(spark, postings).repartition(3).checkpoint()
    )
    by_day_df = staging.snapshots_by_day(staged_df)
    assert_same_rows(by_day_df, staging.posting_snapshots(staged_df))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            staging.snapshots_by_day(staged_df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 3
        )
    final_plan(by_day_df)
    plan = spark._jvm.PythonSQLUtils.explainString(
        by_day_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))
        <= 600
    )


def test_large_day_does_not_split_other_days_or_trigger_hot_key_detection(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "ROWS_PER_SLICE", 500)
    small_day_rows = [
        posting(listing=str(i), seen=at(day)) for day in range(1, 9) for i in range(50)
    ]
    large_day_rows = [posting(listing=str(i % 5000)) for i in range(5500)]
    staged_df = staging.stage_postings(
        raw_log(spark, small_day_rows + large_day_rows).repartition(3).checkpoint()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        by_day_df = staging.snapshots_by_day(staged_df)
        tasks_df = by_day_df.select(
            F.col("ingested_at").cast("date").alias("day"),
            F.spark_partition_id().alias("task"),
        )
        tasks_per_day = sorted(
            row["count"] for row in tasks_df.distinct().groupBy("day").count().collect()
        )
        assert tasks_per_day[:-1] == [1] * 8 and tasks_per_day[-1] > 8
        assert (
            "TakeOrdered" not in (plan := final_plan(by_day_df))
            and len(re.findall(r"\bExchange ", plan)) == 1
        )
    assert_same_rows(by_day_df, staging.posting_snapshots(staged_df))
