"""Tests for append-only logs, upserts and the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.session import default_setting, new_scratch_path, get_shared_dir
from rolewatch.sources.logs import AppendLog
from rolewatch.streaming.upserts import UpsertTable
from tests.support import at, make_df, collect_tuples

TABLE_SCHEMA = "id BIGINT, ingested_at TIMESTAMP"


def rows(spark, *ids: int):
    return make_df(
        spark,
        [{"id": row_id, "ingested_at": at(days=row_id)} for row_id in ids],
        TABLE_SCHEMA,
    )


@pytest.fixture
def log(spark, tmp_path):
    return AppendLog(
        spark, str(tmp_path / "log"), StructType.fromDDL(TABLE_SCHEMA), by_day=True
    )


def collect_sorted_ids(table) -> list[int]:
    return sorted(row_id for (row_id,) in collect_tuples(table.read(), "id"))


def test_missing_log_is_empty(log):
    assert (collect_sorted_ids(log), log.last_day(), log.next_number("id")) == (
        [],
        None,
        0,
    )


def test_append_is_idempotent_per_label(spark, log):
    assert log.append(rows(spark, 1, 2), "first") == log.append(rows(spark, 3), "first")
    log.append(rows(spark))
    assert (collect_sorted_ids(log), log.last_day(), log.next_number("id")) == (
        [1, 2],
        date(2025, 1, 3),
        3,
    )


def test_failed_append_commits_no_rows(spark, log):
    failing_expr = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        log.append(
            rows(spark, 1, 2, 3).repartition(3).withColumn("id", failing_expr), "load"
        )
    assert collect_sorted_ids(log) == []
    log.append(rows(spark, 1, 2, 3), "load")
    assert collect_sorted_ids(log) == [1, 2, 3]


def test_append_rejects_path_traversal_in_label(spark, log):
    with pytest.raises(ValueError, match="label"):
        log.append(rows(spark, 1), "../elsewhere")


def test_only_missing_keys_are_appended(spark, log):
    log.append_missing(rows(spark, 1, 2), "id")
    log.append_missing(rows(spark, 2, 3), "id")
    assert collect_sorted_ids(log) == [1, 2, 3]


def test_history_is_read_in_place(spark, tmp_path):
    history_path = str(tmp_path / "history")
    rows(spark, 5).write.parquet(history_path)
    log = AppendLog(
        spark,
        str(tmp_path / "log"),
        StructType.fromDDL(TABLE_SCHEMA),
        history=history_path,
    )
    assert log.next_number("id") == 6
    load_id = log.append(rows(spark, 6))
    assert dict(collect_tuples(log.read(), "id", "load_id")) == {5: None, 6: load_id}
    assert spark.read.parquet(history_path).count() == 1


def test_upserts_keep_latest_row_across_compactions_and_replays(spark, tmp_path):
    schema = StructType.fromDDL("key INT, version INT")
    table = UpsertTable(spark, str(tmp_path), schema, compact_after=2)
    for version in (1, 2, 3, 3, 4, 1):
        updates = [{"key": key, "version": version} for key in (0, version)]
        table.upsert(make_df(spark, updates, schema), f"batch{version}")
    assert sorted(collect_tuples(table.read())) == [
        (0, 4),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_deleted_key_is_hidden_from_other_readers_until_reinserted(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(TABLE_SCHEMA), compact_after=2
    )
    table.upsert(rows(spark, 1, 2, 3), "a")
    table.upsert(rows(spark, 1, 2), "b", remove_if=F.col("id") == 2)
    assert collect_sorted_ids(UpsertTable.open(spark, str(tmp_path))) == [1, 3]
    table.upsert(rows(spark, 2, 3), "c", remove_if=F.col("id") == 3)
    assert collect_sorted_ids(UpsertTable.open(spark, str(tmp_path))) == [1, 2]


def test_scratch_paths_are_unique_and_under_configured_shared_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_default_setting_persists_until_last_context_exits(spark):
    first_ctx, second_ctx = (
        default_setting(spark, "rolewatch.test", "on") for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get("rolewatch.test") == "on"
    assert spark.conf.get("rolewatch.test", None) is None


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
