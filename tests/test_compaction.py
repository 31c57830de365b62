"""Tests for append-only log compaction, which must change only the number of files."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch import cli, schemas
from rolewatch.plans import compaction
from rolewatch.plans.compaction import (
    CompactionMismatchError,
    compact_log,
    compact_warehouse,
)
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries import roles
from rolewatch.sources import files
from rolewatch.sources.logs import AppendLog
from rolewatch.sources.tables import read_table, stream_table
from rolewatch.streaming.runner import run_stream
from tests.support import (
    assert_same_rows,
    at,
    executed_plans,
    query_reference,
    make_df,
    collect_dicts,
    collect_tuples,
)

TABLE_SCHEMA = "id BIGINT, ingested_at TIMESTAMP, tags MAP<STRING, STRING>"


def rows(spark, *ids: int):
    return make_df(
        spark,
        [
            {"id": row_id, "ingested_at": at(row_id), "tags": [("a", None)]}
            for row_id in ids
        ],
        TABLE_SCHEMA,
    )


def collect_sorted_ids(df) -> list[int]:
    return sorted(row_id for (row_id,) in collect_tuples(df, "id"))


@pytest.fixture
def log(spark, tmp_path):
    return AppendLog(
        spark, str(tmp_path / "log"), StructType.fromDDL(TABLE_SCHEMA), by_day=True
    )


def test_compacts_200_loads_into_one_file_preserving_ids_and_labels(spark, log):
    log.append_each(rows(spark, *range(199), 7, 7), F.format_string("day.%03d", "id"))
    log.append(rows(spark), "nothing")
    load_ids = log.load_ids()
    original_rows = collect_dicts(log.read())
    result = compact_log(log)
    assert (
        len(load_ids),
        result.before.files,
        result.after.files,
        len(result.retired),
    ) == (200, 199, 1, 200)
    assert result.after.bytes < result.before.bytes

    for folder in result.retired:
        shutil.rmtree(folder)
    assert [
        log.append(rows(spark, 999), label) for label in ("day.000", "nothing")
    ] == [load_ids[0], load_ids[-1]]
    assert log.append_each(rows(spark, 999), F.lit("day.007")) == []
    assert_same_rows(log.read(), original_rows)
    assert (log.load_ids(), len(log.read().inputFiles())) == (load_ids, 1)
    assert (log.last_day(), log.next_number("id")) == (date(2025, 7, 18), 199)
    assert collect_sorted_ids(
        log.read_loads([load_ids[7], log.append(rows(spark, 300), "new")])
    ) == [7, 7, 7, 300]
    assert log.load_ids() == [*load_ids, "00000201-new"]


def test_rewrites_only_packs_below_target_file_size(spark, log):
    for row_id, file_bytes in enumerate([10**9, 10**9, 1000]):
        log.append(rows(spark, row_id))
        result = compact_log(log, file_bytes)
    assert [(pack.first, pack.last) for pack in log.layout().packs] == [(1, 2), (3, 3)]
    assert collect_sorted_ids(log.read()) == [0, 1, 2] and len(result.retired) == 4
    rerun_result = compact_log(log)
    assert rerun_result.before == rerun_result.after == result.after


def test_duplicate_rows_in_one_load_are_split_across_files(spark, log):
    log.append(rows(spark, *[1] * 4000).repartition(8))
    assert (
        compact_log(log, file_bytes=3000).after.files > 2 and log.read().count() == 4000
    )


@pytest.mark.parametrize(
    "column, max_ranges", [("ingest_date", 128), ("ingest_date", 3), ("load_id", 128)]
)
def test_compaction_avoids_shuffle_and_supports_data_skipping(
    spark, tmp_path, monkeypatch, column, max_ranges
):
    def capture_plan(*args):
        compacted_df = original_in_few_files(*args)
        plans.append(compacted_df._jdf.queryExecution().executedPlan().toString())
        return compacted_df

    plans = []
    original_in_few_files = compaction._in_few_files
    monkeypatch.setattr(compaction, "_in_few_files", capture_plan)
    monkeypatch.setattr(compaction, "MAX_RANGES", max_ranges, raising=False)
    log = AppendLog(
        spark,
        str(tmp_path),
        StructType.fromDDL(TABLE_SCHEMA),
        by_day=column == "ingest_date",
    )
    log.append_each(rows(spark, *range(24), 7), F.format_string("day.%03d", "id"))
    log.append(make_df(spark, [{"id": 99}], TABLE_SCHEMA), "undated")
    original_rows = collect_dicts(log.read())
    result = compact_log(log, file_bytes=files.get_size_bytes(spark, log.path) // 6)
    assert_same_rows(log.read(), original_rows)
    assert "Exchange" not in plans[0] and "Sort" not in plans[0]
    assert 5 <= result.after.files <= 9
    values = sorted({row[column] for row in original_rows} - {None})
    file_ranges = (
        log.read()
        .groupBy(F.input_file_name())
        .agg(F.min(column), F.max(column))
        .dropna()
        .collect()
    )
    assert all(
        values.index(max_value) - values.index(min_value) < 10
        for _, min_value, max_value in file_ranges
    )


def test_sorted_log_stays_sorted_across_loads(spark, tmp_path):
    log = AppendLog(
        spark, str(tmp_path), StructType.fromDDL(TABLE_SCHEMA), sort_by=["id"]
    )
    log.append(rows(spark, 3, 1))
    log.append(rows(spark, 4, 2))
    compact_log(log)
    assert [row.id for row in log.read().collect()] == [1, 2, 3, 4]


def test_loads_before_rebuild_stay_excluded_and_retain_labels(spark, log):
    log.append(rows(spark, 1), "old")
    compact_log(log)
    log.rebuild(rows(spark, 2))
    assert collect_sorted_ids(log.read()) == [2]
    compact_log(log)
    log.append(rows(spark, 3), "old")
    assert collect_sorted_ids(log.read()) == [2]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("id != 2"),
        lambda df: df.union(df.filter("id = 2")),
        lambda df: df.withColumn(
            "ingested_at", F.expr("ingested_at + INTERVAL 1 MICROSECOND")
        ),
    ],
    ids=["lost", "doubled", "changed"],
)
def test_mismatched_output_is_not_published(spark, log, monkeypatch, spoil):
    log.append(rows(spark, 1, 2))
    monkeypatch.setattr(compaction, "_in_few_files", lambda df, *_: spoil(df))
    with pytest.raises(CompactionMismatchError):
        compact_log(log)
    assert collect_sorted_ids(log.read()) == [1, 2] and not log.layout().retired_folders


@pytest.mark.parametrize("n_files, counting_passes", [(1, 0), (3, 1)])
def test_source_loads_and_compacted_output_are_each_scanned_once(
    spark, log, n_files, counting_passes
):
    log.append(
        rows(spark, 1, 2, 2, 3, 4, 5).union(
            make_df(spark, [{}, {}, {"id": 6, "tags": []}], TABLE_SCHEMA)
        )
    )
    log.append(rows(spark), "nothing")
    original_rows = collect_dicts(log.read())
    file_bytes = files.get_size_bytes(spark, log.path) // n_files + 1
    plans = executed_plans(spark, lambda: compact_log(log, file_bytes))
    assert len(plans) == 2 + counting_passes
    assert sum("/load_id=" in plan and "tags" in plan for plan in plans) == 1
    assert_same_rows(log.read(), original_rows)


def test_compacts_log_with_only_empty_loads(spark, log):
    load_id = log.append(rows(spark), "nothing")
    assert compact_log(log).before == (0, 0)
    assert (log.layout().loose, log.load_ids(), collect_sorted_ids(log.read())) == (
        [],
        [load_id],
        [],
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("id IS NOT NULL"),
        lambda df: df.withColumn("copies", F.explode(F.lit([1, 2]))).drop("copies"),
        lambda df: df.withColumns({"id": F.col("other_id"), "other_id": F.col("id")}),
        lambda df: df.withColumn("tags", F.array_compact("tags")),
        lambda df: df.withColumn("load_id", F.lit("00000001-other")),
    ],
    ids=["lost", "doubled", "null moved", "nested null lost", "other load"],
)
def test_detects_rows_corrupted_after_read(spark, tmp_path, monkeypatch, spoil):
    schema = "id BIGINT, other_id BIGINT, tags ARRAY<STRING>"
    original_in_few_files = compaction._in_few_files
    log = AppendLog(spark, str(tmp_path), StructType.fromDDL(schema))
    log.append(make_df(spark, [{"id": 1, "tags": ["a", None]}, {}], schema))
    monkeypatch.setattr(
        compaction, "_in_few_files", lambda *args: spoil(original_in_few_files(*args))
    )
    with pytest.raises(CompactionMismatchError):
        compact_log(log)
    assert not log.layout().packs


@pytest.mark.parametrize(
    "spoil",
    [lambda ranges: ranges[1:], lambda ranges: ranges + ranges[:1]],
    ids=["lost", "doubled"],
)
def test_detects_missing_or_duplicated_range(spark, log, monkeypatch, spoil):
    log.append(rows(spark, *range(8)))
    original_ranges = compaction._ranges
    monkeypatch.setattr(
        compaction, "_ranges", lambda *args: spoil(original_ranges(*args))
    )
    with pytest.raises(CompactionMismatchError):
        compact_log(log, files.get_size_bytes(spark, log.path) // 4)
    assert not log.layout().packs


def test_file_stats_count_only_data_files(spark, log):
    log.append(rows(spark, 1, 2))
    compact_log(log)
    log.append(rows(spark, 3))
    folders = log.layout().live_folders
    sizes = [
        file.stat().st_size
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    ]
    assert files.get_file_stats(spark, folders) == (2, sum(sizes))


@pytest.mark.parametrize("step", ["write_note", "rename"])
def test_interrupted_compaction_leaves_log_intact_and_succeeds_on_retry(
    spark, log, monkeypatch, step
):
    def raise_os_error(*_):
        raise OSError("stopped")

    log.append(rows(spark, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, step, raise_os_error)
        compact_log(log)
    assert collect_sorted_ids(log.read()) == [1, 2]
    assert compact_log(log).after.files == 1 and collect_sorted_ids(log.read()) == [
        1,
        2,
    ]


def test_streams_read_each_row_exactly_once_across_compactions(spark, log, tmp_path):
    def drain_stream(checkpoint_name: str) -> list[int]:
        seen_ids = []
        run_stream(
            log.stream(),
            str(tmp_path / checkpoint_name),
            lambda batch, _: seen_ids.extend(collect_sorted_ids(batch)),
        )
        return sorted(seen_ids)

    log.append(rows(spark, 1))
    assert drain_stream("old") == [1]
    for row_id in (2, 3):
        log.append(rows(spark, row_id))
        retired_folders = compact_log(log).retired
        assert drain_stream("old") == [row_id]
        for folder in retired_folders:
            shutil.rmtree(folder)
    log.append(rows(spark, 4))
    assert (drain_stream("old"), drain_stream("new")) == ([4], [1, 2, 3, 4])


def test_queries_read_warehouse_compacted_by_cli(spark, tiny_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    raw_df = read_table(spark, tiny_dir, "job_postings")
    warehouse.raw_log.append(raw_df.filter("row_id % 2 = 0"))
    cli.main(["compact", warehouse.root])
    shutil.rmtree(*warehouse.raw_log.layout().retired_folders)
    warehouse.raw_log.append(raw_df.filter("row_id % 2 != 0"))
    assert_same_rows(read_table(spark, warehouse.raw_dir, "job_postings"), raw_df)
    assert_same_rows(
        warehouse.raw_log.read().select(schemas.JOB_POSTINGS.names), raw_df
    )
    assert_same_rows(
        roles.ghost_summary(spark, warehouse.raw_dir),
        query_reference(tiny_dir, "ghost_summary"),
    )
    stream = stream_table(spark, warehouse.raw_dir, "job_postings")
    batch_sizes = []
    run_stream(
        stream,
        str(tmp_path / "progress"),
        lambda batch, _: batch_sizes.append(batch.count()),
    )
    assert sum(batch_sizes) == raw_df.count()
    assert len(list(Path(warehouse.raw_log.path).glob("_packs/pack=*/*.parquet"))) == 1
    with pytest.raises(ValueError, match="job_postings"):
        compact_warehouse(warehouse, ["postings"])


def test_rejects_label_with_reserved_rebuild_suffix(spark, log):
    with pytest.raises(ValueError, match="label"):
        log.append(rows(spark, 1), "crawl.complete")
