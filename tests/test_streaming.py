"""Tests that streaming tables match batch results regardless of row order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from rolewatch import cli, schemas
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries import streams
from rolewatch.sources.logs import AppendLog
from rolewatch.sources.tables import read_table, stream_parquet, table_path
from rolewatch.streaming import live
from rolewatch.streaming.upserts import UpsertTable
from tests.support import (
    arrow_table,
    at,
    row_multiset,
    collect_by_key,
    query_reference,
    assign_row_ids,
    posting,
    raw_log,
    collect_tuples,
)


class FileStreamHarness:
    """Writes input table rows to a directory of Parquet files and streams one file per micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / "feed"
        self.schema = schemas.INPUT_TABLES[name]
        self.folder.mkdir()

    def add(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture
def interrupted(spark, data_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a job shuffled, partly duplicated rows and fails it once right after a batch write."""
    original_append = AppendLog.append

    def append_then_fail(log, *args):
        load_id = original_append(log, *args)
        if log.path.endswith("/table"):
            raise OSError("stopped")
        return load_id

    def run_with_restart(name, job):
        rows = pq.read_table(table_path(data_dir, name)).to_pylist()
        random.Random(5).shuffle(rows)
        source = FileStreamHarness(spark, tmp_path, name)
        job_dir = str(tmp_path / "job")
        source.add(rows[0::3])
        job(source.stream(), job_dir)
        source.add(rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(AppendLog, "append", append_then_fail)
            job(source.stream(), job_dir)
        source.add(rows[2::3] + rows[:50])
        return job(source.stream(), job_dir)

    return run_with_restart


def assert_complete_snapshots(actual_df, data_dir):
    assert collect_by_key(actual_df, "snapshot_id").keys() == {
        row["snapshot_id"] for row in query_reference(data_dir, "posting_snapshots")
    }
    data_df = actual_df.drop("snapshot_id")
    staged_rows = (
        {name: row[name] for name in data_df.columns}
        for row in query_reference(data_dir, "stage_postings")
    )
    assert row_multiset(data_df) <= row_multiset(staged_rows)


def assert_complete_queue(actual_df, data_dir):
    eligible_rows = query_reference(data_dir, "queueable_messages")
    assert collect_by_key(actual_df).keys() == {
        row["posting_key"] for row in eligible_rows
    }
    assert row_multiset(actual_df) <= row_multiset(eligible_rows)


def test_snapshots_in_one_batch(spark, data_dir):
    assert_complete_snapshots(streams.stream_snapshots(spark, data_dir), data_dir)


def test_queue_in_one_batch(spark, data_dir):
    assert_complete_queue(streams.stream_extraction_queue(spark, data_dir), data_dir)


def test_snapshots_recover_after_failure(interrupted, data_dir):
    assert_complete_snapshots(
        interrupted("job_postings", live.keep_snapshots), data_dir
    )


def test_queue_recovers_after_failure(spark, interrupted, data_dir):
    queue_job = partial(
        live.keep_extraction_queue,
        extracted=read_table(spark, data_dir, "job_enrichment"),
    )
    assert_complete_queue(interrupted("posting_messages", queue_job), data_dir)


def test_ghost_flags_expire_without_new_rows_for_role_and_can_reactivate(
    spark, tmp_path
):
    source = FileStreamHarness(spark, tmp_path, "job_postings")

    def ingest_and_get_flags(*postings) -> list[tuple]:
        source.add(assign_row_ids(postings))
        flags_df = live.keep_ghost_flags(source.stream(), str(tmp_path / "job"))
        return sorted(collect_tuples(flags_df, "ghost_reason", "is_active"))

    long_open = [posting("old|x|y", "old", at(day)) for day in (0, 60)]
    reposted = [posting("again|x|y", str(i), at(60)) for i in range(3)]
    assert ingest_and_get_flags(*long_open, *reposted) == [
        ("open 60 days", True),
        ("reposted 2 times", True),
    ]
    assert ingest_and_get_flags(posting("other|x|y", "other", at(62))) == [
        ("reposted 2 times", False)
    ]
    assert ingest_and_get_flags(long_open[1]) == [("reposted 2 times", False)]
    assert ingest_and_get_flags(posting("old|x|y", "old", at(61))) == [
        ("open 61 days", True),
        ("reposted 2 times", False),
    ]


@pytest.mark.parametrize("name", ["job_postings", "posting_messages"])
def test_micro_batch_does_not_read_earlier_batch_output(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    original_read_loads = AppendLog.read_loads
    reads = []

    def spy_read_loads(log, load_ids):
        reads.append((log.path.rpartition("/")[2], len(load_ids)))
        return original_read_loads(log, load_ids)

    source = FileStreamHarness(spark, tmp_path, name)
    rows = pq.read_table(table_path(tiny_dir, name)).to_pylist()
    for batch_index in range(3):
        source.add(rows[batch_index::3])
    monkeypatch.setattr(AppendLog, "read_loads", spy_read_loads)
    queue_job = partial(
        live.keep_extraction_queue,
        extracted=read_table(spark, tiny_dir, "job_enrichment"),
    )
    (live.keep_ghost_flags if name == "job_postings" else queue_job)(
        source.stream(), str(tmp_path / "job")
    )
    *batch_reads, final_read = reads
    assert final_read == ("table", 3)
    assert all(
        log_name == "open" or (log_name == "polls" and n_loads <= 1)
        for log_name, n_loads in batch_reads
    )


def test_running_stream_processes_new_loads_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    table_dir = tmp_path / "live" / "current_roles" / "table"

    def ingest_and_get_roles(role: str, expected_loads: int) -> list[str]:
        warehouse.raw_log.append(raw_log(spark, [posting(role, role)]))
        deadline = time.monotonic() + 120
        while (
            len(list(table_dir.glob("load_id=*"))) < expected_loads
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return sorted(collect_by_key(UpsertTable.open(spark, str(table_dir)).read()))

    args = cli.build_parser().parse_args(
        ["follow", str(tmp_path), "current_roles", "--every", "1 second"]
    )
    with ThreadPoolExecutor(1) as pool:
        pool.submit(args.job, spark, args)
        try:
            assert ingest_and_get_roles("a|x|y", expected_loads=1) == ["a|x|y"]
            assert ingest_and_get_roles("b|x|y", expected_loads=2) == ["a|x|y", "b|x|y"]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert "RocksDB" in (table_dir.parent / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
