"""Tests for publishing and ingestion. The malformed messages are synthetic test data."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from rolewatch import schemas
from rolewatch.plans.ingest import ingest, land, publish_postings
from rolewatch.plans.warehouse import Warehouse
from rolewatch.sources.tables import read_table, stream_parquet
from rolewatch.sources.topics import FolderTopic
from rolewatch.sources.transport import RecordedTransport
from tests.support import (
    START,
    arrow_table,
    at,
    connect_duckdb,
    query_reference,
    collect_dicts,
    collect_tuples,
)

VALID_MESSAGE = {
    "source": "adzuna",
    "source_posting_id": "",
    "location_norm": "",
    "ingested_at": "2025-01-01T00:00:00",
}


def encode_message(**fields) -> bytes:
    return json.dumps(VALID_MESSAGE | fields).encode()


class IngestHarness:
    """Writes message files to a source directory and streams them into a warehouse, one file per micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "backlog"
        self.offset = 0
        self.folder.mkdir()
        self.warehouse = Warehouse(spark, base_dir / "warehouse")

    def add(self, *values: bytes | None) -> None:
        rows = [
            {
                "msg_partition": offset % 2,
                "msg_offset": offset,
                "published_at": START,
                "msg_value": value,
            }
            for offset, value in enumerate(values, self.offset)
        ]
        pq.write_table(
            arrow_table(rows, schemas.MESSAGES), self.folder / f"{self.offset}.parquet"
        )
        self.offset += len(values)

    def land(self) -> None:
        land(
            stream_parquet(self.spark, str(self.folder), schemas.MESSAGES, 1),
            self.warehouse,
        )


@pytest.fixture
def backlog(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_invalid_messages_are_quarantined_with_raw_bytes_and_reject_reason(backlog):
    reject_reasons = {
        None: "no value",
        b"": "no value",
        b'{"source": "\xff"}': "not UTF-8",
        encode_message()[:-1]: "not a JSON object",
        encode_message() + b" and more": "not a JSON object",
        encode_message() + b',"x":1': "not a JSON object",
        encode_message() + b',"reached":true} junk': "not a JSON object",
        b"[" + encode_message() + b"]": "not a JSON object",
        encode_message(source=None): "no source",
        encode_message(source_posting_id=None): "no source_posting_id",
        encode_message(location_norm=None): "no location_norm",
        encode_message(ingested_at="2025"): "no readable ingested_at",
    }
    backlog.add(encode_message(), *reject_reasons)
    backlog.land()
    assert (
        dict(
            collect_tuples(
                backlog.warehouse.quarantine.read(), "msg_value", "reject_reason"
            )
        )
        == reject_reasons
    )
    assert collect_tuples(backlog.warehouse.raw_log.read(), "ingested_at") == [(START,)]


def test_extra_fields_are_preserved_and_unparseable_values_are_null(backlog):
    unparseable = {"remote": "maybe", "salary_min": "lots", "posted_at": 5}
    backlog.add(
        encode_message(
            **unparseable, salary_max=9, team={"size": 3}, note="", gone=None
        )
    )
    backlog.land()
    [row] = collect_dicts(backlog.warehouse.raw_log.read())
    assert [row[name] for name in (*unparseable, "salary_max")] == [None, None, None, 9]
    assert {name: value.replace(" ", "") for name, value in row["extra_values"]} == {
        "team": '{"size":3}',
        "note": "",
    }


def test_parses_uncommon_timestamp_formats_and_nulls_nested_values_in_string_fields(
    backlog,
):
    timestamps = ["20250101T080000Z", "2025-01-01T08:00:00,5Z", "2025-01-01T08Z"]
    payloads = ['a "b"', "{not an object", [1]]
    fields = {
        "company": {"a": 1},
        "url": ["x"],
        "title": "[Remote] Analyst",
        "description": '{"a":1}',
    }
    backlog.add(
        *(
            encode_message(**fields, ingested_at=ts, raw_payload=p)
            for ts, p in zip(timestamps, payloads, strict=True)
        )
    )
    backlog.land()
    rows = collect_dicts(backlog.warehouse.raw_log.read().orderBy("msg_offset"))
    assert [row["ingested_at"] for row in rows] == [
        at(hours=8),
        at(hours=8, seconds=0.5),
        at(hours=8),
    ]
    assert [json.loads(row["raw_payload"]) for row in rows] == payloads
    assert [rows[0][name] for name in fields] == [
        None,
        None,
        "[Remote] Analyst",
        '{"a":1}',
    ]


def test_ingestion_is_exactly_once_after_failure_between_log_and_quarantine_writes(
    backlog, monkeypatch
):
    def fail_append(*_):
        raise OSError("stopped")

    backlog.add(encode_message(), encode_message(), b"")
    backlog.add(encode_message(), b"")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(backlog.warehouse.quarantine, "append", fail_append)
        backlog.land()
    backlog.land()
    backlog.add(encode_message())
    backlog.land()
    offsets_by_row_id = dict(
        collect_tuples(backlog.warehouse.raw_log.read(), "row_id", "msg_offset")
    )
    assert (
        sorted(offsets_by_row_id.values()) == [0, 1, 3, 5]
        and backlog.warehouse.raw_log.read().count() == 4
    )
    assert offsets_by_row_id[max(offsets_by_row_id)] == 5
    assert sorted(
        collect_tuples(backlog.warehouse.quarantine.read(), "msg_offset")
    ) == [(2,), (4,)]


def test_restart_after_publishing_ingests_exactly_once(spark, tiny_dir, tmp_path):
    sources = RecordedTransport.from_folder(spark, tiny_dir), read_table(
        spark, tiny_dir, "company_boards"
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    warehouse = Warehouse(spark, tmp_path)
    result = publish_postings(*sources, topic, at(120))
    assert ingest(*sources, topic, warehouse, at(120)) == result
    ingested_counts = dict(
        collect_tuples(warehouse.raw_log.read().groupBy("source").count())
    )
    assert ingested_counts == {
        source: count for source, count in result.postings.items() if count
    }


def test_boards_are_published_when_search_polling_fails(
    spark, tiny_dir, tmp_path, caplog
):
    class FailingSearchTransport(RecordedTransport):
        def search_responses(self, polled_at):
            raise ConnectionError("no route")

    topic = FolderTopic(spark, str(tmp_path))
    boards_df = read_table(spark, tiny_dir, "company_boards")
    result = publish_postings(
        FailingSearchTransport.from_folder(spark, tiny_dir), boards_df, topic
    )
    assert (
        sum(result.postings.values())
        == topic.read().count()
        == len(query_reference(tiny_dir, "board_postings"))
    )
    assert "no route" in caplog.text


@pytest.mark.parametrize(
    ("content", "condition"),
    [(b"made-up garbage", "FAILED_READ_FILE"), (None, "PATH_NOT_FOUND")],
)
def test_unreadable_recording_is_reported_without_blocking_boards(
    spark, tiny_dir, tmp_path, content, condition
):
    shutil.copy(f"{tiny_dir}/board_responses.parquet", tmp_path)
    if content:
        (tmp_path / "search_responses.parquet").write_bytes(content)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    boards_df = read_table(spark, tiny_dir, "company_boards")
    result = publish_postings(
        RecordedTransport.from_folder(spark, str(tmp_path)), boards_df, topic
    )
    assert (
        sum(result.postings.values())
        == topic.read().count()
        == len(query_reference(tiny_dir, "board_postings"))
    )
    assert (
        result.failures.keys() == {"searches"}
        and condition in result.failures["searches"]
    )


def test_programming_error_is_not_treated_as_a_source_failure(
    spark, tiny_dir, tmp_path
):
    invalid_schema_transport = RecordedTransport(lambda _: spark.range(1))
    with pytest.raises(Exception, match="UNRESOLVED"):
        publish_postings(
            invalid_schema_transport, spark.range(1), FolderTopic(spark, str(tmp_path))
        )
