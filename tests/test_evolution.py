"""Tests for schema evolution of the raw log. All messages are synthetic, including the malformed ones."""

import json
from pathlib import Path

import pytest

from rolewatch import schemas
from rolewatch.plans.compaction import compact_log
from rolewatch.plans.warehouse import Warehouse
from rolewatch.sources.evolution import (
    FieldColumn,
    get_field_columns,
    unpivot_field_values,
)
from rolewatch.streaming.landing import ingest_batch
from tests.support import START, make_df, collect_dicts, collect_tuples

POSTING_JSON_FIELDS = '"source": "adzuna", "source_posting_id": "1", "location_norm": "", "ingested_at": "2025-01-01T00:00:00"'


class MessageLoader:
    """Ingests messages built from JSON fragments, reopening the warehouse for each batch."""

    def __init__(self, spark, warehouse_dir):
        self.spark = spark
        self.folder = warehouse_dir
        self.offset = 0

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def land(self, label: str, *fragments: str, **options):
        values = enumerate(
            (
                f"{{{fragment}, {POSTING_JSON_FIELDS}}}".encode()
                for fragment in fragments
            ),
            self.offset,
        )
        rows = [
            {
                "msg_partition": 0,
                "msg_offset": i,
                "published_at": START,
                "msg_value": value,
            }
            for i, value in values
        ]
        self.offset += len(fragments)
        messages_df = make_df(self.spark, rows, schemas.MESSAGES)
        warehouse = self.warehouse
        return ingest_batch(
            messages_df, label, warehouse.raw_log, warehouse.quarantine, **options
        )


@pytest.fixture
def loads(spark, tmp_path):
    return MessageLoader(spark, tmp_path)


def reference_extra_fields(message: dict) -> dict:
    """Return the expected type and value of each non-null field outside the posting schema."""

    def to_typed_value(value) -> tuple:
        if type(value) is int and not -(2**63) <= value < 2**63:
            value = float(value)
        return {bool: "boolean", int: "bigint", float: "double", str: "string"}.get(
            type(value), "json"
        ), value

    extra_fields = {
        name: value
        for name, value in message.items()
        if name not in schemas.POSTING.names
    }
    return {
        name: to_typed_value(value)
        for name, value in extra_fields.items()
        if value is not None
    }


def read_field(row: dict) -> tuple:
    """Return the type and value from an ``unpivot_field_values`` row."""
    [(column, value)] = [
        (name, value)
        for name, value in row.items()
        if name.endswith("_value") and value is not None
    ]
    assert column == f"{row['kind']}_value"
    return row["kind"], json.loads(value) if row["kind"] == "json" else value


def test_extra_fields_round_trip_with_their_types(loads):
    fragments = [
        '"n": 7, "N": "7", "yes": true, "no": "false", "gone": null, "empty": "", "quoted": "{\\"a\\": \\"\\\\\\"}"',
        '"n": 7.0, "big": 9223372036854775807, "small": -9223372036854775808, "zero": -0',
        '"n": 1e2, "big": 9223372036854775808, "huge": -1e999, "tiny": 5e-324',
        '"n": {"a": [1, {"b": null, "b": 2}], "c": "]"}, "list": [], "raw_payload": {"inner": 1}',
        '"n": 1, "n": "last", "yes": true, "yes": null, "no": null, "no": false',
        '"a.b": 1, "a b": 2, "a_b": 3, "": 4, "`é😀`": 5, "Title": 6, "row_id": 7, "load_id": 8, "\\u006e__bigint": 9',
        f'"{"long" * 100}": "{"x\\n" * 100_000}", "{"long" * 100}er": 1',
    ]
    loads.land("first", *fragments)
    rows = collect_dicts(unpivot_field_values(loads.warehouse.raw_log))
    actual = {(row["msg_offset"], row["field"]): read_field(row) for row in rows}
    expected = (
        reference_extra_fields(json.loads(f"{{{fragment}}}")) for fragment in fragments
    )
    assert actual == {
        (offset, name): value
        for offset, fields in enumerate(expected)
        for name, value in fields.items()
    }


def test_later_loads_add_columns_without_rewriting_existing_files(loads):
    assert loads.land("plain", '"title": "Analyst"').added == []
    assert unpivot_field_values(loads.warehouse.raw_log).isEmpty()
    original_files = {
        file: file.read_bytes() for file in Path(loads.folder).rglob("*.snappy.parquet")
    }

    second = loads.land("second", '"team_size": 3', '"rejected": 1, "source": "cut off')
    third = loads.land("third", '"team_size": "three"', '"team_size": 4')
    assert second.added == [FieldColumn("team_size", "bigint", second.load_id)]
    assert third.added == [FieldColumn("team_size", "string", third.load_id)]
    assert loads.land("second", '"replayed": 1') == second
    assert all(file.read_bytes() == content for file, content in original_files.items())
    assert collect_tuples(loads.warehouse.quarantine.read(), "msg_offset") == [(2,)]

    compact_log(loads.warehouse.raw_log)
    assert loads.land("fourth", '"team_size": 5').added == []
    df = loads.warehouse.raw_log.read().orderBy("row_id")
    assert df.dtypes[len(schemas.RAW_LOG) :][:2] == [
        ("team_size__bigint", "bigint"),
        ("team_size__string", "string"),
    ]
    expected_sizes = [(None, None), (3, None), (None, "three"), (4, None), (5, None)]
    assert (
        collect_tuples(df, "team_size__bigint", "team_size__string") == expected_sizes
    )


def test_fields_over_the_column_limit_are_stored_as_strings(loads, caplog):
    loads.land("first", '"common": 1, "rare": 2', '"common": 3', max_columns=1)
    assert [column.field for column in get_field_columns(loads.warehouse.raw_log)] == [
        "common"
    ]
    assert "rare__bigint" in caplog.text
    assert set(collect_tuples(loads.warehouse.raw_log.read(), "extra_values.rare")) == {
        ("2",),
        (None,),
    }
