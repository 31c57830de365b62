"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolewatch import schemas
from rolewatch.queries import sql
from rolewatch.sources.tables import table_path

# JSON columns are parsed before comparison so that formatting differences are ignored.
JSON_COLUMNS = {"record", "raw_payload"}

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from 2025-01-01."""
    return START + timedelta(days=days, **timedelta_kwargs)


def naive_at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return at(days, **timedelta_kwargs).replace(tzinfo=None)


def posting(
    role: str = "acme|analyst|remote",
    listing: str = "1",
    seen: datetime = START,
    **fields,
) -> dict:
    """Build a raw job posting row for a ``company|title|location`` role."""
    company, title, location = role.split("|")
    role_fields = {"company": company, "title": title, "location": location}
    return {
        "source": "adzuna",
        "source_posting_id": listing,
        "ingested_at": seen,
        "loaded_at": seen,
        **role_fields,
        **{f"{name}_norm": text for name, text in role_fields.items()},
        **fields,
    }


def assign_row_ids(postings: Iterable[dict], start_id: int = 0) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(postings, start_id)]


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows: Iterable[Mapping], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def raw_log(spark, postings: Iterable[dict]) -> DataFrame:
    return make_df(spark, assign_row_ids(postings), schemas.JOB_POSTINGS)


def write_tables(data_dir, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]


def collect_by_key(df: DataFrame, key: str = "posting_key") -> dict:
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def fetch_rows(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def query_reference(data_dir: str, relation: str) -> list[dict]:
    """Run the library's reference SQL for ``relation`` in DuckDB and return its rows."""
    return fetch_rows(connect_duckdb(data_dir), sql.build_statement(relation))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item)) for name, item in sorted(value.items())
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _parse_json_column(name: str, value):
    try:
        return json.loads(value) if name in JSON_COLUMNS else value
    except (TypeError, ValueError):
        return value


def row_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
    """Return a multiset of rows, ignoring row order and JSON formatting and rounding floats to 11 significant digits."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        _normalize_value(
            {name: _parse_json_column(name, value) for name, value in row.items()}
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    message = f"extra: {sorted(extra, key=repr)[:2]}\nmissing: {sorted(missing, key=repr)[:2]}"
    assert (len(extra), len(missing)) == (0, 0), message


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def executed_plans(spark, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_next_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() + 1 if executions.nonEmpty() else 0

    start_id = get_next_execution_id()
    action()
    return [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(start_id, get_next_execution_id())
    ]


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
