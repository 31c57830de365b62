"""Plain Parquet tables: batch and streaming reads with declared schemas, and versioned overwrites."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from rolewatch.schemas import INPUT_TABLES
from rolewatch.sources import files
from rolewatch.sources.buckets import Buckets
from rolewatch.sources.layout import LogLayout

FILES_PER_BATCH = 1000

_VERSION_METADATA_FILE = "_version.json"


@dataclass(frozen=True)
class WriteValidator:
    """Validation hooks for the write-audit-publish pattern.

    ``verify`` receives the staged rows before they become visible, and raises to prevent publication.
    ``watch`` can attach observed metrics before the write. It is applied in the write stage, where Spark counts each
    task once even if it is retried.
    """

    verify: Callable[[DataFrame], object] | None = None
    watch: Callable[[DataFrame], DataFrame] = lambda df: df


NO_VALIDATION = WriteValidator()


class TableVersion:
    """One written version of a table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._note = files.read_metadata(spark, f"{path}/{_VERSION_METADATA_FILE}")

    @property
    def mark(self) -> str | None:
        """The high-water mark recorded when this version was written, if any."""
        return self._note.get("mark")

    @cached_property
    def rows(self) -> DataFrame:
        """This version's rows, with any bucketing preserved."""
        if not self._note:
            return self._spark.read.parquet(self._path)
        schema = StructType.fromJson(self._note["schema"])
        if self._note["buckets"]:
            return Buckets(*self._note["buckets"]).read(self._spark, self._path, schema)
        return self._spark.read.schema(schema).parquet(self._path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, dropping any warehouse partition columns."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if (layout := LogLayout(spark, path)).packs:
        return layout.read(
            layout.live_ids, StructType(list(schema)).add("load_id", StringType())
        ).drop("load_id")
    return (
        spark.read.schema(schema)
        .parquet(latest_version_path(spark, path) or path)
        .drop("load_id", "ingest_date")
    )


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest ``version=...`` directory in ``folder``, if any."""
    versions = files.list_partition_values(spark, folder, "version")
    return f"{folder}/version={versions[-1]}" if versions else None


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path and, if the block succeeds, commit it as the latest version with a single rename.

    Earlier versions are retained for readers that are still using them.
    """
    staging_path = f"{folder}/_incoming-{uuid.uuid4().hex}"
    yield staging_path
    next_version = (
        max(map(int, files.list_partition_values(spark, folder, "version")), default=0)
        + 1
    )
    files.rename(spark, staging_path, f"{folder}/version={next_version:08}")


def open_table(spark: SparkSession, path: str) -> TableVersion | None:
    """Return the latest version of the table at ``path``, if any."""
    latest_path = latest_version_path(spark, path)
    return TableVersion(spark, latest_path) if latest_path else None


def replace_table(
    df: DataFrame,
    path: str,
    check: WriteValidator = NO_VALIDATION,
    *,
    buckets: Buckets | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Write ``df`` and, if it passes ``check``, publish it as the latest version of the table at ``path``.

    The high-water ``mark`` is committed atomically with the data, so the two are always consistent.
    """
    spark = df.sparkSession
    with new_version(spark, path) as staging_path:
        if buckets:
            buckets.write(check.watch(buckets.gather(df)), staging_path)
        else:
            check.watch(df).write.parquet(staging_path)
        metadata = {"schema": df.schema.jsonValue(), "buckets": buckets, "mark": mark}
        files.write_note(spark, f"{staging_path}/{_VERSION_METADATA_FILE}", metadata)
        if check.verify:
            check.verify(TableVersion(spark, staging_path).rows)
    return open_table(spark, path).rows


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files in bounded micro-batches. ``path`` may be a directory, a glob pattern or a single file."""
    if files.is_file(spark, path):
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_loads(
    layout: LogLayout, schema: StructType, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream all existing and future loads of a log, filtering out the duplicates created by compaction."""
    read_schema = StructType(list(schema)).add("load_id", StringType())
    stream_df = stream_parquet(
        layout.spark, layout.stream_pattern(), read_schema, files_per_batch
    )
    return stream_df.filter(layout.is_first_copy()).select(schema.names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream one of the input tables."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if (layout := LogLayout(spark, path)).packs:
        return stream_loads(layout, schema, files_per_batch)
    return stream_parquet(spark, path, schema, files_per_batch)
