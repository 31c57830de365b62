"""File and directory operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import json
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStats(NamedTuple):
    """Data file count and total size in bytes."""

    files: int
    bytes: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions directly under ``path``, or ``[]`` if missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    # Filter in the JVM to avoid a Py4J call for each data file of an unpartitioned table.
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{column}=*")
    )
    return sorted(
        status.getPath().getName().removeprefix(f"{column}=") for status in statuses
    )


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory. Raise ``OSError`` if ``target`` already exists or the rename fails."""
    fs, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {target}")


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Create a small JSON metadata file. Spark's readers ignore it if its name starts with an underscore."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_note`, or return an empty dict if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of ``path`` in bytes as reported by the file system, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_file_stats(spark: SparkSession, folders: Sequence[str]) -> FileStats:
    """Return the count and total size of the files Spark would scan in ``folders``, without reading them."""
    if not folders:
        return FileStats(0, 0)
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(folders))
    )
    # Spark's file index already has the sizes. Querying them would launch a task for every few files.
    file_index = df._jdf.queryExecution().analyzed().relation().location()
    return FileStats(file_index.allFiles().size(), file_index.sizeInBytes())
