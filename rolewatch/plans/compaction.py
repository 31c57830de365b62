"""Compact the many small loads of an append-only log into fewer, larger files."""

import logging
import math
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from rolewatch.plans.warehouse import Warehouse
from rolewatch.session import create_local_dataframe, run_concurrently
from rolewatch.sources import files
from rolewatch.sources.files import FileStats
from rolewatch.sources.layout import (
    LOAD_METADATA_FILE,
    LogLayout,
    LoadRange,
    load_number,
)
from rolewatch.sources.logs import AppendLog

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20

# Each range needs a separate scan. Above this many output files, several files share a range.
MAX_RANGES = 128

_REPORT_SCHEMA = (
    "table_name STRING, files_before BIGINT, bytes_before BIGINT, files_after BIGINT, bytes_after BIGINT, "
    "retired ARRAY<STRING>"
)
_MICROSECOND_TIMESTAMP_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


class CompactionMismatchError(RuntimeError):
    """The compacted files do not match the rows of their source loads, so they were not published."""


@dataclass(frozen=True)
class CompactionResult:
    """Statistics for the log's live data files ``before`` and ``after`` compaction.

    The ``retired`` folders are no longer read. They are retained for readers and streams that may still use them.
    """

    before: FileStats
    after: FileStats
    retired: list[str]


def _count_and_checksum(schema: StructType) -> list[Column]:
    """Return aggregate expressions for the row count and the sum of row hashes over all columns."""
    hash_inputs = []
    for field in schema:
        col = F.col(field.name)
        # xxhash64 rejects maps and ignores nulls, so serialize nested values to JSON and add explicit null flags.
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [
            (
                F.to_json(col, _MICROSECOND_TIMESTAMP_OPTIONS | {"timeZone": "UTC"})
                if is_nested
                else col
            ),
            col.isNull(),
        ]
    return [
        F.count("*").alias("n_rows"),
        F.sum(F.xxhash64(*hash_inputs).cast("decimal(38,0)")).alias("checksum"),
    ]


def _checksums_by_load(rows: DataFrame) -> dict[str, Row]:
    """Return the row count, checksum and ingest dates of each load."""
    ingest_date = F.col("ingest_date") if "ingest_date" in rows.columns else F.lit(None)
    load_stats_df = rows.groupBy("load_id").agg(
        *_count_and_checksum(rows.schema),
        F.sort_array(F.collect_set(ingest_date.cast("string"))).alias("days"),
    )
    return {row.load_id: row for row in load_stats_df.collect()}


def _sum_counts_and_checksums(metrics: Collection[Row | dict]) -> tuple[int, int]:
    return sum(row["n_rows"] for row in metrics), sum(
        int(row["checksum"] or 0) for row in metrics
    )


class _ChecksumObserver:
    """Observes the source row count and checksum during a write, so validation needs no second scan of the source.

    When the source is read range by range, the total must also equal ``expected_rows``, counted before the split.
    """

    def __init__(self, schema: StructType):
        self._figures = _count_and_checksum(schema)
        self._observations = []
        self.expected_rows: int | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        self._observations.append(Observation())
        return rows.observe(self._observations[-1], *self._figures)

    def confirms(self, output_stats: Collection[Row]) -> bool:
        """Return True if rows were observed and their totals match ``output_stats``. Blocks until the write ends."""
        if not self._observations:
            return False
        n_rows, checksum = _sum_counts_and_checksums(
            [observation.get for observation in self._observations]
        )
        return _sum_counts_and_checksums(output_stats) == (
            n_rows,
            checksum,
        ) and self.expected_rows in (None, n_rows)


def _plan_next_pack(layout: LogLayout, file_bytes: int) -> tuple[LoadRange, list[str]]:
    """Return the load range and folders covering the uncompacted loads and any undersized packs just before them."""
    first_load = load_number(layout.loose[0])
    inputs = list(layout.loose)
    for pack in reversed(layout.packs):
        if files.get_size_bytes(layout.spark, layout.folder(pack)) >= file_bytes:
            break
        first_load = pack.first
        inputs.append(pack)
    folders = set(map(layout.folder, inputs)).intersection(layout.live_folders)
    return LoadRange(last=load_number(layout.loose[-1]), first=first_load), sorted(
        folders
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[str], n_files: int
) -> DataFrame:
    """Range-partition and sort ``rows`` by ``order``, so date and load filters can skip files using statistics."""
    # The input partition ID is the last range key, so large groups of rows with equal sort keys can still be split.
    partitioned_df = rows.withColumn(
        "_split", F.spark_partition_id()
    ).repartitionByRange(n_files, *order, "_split")
    return partitioned_df.sortWithinPartitions(*order, "_split").drop("_split")


def _ranges(
    counts: list[Row], column: str, n_ranges: int
) -> list[tuple[Column, float]]:
    """Split a partition ``column`` into similarly sized ranges, and return each one's predicate and row fraction."""
    counts = sorted(counts, key=lambda row: (row.value is not None, row.value))
    total = sum(row.n_rows for row in counts)
    ranges = []
    cumulative = dict(
        zip(counts, accumulate(row.n_rows for row in counts), strict=True)
    )
    for _, group in groupby(
        counts, key=lambda row: (cumulative[row] - row.n_rows / 2) * n_ranges // total
    ):
        values, sizes = zip(*group, strict=True)
        predicate = F.col(column) <= values[-1]
        predicate = (
            predicate | F.isnull(column)
            if values[0] is None
            else predicate & (F.col(column) >= values[0])
        )
        ranges.append((predicate, sum(sizes) / total))
    return ranges


def _coalesce_by_range(
    rows: DataFrame, column: str, n_files: int, watch: _ChecksumObserver
) -> DataFrame:
    """Coalesce each range of ``column`` separately, so that filters on it can still skip files.

    Loads are already partitioned by that column, so each range scans only its own folders, with no shuffle or sort.
    """
    counts_df = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n_rows")
    )
    counts = counts_df.collect() if n_files > 1 else []
    ranges = _ranges(counts, column, min(n_files, MAX_RANGES))
    if len(ranges) <= 1:
        return watch(rows).coalesce(n_files)
    watch.expected_rows = sum(row.n_rows for row in counts)
    # Spark runs a union of only single-partition inputs as one task, so give the largest range at least two partitions.
    ranges.sort(key=lambda item: -item[1])
    range_dfs = (
        watch(rows.filter(predicate)).coalesce(
            max(round(fraction * n_files), 1 if index else 2)
        )
        for index, (predicate, fraction) in enumerate(ranges)
    )
    return reduce(DataFrame.union, range_dfs)


def _in_few_files(
    rows: DataFrame, log: AppendLog, n_files: int, watch: _ChecksumObserver
) -> DataFrame:
    """Return ``rows`` in about ``n_files`` partitions. Only a log with a sort order needs a shuffle."""
    if log.sort_by:
        # Range partitioning samples its input first, so an observer would count these rows twice.
        return _range_partition_and_sort(rows, [*log.day_column, *log.sort_by], n_files)
    return _coalesce_by_range(
        rows, "ingest_date" if log.by_day else "load_id", n_files, watch
    )


def _write_pack(log: AppendLog, layout: LogLayout, file_bytes: int) -> None:
    spark, (pack, folders) = log.spark, _plan_next_pack(layout, file_bytes)
    source_df = log.read_loads(list(filter(pack.holds, layout.live_ids)))
    n_files = max(
        math.ceil(
            sum(files.get_size_bytes(spark, folder) for folder in folders) / file_bytes
        ),
        1,
    )
    temp_path = f"{log.path}/_packs/_incoming-{uuid.uuid4().hex}"
    observer = _ChecksumObserver(source_df.schema)
    _in_few_files(source_df, log, n_files, observer).write.parquet(
        temp_path, compression="zstd"
    )

    actual = _checksums_by_load(spark.read.schema(source_df.schema).parquet(temp_path))
    # Rescan the source loads only if they were not observed, or to identify which ones do not match.
    expected = (
        actual if observer.confirms(actual.values()) else _checksums_by_load(source_df)
    )
    if mismatched := sorted(
        key
        for key in expected.keys() | actual.keys()
        if expected.get(key) != actual.get(key)
    ):
        raise CompactionMismatchError(
            f"{log.path}: {len(mismatched)} loads changed in compaction, such as {mismatched[0]}"
        )
    # Record empty loads too: their labels are still needed to keep replays idempotent.
    days = {
        load_id: actual[load_id].days if load_id in actual else []
        for load_id in filter(pack.holds, layout.load_ids)
    }
    files.write_note(
        spark,
        f"{temp_path}/{LOAD_METADATA_FILE}",
        {"loads": days, "columns": layout.added_columns.jsonValue()},
    )
    files.rename(spark, temp_path, layout.folder(pack))


def compact_log(
    log: AppendLog, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite uncompacted loads into files of about ``file_bytes``, preserving all columns, IDs and labels.

    Earlier packs are rewritten only while they are smaller than ``file_bytes``, so the cost scales with the new data.
    The output is validated against its source loads by row count and checksum, then committed with a single rename.
    An interrupted run therefore leaves the log intact, and the next run redoes the work. ``history`` is not compacted.
    """
    layout = log.layout()
    before = after = files.get_file_stats(log.spark, layout.live_folders)
    if layout.loose:
        _write_pack(log, layout, file_bytes)
        layout = log.layout()
        after = files.get_file_stats(log.spark, layout.live_folders)
    logger.info(
        "%s: %d files of %d bytes are now %d files of %d bytes",
        log.path,
        *before,
        *after,
    )
    return CompactionResult(before, after, layout.retired_folders)


def compact_warehouse(
    warehouse: Warehouse,
    names: Iterable[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the named logs (by default all, including the snapshots) and return before and after file statistics."""
    logs = warehouse.logs
    names = list(dict.fromkeys(names or logs))
    if unknown := set(names) - logs.keys():
        raise ValueError(f"Unknown logs {sorted(unknown)}; choose from {list(logs)}")
    results = run_concurrently(
        warehouse.spark, lambda name: compact_log(logs[name], file_bytes), names
    )
    report = [
        (name, *result.before, *result.after, result.retired)
        for name, result in zip(names, results, strict=True)
    ]
    return create_local_dataframe(
        warehouse.spark, report, StructType.fromDDL(_REPORT_SCHEMA)
    )
