"""Append-only Parquet tables with atomic, idempotent appends."""

import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rolewatch.functions.times import ntz_to_date, to_utc_ntz
from rolewatch.schemas import SNAPSHOTS
from rolewatch.sources import files
from rolewatch.sources.layout import (
    COMPLETE_SUFFIX,
    LOAD_METADATA_FILE,
    NUMBER_WIDTH,
    LogLayout,
    load_number,
)
from rolewatch.sources.tables import (
    FILES_PER_BATCH,
    NO_VALIDATION,
    WriteValidator,
    stream_loads,
    stream_parquet,
)


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w.-]+", label, re.ASCII) or label.endswith(COMPLETE_SUFFIX):
        raise ValueError(
            f"A label takes letters, digits, '_', '.' and '-', and cannot end in {COMPLETE_SUFFIX}: {label!r}"
        )
    return label


def _index_by_label(load_ids: Iterable[str]) -> dict[str, str]:
    return {
        load_id[NUMBER_WIDTH + 1 :].removesuffix(COMPLETE_SUFFIX): load_id
        for load_id in load_ids
    }


def _next_load_id(load_ids: Sequence[str], label: str) -> str:
    return f"{load_number(load_ids[-1]) + 1 if load_ids else 1:0{NUMBER_WIDTH}}-{label}"


class AppendLog:
    """A single-writer Parquet table with one ``load_id=...`` partition per append.

    Each load is written to a hidden staging directory and committed by a rename, so readers never see partial output
    from an interrupted job. Committed files are immutable. Compaction does not affect what these methods return.

    ``history`` is the path of an existing Parquet table with the log's earlier rows; it is read in place.
    With ``by_day``, loads are also partitioned by ``ingest_date``, the UTC date of ``ingested_at``.
    ``sort_by`` is intended for loads that span many days: rows are rebalanced by date, then sorted within each
    partition so that repeated strings are adjacent and compress well.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        history: str | None = None,
        by_day: bool = False,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.history = history
        self.by_day = by_day
        self.sort_by = sort_by
        self.day_column = ["ingest_date"] if by_day else []

    def layout(self) -> LogLayout:
        """Return the log's current directory layout."""
        return LogLayout(self.spark, self.path)

    def load_ids(self) -> list[str]:
        """Return the load IDs (sequence number plus label) from the last :meth:`rebuild` onward, oldest first."""
        return self.layout().live_ids

    def find(self, label: str) -> str | None:
        """Return the ID of the load committed under ``label``, if any."""
        return _index_by_label(self.layout().load_ids).get(label)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        check: WriteValidator = NO_VALIDATION,
        *,
        new_columns: Sequence[StructField] = (),
        gathered: bool = False,
    ) -> str:
        """Commit ``df`` as a new load if it passes ``check``, and return the load ID.

        Appending with an existing ``label`` is a no-op. ``new_columns`` are added to the log's schema in the same
        commit, with this ``load_id`` in their metadata; they are null for earlier loads. Set ``gathered`` to skip
        the shuffle when each day's rows are already colocated in a few partitions.
        """
        label = _validate_label(label or uuid.uuid4().hex)
        return self.find(label) or self._store(
            self._laid_out(df, new_columns, gathered), label, check, new_columns
        )

    def append_missing(self, df: DataFrame, key: str, label: str | None = None) -> str:
        """Append the rows whose ``key`` is not in the log yet, checking only the date partitions present in ``df``."""
        existing_df = self.read()
        if self.by_day and self.load_ids():
            dates = [
                row.ingest_date
                for row in self._with_day(df).select("ingest_date").distinct().collect()
            ]
            existing_df = existing_df.filter(F.col("ingest_date").isin(dates))
        return self.append(df.join(existing_df.select(key), key, "left_anti"), label)

    def append_each(self, df: DataFrame, label_col: Column) -> list[str]:
        """Append one load per value of ``label_col``, in label order, using a single write. Return the new load IDs.

        Use this to backfill from an existing table. Existing labels are skipped, so an interrupted run can be retried.
        """
        layout = self.layout()
        staging_path = self._hidden_folder()
        schema = StructType([*self.schema, *layout.added_columns]).add(
            "load_label", StringType()
        )
        labelled_df = self._with_day(
            df.withColumn("load_label", label_col.cast("string")).to(schema)
        )
        partition_cols = ["load_label", *self.day_column]
        sorted_df = labelled_df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, *self.sort_by
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(staging_path)

        load_ids = layout.load_ids
        existing_labels = _index_by_label(layout.load_ids)
        labels = [
            _validate_label(name)
            for name in files.list_partition_values(
                self.spark, staging_path, "load_label"
            )
        ]
        for label in (name for name in labels if name not in existing_labels):
            load_ids.append(_next_load_id(load_ids, label))
            self._publish(
                f"{staging_path}/load_label={label}",
                layout.folder(load_ids[-1]),
                layout.added_columns,
            )
        return load_ids[len(layout.load_ids) :]

    def rebuild(
        self,
        df: DataFrame,
        label: str | None = None,
        check: WriteValidator = NO_VALIDATION,
        *,
        gathered: bool = False,
    ) -> str:
        """Commit ``df`` like :meth:`append`, but as a full refresh. Earlier loads are no longer read."""
        label = _validate_label(label or uuid.uuid4().hex)
        return self.find(label) or self._store(
            self._laid_out(df, (), gathered), label + COMPLETE_SUFFIX, check, ()
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``load_id``, which is null for rows from the history table."""
        loads_df = self.read_loads(self.load_ids())
        if not self.history:
            return loads_df
        return loads_df.unionByName(
            self._with_day(self._read_history()), allowMissingColumns=True
        )

    def read_loads(self, load_ids: Sequence[str]) -> DataFrame:
        """Read the given loads."""
        layout = self.layout()
        schema = StructType([*self.schema, *layout.added_columns]).add(
            "load_id", StringType()
        )
        return layout.read(
            load_ids, schema.add("ingest_date", DateType()) if self.by_day else schema
        )

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the loads' rows for the given ingest ``dates``. Other loads and packs are pruned before file listing."""
        layout = self.layout()
        load_ids = [
            load_id
            for load_id in layout.live_ids
            if not layout.days([load_id]).isdisjoint(dates)
        ]
        return self.read_loads(load_ids).filter(F.col("ingest_date").isin(list(dates)))

    def stream(self, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
        """Stream the declared columns of the history table and of all existing and future loads.

        Compaction produces no duplicates, provided retired directories are deleted only after the stream has caught up.
        """
        loads_df = stream_loads(self.layout(), self.schema, files_per_batch)
        if not self.history:
            return loads_df
        return stream_parquet(
            self.spark, self.history, self.schema, files_per_batch
        ).unionByName(loads_df)

    def last_day(self) -> date | None:
        """Return the latest ``ingest_date`` of the live loads, using metadata only."""
        layout = self.layout()
        return max(layout.days(layout.live_ids), default=None)

    def next_number(self, column: str) -> int:
        """Return the next value of a ``column`` that increases across loads, without scanning older loads."""
        for load_id in reversed(self.load_ids()):
            if (
                max_value := self.read_loads([load_id]).agg(F.max(column)).first()[0]
            ) is not None:
                return max_value + 1
        max_value = (
            self._read_history().agg(F.max(column)).first()[0] if self.history else None
        )
        return 0 if max_value is None else max_value + 1

    def _hidden_folder(self) -> str:
        return f"{self.path}/_incoming-{uuid.uuid4().hex}"

    def _store(
        self,
        df: DataFrame,
        label: str,
        check: WriteValidator,
        new_columns: Sequence[StructField],
    ) -> str:
        layout = self.layout()
        staging_path = self._hidden_folder()
        observed_df = check.watch(df)
        load_id = _next_load_id(layout.load_ids, label)
        output_df = (
            observed_df.sortWithinPartitions(*self.day_column, *self.sort_by)
            if self.sort_by
            else observed_df
        )
        output_df.write.partitionBy(*self.day_column).parquet(staging_path)
        if check.verify:
            check.verify(self.spark.read.schema(df.schema).parquet(staging_path))
        new_fields = (
            StructField(f.name, f.dataType, True, f.metadata | {"load_id": load_id})
            for f in new_columns
        )
        self._publish(
            staging_path,
            layout.folder(load_id),
            StructType([*layout.added_columns, *new_fields]),
        )
        return load_id

    def _publish(
        self, staging_path: str, target_path: str, added_columns: StructType
    ) -> None:
        if added_columns:
            files.write_note(
                self.spark,
                f"{staging_path}/{LOAD_METADATA_FILE}",
                {"columns": added_columns.jsonValue()},
            )
        files.rename(self.spark, staging_path, target_path)

    def _read_history(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.history)

    def _with_day(self, df: DataFrame) -> DataFrame:
        if not self.by_day:
            return df
        is_tz_aware = self.schema["ingested_at"].dataType == TimestampType()
        return df.withColumn(
            "ingest_date",
            ntz_to_date(to_utc_ntz("ingested_at") if is_tz_aware else "ingested_at"),
        )

    def _laid_out(
        self, df: DataFrame, new_columns: Sequence[StructField], gathered: bool
    ) -> DataFrame:
        typed_df = self._with_day(
            df.to(
                StructType([*self.schema, *self.layout().added_columns, *new_columns])
            )
        )
        # Rebalancing produces a few well-sized files per day and splits any day that is too large for one task.
        return (
            typed_df.hint("rebalance", *self.day_column)
            if self.sort_by and not gathered
            else typed_df
        )


def snapshot_table(spark: SparkSession, path: str) -> AppendLog:
    """Return the snapshot table shared by batch builds and streaming jobs."""
    return AppendLog(
        spark, path, SNAPSHOTS, by_day=True, sort_by=["posting_key", "listing_id"]
    )
