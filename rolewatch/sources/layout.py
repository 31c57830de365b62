"""Directory layout of an append-only log.

Each load is written to its own directory, ``load_id=<number>-<label>``. Compaction copies consecutive loads into a
*pack*, ``_packs/pack=<first number>-<last number>``, where ``load_id`` and ``ingest_date`` are regular data columns.
As soon as a pack's directory exists, readers use it instead of the loads and smaller packs within its range.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.session import create_local_dataframe
from rolewatch.sources import files

NUMBER_WIDTH = 8

# Load ID suffix that marks a full refresh. Readers ignore all earlier loads.
COMPLETE_SUFFIX = ".complete"

# Records the columns added to the log so far and, for a pack, its loads and their ingest dates.
LOAD_METADATA_FILE = "_load.json"


def load_number(load_id: str) -> int:
    """Return the sequence number at the start of a load ID."""
    return int(load_id[:NUMBER_WIDTH])


def load_label(load_id: Column | str = "load_id") -> Column:
    """Extract the label from a load ID column."""
    return F.substr(load_id, F.lit(NUMBER_WIDTH + 2))


@dataclass(frozen=True, order=True)
class LoadRange:
    """A pack's load numbers, from ``first`` to ``last`` inclusive. Packs sort from oldest to newest."""

    last: int
    first: int

    @property
    def name(self) -> str:
        """The pack's path relative to the log root."""
        return f"_packs/pack={self.first:0{NUMBER_WIDTH}}-{self.last:0{NUMBER_WIDTH}}"

    def holds(self, load_id: str) -> bool:
        """Return whether this pack contains the load."""
        return self.first <= load_number(load_id) <= self.last


class LogLayout:
    """A point-in-time directory listing of the log at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._in_folders = files.list_partition_values(spark, path, "load_id")
        ranges = (
            name.split("-")
            for name in files.list_partition_values(spark, f"{path}/_packs", "pack")
        )
        self._all_packs = sorted(
            LoadRange(int(last), int(first)) for first, last in ranges
        )
        self.packs: list[LoadRange] = []
        for pack in self._all_packs:
            self.packs = [
                *(earlier for earlier in self.packs if earlier.last < pack.first),
                pack,
            ]
        last_compacted = self.packs[-1].last if self.packs else 0
        self.loose = [
            load_id
            for load_id in self._in_folders
            if load_number(load_id) > last_compacted
        ]

    def folder(self, entry: LoadRange | str) -> str:
        """Return the directory path of a pack or an individual load."""
        return (
            f"{self.path}/{entry.name}"
            if isinstance(entry, LoadRange)
            else f"{self.path}/load_id={entry}"
        )

    @property
    def load_ids(self) -> list[str]:
        """The IDs of all loads ever appended, oldest first."""
        return [*self._packed_days, *self.loose]

    @property
    def live_ids(self) -> list[str]:
        """The IDs of the loads visible to readers, from the latest full refresh onward."""
        last_refresh = max(
            (load_id for load_id in self.load_ids if load_id.endswith(COMPLETE_SUFFIX)),
            default="",
        )
        return [load_id for load_id in self.load_ids if load_id >= last_refresh]

    @property
    def live_folders(self) -> list[str]:
        """The directories read by a full scan of the log."""
        live_ids = set(self.live_ids)
        packs = (pack for pack in self.packs if any(map(pack.holds, live_ids)))
        return [
            *map(self.folder, packs),
            *(self.folder(load_id) for load_id in self.loose if load_id in live_ids),
        ]

    @property
    def retired_folders(self) -> list[str]:
        """The superseded directories that have not been deleted yet."""
        return sorted(
            set(map(self.folder, [*self._all_packs, *self._in_folders]))
            - set(self.live_folders)
        )

    def days(self, load_ids: Iterable[str]) -> set[date]:
        """Return the distinct ``ingest_date`` values of the given loads, using metadata only."""

        def get_ingest_dates(load_id: str) -> list[str]:
            if load_id in self._packed_days:
                return self._packed_days[load_id]
            return files.list_partition_values(
                self.spark, self.folder(load_id), "ingest_date"
            )

        return {
            date.fromisoformat(day)
            for load_id in load_ids
            for day in get_ingest_dates(load_id)
        }

    @cached_property
    def added_columns(self) -> StructType:
        """The columns added by schema evolution. The newest directory's metadata lists all of them."""
        entries = [*self.packs, *self.loose]
        meta = (
            files.read_metadata(
                self.spark, f"{self.folder(entries[-1])}/{LOAD_METADATA_FILE}"
            )
            if entries
            else {}
        )
        return StructType.fromJson(meta["columns"]) if meta else StructType()

    def read(self, load_ids: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given loads. ``schema`` must include ``load_id``, and ``ingest_date`` if the log has it."""
        requested_ids, dfs = set(load_ids), []
        if load_paths := [
            self.folder(load_id) for load_id in self.loose if load_id in requested_ids
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*load_paths)
            )
        if pack_paths := [
            self.folder(pack)
            for pack in self.packs
            if any(map(pack.holds, requested_ids))
        ]:
            packs_df = (
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*pack_paths)
            )
            all_requested = requested_ids.issuperset(self._packed_days)
            dfs.append(
                packs_df
                if all_requested
                else packs_df.filter(F.col("load_id").isin(sorted(requested_ids)))
            )
        if not dfs:
            return create_local_dataframe(self.spark, [], schema)
        return reduce(DataFrame.union, (df.select(schema.names) for df in dfs))

    def stream_pattern(self) -> str:
        """Return a glob pattern matching the directories of all existing and future loads and packs."""
        return f"{self.path}/{{load_id=*,_packs/pack=*}}"

    def is_first_copy(self) -> Column:
        """Return a predicate that keeps only the oldest remaining copy of each load under :meth:`stream_pattern`.

        This makes a stream skip compacted copies while the source directories, which it may have read, still exist.
        """
        file_path = F.col("_metadata.file_path")
        vacuumed_ids = set(self.load_ids) - set(self._in_folders)
        is_first = F.isnull("load_id")
        for pack in self._all_packs:
            if pack_load_ids := set(filter(pack.holds, vacuumed_ids)):
                is_first |= file_path.contains(f"/{pack.name}/") & F.col(
                    "load_id"
                ).isin(sorted(pack_load_ids))
                vacuumed_ids -= pack_load_ids
        return is_first

    @cached_property
    def _packed_days(self) -> dict[str, list[str]]:
        metadata = (
            files.read_metadata(self.spark, f"{self.folder(pack)}/{LOAD_METADATA_FILE}")
            for pack in self.packs
        )
        return {
            load_id: dates
            for pack_meta in metadata
            for load_id, dates in pack_meta["loads"].items()
        }
