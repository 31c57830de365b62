"""A keyed table that supports upserts from streaming micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from rolewatch.operators.keyed import first_per_key, upserted
from rolewatch.sources.logs import AppendLog


class UpsertTable:
    """A merge-on-read table on plain Parquet, with the first column as its primary key.

    Parquet cannot be updated in place, and rewriting a large table for every batch is too expensive, so an upsert
    appends only its changes and reads take the latest row per key. Every ``compact_after`` upserts, the table is
    compacted into a single load; earlier loads are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact_after: int = 16,
    ):
        self._log = AppendLog(
            spark, path, schema.toNullable().add("is_removed", BooleanType())
        )
        self._key = schema.names[:1]
        self._compact_after = compact_after

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable":
        """Open an existing table. It is safe to read while a stream updates it."""
        return cls(
            spark, path, spark.read.parquet(path).drop("is_removed", "load_id").schema
        )

    def upsert(
        self, updates: DataFrame, label: str, remove_if: Column | bool = False
    ) -> None:
        """Insert, update or delete the rows in ``updates``, which must have unique keys. Idempotent per ``label``."""
        changes = updates.withColumn("is_removed", F.lit(remove_if)).select(
            self._log.schema.names
        )
        if self._log.find(label):
            # A replayed batch must still be evaluated, or the streaming state would not be committed.
            changes.write.format("noop").mode("append").save()
        elif len(self._log.load_ids()) < self._compact_after:
            self._log.append(changes, label)
        else:
            merged = upserted(
                self.read().withColumn("is_removed", F.lit(False)), changes, self._key
            )
            self._log.rebuild(merged.filter(~F.col("is_removed")), label)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        load_ids = self._log.load_ids()
        rows = self._log.read_loads(load_ids)
        latest_rows = (
            first_per_key(rows, self._key, [F.desc("load_id")])
            if len(load_ids) > 1
            else rows
        )
        return latest_rows.filter(~F.col("is_removed")).drop("is_removed", "load_id")
