"""Bucketed Parquet storage that avoids shuffles for joins and aggregations on the bucket key.

Spark reads bucketing metadata from the catalog. A directory is registered as an external table only while it is being
written or opened, so the session's in-memory catalog is sufficient and no entries are left behind.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rolewatch.sources.files import qualify_path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.rolewatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Buckets(NamedTuple):
    """Hash bucketing into ``count`` files on the column ``key``, which must not be heavily skewed."""

    key: str
    count: int

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if ``df`` is already bucketed this way."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df``, already partitioned by :meth:`gather`, to a new directory with each bucket sorted by key."""
        writer = (
            df.write.format("parquet").bucketBy(self.count, self.key).sortBy(self.key)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.option("path", qualify_path(df.sparkSession, path)).saveAsTable(
                table_name
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory created by :meth:`write` in any session."""
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS LOCATION :path",
                {"path": qualify_path(spark, path)},
            )
            return spark.table(table_name)
