"""Run streaming queries in micro-batches that are safe to replay."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rolewatch.session import default_setting

NUM_SALT_BUCKETS = 16

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


def _start_with_rocksdb_default(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query with RocksDB unless a state store is configured, as state for all roles won't fit on the heap."""
    with _STREAM_START_LOCK, default_setting(
        spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
    ):
        return writer.start()


def run_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> None:
    """Call ``write_batch(batch_df, label)`` with the new or updated rows of each micro-batch.

    The label is an idempotency key: stable when a batch is replayed after a restart, and unique across batches and
    queries. Without ``every`` this processes the available data and returns; with a trigger interval such as
    ``"1 minute"`` it runs until stopped.
    """
    spark_context = stream.sparkSession.sparkContext

    def write_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}.{batch_id}",
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(write_labelled_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = _start_with_rocksdb_default(
        stream.sparkSession, writer.option("checkpointLocation", checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``stream`` on ``keys`` (all columns by default), no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine, so every row of a hot key would be shuffled to one task. A salted
    first pass spreads the skew and emits at most ``NUM_SALT_BUCKETS`` rows per key. Only keys are kept in state.
    """
    keys = list(keys or stream.columns)
    salted = stream.withColumn(
        "_salt", F.spark_partition_id() % NUM_SALT_BUCKETS
    ).dropDuplicates([*keys, "_salt"])
    return salted.drop("_salt").dropDuplicates(keys)
