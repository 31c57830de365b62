"""The message topic between polling and landing, backed by Kafka or, when no broker is available, a directory."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch.schemas import MESSAGES
from rolewatch.sources.logs import AppendLog
from rolewatch.sources.tables import FILES_PER_BATCH

MESSAGES_PER_BATCH = 10_000_000

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for publishing encoded postings and consuming them with their partition and offset."""

    def publish(self, messages_df: DataFrame, run_label: str) -> None:
        """Publish the messages of one run."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting at the earliest offset or resuming from a checkpoint."""


class FolderTopic:
    """A topic backed by Parquet files. ``backlog`` is the path of a table of earlier messages, read in place."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        backlog: str | None = None,
        files_per_batch: int | None = FILES_PER_BATCH,
    ):
        self._log = AppendLog(spark, path, MESSAGES, history=backlog)
        self._files_per_batch = files_per_batch

    def publish(self, messages_df: DataFrame, run_label: str) -> None:
        """Publish the messages atomically. Publishing with an existing ``run_label`` is a no-op.

        Messages with the same key and poll are written to one file in ``msg_order``, so they land in that order
        regardless of batch size. A hot key with many polls is spread across partitions to avoid skew.
        """
        if self._log.find(run_label):
            return
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        sorted_df = messages_df.repartition("msg_key", "msg_poll").sortWithinPartitions(
            "msg_key", "msg_order"
        )
        records_df = sorted_df.withColumns(
            {
                "msg_partition": F.spark_partition_id(),
                "msg_offset": row_index + self._log.next_number("msg_offset"),
                "published_at": F.current_timestamp(),
            }
        )
        self._log.append(records_df, run_label)

    def stream(self) -> DataFrame:
        return self._log.stream(self._files_per_batch)

    def read(self) -> DataFrame:
        """Read all messages, whether or not they have been consumed."""
        return self._log.read().select(MESSAGES.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once, so retries may create duplicates; the snapshot table deduplicates by listing and poll.
    """

    spark: SparkSession
    brokers: str
    name: str
    messages_per_batch: int | None = MESSAGES_PER_BATCH
    connector: str = "kafka"

    def publish(self, messages_df: DataFrame, run_label: str) -> None:
        """Publish each key's messages from one task in ``msg_order``, which Kafka preserves within a partition."""
        sorted_df = messages_df.repartition("msg_key").sortWithinPartitions(
            "msg_key", "msg_order"
        )
        records_df = sorted_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        writer = records_df.write.format(self.connector).option(
            "kafka.bootstrap.servers", self.brokers
        )
        writer.option("topic", self.name).save(mode="append")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).option(
            "kafka.bootstrap.servers", self.brokers
        )
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        records_df = reader.load(subscribe=self.name, startingOffsets="earliest")
        return records_df.select(
            "offset", "partition", "timestamp", "key", "value"
        ).toDF(*MESSAGES.names)
