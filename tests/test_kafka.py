"""Tests for the Kafka adapter's options and columns, using a file-backed fake connector and broker."""

import pickle
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from rolewatch.plans.ingest import ingest
from rolewatch.plans.warehouse import Warehouse
from rolewatch.sources.tables import read_table
from rolewatch.sources.topics import KafkaTopic
from rolewatch.sources.transport import RecordedTransport
from tests.support import START, collect_tuples


def make_fake_connector() -> type[DataSource]:
    """Return a data source with Kafka's options and columns that treats the broker address as a directory path."""

    class FakeTopic(DataSourceWriter, DataSourceStreamReader):
        def __init__(self, options, topic_option):
            self.folder = (
                Path(options["kafka.bootstrap.servers"]) / options[topic_option]
            )

        def write(self, rows):
            if messages := [(bytes(row.key), bytes(row.value)) for row in rows]:
                (self.folder / messages[0][0].hex()).write_bytes(pickle.dumps(messages))
            return WriterCommitMessage()

        def commit(self, _):
            pass

        def initialOffset(self):
            return {"files": 0}

        def latestOffset(self):
            return {"files": len(list(self.folder.iterdir()))}

        def partitions(self, start, end):
            return [
                InputPartition(file_index)
                for file_index in range(start["files"], end["files"])
            ]

        def read(self, partition):
            messages = pickle.loads(
                sorted(self.folder.iterdir())[partition.value].read_bytes()
            )
            yield from (
                (*message, partition.value, offset, START)
                for offset, message in enumerate(messages)
            )

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def writer(self, schema, overwrite):
            return FakeTopic(self.options, "topic")

        def streamReader(self, schema):
            assert self.options["startingOffsets"] == "earliest"
            return FakeTopic(self.options, "subscribe")

    return FakeKafkaDataSource


def test_postings_round_trip_through_the_kafka_adapter(spark, tiny_dir, tmp_path):
    spark.dataSource.register(make_fake_connector())
    (tmp_path / "postings").mkdir()
    topic = KafkaTopic(spark, str(tmp_path), "postings", connector="stand_in")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    boards_df = read_table(spark, tiny_dir, "company_boards")
    result = ingest(
        RecordedTransport.from_folder(spark, tiny_dir), boards_df, topic, warehouse
    )
    ingested_counts = dict(
        collect_tuples(warehouse.raw_log.read().groupBy("source").count())
    )
    assert ingested_counts == {
        source: count for source, count in result.postings.items() if count
    }


def test_messages_with_the_same_key_are_published_in_order(spark, tmp_path):
    spark.dataSource.register(make_fake_connector())
    (tmp_path / "postings").mkdir()
    columns = [
        "binary('key') AS msg_key",
        "binary(string(9 - id)) AS msg_value",
        "9 - id AS msg_order",
    ]
    messages_df = spark.range(0, 10, 1, 3).selectExpr(columns)
    KafkaTopic(spark, str(tmp_path), "postings", connector="stand_in").publish(
        messages_df, "run"
    )
    [partition_file] = (tmp_path / "postings").iterdir()
    assert [
        int(value) for _, value in pickle.loads(partition_file.read_bytes())
    ] == list(range(10))
