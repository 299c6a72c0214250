"""Tests for Kafka and MongoDB connector I/O, using a fake data source that records writes.

The broker address is a placeholder.
"""

import pickle
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from cargoloom.operators import batch_tables as t
from cargoloom.operators import events
from cargoloom.sinks.documents import DOCUMENT_KEYS, DocumentDatabase
from cargoloom.sources.topics import KafkaTopic
from cargoloom.streaming.ingest import Sinks, start_ingest
from cargoloom.streaming.runner import Run, finish
from tests.builders import START, deliver, message, shipments
from tests.compare import values

KAFKA_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    timestampType int, headers array<struct<key: string, value: binary>>"""


@pytest.fixture
def writes(spark, tmp_path):
    """Register the fake 'stand_in' format and return a function listing its writes as (options, row) pairs."""
    output_dir = str(tmp_path)
    arrival_time = datetime(2025, 3, 20, tzinfo=timezone.utc)
    record = (
        None,
        b'{"sales": 2.5}',
        "shipments",
        3,
        2**40,
        arrival_time,
        0,
        [("line_no", b"7")],
    )

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            recorded_writes = [
                (self.options, row.asDict(recursive=True)) for row in rows
            ]
            Path(output_dir, f"{uuid.uuid4()}.written").write_bytes(
                pickle.dumps(recorded_writes)
            )
            return WriterCommitMessage()

    class FakeReader(DataSourceReader):
        def read(self, partition):
            yield record

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"read": 1}), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter([record][start["read"] : end["read"]])

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return KAFKA_SCHEMA

        def writer(self, schema, overwrite):
            return RecordingWriter(self.options)

        def reader(self, schema):
            return FakeReader()

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

    spark.dataSource.register(FakeDataSource)
    return lambda: [
        write
        for file in tmp_path.glob("*.written")
        for write in pickle.loads(file.read_bytes())
    ]


@pytest.fixture
def kafka(spark, writes) -> KafkaTopic:
    return KafkaTopic(spark, "broker.invalid:9092", format="stand_in")


def test_kafka_read_options_start_at_earliest_limit_batches_and_tolerate_data_loss(
    kafka,
):
    expected = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "shipments",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert expected.items() <= kafka.read_options().items()
    with kafka.in_batches_of(7) as rate_limited_topic:
        assert rate_limited_topic.read_options()["maxOffsetsPerTrigger"] == "7"


def test_kafka_records_are_ingested_as_shipments(kafka, warehouse):
    finish(start_ingest(Run(kafka, warehouse), Sinks(tables=())))
    assert values(warehouse.read("raw_events"), *events.POSITION_COLUMNS) == [
        ("shipments", 3, 2**40, START)
    ]
    assert values(warehouse.read("shipments"), "kafka_offset", "sales") == [
        (2**40, 2.5)
    ]
    assert values(
        kafka.read().select(events.header_value("line_no", "bigint")), "line_no"
    ) == [7]


def test_kafka_publish_omits_key_and_uses_acks_all(spark, kafka, writes):
    shipments_df = shipments(spark, [{"shipment_id": "é"}]).coalesce(1)
    kafka.publish(
        shipments_df.select(events.encode_event(), events.trace_headers("record_id"))
    )
    [(options, record)] = writes()
    assert (options["topic"], options["kafka.acks"]) == ("shipments", "all")
    assert record.pop("value").decode().startswith('{"shipment_id":"é","order_id":null')
    assert record == {"headers": [{"key": "record_id", "value": b"1"}]}


def test_document_ids_are_stable_across_reloads(run, writes):
    def get_written_ids() -> list[tuple[str, str]]:
        return sorted(
            (options["collection"], document["_id"]) for options, document in writes()
        )

    document_db = DocumentDatabase({"database": "supply"}, format="stand_in")
    deliver(
        run.topic,
        message(1, shipping_mode="null", category_name=""),
        message(1, partition=1),
    )
    finish(
        start_ingest(run, Sinks(tables=t.AGGREGATE_COLLECTIONS, documents=document_db))
    )
    initial_ids = get_written_ids()
    assert [collection for collection, _ in sorted(set(initial_ids))] == sorted(
        [*DOCUMENT_KEYS] * 2
    )
    for collection in DOCUMENT_KEYS:
        document_db.load(collection, run.warehouse.read(collection))
    assert get_written_ids() == sorted(initial_ids * 2)
