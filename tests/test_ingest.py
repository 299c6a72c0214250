"""Tests for exactly-once processing in the ingest stream, including under failures. Invalid payloads are synthetic."""

import dataclasses
import logging
from pathlib import Path

import pytest

from cargoloom.maintenance.backfill import backfill, import_history
from cargoloom.operators import batch_tables as t
from cargoloom.plans.ingest import stream_backlog_catch_up
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.sources.topics import FolderTopic
from cargoloom.streaming.ingest import Sinks, ingest_snapshot_reader, start_ingest
from cargoloom.streaming.offsets import ledger_name
from cargoloom.streaming.runner import Run, finish, for_new_messages
from tests.awkward import make_edge_case_tables
from tests.builders import at, deliver, message, shipments, write_tables
from tests.compare import assert_same_rows, collect_records, values

CARRIER_SINKS = Sinks(tables=[t.CARRIER_PERFORMANCE], raw_events=False)


def fail(detail):
    raise OSError("sink unavailable")


FAILING_SINKS = Sinks(
    tables=[dataclasses.replace(t.CARRIER_PERFORMANCE, build=fail)], raw_events=False
)


def lines(*offsets: int, partition: int = 0) -> list[dict]:
    return [
        message(offset, partition=partition, shipping_mode="Same Day")
        for offset in offsets
    ]


def make_single_batch_run_with_new_checkpoint(run: Run) -> Run:
    topic = dataclasses.replace(run.topic, files_per_batch=None)
    return Run(topic, run.warehouse, checkpoints=run.warehouse.path("_new_checkpoints"))


def test_stream_output_matches_backfill_from_shipments(spark, run):
    messages = make_edge_case_tables(seed=3)["shipment_topic"]
    deliver(run.topic, *messages[:700])
    deliver(run.topic, *messages[700:])
    finish(start_ingest(run))
    shipments_df = run.warehouse.read("shipments")
    batch_times = set(values(shipments_df, "inserted_at"))
    assert len(batch_times) == 2
    assert set(values(run.warehouse.read("raw_events"), "processed_at")) == batch_times
    for table_name, expected_df in backfill(Warehouse(spark), shipments_df).items():
        assert_same_rows(
            collect_records(run.warehouse.read(table_name)),
            collect_records(expected_df),
        )


def test_batch_rows_are_unchanged_after_cache_is_cleared(spark, run):
    def clear_cache_and_write(batch):
        spark.catalog.clearCache()
        batch.append("seen", batch.rows)

    deliver(run.topic, *lines(1, 3))
    deliver(run.topic, *lines(2, 3, 4))
    finish(for_new_messages(run, "job", clear_cache_and_write))
    assert values(run.warehouse.read("seen"), "kafka_offset") == [1, 2, 3, 4]


@pytest.mark.parametrize("messages_per_file", [1000, 15])
def test_unordered_dump_is_streamed_in_arrival_order(
    spark, warehouse, tmp_path, monkeypatch, messages_per_file
):
    monkeypatch.setattr(
        "cargoloom.sources.topics._MESSAGES_PER_FILE", messages_per_file
    )
    messages = [message(offset, at(minutes=offset * 37 % 100)) for offset in range(100)]
    topic_dump = FolderTopic(
        spark, write_tables(tmp_path / "dump", shipment_topic=messages + messages[:9])
    )
    batches = []
    with topic_dump.in_order(most_messages=40) as ordered_topic:
        finish(for_new_messages(Run(ordered_topic, warehouse), "job", batches.append))
    assert all(batch.follows_arrivals and batch.row_count <= 40 for batch in batches)
    assert sum(batch.row_count for batch in batches) == 100 and len(batches) <= 2 * 3
    assert not Path(ordered_topic.path).exists()
