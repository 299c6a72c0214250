"""Tests that republishing stored rows to a topic is idempotent."""

import dataclasses

from pyspark.sql import functions as F

from cargoloom.maintenance.copies import first_copies
from cargoloom.maintenance.resend import republish
from cargoloom.plans import upkeep
from cargoloom.sources.topics import FolderTopic
from cargoloom.streaming.ingest import Sinks, start_ingest
from cargoloom.streaming.runner import finish
from tests.builders import deliver, message, make_shipment_rows, write_tables
from tests.compare import values

DETAIL_ONLY_SINKS = Sinks(tables=(), raw_events=False)


def test_missing_orders_are_published_once_to_non_empty_topic(
    spark, run, tmp_path, join_strategy
):
    line_keys = [(1, 1), (2, 2), (2, 3), (2, 3)]
    lines = [
        {"order_id": order_id, "order_item_id": item_id, "sales": 2.0}
        for order_id, item_id in line_keys
    ]
    data_dir = write_tables(
        tmp_path / "data",
        order_lines=lines,
        shipments=make_shipment_rows([{"order_id": "1"}]),
    )
    deliver(run.topic, message(2**40, order_id="2", sales=100.0))
    for _ in range(2):
        assert values(upkeep.resend_missing_orders(spark, data_dir, run.topic)) == [
            ("2", 2, 4.0)
        ]
    assert run.topic.read().count() == 3


def test_deduplication_keeps_distinct_order_items_and_drops_republished_copies(
    spark, run, tmp_path
):
    lines = [{"order_id": 1, "order_item_id": item_id} for item_id in (1, 1 + 2**17)]
    run = dataclasses.replace(run, topic=FolderTopic(spark, run.topic.path))
    upkeep.resend_missing_orders(
        spark,
        write_tables(tmp_path / "data", order_lines=lines, shipments=[]),
        run.topic,
    )
    finish(start_ingest(run, DETAIL_ONLY_SINKS))
    republish(run.topic, run.warehouse.read("shipments"))
    finish(start_ingest(run, DETAIL_ONLY_SINKS))
    assert values(
        first_copies(run.warehouse.read("shipments")), "origin", "copies"
    ) == [("1/1", 2), ("1/131073", 2)]


def test_republish_counts_each_record_once_despite_task_retries(spark, tmp_path):
    @dataclasses.dataclass(frozen=True)
    class RetryingTopic(FolderTopic):
        publishes_once = False

        def publish(self, messages):
            super().publish(messages.select("*", F.explode(F.lit([1, 2]))))

    data_dir = write_tables(tmp_path, shipments=make_shipment_rows([{}, {}]))
    topic = RetryingTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        assert values(
            upkeep.republish_shipments_as_json(spark, data_dir, topic), "record_id"
        ) == [1, 2]
    assert topic.read().count() == 4
