"""Tests that maintenance jobs are idempotent and leave existing tables intact on failure."""

import math

import pytest
from pyspark.sql import functions as F

from cargoloom.maintenance import copies, layout
from cargoloom.maintenance.backfill import backfill
from cargoloom.maintenance.catch_up import catch_up
from cargoloom.operators import batch_tables as t
from cargoloom.plans import checks
from cargoloom.sinks.warehouse import Warehouse
from tests.builders import (
    START,
    at,
    make_dataframe,
    message,
    raw_message,
    shipments,
    make_shipment_rows,
    write_tables,
)
from tests.compare import values

SAMPLE_LINE = {
    "shipping_mode": "Same Day",
    "category_name": "Toys",
    "order_city": "Avel",
    "customer_city": "Bréa",
    "sales": 2.0,
}


def test_deduplication_keeps_earliest_record_per_event(spark, warehouse):
    lines = [
        {"sales": math.nan, "inserted_at": at(hours=1)},
        {"sales": math.nan},
        {"sales": math.nan},
        {},
        {},
    ]
    deduped_df = copies.deduplicate_shipments(warehouse, shipments(spark, lines))
    assert values(deduped_df, "record_id", "copies", "last_inserted_at") == [
        (2, 3, at(hours=1)),
        (4, 2, START),
    ]
    assert values(
        copies.deduplicate_shipments(warehouse, deduped_df), "record_id", "copies"
    ) == [(2, 1), (4, 1)]


def test_catch_up_inserts_each_missing_event_once(spark, warehouse, join_strategy):
    existing = {"shipment_id": "1", "event_timestamp": "2025-03-20T00:00:00"}
    history_df = shipments(
        spark,
        [
            {**existing, "record_id": 70, "sales": math.inf},
            {**existing, "record_id": 9},
        ],
    )
    messages = [
        message(1, **existing),
        message(2, shipment_id="1"),
        message(3, shipment_id=1),
        raw_message(4, None),
    ]
    topic_df = make_dataframe(spark, "shipment_topic", messages)
    merged_df = catch_up(warehouse, history_df, topic_df)
    first, second, inserted = values(
        merged_df, "record_id", "event_timestamp", "is_inserted"
    )
    assert (first[0], second[0], inserted[1:]) == (9, 70, (None, True))
    assert values(warehouse.read("unmerged_messages"), "kafka_offset", "reason") == [
        (4, "no_value")
    ]
    assert (
        values(catch_up(warehouse, merged_df, topic_df), "is_inserted") == [False] * 3
    )


def test_rerun_overwrites_only_affected_month_partitions(spark, warehouse):
    january = {"order_date": "1/31/2023 23:59"}
    february = {"order_date": "2/1/2023 0:00"}
    layout.write_by_order_month(
        warehouse, shipments(spark, [january, february, february, {}])
    )
    months_df = layout.write_by_order_month(warehouse, shipments(spark, [february]))
    assert values(months_df, "order_month") == ["2023-01", "2023-02", "unknown"]
    assert values(
        Warehouse(spark, warehouse.root.path).read(layout.SHIPMENTS_BY_MONTH_TABLE)
    ) == values(months_df)
    assert (
        len(
            set(
                warehouse.root.matching(
                    f"{layout.SHIPMENTS_BY_MONTH_TABLE}/*/order_month=*"
                )
            )
        )
        == 3
    )


def test_compaction_is_idempotent(spark, warehouse):
    shipments_df = shipments(
        spark,
        [{**SAMPLE_LINE, "inserted_at": at(hours=hour)} for hour in (0, 0, 23, 24)],
    )
    warehouse.replace(
        layout.CATEGORY_PARTIALS_TABLE,
        layout.category_partials(t.CATEGORY_ANALYTICS.rows(shipments_df)),
    )
    compacted_rows = values(layout.compact_partials(warehouse))
    assert [row[2:5] for row in compacted_rows] == [(2, 3, 6.0), (1, 1, 2.0)]
    assert values(layout.compact_partials(warehouse)) == compacted_rows


@pytest.mark.parametrize("change", ["total_sales + 0.01", "double(NULL)"])
def test_totals_check_raises_on_mismatch(spark, change):
    partials_df = layout.category_partials(
        t.CATEGORY_ANALYTICS.rows(shipments(spark, [SAMPLE_LINE]))
    )
    with pytest.raises(ValueError, match="Toys"):
        layout.check_same_totals(
            partials_df, partials_df.withColumn("total_sales", F.expr(change))
        )


def test_each_violation_is_written_with_its_record_and_rule(spark, tmp_path, warehouse):
    lines = make_shipment_rows(
        [
            SAMPLE_LINE,
            {"late_delivery_risk": 2, "days_for_shipping_real": -1},
            {"late_delivery_risk": 2},
            {},
        ]
    )
    checks.shipment_quality_rules(
        spark, write_tables(tmp_path, shipments=lines), warehouse.root.path
    )
    expected = [(2, "negative_days"), (2, "risk_not_binary"), (3, "risk_not_binary")]
    assert values(warehouse.read("rule_violations")) == expected
