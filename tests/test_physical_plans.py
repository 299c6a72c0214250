"""Tests for physical plan properties that cannot be verified from results on small tables."""

import inspect
import re

import pytest

from cargoloom.maintenance.copies import first_copies
from cargoloom.operators import batch_tables as t
from cargoloom.operators import dashboard, events, reports
from cargoloom.operators.deliveries import deduplicate_messages
from cargoloom.operators.quality import status_corrections
from cargoloom.plans import analytics
from cargoloom.schemas import MESSAGE_ID
from cargoloom.sources import tables
from tests.compare import physical_plan


@pytest.fixture
def data_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture
def lines(spark, data_dir):
    return tables.shipments(spark, data_dir)


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_read_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "table", [table for table in t.BATCH_TABLES if table is not t.DELAYED_SHIPMENTS]
)
def test_batch_metrics_use_one_scan_and_partial_aggregation_before_one_shuffle(
    lines, table
):
    operators = [
        name
        for name in extract_operators(physical_plan(table.rows(lines)))
        if re.search("Scan|Aggregate|Exchange", name)
    ]
    assert operators == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


def test_unused_columns_are_pruned(lines):
    read_columns = extract_read_columns(
        physical_plan(t.SHIPPING_MODE_STATS.rows(lines))
    )
    assert read_columns == {
        "inserted_at",
        "shipping_mode",
        "days_for_shipping_real",
        "sales",
    }


def test_filters_are_pushed_down(lines):
    assert "EqualTo(shipment_id,17)" in physical_plan(
        reports.shipment_lines(lines, "17")
    )
    delayed_plan = physical_plan(t.DELAYED_SHIPMENTS.rows(lines))
    assert (
        "EqualNullSafe(late_delivery_risk,1)" in delayed_plan
        and "Exchange" not in extract_operators(delayed_plan)
    )


def test_top_n_limits_apply_before_shuffle(spark, data_dir, lines):
    operators = extract_operators(physical_plan(reports.recent_shipments(lines)))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(analytics.worst_routes_per_carrier(spark, data_dir)),
    )


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, data_dir):
    messages_df = tables.topic(spark, data_dir).read()
    filtered_df = events.good_events(messages_df).filter(
        "late_delivery_risk = 1 AND sales > 0"
    )
    assert (
        physical_plan(filtered_df).count("from_json")
        == physical_plan(events.decode(messages_df)).count("from_json")
        == 2
    )


def test_deduplication_shuffles_payloads_only_for_duplicate_messages(spark, data_dir):
    messages_df = tables.topic(spark, data_dir).read()
    deduped_df = deduplicate_messages(messages_df)
    assert sorted(deduped_df.collect()) == sorted(set(messages_df.collect()))
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", physical_plan(deduped_df)
    )
    assert shuffle_row_counts == [
        str(messages_df.groupBy(*MESSAGE_ID).count().filter("count > 1").count())
    ]


def test_dashboard_scans_shipments_once_for_totals_and_once_per_list(lines):
    assert (
        physical_plan(dashboard.build_panels_from_shipments(lines)).count("ReadSchema")
        == 3
    )


@pytest.mark.parametrize("job", [first_copies, status_corrections])
def test_shipment_jobs_avoid_sort_operators(lines, job):
    assert not {"Sort", "SortAggregate"} & set(
        extract_operators(physical_plan(job(lines)))
    )
