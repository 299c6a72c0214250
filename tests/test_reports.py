"""Tests for dashboard metrics on datasets small enough to verify by hand."""

import pytest

from cargoloom.operators import batch_tables as t
from cargoloom.operators import reports
from tests.builders import START, at, shipments
from tests.compare import values


def make_carrier_line(
    days: int, risk: int | None, hour: int = 0, mode: str = "Same Day"
) -> dict:
    outcome = {"days_for_shipping_real": days, "late_delivery_risk": risk}
    return {"shipping_mode": mode, "inserted_at": at(hours=hour), **outcome}


def test_only_batch_means_weight_batches_equally(spark):
    lines = [
        *[make_carrier_line(days=1, risk=0)] * 9,
        make_carrier_line(days=11, risk=1, hour=1),
    ]
    performance_df = t.CARRIER_PERFORMANCE.rows(shipments(spark, lines))
    assert values(
        reports.carriers(performance_df), "avg_delivery_days", "late_rate"
    ) == [(2.0, 10.0)]
    assert values(
        reports.carriers_by_batch_means(performance_df),
        "avg_delivery_days",
        "late_rate",
    ) == [(6.0, 50.0)]


def test_success_badge_requires_over_80_percent_and_null_risk_is_not_on_time(spark):
    lines = [make_carrier_line(1, risk, mode="At") for risk in (0, 0, 0, 0, None)]
    lines += [make_carrier_line(1, risk, mode="Above") for risk in (0, 0, 0, 0, 0, 1)]
    carriers_df = reports.carriers(t.CARRIER_PERFORMANCE.rows(shipments(spark, lines)))
    assert values(carriers_df, "carrier_name", "badge") == [
        ("Above", "success"),
        ("At", "warning"),
    ]


def test_all_statuses_except_on_time_count_as_in_transit(spark):
    statuses = ["Shipping on time", "Advance shipping", "Shipping canceled", None]
    stats_df = t.SHIPMENT_STATS.rows(
        shipments(spark, [{"delivery_status": status} for status in statuses])
    )
    assert values(reports.latest_stats(stats_df)) == [(START, 4, 1, 3, 0, 0.0, 25.0)]


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (reports.categories, t.CATEGORY_ANALYTICS),
        (reports.cities, t.CITY_STATS),
        (reports.longest_delays, t.DELAYED_SHIPMENTS),
        (reports.recent_shipments, None),
    ],
)
def test_smaller_limit_returns_prefix_of_same_ranking(spark, report, table):
    tied_fields = {"shipment_id": "1", "late_delivery_risk": 1, "sales": 1.0}
    shipments_df = shipments(
        spark,
        [
            {**tied_fields, "category_name": name, "customer_city": name}
            for name in "hgfedcba"
        ],
    )
    input_df = table.rows(shipments_df) if table else shipments_df
    assert values(report(input_df, limit=3)) == values(
        report(input_df).filter("list_rank <= 3")
    )


def test_shipment_lookup_requires_exact_id_match(spark):
    shipments_df = shipments(
        spark,
        [{"shipment_id": shipment_id} for shipment_id in ("1", "1", "1 ", "01", None)],
    )
    assert values(reports.shipment_lines(shipments_df, "1"), "record_id") == [1, 2]
    assert (
        values(reports.shipment_lines(shipments_df, "' OR ''='"))
        == values(reports.shipment_lines(shipments_df, None))
        == []
    )
