"""Tests that run plans on small synthetic datasets and compare against hand-calculated results."""

import math
from datetime import date

import pytest

from cargoloom.plans import analytics, checks, upkeep
from tests.builders import START, TICK, at, message, make_shipment_rows, write_tables
from tests.compare import values

LATE = {"late_delivery_risk": 1}
PUNCTUAL = {"late_delivery_risk": 0}
MICROSECONDS_PER_SECOND = 1_000_000


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a plan on the given rows and collects its output."""

    def run_plan(
        plan, *columns: str, shipments: list[dict] = (), **tables: list[dict]
    ) -> list:
        return values(
            plan(
                spark,
                write_tables(
                    tmp_path, shipments=make_shipment_rows(shipments), **tables
                ),
            ),
            *columns,
        )

    return run_plan


def test_status_corrections_are_ordered_by_event_time(result):
    def event(
        shipment_id: str, status: str, event_hour: int | None, ingest_hour: int
    ) -> dict:
        event_time = (
            "unreadable" if event_hour is None else at(hours=event_hour).isoformat()
        )
        timestamps = {
            "event_timestamp": event_time,
            "inserted_at": at(hours=ingest_hour),
        }
        return {
            "shipment_id": shipment_id,
            "delivery_status": status,
            "sales": 2.0,
            **timestamps,
        }

    replayed_original = [
        event("1", "old", 0, 0),
        event("1", "new", 1, 1),
        event("1", "old", 0, 9),
    ]
    late_original = [event("2", "new", 2, 2), event("2", "old", 0, 9)]
    invalid_event_time = [event("3", "old", None, 0), event("3", "new", None, 6)]
    unchanged = [
        event("4", "old", 0, 0),
        event("4", "old", 5, 5),
        event("4", None, 6, 6),
    ]
    lines = replayed_original + late_original + invalid_event_time + unchanged
    assert result(checks.status_corrections, shipments=lines) == [
        ("old", "new", 3, 6.0, 3.0)
    ]


def test_advised_days_is_90th_percentile_of_actual_shipping_days(result):
    lane = {
        "shipping_mode": "A",
        "order_country": "Pell",
        "days_for_shipment_scheduled": 2,
    }
    lines = [
        {**lane, "days_for_shipping_real": days}
        for days in [2] * 20 + [3] * 16 + [30] * 4
    ]
    assert result(analytics.promised_days_advice, "advised_days", shipments=lines) == [
        3
    ]


def test_monthly_trend_windows_account_for_missing_months(result):
    orders = [
        ("11/30/2022 23:59", 1),
        ("12/1/2022 0:00", 0),
        ("12/2/2022 0:00", 1),
        ("2/1/2023 0:00", 2),
        ("soon", 1),
    ]
    lines = [
        {"shipping_mode": "A", "order_date": day, "late_delivery_risk": risk}
        for day, risk in orders
    ]
    assert result(analytics.carrier_monthly_trend, shipments=lines) == [
        ("A", date(2022, 11, 1), 1, 1, 100.0, None, 100.0),
        ("A", date(2022, 12, 1), 2, 1, 50.0, 100.0, 200 / 3),
        ("A", date(2023, 2, 1), 1, 0, 0.0, None, 100 / 3),
    ]


def test_line_is_open_through_day_before_shipping(result):
    def line(order_day: int, ship_day: int, **overrides) -> dict:
        dates = {
            "order_date": f"1/{order_day}/2023 23:00",
            "shipping_date": f"1/{ship_day}/2023 1:00",
        }
        return {"shipping_mode": "A", **dates, **overrides}

    never_open = [
        line(1, 1),
        line(5, 2),
        line(1, 9, delivery_status="Shipping canceled"),
    ]
    lines = [line(1, 3, days_for_shipment_scheduled=1), line(2, 4), *never_open]
    assert result(analytics.open_shipments_by_day, shipments=lines) == [
        ("A", date(2023, 1, 1), 1, 0, 0),
        ("A", date(2023, 1, 2), 2, 1, 1),
        ("A", date(2023, 1, 3), 1, 0, 1),
    ]


def test_best_carrier_breaks_late_rate_ties_by_higher_volume(result):
    def lines(origin: str, mode: str, count: int, late_count: int) -> list[dict]:
        route = {"order_city": origin, "customer_city": "Orn", "shipping_mode": mode}
        return [
            {**route, "late_delivery_risk": int(index < late_count)}
            for index in range(count)
        ]

    eligible = (
        lines("Avel", "A", 5, 1)
        + lines("Avel", "B", 10, 2)
        + lines("Avel", "C", 20, 10)
    )
    ineligible = (
        lines("Avel", "D", 4, 0) + lines("Bréa", "A", 9, 0) + lines("Bréa", "B", 4, 0)
    )
    assert result(
        analytics.best_carrier_per_route, shipments=eligible + ineligible
    ) == [("Avel", "Orn", 3, "B", 20.0, "C", 50.0)]


def test_on_time_order_ends_late_streak_and_order_id_breaks_ties(result):
    risks = [
        (1, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 1),
        (7, 0),
        (8, 1),
        (9, 1),
        (10, 1),
    ]
    lines = [
        {
            "order_item_id": 1,
            "customer_id": 7,
            "order_id": order_id,
            "order_date": at(days=order_id // 3),
            **risk,
        }
        for order_id, flag in risks
        for risk in [{"late_delivery_risk": flag}]
    ]
    assert result(analytics.repeatedly_delayed_customers, order_lines=lines) == [
        (7, 1, 3, START, at(days=1), False),
        (7, 8, 3, at(days=2), at(days=3), True),
    ]


def test_offset_gaps_are_detected_per_partition(result):
    messages = [
        message(5),
        message(6, at(hours=2)),
        message(8, at(hours=1)),
        message(2**33),
        message(7, partition=1),
    ]
    assert result(checks.topic_offset_gaps, shipment_topic=messages * 2) == [
        ("shipments", 0, 7, 7, 1, at(hours=2), at(hours=1)),
        ("shipments", 0, 9, 2**33 - 1, 2**33 - 9, at(hours=1), START),
    ]


def test_burst_requires_volume_above_three_times_trailing_24h_average(result):
    hours = [
        hour for hour, count in enumerate([2] * 24 + [6, 7, 0, 1]) for _ in range(count)
    ]
    messages = [
        message(offset, at(hours=hour + 1) - TICK) for offset, hour in enumerate(hours)
    ]
    assert result(
        checks.hourly_volume_anomalies, shipment_topic=messages + messages[-5:]
    )[23:] == [
        (at(hours=23), 2, None, "unknown"),
        (at(hours=24), 6, 2.0, "normal"),
        (at(hours=25), 7, 52 / 24, "burst"),
        (at(hours=26), 0, 57 / 24, "drop"),
        (at(hours=27), 1, 55 / 24, "normal"),
    ]


def test_lag_percentiles_are_not_interpolated(result):
    lines = [
        {"event_timestamp": at(seconds=-lag).isoformat()} for lag in (-1, 2, 3, 40)
    ]
    missing_event_time = [
        {"inserted_at": at(minutes=59)},
        {"inserted_at": at(hours=1), "event_timestamp": "nan"},
    ]
    assert result(checks.ingest_lag_by_hour, shipments=lines + missing_event_time) == [
        (
            START,
            2,
            5,
            4,
            1,
            2 * MICROSECONDS_PER_SECOND,
            40 * MICROSECONDS_PER_SECOND,
            40 * MICROSECONDS_PER_SECOND,
        ),
        (at(hours=1), 1, 1, 1, 1, None, None, None),
    ]


def test_field_profile_distinguishes_nulls_placeholders_and_values(result):
    pairs = [
        ("nan", math.nan),
        ("", -math.inf),
        ("NaN", 0.0),
        ("📦📦📦📦", -0.0),
        ("NaN", 5.0),
        (None, None),
    ]
    profile = result(
        checks.shipment_field_profile,
        shipments=[{"order_city": c, "sales": s} for c, s in pairs],
    )
    stats_by_field = {name: stats for name, *stats in profile}
    assert len(stats_by_field) == 27
    assert stats_by_field["order_city"] == [1, 2, 3, 2, None, None, 4]
    assert stats_by_field["sales"] == [1, 2, 3, 2, 0.0, 5.0, None]
    assert stats_by_field["event_type"] == [6, 0, 0, 0, None, None, None]


def test_rollup_distinguishes_null_state_from_country_subtotal(result):
    base_row = {"customer_country": "Pell", "customer_city": "Orn", "shipment_id": "1"}
    lines = [
        {
            **base_row,
            "customer_state": "North",
            "sales": 3.0,
            "days_for_shipping_real": 4,
            **LATE,
        },
        base_row,
    ]
    assert result(analytics.geography_rollup, shipments=lines) == [
        ("all", None, None, None, 2, 1, 1, 3.0, 4.0),
        ("city", "Pell", None, "Orn", 1, 1, 0, None, None),
        ("city", "Pell", "North", "Orn", 1, 1, 1, 3.0, 4.0),
        ("country", "Pell", None, None, 2, 1, 1, 3.0, 4.0),
        ("state", "Pell", None, None, 1, 1, 0, None, None),
        ("state", "Pell", "North", None, 1, 1, 1, 3.0, 4.0),
    ]


def test_cube_counts_each_line_once_despite_duplicate_join_keys(result):
    orders = [
        {"order_item_id": 1, "order_id": 7, "market": market}
        for market in ("West", None, "East")
    ]
    lines = [
        {"order_id": "7", "shipping_mode": "A"},
        {"order_id": "07", "shipping_mode": "A"},
    ]
    columns = ("market", "customer_segment", "shipping_mode", "total_shipments")
    assert result(
        analytics.market_segment_delivery_cube,
        *columns,
        shipments=lines,
        order_lines=orders,
    ) == [
        (market, segment, mode, 1 if market else 2)
        for market in (None, "East", "unknown")
        for segment in (None, "unknown")
        for mode in (None, "A")
    ]


def test_shipment_summary_aggregates_deduplicated_events(result):
    first = {
        "shipment_id": "1",
        "product_name": "Kite",
        "order_item_quantity": 2,
        "sales": math.nan,
    }
    first["delivery_status"] = "Shipping on time"
    second = {
        **first,
        "sales": 4.0,
        "days_for_shipping_real": 3,
        "delivery_status": None,
        **LATE,
    }
    assert result(
        analytics.shipment_level_summary,
        shipments=[first, first, second, {**first, "shipment_id": ""}],
    ) == [
        ("", 1, 1, 0, 2, None, None, False, True),
        ("1", 2, 1, 0, 4, 4.0, 3, True, False),
    ]


def test_tied_customers_share_a_score_and_duplicate_lines_count_once(result):
    def line(
        customer_id: int,
        order_id: int,
        item_id: int,
        day: int,
        total: float,
        **overrides,
    ) -> dict:
        ids = {
            "customer_id": customer_id,
            "order_id": order_id,
            "order_item_id": item_id,
        }
        return {
            **ids,
            "order_date": at(days=day, hours=23),
            "order_item_total": total,
            **overrides,
        }

    lines = [
        *[
            line(1, 1, 1, 0, 0.1),
            line(1, 1, 1, 0, 0.05, **LATE),
            line(1, 2, 2, 3, 0.195),
        ],
        *[
            line(2, 3, 3, 3, 0.3),
            line(3, 4, 4, 1, math.inf),
            line(4, 5, 5, 0, -1.0),
            line(None, 6, 6, 9, 1.0),
        ],
    ]
    assert result(analytics.customer_value_segments, order_lines=lines * 2) == [
        (1, 0, 2, 1, 0.3, 3, 4, 3, "343"),
        (2, 0, 1, 0, 0.3, 3, 1, 3, "313"),
        (3, 2, 1, 0, 0.0, 2, 1, 2, "212"),
        (4, 3, 1, 0, -1.0, 1, 1, 1, "111"),
    ]


def test_dimension_uses_most_frequent_value_among_deduplicated_facts(result):
    rows = [
        (1, 5, "Toys"),
        (2, 5, "Toys"),
        (3, 5, "TOYS"),
        (3, 5, "TOYS"),
        (3, 5, "TOYS"),
        (4, 5, None),
    ]
    rows += [(5, 6, "b"), (6, 6, "B"), (7, 7, None), (8, None, "Lamps")]
    lines = [
        {"order_item_id": item, "category_id": category, "category_name": name}
        for item, category, name in rows
    ]
    corrected = {"order_item_id": 7, "category_id": 5, "sales": math.nan}
    assert result(
        upkeep.order_star_schema,
        "order_item_id",
        "category_name",
        order_lines=[*lines, corrected],
    ) == [
        *[(1, "Toys"), (2, "Toys"), (3, "Toys"), (4, "Toys")],
        *[(5, "B"), (6, "B"), (7, "Toys"), (8, None)],
    ]
