"""Tests comparing sketch- and sample-based estimates with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, pstdev

import pytest

from cargoloom.operators import estimates
from tests.builders import at, make_dataframe, shipments, make_shipment_rows
from tests.compare import collect_records, values


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    """Assert that (estimate, exact) count pairs agree within tolerance.

    At least 95% of estimates must be within 5% or 1 of the exact count, and all within 15% or 3.
    An estimate must be zero if and only if the exact count is zero.
    """
    assert (
        mean(abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs)
        >= 0.95
    )
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_city_distinct_counts(spark):
    rng = random.Random(7)
    row_counts = {
        "Large": 30_000,
        "large": 3000,
        **{f"Town {size}": size for size in range(1, 60)},
    }
    rows = [
        {
            "customer_city": city,
            "shipment_id": str(rng.randrange(size)),
            "product_name": str(rng.randrange(900)),
        }
        for city, size in row_counts.items()
        for _ in range(size)
    ]
    rows += [
        {"customer_city": "", "shipment_id": ""},
        {"customer_city": None, "shipment_id": "1"},
    ]
    rows_by_city = defaultdict(list)
    for row in rows:
        rows_by_city[row["customer_city"]].append(row)
    actual = collect_records(estimates.city_distinct_counts(shipments(spark, rows)))
    assert {record["city_name"]: record["item_rows"] for record in actual} == {
        **row_counts,
        "": 1,
    }
    for column, field in (
        ("approx_shipments", "shipment_id"),
        ("approx_products", "product_name"),
    ):
        exact_counts = {
            city: len({row.get(field) for row in group} - {None})
            for city, group in rows_by_city.items()
        }
        assert_close_counts(
            [(record[column], exact_counts[record["city_name"]]) for record in actual]
        )

    with_duplicates_df = estimates.city_distinct_counts(
        shipments(spark, rows[::-1] + rows).repartition(5)
    )
    columns = ("city_name", "approx_shipments", "approx_products")
    assert values(with_duplicates_df, *columns) == sorted(
        tuple(record[name] for name in columns) for record in actual
    )


def test_rolling_customers(spark):
    rng = random.Random(8)
    lines = [
        {
            "customer_id": rng.randrange(20_000),
            "order_date": at(days=day, seconds=rng.choice([0, 86_399])),
            "late_delivery_risk": rng.choice([0, 1, 2, None]),
        }
        for day in [*range(40), 66, 67]
        for _ in range(800)
    ]
    lines.append(
        {"customer_id": 1, "order_date": at(days=200), "late_delivery_risk": None}
    )
    incomplete = [{"customer_id": 1}, {"order_date": at(days=300)}]
    actual = collect_records(
        estimates.estimate_rolling_customers(
            make_dataframe(spark, "order_lines", lines + incomplete)
        )
    )
    assert {row["order_day"]: row["day_lines"] for row in actual} == Counter(
        line["order_date"].date() for line in lines
    )

    def count_customers(window_end, risk_flags) -> int:
        window_lines = [
            line
            for line in lines
            if window_end - timedelta(28) < line["order_date"].date() <= window_end
        ]
        return len(
            {
                line["customer_id"]
                for line in window_lines
                if line["late_delivery_risk"] in risk_flags
            }
        )

    assert_close_counts(
        [
            (
                row["approx_customers"],
                count_customers(row["order_day"], {0, 1, 2, None}),
            )
            for row in actual
        ]
    )
    assert_close_counts(
        [
            (row["approx_delayed_customers"], count_customers(row["order_day"], {1}))
            for row in actual
        ]
    )


def test_carrier_quantiles(spark):
    rng = random.Random(9)
    sales = sorted(rng.lognormvariate(3, 2) - 5 for _ in range(40_000))
    amounts = rng.sample([*sales, *[math.nan, math.inf, None] * 500], 41_500)
    rows = [{"shipping_mode": "Large", "sales": amount} for amount in amounts]
    rows += [{"shipping_mode": "Small", "days_for_shipping_real": -1}, {"sales": 1.0}]
    large_row, small_row = values(
        estimates.carrier_quantiles(shipments(spark, rows).repartition(7))
    )
    assert small_row == ("Small", "days_for_shipping_real", 1, -1.0, -1.0, -1.0)
    assert large_row[:3] == ("Large", "sales", len(sales))
    for quantile, estimate in zip((0.5, 0.9, 0.99), large_row[3:]):
        assert estimate in sales
        assert bisect_left(sales, estimate) / len(sales) <= quantile + 0.002
        assert bisect_right(sales, estimate) / len(sales) >= quantile - 0.002


@pytest.mark.parametrize("step", [1, -1], ids=["heavy first", "heavy last"])
def test_heavy_hitter_routes(spark, step):
    routes = [("A", "B")] * 7000 + [("B", "A")] * 100 + [("A", "C")] * 99
    routes += [("A", f"Village {i}") for i in range(20_000 - len(routes))] + [
        ("A", None)
    ] * 500
    rows = [
        {"order_city": origin, "customer_city": destination}
        for origin, destination in routes[::step]
    ]
    heavy_hitters_df = estimates.heavy_routes(shipments(spark, rows))
    assert values(heavy_hitters_df) == [
        ("A", "B", 7000, 20_000),
        ("B", "A", 100, 20_000),
    ]


def test_stratified_sample_by_carrier(spark, join_strategy):
    row_counts = {"Large": 20_000, "Exact": 2000, "Small": 3, None: 10}
    rows = make_shipment_rows(
        [
            {
                "shipping_mode": mode,
                "days_for_shipping_real": i // 2000,
                "late_delivery_risk": int(i < 5000),
            }
            for mode, size in row_counts.items()
            for i in range(size)
        ]
    )
    sample_df = estimates.sample_by_carrier(
        make_dataframe(spark, "shipments", rows), size=2000, seed=1
    )
    days = range(10)
    assert values(estimates.estimate_from_sample(sample_df)) == [
        ("Exact", 2000, 2000, 100.0, 0.0),
        (
            "Large",
            20_000,
            2000,
            pytest.approx(25, abs=5),
            pytest.approx(mean(days), abs=0.15 * pstdev(days)),
        ),
        ("Small", 3, 3, 100.0, 0.0),
    ]
    assert set(values(sample_df, "shipping_mode", "sample_weight")) == {
        ("Exact", 1),
        ("Large", 10),
        ("Small", 1),
    }
    reversed_df = make_dataframe(spark, "shipments", rows[::-1])
    assert values(
        estimates.sample_by_carrier(reversed_df, 2000, seed=1), "record_id"
    ) == values(sample_df, "record_id")
    assert values(
        estimates.sample_by_carrier(reversed_df, 2000, seed=2), "record_id"
    ) != values(sample_df, "record_id")


def test_estimates_are_empty_when_grouping_keys_are_null(spark):
    null_keys_df = shipments(spark, [{}])
    for estimator in (
        estimates.city_distinct_counts,
        estimates.carrier_quantiles,
        estimates.heavy_routes,
    ):
        assert values(estimator(null_keys_df)) == []
    assert values(estimates.sample_by_carrier(null_keys_df, 10, seed=0)) == []
