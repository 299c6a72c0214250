"""Tests for city name canonicalization. All names and misspellings are synthetic."""

from cargoloom.operators.city_names import aggregate_canonical_routes, resolve_cities
from tests.builders import shipments
from tests.compare import values


def test_merges_spelling_variants_but_not_distinct_cities(spark):
    # (name, state, mention count, expected canonical city, expected resolution)
    cases = [
        ("Port Brémal", "North", 50, "Port Brémal", "canonical"),
        (" PORT BRÉMAL", "South", 2, "Port Brémal", "respelled"),
        ("Port BrÃ©mal", None, 1, "Port Brémal", "respelled"),
        ("Port Brémal", "North", 1, "Port Brémal", "respelled"),
        ("Port Brmal", "North", 6, "Port Brémal", "typo"),
        ("Port Brémall", "North", 1, "Port Brémal", "typo"),
        ("Port Brémla", "North", 1, "Port Brémal", "typo"),
        ("Port Bréxal", "North", 1, "Port Brémal", "typo"),
        ("Port Brémal / see note", "North", 1, "Port Brémal", "remark"),
        ("Port Brémal / Lake", "West", 1, "Port Brémal / Lake", "canonical"),
        ("Furt / Main", "North", 200, "Furt / Main", "canonical"),
        ("Furt / Oder", "North", 40, "Furt / Oder", "canonical"),
        ("Sector 11", "North", 30, "Sector 11", "canonical"),
        ("Sector 12", "North", 1, "Sector 12", "canonical"),
        ("Oran", "North", 1, "Oran", "canonical"),
        ("Port Brml", "North", 1, "Port Brml", "canonical"),
        ("Port Bémal", "East", 1, "Port Bémal", "canonical"),
        ("Halden", "North", 10, "Halden", "canonical"),
        ("Halen", "North", 4, "Halen", "canonical"),
        ("Oren", "North", 30, "Oren", "canonical"),
        ("Orn", "North", 1, "Orn", "canonical"),
        ("x" * 4500, "North", 1, "x" * 4500, "canonical"),
        ("nan", "North", 3, None, "placeholder"),
        ("", "North", 1, None, "placeholder"),
    ]
    rows = [
        {"customer_city": name, "customer_state": state, "customer_country": "Pell"}
        for name, state, mentions, _, _ in cases
        for _ in range(mentions)
    ]
    expected = sorted(
        (name, canonical, resolution, mentions)
        for name, _, mentions, canonical, resolution in cases
    )
    assert values(resolve_cities(shipments(spark, [*rows, {}]))) == expected


def test_does_not_merge_spellings_across_countries(spark):
    cases = [
        ("San Jose", "Pell", 9),
        ("San José", "Quor", 3),
        ("SAN JOSÉ", "QUOR ", 1),
        ("san jose", "nan", 1),
    ]
    rows = [
        {"order_city": name, "order_country": country}
        for name, country, count in cases
        for _ in range(count)
    ]
    resolved = dict(
        values(resolve_cities(shipments(spark, rows)), "city_name", "canonical_city")
    )
    assert resolved == {
        "San Jose": "San Jose",
        "San José": "San José",
        "SAN JOSÉ": "San José",
        "san jose": "San Jose",
    }


def test_aggregates_route_metrics_by_canonical_city(spark, join_strategy):
    fields = ("order_city", "customer_city", "days_for_shipping_real", "sales")
    routes = [
        ("Avel", "Bréa", 1, 1.0),
        ("Avel", "Bréa", 2, 1.0),
        ("AVEL", "Brea ", 6, None),
    ]
    routes += [("Bréa", "avel", None, 5.0), ("Avel", "nan"), (None, "Bréa")]
    shipments_df = shipments(spark, [dict(zip(fields, route)) for route in routes])
    routes_df = aggregate_canonical_routes(shipments_df, resolve_cities(shipments_df))
    assert values(routes_df) == [
        ("Avel", "Bréa", 3, 3.0, 2.0),
        ("Bréa", "Avel", 1, None, 5.0),
    ]
