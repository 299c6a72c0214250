"""Tests that compare the graph jobs with brute-force implementations. City names are fictional."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from cargoloom.operators import network
from tests.builders import shipments
from tests.compare import values


def make_network_lines() -> list[tuple]:
    """Return (origin, destination, days) rows for a hub, random routes, a chain, an isolated pair and edge cases."""
    rng = random.Random(5)
    cities = [f"City {i}" for i in range(25)] + ["", "nan", "～", "📦"]
    chain = ["Hub", *rng.sample([f"Stop {i}" for i in range(12)], 12)]
    return [
        *[("Hub", rng.choice(cities[:8]), rng.randrange(9)) for _ in range(60)],
        *[
            (rng.choice(cities), rng.choice(cities), rng.randrange(3))
            for _ in range(50)
        ],
        *[(origin, destination, 0) for origin, destination in zip(chain, chain[1:])],
        *[
            ("Hub", chain[3], 7),
            ("📦 Isle", "～ Isle", 1),
            ("Loop", "Loop", 1),
            ("Hub", None, 1),
            (None, "Lone", 1),
        ],
        *[("Hub", "Backwards", -1), ("Hub", "Timeless", None)],
    ]


def create_shipments_df(spark, lines):
    columns = ("order_city", "customer_city", "days_for_shipping_real")
    return shipments(spark, [dict(zip(columns, line)) for line in lines])


def filter_intercity_lines(lines) -> list[tuple]:
    return [line for line in lines if None not in line[:2] and line[0] != line[1]]


def test_hub_rank(spark, join_strategy):
    lines = filter_intercity_lines(make_network_lines())
    out_degree = Counter(line[0] for line in lines)
    in_degree = Counter(line[1] for line in lines)
    cities = {*out_degree, *in_degree}
    scores = dict.fromkeys(cities, 1 / len(cities))
    for _ in range(20):
        contributions = dict.fromkeys(
            cities,
            sum(scores[city] for city in cities if not in_degree[city]) / len(cities),
        )
        for origin, destination, _ in lines:
            contributions[origin] += scores[destination] / in_degree[destination]
        scores = {
            city: 0.15 / len(cities) + 0.85 * contributions[city] for city in cities
        }
    expected = [
        (city, pytest.approx(scores[city], rel=1e-9), out_degree[city])
        for city in sorted(cities)
    ]
    assert (
        values(network.hub_rank(create_shipments_df(spark, make_network_lines())))
        == expected
    )


def test_fastest_paths(spark, join_strategy):
    routes = defaultdict(list)
    for origin, destination, days in filter_intercity_lines(make_network_lines()):
        if days is not None and days >= 0:
            routes[origin, destination].append(days)
    min_days, min_hops = {"Hub": 0.0}, {"Hub": 0}
    for _ in routes:
        for (origin, destination), days in routes.items():
            if origin in min_days:
                min_days[destination] = min(
                    min_days.get(destination, math.inf), min_days[origin] + mean(days)
                )
                min_hops[destination] = min(
                    min_hops.get(destination, math.inf), min_hops[origin] + 1
                )
    expected = [
        (city, "Hub", pytest.approx(min_days[city]), min_hops[city])
        for city in sorted(min_days)
    ]
    assert (
        values(network.fastest_paths(create_shipments_df(spark, make_network_lines())))
        == expected
    )


def test_fastest_paths_accepts_custom_hub(spark):
    shipments_df = create_shipments_df(spark, [("A", "B", 1), ("B", "C", 2)])
    assert values(network.fastest_paths(shipments_df, hub="B")) == [
        ("B", "B", 0.0, 0),
        ("C", "B", 2.0, 1),
    ]
    assert values(network.fastest_paths(shipments_df, hub="Nowhere")) == []


def test_networks_match_connected_components(spark):
    chain = random.Random(6).sample([f"Link {i}" for i in range(300)], 300)
    lines = [
        *make_network_lines(),
        *[(origin, destination, 1) for origin, destination in zip(chain, chain[1:])],
    ]
    components = {}
    for origin, destination, _ in lines:
        if origin is not None and destination is not None:
            component = components.get(origin, {origin}) | components.get(
                destination, {destination}
            )
            components.update(dict.fromkeys(component, component))
    expected = sorted(
        (city, min(component), len(component)) for city, component in components.items()
    )
    assert values(network.networks(create_shipments_df(spark, lines))) == expected


@pytest.mark.parametrize(
    "job", [network.hub_rank, network.fastest_paths, network.networks]
)
def test_result_is_empty_without_routes(spark, job):
    assert values(job(create_shipments_df(spark, [(None, "Lone", 1)]))) == []
