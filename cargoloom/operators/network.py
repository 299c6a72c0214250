"""Graph algorithms over the city route network: PageRank, connected components and shortest paths.

Shipments are read once and aggregated into routes. Each iteration then joins and aggregates
routes and cities, with a checkpoint to the shared directory every few iterations.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.operators.skew import Lookup, fits_broadcast, estimate_size_bytes
from cargoloom.session import cached, cut_lineage

_CHECKPOINT_INTERVAL = 5


def hub_rank(
    shipments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reversed routes: each city passes its score to its suppliers, weighted by line count.

    Dangling nodes (cities without suppliers) distribute their scores evenly over all cities. To avoid
    an edge per such pair, a virtual node with a null name sums their scores and links to every city
    (Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007).
    """
    routes = cut_lineage(
        shipments.filter("order_city != customer_city")
        .groupBy(*m.route_key())
        .agg(m.row_count("lines"))
    )
    endpoints_sql = "stack(2, origin_city, lines, 0L, destination_city, 0L, lines) AS (city_name, outbound_rows, inbound_rows)"
    city_lookup = Lookup(
        routes.selectExpr(endpoints_sql)
        .groupBy("city_name")
        .agg(*m.summed("outbound_rows", "inbound_rows")),
        ["city_name"],
    )
    supplier_edges = city_lookup.join(
        routes.withColumnRenamed("destination_city", "city_name"),
        spread_by=["origin_city"],
    )
    city_edges = supplier_edges.selectExpr(
        "city_name AS source", "origin_city", "lines / inbound_rows AS share"
    ).union(
        city_lookup.rows.select(
            F.lit(None), "city_name", F.lit(1 / max(city_lookup.rows.count(), 1))
        )
    )
    targets_sql = "explode(if(inbound_rows = 0, array(city_name, NULL), array(city_name))) AS target"
    links = cut_lineage(
        city_lookup.join(
            city_edges.withColumnRenamed("origin_city", "city_name"),
            spread_by=["source"],
        )
        .selectExpr("source", targets_sql, "share")
        .groupBy("source", "target")
        .agg(*m.summed("share"))
    )

    scores = links.filter("source IS NULL").selectExpr(
        "target AS city_name", "share AS hub_score"
    )
    damped_score = F.zeroifnull("hub_score") * damping + F.when(
        F.isnull("source"), 1 - damping
    ).otherwise(0)
    with _message_passing(links, scores) as send_messages:
        for iteration in range(1, iterations + 1):
            scores = send_messages(scores).agg(
                F.sum(F.col("share") * damped_score).alias("hub_score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = cut_lineage(scores)
    return city_lookup.join(scores, spread_by=["city_name"]).drop("inbound_rows")


def fastest_paths(shipments: DataFrame, hub: str | None = None) -> DataFrame:
    """Return the minimum total days and, independently, the fewest hops from a hub to each reachable city.

    Each route is weighted by the mean shipping days of its lines. The hub defaults to the origin with
    the most lines. Runs Bellman-Ford until convergence. A zero-cost self-loop on each city carries
    its current best values into the next iteration.
    """
    routes = cut_lineage(
        shipments.filter("order_city != customer_city AND days_for_shipping_real >= 0")
        .groupBy(F.expr("order_city AS source"), F.expr("customer_city AS target"))
        .agg(m.row_count("lines"), F.avg("days_for_shipping_real").alias("days"))
    )
    if hub is None:
        top_origin = (
            routes.groupBy("source")
            .agg(*m.summed("lines"))
            .orderBy(F.desc("lines"), "source")
            .first()
        )
        hub = top_origin.source if top_origin else None
    hub_city = F.lit(hub).cast("string").alias("hub_city")
    initial_cost = F.when(F.col("city_name") == hub_city, 0)
    distances = cut_lineage(
        routes.selectExpr("explode(array(source, target)) AS city_name")
        .distinct()
        .withColumns(
            {
                "total_days": initial_cost.cast("double"),
                "fewest_legs": initial_cost,
                "improved": initial_cost.isNotNull(),
            }
        )
    )
    self_loops = distances.selectExpr("city_name", "city_name", "0D", "0")
    with _message_passing(
        routes.selectExpr("source", "target", "days", "1 AS legs").union(self_loops),
        distances,
    ) as send_messages:
        while not distances.filter("improved").isEmpty():
            for _ in range(_CHECKPOINT_INTERVAL):
                distances = _aggregate_shortest_paths(send_messages(distances))
            distances = cut_lineage(distances)
    return distances.filter("total_days IS NOT NULL").select(
        "city_name", hub_city, "total_days", "fewest_legs"
    )


def _aggregate_shortest_paths(candidates: GroupedData) -> DataFrame:
    min_days = F.expr("min(total_days + days)")
    min_legs = F.expr("min(fewest_legs + legs)")
    prev_days, prev_legs = (
        F.expr(f"min({name}) FILTER (WHERE legs = 0)")
        for name in ("total_days", "fewest_legs")
    )
    improved = ~(min_days.eqNullSafe(prev_days) & min_legs.eqNullSafe(prev_legs))
    return candidates.agg(
        min_days.alias("total_days"),
        min_legs.alias("fewest_legs"),
        improved.alias("improved"),
    )


@contextmanager
def _message_passing(
    links: DataFrame, first_values: DataFrame
) -> Iterator[Callable[[DataFrame], GroupedData]]:
    """Yield a function that sends each city_name's values along its outgoing edges and groups them by target city.

    Every iteration has the same cities as `first_values`. If that is small enough to broadcast, the
    edges are partitioned by target once and no iteration needs a shuffle; skew is bounded because no
    target has more edges than there are cities. Otherwise each iteration is a sort-merge join, in
    which adaptive query execution splits skewed source partitions.
    """
    can_broadcast = fits_broadcast(
        links.sparkSession, estimate_size_bytes(first_values)
    )
    with cached(
        links.repartition("target") if can_broadcast else links
    ) as cached_links:

        def send_messages(values: DataFrame) -> GroupedData:
            hinted_values = (
                F.broadcast(values) if can_broadcast else values.hint("merge")
            )
            return cached_links.join(
                hinted_values, F.expr("source <=> city_name"), "left"
            ).groupBy(F.expr("target AS city_name"))

        yield send_messages


def networks(shipments: DataFrame) -> DataFrame:
    """Return each city with the id (minimum city name) and size of its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and long paths converge in few iterations.
    """
    city_pairs = cut_lineage(
        shipments.filter("order_city IS NOT NULL AND customer_city IS NOT NULL")
        .selectExpr(
            "greatest(order_city, customer_city) AS high",
            "least(order_city, customer_city) AS low",
        )
        .distinct()
    )
    links = city_pairs.filter("high != low")
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    components = cut_lineage(
        city_pairs.selectExpr("stack(2, high, high, low, low) AS (high, low)")
        .union(links)
        .groupBy(F.expr("high AS city_name"))
        .agg(F.min("low").alias("network_id"))
    )
    component_sizes = Lookup(
        components.groupBy("network_id").agg(m.row_count("network_cities")),
        ["network_id"],
    )
    return component_sizes.join(components, spread_by=["city_name"]).select(
        "city_name", "network_id", "network_cities"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a lower one."""
    min_neighbours = Lookup(
        links.groupBy(F.expr("high AS low")).agg(F.expr("min(low) AS least")), ["low"]
    )
    relinked = min_neighbours.join(links, spread_by=["high"], how="left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )
    return cut_lineage(relinked.distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each city, and its other lower neighbours, to its minimum neighbour."""
    min_neighbours = Lookup(
        links.groupBy("high").agg(F.expr("min(low) AS least")), ["high"]
    )
    relinked = min_neighbours.join(links, spread_by=["low"]).selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
    return cut_lineage(relinked.distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every city with an edge to a lower city has no other edges."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (city, links_down)"
    )
    return (
        endpoints.groupBy("city")
        .agg(F.expr("any(links_down) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
