"""Exact and approximate analytics for carriers, markets, customers and the route network."""

from pyspark.sql import DataFrame, SparkSession

from cargoloom.operators import (
    carriers,
    city_names,
    customers,
    estimates,
    markets,
    network,
)
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the delivered and in-transit KPIs by carrier and delivery status."""
    return carriers.status_breakdown(tables.shipments(spark, data_dir))


def days_late_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of days late for each carrier."""
    return carriers.days_late_distribution(tables.shipments(spark, data_dir))


def promised_days_advice(
    spark: SparkSession, data_dir: str, service_level_pct: int = 90
) -> DataFrame:
    """Recommend scheduled shipping days that meet the service level, per carrier and origin country."""
    return carriers.recommend_scheduled_days(
        tables.shipments(spark, data_dir), service_level_pct
    )


def carrier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's delay rate by order month, with previous-month and rolling three-month rates."""
    return carriers.monthly_trend(tables.shipments(spark, data_dir))


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes on which each carrier is most often late."""
    return carriers.worst_routes(tables.shipments(spark, data_dir))


def best_carrier_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most reliable carrier with the most used one on each multi-carrier route."""
    return carriers.best_per_route(tables.shipments(spark, data_dir))


def open_shipments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unshipped order lines per carrier and day."""
    return carriers.daily_backlog(tables.shipments(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shipments by customer country, state and city, including a grand total."""
    return markets.geography_rollup(tables.shipments(spark, data_dir))


def top_categories_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most shipped categories for each customer city."""
    return markets.top_categories_per_city(tables.shipments(spark, data_dir))


def category_profit_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net sales and margin of late order lines with all other lines, per category."""
    return markets.profit_by_lateness(tables.shipments(spark, data_dir))


def market_segment_delivery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery metrics for every combination of market, customer segment and carrier."""
    return markets.market_segment_cube(
        tables.shipments(spark, data_dir), tables.order_lines(spark, data_dir)
    )


def shipment_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per shipment; the stored counts are at order-line grain."""
    return customers.shipment_summary(tables.shipments_with_origin(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all customers by recency, frequency and spend (RFM), with late orders as a churn risk signal."""
    return customers.value_segments(tables.order_lines(spark, data_dir))


def repeatedly_delayed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with three or more consecutive late orders."""
    return customers.late_streaks(tables.order_lines(spark, data_dir))


def approx_city_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipment and product counts per customer city."""
    return estimates.city_distinct_counts(tables.shipments(spark, data_dir))


def approx_carrier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of shipping days and order line sales per carrier."""
    return estimates.carrier_quantiles(tables.shipments(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.5% of all order lines."""
    return estimates.heavy_routes(tables.shipments(spark, data_dir))


def approx_rolling_delayed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, overall and with a late order, over each day's trailing 28-day window."""
    return estimates.estimate_rolling_customers(tables.order_lines(spark, data_dir))


def sampled_carrier_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Write a fixed-size random audit sample per carrier and estimate carrier metrics from it."""
    sample = estimates.sample_by_carrier(tables.shipments(spark, data_dir), size, seed)
    return estimates.estimate_from_sample(
        Warehouse(spark, out_dir).replace("audit_sample", sample)
    )


def route_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities by their centrality in the route network."""
    return network.hub_rank(tables.shipments(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network."""
    return network.networks(tables.shipments(spark, data_dir))


def fastest_paths_from_hub(
    spark: SparkSession, data_dir: str, hub: str | None = None
) -> DataFrame:
    """Find the shortest paths by transit time from a hub (default: the busiest origin) to every other city."""
    return network.fastest_paths(tables.shipments(spark, data_dir), hub)


def city_name_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a mapping from spelling, case and encoding variants to canonical city names."""
    city_mapping = city_names.resolve_cities(tables.shipments(spark, data_dir))
    return Warehouse(spark, out_dir).replace("city_names", city_mapping)


def routes_by_canonical_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, mean shipping days and sales per route using canonical city names."""
    shipments = tables.shipments(spark, data_dir)
    return city_names.aggregate_canonical_routes(
        shipments, city_names.resolve_cities(shipments)
    )
