"""Shipment volume and profitability by location, category, market and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite, percent, weighted_mean
from cargoloom.operators.ranking import top_n_per_group
from cargoloom.operators.rows import append_null_row

UNKNOWN = "unknown"


def _partial_delivery_aggs() -> list[Column]:
    return [
        m.row_count("total_shipments"),
        m.delayed_count(),
        m.total_sales(),
        *m.delivery_days_partials(),
    ]


def _final_delivery_aggs() -> list[Column]:
    return [
        F.expr("coalesce(sum(total_shipments), 0) AS total_shipments"),
        F.expr("coalesce(sum(delayed), 0) AS delayed"),
        F.sum("total_sales").alias("total_sales"),
        weighted_mean("days_sum", "days_count").alias("avg_delivery_days"),
    ]


def geography_rollup(shipments: DataFrame) -> DataFrame:
    """Roll up metrics by customer country, state and city, with a grand total and exact shipment counts.

    Rows are pre-aggregated by shipment and location. The distinct count then shuffles on both keys,
    so no rollup level sends a high-volume location to a single task.
    """
    per_shipment = shipments.groupBy(*m.city_key(), "shipment_id").agg(
        *_partial_delivery_aggs()
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END"
    )
    return (
        append_null_row(per_shipment)
        .rollup("country", "state", "city_name")
        .agg(
            level.alias("geo_level"),
            F.count_distinct("shipment_id").alias("distinct_shipments"),
            *_final_delivery_aggs(),
        )
        .filter("total_shipments > 0 OR geo_level = 'all'")
        .select(
            "geo_level",
            "country",
            "state",
            "city_name",
            "total_shipments",
            "distinct_shipments",
            "delayed",
            "total_sales",
            "avg_delivery_days",
        )
    )


def top_categories_per_city(shipments: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most shipped categories per customer city, with their share of the city's lines."""
    city_key = ["city_name", "state", "country"]
    categories = (
        shipments.filter("customer_city IS NOT NULL AND category_name IS NOT NULL")
        .groupBy(*m.city_key(), "category_name")
        .agg(m.row_count("total_shipments"), m.total_sales())
        .withColumn(
            "share_pct",
            percent(
                "total_shipments",
                F.sum("total_shipments").over(Window.partitionBy(*city_key)),
            ),
        )
    )
    top_categories = top_n_per_group(
        categories, city_key, [F.desc("total_shipments"), "category_name"], limit
    )
    return top_categories.select(
        *city_key,
        "list_rank",
        "category_name",
        "total_shipments",
        "total_sales",
        "share_pct",
    )


def profit_by_lateness(shipments: DataFrame) -> DataFrame:
    """Compute net sales, profit and margin by category and late status, excluding canceled lines."""
    numeric_columns = ["sales", "order_item_discount", "order_item_profit_ratio"]
    net_sales = F.col("sales") - F.col("order_item_discount")
    return (
        shipments.filter(~m.is_canceled())
        .withColumns({name: finite(name) for name in numeric_columns})
        .dropna(subset=["category_name", *numeric_columns])
        .groupBy("category_name", m.is_late().alias("is_late"))
        .agg(
            m.row_count("total_shipments"),
            F.sum("sales").alias("gross_sales"),
            F.sum("order_item_discount").alias("discounts"),
            F.sum(net_sales).alias("net_sales"),
            F.sum(net_sales * F.col("order_item_profit_ratio")).alias("profit"),
        )
        .withColumn(
            "margin_pct",
            F.when(F.round("net_sales", 2) != 0, percent("profit", "net_sales")),
        )
    )


def market_segment_cube(shipments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute delivery metrics for every combination of market, customer segment and carrier.

    Events have no market or segment, so these are joined from orders. Both sides are pre-aggregated
    by order, which limits the join to one row per order and carrier.
    """
    dimensions = ["market", "customer_segment", "shipping_mode"]
    orders = (
        order_lines.filter("order_id IS NOT NULL")
        .groupBy(F.expr("string(order_id) AS order_id"))
        .agg(
            F.min("market").alias("market"),
            F.min("customer_segment").alias("customer_segment"),
        )
    )
    metric_columns = (
        "total_shipments",
        "delayed",
        "total_sales",
        "days_sum",
        "days_count",
    )
    pre_aggregated = (
        shipments.groupBy("order_id", "shipping_mode")
        .agg(*_partial_delivery_aggs())
        .join(orders.hint("merge"), "order_id", "left")
        .fillna(UNKNOWN, subset=dimensions)
        .groupBy(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
    )
    return (
        append_null_row(pre_aggregated)
        .fillna(UNKNOWN, subset=dimensions)
        .cube(*dimensions)
        .agg(*_final_delivery_aggs())
        .filter(f"total_shipments > 0 OR coalesce({', '.join(dimensions)}) IS NULL")
    )
