"""Dashboard queries over the per-batch tables and the shipment detail.

There are two kinds of rollup. `*_by_batch_means` average the per-batch means, so a small batch has the
same weight as a large one; they are kept for continuity with previously published metrics. The others
weight every line equally and do not depend on batch boundaries.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import percent, weighted_mean
from cargoloom.operators.ranking import order_by_sales, with_global_rank, top_n

# Row limits for the dashboard's lists.
TOP_CATEGORIES = 20
CHART_CATEGORIES = 6
TOP_CITIES = 10
RECENT_SHIPMENTS = 20
LONGEST_DELAYS = 50

HEADLINE_METRICS = (
    "total_shipments",
    "delivered",
    "in_transit",
    "delayed",
    "avg_delivery_days",
    "on_time_delivery_rate",
)


def _avg_columns(*names: str) -> list[Column]:
    return [F.expr(f"avg({name}) AS {name}") for name in names]


def _weighted_avg_delivery_days() -> Column:
    return weighted_mean("days_sum", "days_count").alias("avg_delivery_days")


def _rank_by_volume(carrier_totals: DataFrame) -> DataFrame:
    return with_global_rank(carrier_totals, [F.desc("total_shipments"), "carrier_name"])


def latest_stats(shipment_stats: DataFrame) -> DataFrame:
    """Return the latest batch's headline metrics, or one row of zeros if the table is empty."""
    latest_batch = shipment_stats.orderBy(F.desc("stats_timestamp")).limit(1)
    metrics = [F.zeroifnull(F.max(name)).alias(name) for name in HEADLINE_METRICS]
    return latest_batch.agg(F.max("stats_timestamp").alias("stats_timestamp"), *metrics)


def kpi_cards(shipment_stats: DataFrame, carrier_names: DataFrame) -> DataFrame:
    """Return the headline metrics as ratios for the latest batch and for all time, with the carrier count.

    `carrier_names` is any table with a carrier_name column.
    """
    metric_cols = ("total_shipments", "delivered", "delayed", "days_sum", "days_count")
    scopes = shipment_stats.unionByName(
        carrier_names.select("carrier_name").distinct(), allowMissingColumns=True
    ).agg(
        F.max_by(F.struct(*metric_cols), "stats_timestamp").alias("latest_batch"),
        F.struct(*m.summed(*metric_cols)).alias("all_time"),
        F.count("carrier_name").alias("active_carriers"),
    )
    return (
        scopes.unpivot(
            "active_carriers", ["latest_batch", "all_time"], "kpi_scope", "scope"
        )
        .select(
            "kpi_scope",
            "scope.total_shipments",
            percent("scope.delivered", "scope.total_shipments").alias("delivered_pct"),
            percent("scope.delayed", "scope.total_shipments").alias("delayed_pct"),
            F.try_divide("scope.days_sum", "scope.days_count").alias(
                "avg_delivery_days"
            ),
            "active_carriers",
        )
        .fillna(0)
    )


def carriers(carrier_performance: DataFrame) -> DataFrame:
    """Return each carrier's all-time metrics and badge, ranked by shipment volume."""
    totals = carrier_performance.groupBy("carrier_name").agg(
        *m.summed("total_shipments"),
        _weighted_avg_delivery_days(),
        *m.summed("total_sales", "delayed_shipments"),
        percent(F.sum("delayed_shipments"), F.sum("total_shipments")).alias(
            "late_rate"
        ),
        percent(F.sum("on_time_shipments"), F.sum("total_shipments")).alias(
            "on_time_rate"
        ),
    )
    return _rank_by_volume(totals.select("*", m.carrier_badge()))


def carriers_by_batch_means(carrier_performance: DataFrame) -> DataFrame:
    """Return carrier totals with unweighted means of per-batch delivery days and late rates, ranked by volume."""
    totals = carrier_performance.groupBy("carrier_name").agg(
        *m.summed("total_shipments"),
        *_avg_columns("avg_delivery_days", "late_rate"),
        *m.summed("delayed_shipments"),
    )
    return _rank_by_volume(totals)


def batch_mean_bias(carrier_performance: DataFrame) -> DataFrame:
    """Compare both kinds of rollup per carrier, to show how switching would change the published metrics."""
    return carrier_performance.groupBy("carrier_name").agg(
        m.row_count("batches"),
        *m.summed("total_shipments"),
        F.avg("avg_delivery_days").alias("days_by_batch"),
        weighted_mean("days_sum", "days_count").alias("days_by_line"),
        F.avg("late_rate").alias("late_rate_by_batch"),
        percent(F.sum("delayed_shipments"), F.sum("total_shipments")).alias(
            "late_rate_by_line"
        ),
    )


def categories(category_analytics: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by sales. Those in the sales chart also get their share of the chart total."""
    totals = category_analytics.groupBy("category_name").agg(
        *m.summed("total_shipments", "total_sales"),
        weighted_mean("quantity_sum", "quantity_count").alias("avg_quantity"),
        weighted_mean("price_sum", "price_count").alias("avg_price"),
    )
    chart_sales = F.when(F.col("list_rank") <= CHART_CATEGORIES, F.col("total_sales"))
    chart_total = F.sum(chart_sales).over(Window.partitionBy())
    # Amounts that cancel out may leave a floating-point error, so round to avoid dividing by a near-zero total.
    share = F.when(F.round(chart_total, 6) != 0, percent(chart_sales, chart_total))
    top_categories = top_n(
        totals, order_by_sales("category_name"), max(limit, CHART_CATEGORIES)
    )
    return top_categories.withColumn("chart_share_pct", share).filter(
        F.col("list_rank") <= limit
    )


def categories_by_batch_means(
    category_analytics: DataFrame, limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories by sales, with unweighted means of per-batch quantities and prices."""
    totals = category_analytics.groupBy("category_name").agg(
        *m.summed("total_shipments", "total_sales"),
        *_avg_columns("avg_quantity", "avg_price"),
    )
    return top_n(totals, order_by_sales("category_name"), limit)


def combine_service_metrics(
    stats: DataFrame, ranked_carriers: DataFrame, ranked_categories: DataFrame
) -> DataFrame:
    """Union the main headline, carrier and category metrics into one table keyed by `request` and list_rank."""
    report_dfs = [
        stats.selectExpr("*", "'stats' AS request", "1 AS list_rank"),
        ranked_carriers.selectExpr(
            "*",
            "'carriers' AS request",
            "carrier_name AS label",
            "delayed_shipments AS delayed",
        ),
        ranked_categories.selectExpr(
            "*", "'categories' AS request", "category_name AS label"
        ),
    ]
    metric_cols = (
        "total_shipments",
        "delayed",
        "avg_delivery_days",
        "total_sales",
        "avg_quantity",
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined.select("request", "list_rank", "label", *metric_cols)


def cities(city_stats: DataFrame, limit: int = TOP_CITIES) -> DataFrame:
    """Return the customer cities with the most shipments."""
    city_key = ("city_name", "state", "country")
    totals = city_stats.groupBy(*city_key).agg(
        *m.summed("total_shipments", "total_sales")
    )
    order_by = [F.desc("total_shipments"), *map(F.asc_nulls_last, city_key)]
    return top_n(totals, order_by, limit).select("list_rank", *totals.columns)


def routes(route_analytics: DataFrame) -> DataFrame:
    """Return each route's all-time metrics."""
    return route_analytics.groupBy("origin_city", "destination_city").agg(
        *m.summed("shipment_count"),
        _weighted_avg_delivery_days(),
        *m.summed("total_sales"),
    )


def hourly_series(hourly_shipments: DataFrame, clock: str = "processing") -> DataFrame:
    """Return shipment volume and sales per hour, oldest first."""
    by_hour = hourly_shipments.filter(F.col("time_basis") == clock).groupBy(
        "hour_timestamp"
    )
    return with_global_rank(
        by_hour.agg(*m.summed("shipment_count", "total_sales")), ["hour_timestamp"]
    )


def recent_shipments(shipments: DataFrame, limit: int = RECENT_SHIPMENTS) -> DataFrame:
    """Return the most recently inserted lines with their badge.

    The cutoff time is computed from inserted_at alone, so the scan of the other columns
    skips all older files.
    """
    latest_times = (
        shipments.select("inserted_at").orderBy(F.desc("inserted_at")).limit(limit)
    )
    lines = shipments.filter(
        F.col("inserted_at") >= latest_times.agg(F.min("inserted_at")).scalar()
    ).select(
        "record_id",
        "shipment_id",
        "customer_fname",
        "customer_lname",
        "customer_city",
        "shipping_mode",
        "delivery_status",
        "late_delivery_risk",
        "inserted_at",
    )
    latest_lines = top_n(lines, [F.desc("inserted_at"), F.desc("record_id")], limit)
    return latest_lines.select("list_rank", *lines.columns, m.shipment_badge())


def longest_delays(
    delayed_shipments: DataFrame, limit: int = LONGEST_DELAYS
) -> DataFrame:
    """Return the delayed lines with the highest delay_days."""
    lines = delayed_shipments.select(
        "record_id",
        "shipment_id",
        "customer_name",
        "customer_city",
        "delay_days",
        "detected_at",
    )
    order_by = [F.desc_nulls_last("delay_days"), "shipment_id", "record_id"]
    return top_n(lines, order_by, limit).select("list_rank", *lines.columns)


def shipment_lines(shipments: DataFrame, shipment_id: str | None) -> DataFrame:
    """Return all stored lines of a shipment, or no rows for an unknown id. The filter is pushed down to the scan."""
    return shipments.filter(F.col("shipment_id") == F.lit(shipment_id))


def get_latest_shipment_id(shipments: DataFrame) -> str | None:
    """Return the shipment id with the most lines in the latest batch that has any ids. Ties go to the lowest id."""
    lines_with_id = shipments.filter("shipment_id IS NOT NULL")
    latest_batch = lines_with_id.filter(
        F.col("inserted_at") == lines_with_id.agg(F.max("inserted_at")).scalar()
    )
    top_shipment = (
        latest_batch.groupBy("shipment_id")
        .count()
        .orderBy(F.desc("count"), "shipment_id")
        .first()
    )
    return top_shipment.shipment_id if top_shipment else None
