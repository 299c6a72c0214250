"""Carrier performance metrics by status, days late, origin, month, route and backlog.

Every function aggregates the shipments first, so window functions run only on aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import percent, weighted_mean
from cargoloom.functions.times import month_index, parse_order_time, utc_date, utc_month
from cargoloom.operators.ranking import top_n_per_group
from cargoloom.operators.rows import with_non_null_columns

MIN_ROUTE_ROWS = 5


def status_breakdown(shipments: DataFrame) -> DataFrame:
    """Aggregate lines by carrier and delivery status, and bucket each status as delivered or in_transit."""
    carrier_total = F.sum("shipment_count").over(Window.partitionBy("shipping_mode"))
    return (
        shipments.groupBy("shipping_mode", "delivery_status")
        .agg(
            m.row_count("shipment_count"),
            F.count_if(m.is_late()).alias("flagged_late"),
            m.total_sales(),
        )
        .select(
            "shipping_mode",
            "delivery_status",
            "shipment_count",
            "flagged_late",
            percent("shipment_count", carrier_total).alias("share_pct"),
            "total_sales",
            F.when(m.is_delivered(), "delivered")
            .otherwise("in_transit")
            .alias("headline_bucket"),
        )
    )


def days_late_distribution(shipments: DataFrame) -> DataFrame:
    """Return an exact histogram of days late per carrier, with percentages and cumulative percentages."""
    carrier_window = Window.partitionBy("shipping_mode")
    carrier_total = F.sum("shipment_count").over(carrier_window)
    return (
        shipments.dropna(
            subset=[
                "shipping_mode",
                "days_for_shipping_real",
                "days_for_shipment_scheduled",
            ]
        )
        .groupBy("shipping_mode", m.days_late())
        .agg(m.row_count("shipment_count"))
        .withColumns(
            {
                "share_pct": percent("shipment_count", carrier_total),
                "cumulative_pct": percent(
                    F.sum("shipment_count").over(carrier_window.orderBy("days_late")),
                    carrier_total,
                ),
            }
        )
    )


def recommend_scheduled_days(
    shipments: DataFrame, service_level_pct: int = 90
) -> DataFrame:
    """Return the on-time rate and recommended scheduled days per carrier and origin country.

    advised_days is the minimum number of days within which `service_level_pct` percent of the lines shipped.
    Canceled lines and lines with no scheduled days or negative shipping days are excluded.
    """
    lane_keys = ["shipping_mode", "origin_country"]
    lane_window = Window.partitionBy(*lane_keys)
    cumulative_lines = F.sum("lines").over(lane_window.orderBy("days"))
    total_lines = F.sum("lines").over(lane_window)
    return (
        shipments.filter(~m.is_canceled())
        .selectExpr(
            "shipping_mode",
            "order_country AS origin_country",
            "days_for_shipping_real AS days",
            "days_for_shipment_scheduled AS promised",
        )
        .dropna()
        .filter("days >= 0")
        .groupBy(*lane_keys, "days")
        .agg(
            m.row_count("lines"),
            F.expr("count_if(days <= promised) AS kept"),
            *m.summed("promised"),
        )
        .withColumn(
            "is_enough", 100 * cumulative_lines >= service_level_pct * total_lines
        )
        .groupBy(*lane_keys)
        .agg(
            F.sum("lines").alias("shipment_count"),
            weighted_mean("promised", "lines").alias("avg_promised_days"),
            percent(F.sum("kept"), F.sum("lines")).alias("promise_kept_pct"),
            F.expr("min(days) FILTER (WHERE is_enough) AS advised_days"),
        )
    )


def monthly_trend(shipments: DataFrame) -> DataFrame:
    """Return each carrier's delay rate per order month, with the prior calendar month and rolling 3-month rates."""
    month_window = Window.partitionBy("shipping_mode").orderBy(
        month_index("order_month")
    )

    def rolling_delayed_pct(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return percent(
            F.sum("delayed").over(frame), F.sum("total_shipments").over(frame)
        )

    return (
        with_non_null_columns(
            shipments, order_month=utc_month(parse_order_time("order_date"))
        )
        .filter("shipping_mode IS NOT NULL")
        .groupBy("shipping_mode", "order_month")
        .agg(m.row_count("total_shipments"), m.delayed_count())
        .withColumns(
            {
                "delayed_pct": percent("delayed", "total_shipments"),
                "previous_delayed_pct": rolling_delayed_pct(-1, -1),
                "three_month_delayed_pct": rolling_delayed_pct(-2, 0),
            }
        )
    )


def _aggregate_carrier_routes(shipments: DataFrame) -> DataFrame:
    return (
        shipments.filter(
            "shipping_mode IS NOT NULL AND order_city IS NOT NULL AND customer_city IS NOT NULL"
        )
        .groupBy("shipping_mode", *m.route_key())
        .agg(m.row_count("shipment_count"), m.delayed_count())
        .withColumn("delayed_pct", percent("delayed", "shipment_count"))
    )


def worst_routes(
    shipments: DataFrame, limit: int = 10, min_rows: int = MIN_ROUTE_ROWS
) -> DataFrame:
    """Return each carrier's routes with the highest delay rates, along with its overall delay rate."""
    routes = _aggregate_carrier_routes(shipments)
    carrier_rates = routes.groupBy("shipping_mode").agg(
        percent(F.sum("delayed"), F.sum("shipment_count")).alias("carrier_delayed_pct")
    )
    eligible_routes = routes.filter(f"shipment_count >= {min_rows} AND delayed > 0")
    sort_order = [
        F.desc("delayed_pct"),
        F.desc("shipment_count"),
        "origin_city",
        "destination_city",
    ]
    return (
        top_n_per_group(eligible_routes, ["shipping_mode"], sort_order, limit)
        .join(carrier_rates, "shipping_mode")
        .select(
            "shipping_mode", "list_rank", *routes.columns[1:], "carrier_delayed_pct"
        )
    )


def best_per_route(shipments: DataFrame, min_rows: int = MIN_ROUTE_ROWS) -> DataFrame:
    """Return the carrier with the lowest delay rate and the most used carrier for each multi-carrier route."""
    return (
        _aggregate_carrier_routes(shipments)
        .filter(F.col("shipment_count") >= min_rows)
        .groupBy("origin_city", "destination_city")
        .agg(
            F.expr("int(count(*)) AS candidates"),
            F.expr("min(struct(delayed_pct, -shipment_count, shipping_mode)) AS best"),
            F.expr("min(struct(-shipment_count, shipping_mode, delayed_pct)) AS usual"),
        )
        .filter("candidates > 1")
        .selectExpr(
            "origin_city",
            "destination_city",
            "candidates",
            "best.shipping_mode AS best_carrier",
            "best.delayed_pct AS best_delayed_pct",
            "usual.shipping_mode AS usual_carrier",
            "usual.delayed_pct AS usual_delayed_pct",
        )
    )


def daily_backlog(shipments: DataFrame) -> DataFrame:
    """Return the open (ordered but unshipped) and overdue line counts and the maximum age per carrier and day.

    Lines with the same dates and schedule are pre-aggregated before being exploded into one row per
    open day, so the explode scales with the date range rather than the data volume.
    """
    open_intervals = (
        with_non_null_columns(
            shipments.filter(F.isnotnull("shipping_mode") & ~m.is_canceled()),
            order_day=utc_date(parse_order_time("order_date")),
            shipping_day=utc_date(parse_order_time("shipping_date")),
        )
        .filter("order_day < shipping_day")
        .groupBy(
            "shipping_mode", "order_day", "shipping_day", "days_for_shipment_scheduled"
        )
        .agg(m.row_count("lines"))
    )
    return (
        open_intervals.withColumn(
            "age", F.expr("explode(sequence(0, datediff(shipping_day, order_day) - 1))")
        )
        .groupBy("shipping_mode", F.date_add("order_day", "age").alias("backlog_day"))
        .agg(
            F.sum("lines").alias("open_lines"),
            F.expr(
                "sum(if(age >= days_for_shipment_scheduled, lines, 0)) AS overdue_lines"
            ),
            F.max("age").alias("oldest_age_days"),
        )
    )
