"""Customer analytics: shipment-level summaries, late-order streaks and RFM segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite
from cargoloom.functions.times import utc_date
from cargoloom.operators.events import identifying_columns
from cargoloom.operators.skew import Lookup, running_total
from cargoloom.session import scratch_table

_SCORED_MEASURES = {
    "recency_score": "last_day",
    "frequency_score": "order_count",
    "spend_score": "net_sales",
}


def shipment_summary(shipments: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them to one row per shipment ID."""
    return (
        shipments.filter("shipment_id IS NOT NULL")
        .select(*identifying_columns(shipments))
        .distinct()
        .groupBy("shipment_id")
        .agg(
            m.row_count("item_events"),
            F.count_distinct("product_name").alias("distinct_products"),
            F.count_distinct("shipping_mode").alias("distinct_carriers"),
            F.sum("order_item_quantity").alias("units"),
            m.total_sales(),
            F.max("days_for_shipping_real").alias("slowest_days"),
            F.bool_or(m.is_late()).alias("any_late"),
            F.bool_and(m.is_delivered()).alias("all_on_time"),
        )
    )


def late_streaks(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find each customer's streaks of at least `min_orders` consecutive late orders.

    Uses gaps and islands: late orders preceded by the same number of on-time orders form one streak.
    That count uses `running_total`, so skewed customers such as resellers are spread across many tasks.
    """
    orders = (
        order_lines.filter(
            "customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            (~F.bool_or(m.is_late())).cast("int").alias("punctual"),
        )
    )
    return (
        running_total(orders, ["customer_id"], ["ordered_at", "order_id"], "punctual")
        .filter("punctual = 0")
        .groupBy("customer_id", "running", "total")
        .agg(
            F.min(F.struct("ordered_at", "order_id")).alias("first"),
            m.row_count("late_orders"),
            F.max("ordered_at").alias("ended_at"),
        )
        .filter(F.col("late_orders") >= min_orders)
        .selectExpr(
            "customer_id",
            "first.order_id AS first_order_id",
            "late_orders",
            "first.ordered_at AS started_at",
            "ended_at",
            "running = total AS is_ongoing",
        )
    )


def value_segments(order_lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count, late orders, net sales and RFM scores from 1 to 5.

    Scores are quintiles based on the share of customers with a strictly lower value, so ties get the
    same score. A `running_total` over the distinct values avoids ranking all customers in one task.
    Duplicate order lines count once, using their maximum amount rounded to cents.
    """
    customers = scratch_table(
        order_lines.filter(
            "customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("customer_id", "order_id", "order_item_id")
        .agg(
            F.max(F.unix_date(utc_date("order_date"))).alias("day"),
            F.bool_or(m.is_late()).alias("is_late"),
            F.max(finite("order_item_total")).alias("amount"),
        )
        .withColumn("in_cents", F.col("amount").try_cast("decimal(24, 2)"))
        .groupBy("customer_id", "order_id")
        .agg(
            F.max("day").alias("day"),
            F.bool_or("is_late").alias("is_late"),
            *m.summed("in_cents"),
            F.expr("sum(amount) FILTER (WHERE in_cents IS NULL) AS beyond_cents"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            m.row_count("order_count"),
            F.count_if("is_late").alias("late_orders"),
            F.expr(
                "double(zeroifnull(sum(in_cents))) + zeroifnull(sum(beyond_cents)) AS net_sales"
            ),
        )
    )
    scored = customers.withColumn(
        "recency_days", customers.agg(F.max("last_day")).scalar() - F.col("last_day")
    )
    for score, measure in _SCORED_MEASURES.items():
        cumulative_counts = running_total(
            customers.groupBy(measure).count(), [], [measure], "count"
        )
        scores = cumulative_counts.select(
            measure, F.expr(f"int(1 + 5 * (running - count) DIV total) AS {score}")
        )
        scored = Lookup(scores, [measure]).join(scored, spread_by=["customer_id"])
    metric_columns = (
        "recency_days",
        "order_count",
        "late_orders",
        "net_sales",
        *_SCORED_MEASURES,
    )
    return scored.select(
        "customer_id",
        *metric_columns,
        F.concat(*_SCORED_MEASURES).alias("value_segment"),
    )
