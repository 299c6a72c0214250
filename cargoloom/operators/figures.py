"""Metrics per micro-batch, where a batch is the set of shipment rows with the same inserted_at.

The same functions handle a single streaming batch and a backfill over years of stored batches. Each
average is stored with its sum and count, so downstream rollups weight every row equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite, mean_rounded_to_cents, percent
from cargoloom.functions.times import parse_event_time, utc_hour


def _updated_at() -> Column:
    return F.expr("inserted_at AS updated_at")


def _avg_delivery_days() -> Column:
    return F.try_divide("days_sum", "days_count")


def overall_figures(shipments: DataFrame) -> DataFrame:
    """Aggregate overall metrics per batch.

    Only lines shipped on time count as delivered; delayed may overlap with delivered or in_transit.
    """
    return (
        shipments.groupBy(F.expr("inserted_at AS stats_timestamp"))
        .agg(
            m.row_count("total_shipments"),
            F.count_if(m.is_delivered()).alias("delivered"),
            m.delayed_count(),
            *m.delivery_days_partials(),
        )
        .withColumns(
            {
                "in_transit": F.expr("total_shipments - delivered"),
                "avg_delivery_days": F.coalesce(_avg_delivery_days(), F.lit(0.0)),
                "on_time_delivery_rate": percent("delivered", "total_shipments"),
            }
        )
    )


def carrier_figures(shipments: DataFrame) -> DataFrame:
    """Aggregate metrics per batch and shipping mode. delayed_shipments sums the raw late_delivery_risk values."""
    return (
        shipments.groupBy(_updated_at(), "shipping_mode")
        .agg(
            m.row_count("total_shipments"),
            m.total_sales(),
            F.sum("late_delivery_risk").alias("delayed_shipments"),
            F.count_if(m.is_on_time()).alias("on_time_shipments"),
            *m.delivery_days_partials(),
        )
        .withColumns(
            {
                "avg_delivery_days": _avg_delivery_days(),
                "late_rate": percent("delayed_shipments", "total_shipments"),
                "on_time_rate": percent("on_time_shipments", "total_shipments"),
            }
        )
    )


def category_figures(shipments: DataFrame) -> DataFrame:
    """Aggregate metrics per batch and product category. avg_price is per line, not per unit, rounded to cents."""
    return (
        shipments.groupBy(_updated_at(), "category_name")
        .agg(
            m.row_count("total_shipments"),
            m.total_sales(),
            mean_rounded_to_cents("product_price").alias("avg_price"),
            *m.sum_and_count("order_item_quantity", "quantity"),
            *m.sum_and_count(finite("product_price"), "price"),
        )
        .withColumn("avg_quantity", F.try_divide("quantity_sum", "quantity_count"))
    )


def city_figures(shipments: DataFrame) -> DataFrame:
    """Aggregate metrics per batch and customer city."""
    return (
        shipments.groupBy(_updated_at(), *m.city_key())
        .agg(
            m.row_count("total_shipments"), m.total_sales(), *m.delivery_days_partials()
        )
        .withColumn("avg_delivery_days", _avg_delivery_days())
    )


def route_figures(shipments: DataFrame) -> DataFrame:
    """Aggregate metrics per batch and route."""
    return (
        shipments.groupBy(_updated_at(), *m.route_key())
        .agg(
            m.row_count("shipment_count"), m.total_sales(), *m.delivery_days_partials()
        )
        .withColumn("avg_delivery_days", _avg_delivery_days())
    )


def hourly_figures(
    shipments: DataFrame, clocks: tuple[str, ...] = ("processing",)
) -> DataFrame:
    """Aggregate metrics per batch and UTC hour for each time basis in `clocks`.

    'processing' uses the insertion time. 'event' uses the producer's event time and excludes rows without one.
    """
    timestamps = {
        "processing": F.col("inserted_at"),
        "event": parse_event_time("event_timestamp"),
    }
    hour_buckets = [
        F.struct(
            F.lit(basis).alias("time_basis"),
            utc_hour(timestamps[basis]).alias("hour_timestamp"),
        )
        for basis in clocks
    ]
    return (
        shipments.select(
            F.inline(F.array(*hour_buckets)),
            F.expr("inserted_at AS created_at"),
            "sales",
        )
        .filter("hour_timestamp IS NOT NULL")
        .groupBy("time_basis", "created_at", "hour_timestamp")
        .agg(m.row_count("shipment_count"), m.total_sales())
    )


def delayed_lines(shipments: DataFrame) -> DataFrame:
    """Return the lines flagged as late. delay_days is the total shipping time; days_late is the time past schedule."""
    return shipments.filter(m.is_late()).withColumns(
        {
            "customer_name": F.col("customer_fname"),
            "delay_days": F.col("days_for_shipping_real"),
            "days_late": m.days_late(),
            "detected_at": F.col("inserted_at"),
        }
    )
