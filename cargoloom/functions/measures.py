"""Measure definitions shared by tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.functions.numbers import finite
from cargoloom.schemas import CANCELED, ON_TIME

GOOD_ON_TIME_RATE = 80


def is_late() -> Column:
    """Return whether the order line is flagged late. False for any flag other than 1, including null."""
    return F.expr("late_delivery_risk <=> 1")


def is_on_time() -> Column:
    """Return whether the order line is flagged on time. An invalid flag counts as neither late nor on time."""
    return F.expr("late_delivery_risk <=> 0")


def is_delivered() -> Column:
    """Return whether the KPIs count the order line as delivered. All other lines count as in transit."""
    return F.equal_null("delivery_status", F.lit(ON_TIME))


def is_canceled() -> Column:
    """Return whether the order line's shipment was canceled."""
    return F.equal_null("delivery_status", F.lit(CANCELED))


def days_late() -> Column:
    """Return actual minus scheduled shipping days, which is negative for early shipments."""
    return F.expr("bigint(days_for_shipping_real) - days_for_shipment_scheduled").alias(
        "days_late"
    )


def row_count(alias: str) -> Column:
    """Count rows, naming the result `alias`."""
    return F.expr(f"count(*) AS {alias}")


def delayed_count() -> Column:
    """Count the order lines flagged late."""
    return F.count_if(is_late()).alias("delayed")


def total_sales() -> Column:
    """Sum the finite sales values, returning null if there are none."""
    return F.sum(finite("sales")).alias("total_sales")


def summed(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Used to roll up pre-aggregated totals."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def sum_and_count(value: Column | str, prefix: str) -> list[Column]:
    """Return the partial aggregates of a mean (sum and count), which unlike the mean can be re-aggregated."""
    return [
        F.sum(value).alias(f"{prefix}_sum"),
        F.count(value).alias(f"{prefix}_count"),
    ]


def delivery_days_partials() -> list[Column]:
    """Return the days_sum and days_count partial aggregates of actual shipping days."""
    return sum_and_count("days_for_shipping_real", "days")


def city_key() -> list[Column]:
    """Return the key columns for a customer's city, including state and country because city names are not unique."""
    return [
        F.expr("customer_city AS city_name"),
        F.expr("customer_state AS state"),
        F.expr("customer_country AS country"),
    ]


def route_key() -> list[Column]:
    """Return the key columns for a route: the order city as origin and the customer city as destination."""
    return [
        F.expr("order_city AS origin_city"),
        F.expr("customer_city AS destination_city"),
    ]


def carrier_badge() -> Column:
    """Return the dashboard badge colour based on a row's on_time_rate."""
    return (
        F.when(F.col("on_time_rate") > GOOD_ON_TIME_RATE, "success")
        .otherwise("warning")
        .alias("badge")
    )


def shipment_badge() -> Column:
    """Return the dashboard badge colour for an order line: "danger" for any nonzero late flag, otherwise "success"."""
    return (
        F.when(F.col("late_delivery_risk") != 0, "danger")
        .otherwise("success")
        .alias("badge")
    )
