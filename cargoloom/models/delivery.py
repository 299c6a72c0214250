"""Predict at order time whether a line will be late and how many days it will take to ship.

Both models use only the carrier, scheduled days, origin country, and order weekday and month
as features. Input rows must have an order_day column, which may be null.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.times import parse_order_time, utc_date
from cargoloom.models.linear import Predictor
from cargoloom.operators.rows import with_non_null_columns
from cargoloom.operators.skew import Lookup

INPUT_FIELDS = (
    "shipping_mode",
    "days_for_shipment_scheduled",
    "order_country",
    "order_date",
)


def order_day() -> Column:
    """Return the UTC date of order_date, or null if it cannot be parsed."""
    return utc_date(parse_order_time("order_date"))


def context_features() -> dict[str, Column]:
    """Return the carrier-independent features (origin, weekday and month) as string columns."""
    return {
        "origin": F.col("order_country"),
        "weekday": F.expr("string(dayofweek(order_day))"),
        "month": F.expr("string(month(order_day))"),
    }


def _build_features() -> dict[str, Column]:
    context = context_features()
    return {
        "carrier": F.col("shipping_mode"),
        "schedule": F.expr("string(days_for_shipment_scheduled)"),
        **context,
        **{
            f"carrier_{name}": F.concat_ws("|", "shipping_mode", value)
            for name, value in context.items()
        },
    }


LATE_RISK_PREDICTOR = Predictor(
    output="late_probability",
    label="CASE WHEN late_delivery_risk IN (0, 1) THEN late_delivery_risk = 1 END",
    is_probability=True,
    traits=_build_features,
)
SHIPPING_DAYS_PREDICTOR = Predictor(
    output="predicted_days",
    label="CASE WHEN days_for_shipping_real >= 0 THEN days_for_shipping_real END",
    is_probability=False,
    traits=_build_features,
)


def split_by_order_day(
    shipments: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training (ordered before `cutoff_date`) and holdout sets, dropping rows with unparseable dates."""
    dated = with_non_null_columns(shipments, order_day=order_day())
    is_before_cutoff = F.expr(f"order_day < DATE '{cutoff_date}'")
    return dated.filter(is_before_cutoff), dated.filter(~is_before_cutoff)


def with_baseline_days(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add baseline_days: the carrier's mean days in `history`, or the global mean for a null or unseen carrier."""
    carrier_lookup = Lookup(
        history.groupBy("shipping_mode").agg(*m.delivery_days_partials()),
        ["shipping_mode"],
    )
    global_mean = carrier_lookup.rows.agg(
        F.try_divide(F.sum("days_sum"), F.sum("days_count"))
    ).first()[0]
    baseline = F.coalesce(
        F.try_divide("days_sum", "days_count"), F.lit(global_mean)
    ).alias("baseline_days")
    return carrier_lookup.join(lines, spread_by=["record_id"], how="left").select(
        *lines.columns, baseline
    )
