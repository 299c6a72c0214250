"""Forecast ordered units per category from category seasonality and overall business growth."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.functions.times import month_index, utc_date
from cargoloom.session import cut_lineage

# Weight of a historical month, indexed by its calendar-month offset from the forecast month (0 to 11).
# Adjacent months smooth out noise, and the small remaining weights support histories shorter than a year.
_SEASON_WEIGHTS = (1.0, 0.4, *[0.001] * 9, 0.4)


def forecast_units(
    order_lines: DataFrame, start_month: date, horizon_months: int = 3
) -> DataFrame:
    """Return forecast, baseline (historical monthly mean) and actual units per category and forecast month.

    Only orders before `start_month` are used for training. Each forecast is a seasonally weighted
    mean of the category's historical months, adjusted for the growth since each month.
    Months are indexed relative to `start_month`, so historical months are negative.
    """
    start_date = F.expr(f"DATE '{start_month.replace(day=1)}'")
    monthly_units = cut_lineage(
        order_lines.filter(
            "category_id IS NOT NULL AND order_date IS NOT NULL AND order_item_quantity > 0"
        )
        .groupBy(
            "category_id",
            (month_index(utc_date("order_date")) - month_index(start_date)).alias(
                "month"
            ),
        )
        .agg(F.sum("order_item_quantity").alias("units"))
    )
    totals = dict(
        monthly_units.filter("month < 0").groupBy("month").sum("units").collect()
    )
    history_months = range(min(totals, default=-1), 0)
    growth = yearly_growth([totals.get(month, 0) for month in history_months])
    # Months without orders have no rows but still count, so sum the weights over every calendar month.
    normalizers = [
        sum(
            _SEASON_WEIGHTS[(step - month) % 12] * growth ** ((month - step) / 12)
            for month in history_months
        )
        for step in range(horizon_months)
    ]
    past_units = F.when(F.col("month") < 0, F.col("units"))
    weight = F.get(F.lit(list(_SEASON_WEIGHTS)), F.expr("pmod(ahead - month, 12)"))
    return (
        monthly_units.select(
            "*", F.posexplode(F.lit(normalizers)).alias("ahead", "scale")
        )
        .groupBy(
            "category_id", F.add_months(start_date, "ahead").alias("forecast_month")
        )
        .agg(
            F.expr("sum(if(month = ahead, units, 0)) AS actual_units"),
            (F.sum(past_units) / len(history_months)).alias("baseline_units"),
            F.sum(past_units * weight / F.col("scale")).alias("forecast_units"),
        )
        .filter("baseline_units IS NOT NULL")
    )


def yearly_growth(monthly_totals: list[int]) -> float:
    """Return the year-over-year growth factor over the last 12 months with orders in both years, or 1 if none."""
    pairs = [
        (prior, current)
        for prior, current in zip(monthly_totals, monthly_totals[12:])
        if prior and current
    ][-12:]
    return (
        sum(current for _, current in pairs) / sum(prior for prior, _ in pairs)
        if pairs
        else 1.0
    )
