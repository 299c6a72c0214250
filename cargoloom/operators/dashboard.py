"""Build all seven dashboard panels as a single table of labelled metrics."""

from collections.abc import Callable
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.times import utc_hour, format_utc
from cargoloom.operators import reports
from cargoloom.operators.batch_tables import DELAYED_SHIPMENTS
from cargoloom.operators.ranking import top_n

PANEL_LINES = 10

_HOUR_LABEL = "yyyy-MM-dd HH"
_SALT_BUCKETS = 256


def panels(read: Callable[[str], DataFrame]) -> DataFrame:
    """Build the dashboard rows, with columns panel, list_rank, label and metric.

    `read` loads a table by name. It should provide a consistent snapshot across tables, like `ingest_snapshot_reader`.
    """
    category_sales = (
        read("category_analytics")
        .groupBy("category_name")
        .agg(F.coalesce(F.round(F.sum("total_sales"), 2), F.lit(0.0)).alias("sales"))
    )
    top_categories = top_n(
        category_sales, [F.desc("sales"), "category_name"], reports.CHART_CATEGORIES
    )
    latest_stats = reports.latest_stats(read("shipment_stats")).withColumn(
        "list_rank", F.lit(1)
    )
    hourly = reports.hourly_series(read("hourly_shipments"))
    recent = reports.recent_shipments(read("shipments"), PANEL_LINES)
    panel_dfs = [
        _build_panel(
            "stats", latest_stats, F.lit("total_shipments"), "total_shipments"
        ),
        _build_panel(
            "carriers",
            reports.carriers(read("carrier_performance")),
            "carrier_name",
            "total_shipments",
        ),
        _build_panel("categories", top_categories, "category_name", "sales"),
        _build_panel(
            "cities", reports.cities(read("city_stats")), "city_name", "total_shipments"
        ),
        _build_panel(
            "hourly",
            hourly,
            format_utc("hour_timestamp", _HOUR_LABEL),
            "shipment_count",
        ),
        _build_panel("recent", recent, "shipment_id", "late_delivery_risk"),
        _build_panel(
            "delayed",
            reports.longest_delays(read("delayed_shipments"), PANEL_LINES),
            "shipment_id",
            "delay_days",
        ),
    ]
    return reduce(DataFrame.union, panel_dfs)


def build_panels_from_shipments(shipments: DataFrame) -> DataFrame:
    """Build the same rows as `panels` directly from shipments, with one scan for all totals and one per top-N list."""
    lines = shipments.select(
        "inserted_at", "record_id", "shipment_id", "late_delivery_risk"
    )
    recent = top_n(lines, [F.desc("inserted_at"), F.desc("record_id")], PANEL_LINES)
    delayed = reports.longest_delays(
        DELAYED_SHIPMENTS.rows(shipments).filter("shipment_id IS NOT NULL"), PANEL_LINES
    )
    return (
        _rank_panel_entries(_aggregate_panel_totals(shipments))
        .union(_build_panel("recent", recent, "shipment_id", "late_delivery_risk"))
        .union(_build_panel("delayed", delayed, "shipment_id", "delay_days"))
    )


def _aggregate_panel_totals(shipments: DataFrame) -> DataFrame:
    """Compute candidate rows for the five aggregate panels. `time_order` is the sort key for stats and hourly."""
    grouping_sets = {
        "stats": ["inserted_at"],
        "carriers": ["shipping_mode"],
        "categories": ["category_name"],
        "cities": ["customer_city", "customer_state", "customer_country"],
        "hourly": ["hour"],
    }
    panel = F.coalesce(
        *[
            F.when(F.isnotnull(columns[0]), name)
            for name, columns in grouping_sets.items()
        ]
    )
    label = F.coalesce(
        "shipping_mode",
        "category_name",
        "customer_city",
        format_utc("hour", _HOUR_LABEL),
    )
    totals = (
        shipments.withColumn("hour", utc_hour("inserted_at"))
        .groupingSets(list(grouping_sets.values()), *chain(*grouping_sets.values()))
        .agg(m.row_count("lines"), m.total_sales())
        .select(
            panel.alias("panel"),
            F.coalesce(label, F.lit("total_shipments")).alias("label"),
            F.expr(
                "if(category_name IS NULL, lines, zeroifnull(round(total_sales, 2))) AS metric"
            ),
            F.expr(
                "coalesce(-unix_micros(inserted_at), unix_micros(hour)) AS time_order"
            ),
        )
    )
    default_stats = shipments.sparkSession.sql(
        "SELECT 'stats', 'total_shipments', 0D, bigint(NULL)"
    )
    return totals.filter("panel IS NOT NULL").union(default_stats)


def _rank_panel_entries(candidates: DataFrame) -> DataFrame:
    """Return the top entries per panel. Ranks within salted buckets first, so no single task receives all cities."""
    order_by = [F.asc_nulls_last("time_order"), F.desc("metric"), "label"]
    limits = f"map('stats', 1, 'categories', {reports.CHART_CATEGORIES}, 'cities', {reports.TOP_CITIES})"
    for keys in (["panel", F.hash("label", "time_order") % _SALT_BUCKETS], ["panel"]):
        ranked = candidates.withColumn(
            "list_rank",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        candidates = ranked.filter(f"list_rank <= coalesce({limits}[panel], list_rank)")
    return candidates.select("panel", "list_rank", "label", "metric")


def _build_panel(
    name: str, entries: DataFrame, label: Column | str, metric: str
) -> DataFrame:
    panel_df = entries.select(
        F.lit(name), "list_rank", label, F.expr(f"double({metric})")
    )
    return panel_df.toDF("panel", "list_rank", "label", "metric")
