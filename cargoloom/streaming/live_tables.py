"""Incrementally updated tables: city totals, shipment status, carrier health and a daily leaderboard.

Each batch is aggregated independently and upserted into a `KeyedTable`. The tables are the only state,
so no watermark is needed and late data is never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import percent
from cargoloom.functions.times import parse_event_time, utc_date, utc_hour
from cargoloom.operators.ranking import order_by_sales, top_n_per_group
from cargoloom.operators.reports import CHART_CATEGORIES
from cargoloom.schemas import ARRIVAL_ORDER
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.streaming.keyed import KeyedTable
from cargoloom.streaming.progress import Progress, read_committed_table
from cargoloom.streaming.runner import MicroBatch, Run, for_new_events

CITY_TOTALS = KeyedTable(
    "city_totals",
    key=("city_name", "state", "country"),
    summed=("total_shipments", "delayed", "total_sales", "days_sum", "days_count"),
    greatest=("last_message_at",),
)
CURRENT_STATUS = KeyedTable(
    "current_status",
    key=("shipment_id",),
    summed=("events_seen",),
    greatest=("latest",),
)
CARRIER_HEALTH = KeyedTable(
    "carrier_health",
    key=("window_start", "shipping_mode"),
    summed=("total_shipments", "delayed", "punctual"),
)
DAILY_CATEGORIES = KeyedTable(
    "daily_categories",
    key=("arrival_day", "category_name"),
    summed=("total_shipments", "total_sales"),
)
LEADERBOARD = "category_leaderboard"

_CITY_FIELDS = ("customer_city", "customer_state", "customer_country")
_STATUS_FIELDS = (
    "delivery_status",
    "shipping_mode",
    "days_for_shipping_real",
    "late_delivery_risk",
)


def start_city_totals(run: Run) -> StreamingQuery:
    """Maintain running totals per customer city; read them with `city_totals`."""

    def upsert_batch(batch: MicroBatch) -> None:
        by_city = batch.rows.filter("customer_city IS NOT NULL").groupBy(*m.city_key())
        updates = by_city.agg(
            m.row_count("total_shipments"),
            m.delayed_count(),
            m.total_sales(),
            *m.delivery_days_partials(),
            F.max("kafka_timestamp").alias("last_message_at"),
        )
        CITY_TOTALS.upsert(batch, updates)

    fields = (*_CITY_FIELDS, "late_delivery_risk", "sales", "days_for_shipping_real")
    return for_new_events(run, CITY_TOTALS.name, fields, upsert_batch)


def city_totals(warehouse: Warehouse) -> DataFrame:
    """Return each customer city's line count, delayed count, sales, mean shipping days and latest arrival time."""
    return read_committed_table(warehouse, CITY_TOTALS.name).select(
        *CITY_TOTALS.key,
        "total_shipments",
        "delayed",
        "total_sales",
        F.try_divide("days_sum", "days_count").alias("avg_delivery_days"),
        "last_message_at",
    )


def start_current_status(run: Run) -> StreamingQuery:
    """Maintain each shipment's latest status by event time; read it with `current_status`.

    The row stores the latest event's time and position, so a late-arriving older event cannot overwrite it.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        version = F.struct(
            parse_event_time("event_timestamp").alias("event_time"),
            *ARRIVAL_ORDER,
            *_STATUS_FIELDS,
        )
        by_shipment = batch.rows.filter("shipment_id IS NOT NULL").groupBy(
            "shipment_id"
        )
        CURRENT_STATUS.upsert(
            batch,
            by_shipment.agg(m.row_count("events_seen"), F.max(version).alias("latest")),
        )

    return for_new_events(
        run,
        CURRENT_STATUS.name,
        ("shipment_id", "event_timestamp", *_STATUS_FIELDS),
        upsert_batch,
    )


def current_status(warehouse: Warehouse) -> DataFrame:
    """Return each shipment's latest known status and event count."""
    latest_cols = [f"latest.{name}" for name in ("event_time", *_STATUS_FIELDS)]
    return read_committed_table(warehouse, CURRENT_STATUS.name).select(
        "shipment_id", *latest_cols, "events_seen"
    )


def start_carrier_health(run: Run, window_hours: int = 6) -> StreamingQuery:
    """Maintain per-carrier counts over arrival-time windows that slide hourly; read them with `carrier_health`.

    Messages are pre-aggregated by hour, so only the hourly counts are expanded into the overlapping windows.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        updates = (
            batch.rows.filter("shipping_mode IS NOT NULL")
            .groupBy(utc_hour("kafka_timestamp").alias("hour"), "shipping_mode")
            .agg(
                m.row_count("total_shipments"),
                m.delayed_count(),
                F.count_if(m.is_on_time()).alias("punctual"),
            )
            .withColumn(
                "window_start",
                F.window("hour", f"{window_hours} hours", "1 hour")["start"],
            )
            .groupBy(*CARRIER_HEALTH.key)
            .agg(*m.summed(*CARRIER_HEALTH.summed))
        )
        CARRIER_HEALTH.upsert(batch, updates)

    return for_new_events(
        run, CARRIER_HEALTH.name, ("shipping_mode", "late_delivery_risk"), upsert_batch
    )


def carrier_health(warehouse: Warehouse) -> DataFrame:
    """Return the line count, delayed count, on-time rate and badge for each window and carrier."""
    counts = read_committed_table(warehouse, CARRIER_HEALTH.name)
    rates = counts.withColumn("on_time_rate", percent("punctual", "total_shipments"))
    return rates.select(
        *CARRIER_HEALTH.key,
        "total_shipments",
        "delayed",
        "on_time_rate",
        m.carrier_badge(),
    )


def start_category_leaderboard(
    run: Run, limit: int = CHART_CATEGORIES
) -> StreamingQuery:
    """Write each arrival day's top categories by sales after every batch; read them with `category_leaderboard`.

    Totals are maintained for all categories, so one that re-enters the top N still has its full totals.
    """

    def update_leaderboard(batch: MicroBatch) -> None:
        sales = batch.rows.filter("category_name IS NOT NULL")
        by_day_and_category = sales.groupBy(
            utc_date("kafka_timestamp").alias("arrival_day"), "category_name"
        )
        DAILY_CATEGORIES.upsert(
            batch,
            by_day_and_category.agg(m.row_count("total_shipments"), m.total_sales()),
        )
        totals = batch.warehouse.read(DAILY_CATEGORIES.name)
        leaderboard = top_n_per_group(
            totals, ["arrival_day"], order_by_sales("category_name"), limit
        )
        batch.keep(
            LEADERBOARD,
            leaderboard.select(
                "arrival_day", "list_rank", "category_name", *DAILY_CATEGORIES.summed
            ),
        )

    return for_new_events(
        run, LEADERBOARD, ("category_name", "sales"), update_leaderboard
    )


def category_leaderboard(warehouse: Warehouse) -> DataFrame:
    """Return the leaderboard as of the last committed batch."""
    return warehouse.read_batches(
        LEADERBOARD, [Progress(warehouse, LEADERBOARD).finished]
    )
