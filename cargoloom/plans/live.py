"""Stateful streaming jobs. Each runs until it has caught up with the topic."""

from pyspark.sql import DataFrame, SparkSession

from cargoloom.operators.events import POSITION_COLUMNS
from cargoloom.schemas import ARRIVAL_ORDER, MESSAGE_ID
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.sources.topics import DUMP_BATCH_LIMIT
from cargoloom.streaming import alerts, consignments, event_time, live_tables, resends
from cargoloom.streaming.runner import Run, finish


def stream_city_totals_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one row of running totals per customer city."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(live_tables.start_city_totals(run))
    return live_tables.city_totals(run.warehouse)


def stream_current_status_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each shipment's latest status; a late-arriving event never overwrites a newer one."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(live_tables.start_current_status(run))
    return live_tables.current_status(run.warehouse)


def stream_sliding_carrier_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each carrier's on-time rate and health badge over six-hour windows that slide hourly."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(live_tables.start_carrier_health(run))
    return live_tables.carrier_health(run.warehouse)


def stream_daily_top_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of each day's six best-selling categories."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(live_tables.start_category_leaderboard(run))
    return live_tables.category_leaderboard(run.warehouse)


def stream_shipment_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize item events into consignments using a 30-minute inactivity gap."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(consignments.start_consignments(run))
    return consignments.consignments(run.warehouse)


def stream_route_baseline_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on incoming order lines whose shipping time far exceeds their route's historical baseline."""
    run = Run(tables.topic(spark, data_dir), Warehouse(spark, out_dir))
    finish(alerts.start_route_alerts(run, tables.shipments(spark, data_dir)))
    return run.warehouse.read(alerts.ROUTE_ALERTS)


def stream_delayed_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_limit: int = DUMP_BATCH_LIMIT,
) -> DataFrame:
    """Emit exactly one alert per delayed shipment, triggered by the first delayed order line received."""
    warehouse = Warehouse(spark, out_dir)
    with tables.topic(spark, data_dir).in_order(ARRIVAL_ORDER, batch_limit) as topic:
        finish(alerts.start_delay_alerts(Run(topic, warehouse)))
    return warehouse.read(alerts.DELAY_ALERTS)


def stream_dedupe_resent_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_limit: int = DUMP_BATCH_LIMIT,
) -> DataFrame:
    """Deduplicate events that were resent within 24 hours."""
    warehouse = Warehouse(spark, out_dir)
    with tables.topic(spark, data_dir).in_order(ARRIVAL_ORDER, batch_limit) as topic:
        finish(resends.start_resend_filter(Run(topic, warehouse)))
    return warehouse.read(resends.CLEAN_EVENTS).select(
        *POSITION_COLUMNS, "shipment_id", "product_name"
    )


def stream_hourly_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_limit: int = DUMP_BATCH_LIMIT,
) -> DataFrame:
    """Emit line counts and sales once per hourly event-time window, allowing events to be two hours late."""
    warehouse = Warehouse(spark, out_dir)
    with tables.topic(spark, data_dir).in_order(ARRIVAL_ORDER, batch_limit) as topic:
        finish(event_time.start_closed_hours(Run(topic, warehouse)))
    return warehouse.read(event_time.CLOSED_HOURS)


def stream_out_of_order_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_limit: int = DUMP_BATCH_LIMIT,
) -> DataFrame:
    """Measure how far out of order events arrive per partition, to help choose a watermark delay."""
    warehouse = Warehouse(spark, out_dir)
    with tables.topic(spark, data_dir).in_order(MESSAGE_ID, batch_limit) as topic:
        finish(event_time.start_disorder_audit(Run(topic, warehouse)))
    return event_time.disorder(warehouse)
