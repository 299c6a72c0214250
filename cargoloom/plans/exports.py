"""Jobs that validate, load and publish CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from cargoloom.maintenance import orders
from cargoloom.operators import events, reports
from cargoloom.operators.batch_tables import CARRIER_PERFORMANCE
from cargoloom.operators.exports import Exports, rejected_events
from cargoloom.schemas import EVENT_FIELDS
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.streaming.ingest import Sinks, start_ingest
from cargoloom.streaming.replay import Publisher, warehouse_topic
from cargoloom.streaming.runner import Run, finish


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing headers per export file that would make event fields silently fall back to defaults."""
    return Exports(tables.exports(spark, data_dir).lines()).header_check()


def export_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine export lines that cannot be parsed as events, with a rejection reason so they can be fixed."""
    rejected = rejected_events(
        Exports(tables.exports(spark, data_dir).lines()).events()
    )
    return Warehouse(spark, out_dir).replace("export_quarantine", rejected)


def load_order_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exports of any layout into one typed table with all order fields."""
    return orders.load_exports(
        Warehouse(spark, out_dir), tables.exports(spark, data_dir).lines()
    )


def upsert_order_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert exported lines into the order dataset, keeping the latest version, and return each line's outcome."""
    order_lines = tables.order_lines(spark, data_dir)
    export_lines = tables.exports(spark, data_dir).lines()
    merged = orders.upsert_exports(Warehouse(spark, out_dir), order_lines, export_lines)
    return merged.select(
        "order_item_id",
        "outcome",
        "days_for_shipping_real",
        "delivery_status",
        "sales",
        "file_name",
    )


def replay_exports_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all exports as JSON events to a folder topic, and return the events read back from it."""
    warehouse = Warehouse(spark, out_dir)
    topic = warehouse_topic(warehouse)
    Publisher(tables.exports(spark, data_dir), topic, warehouse).publish_all()
    return events.good_events(topic.read()).select(*EVENT_FIELDS)


def exports_to_carrier_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish exports, ingest them into the warehouse, and build the carrier report."""
    warehouse = Warehouse(spark, out_dir)
    topic = warehouse_topic(warehouse)
    Publisher(tables.exports(spark, data_dir), topic, warehouse).publish_all()
    finish(
        start_ingest(
            Run(topic, warehouse), Sinks(tables=[CARRIER_PERFORMANCE], raw_events=False)
        )
    )
    return reports.carriers(warehouse.read(CARRIER_PERFORMANCE.name)).select(
        "carrier_name",
        "total_shipments",
        "avg_delivery_days",
        "delayed_shipments",
        "late_rate",
        "list_rank",
    )
