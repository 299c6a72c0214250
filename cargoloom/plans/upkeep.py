"""Maintenance jobs that repair and reorganize stored shipments. Input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.maintenance import copies, layout, resend
from cargoloom.maintenance.catch_up import catch_up
from cargoloom.operators import events, star
from cargoloom.operators.batch_tables import CATEGORY_ANALYTICS
from cargoloom.operators.skew import repartition_if_needed
from cargoloom.schemas import EVENT_FIELDS
from cargoloom.session import new_folder, scratch_table
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables
from cargoloom.sources.topics import FolderTopic, Topic


def dedupe_replayed_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates caused by retries and replays, keeping the first row for each event."""
    deduped = copies.deduplicate_shipments(
        Warehouse(spark, out_dir), tables.shipments_with_origin(spark, data_dir)
    )
    return deduped.select(
        "record_id", "shipment_id", "inserted_at", "copies", "last_inserted_at"
    )


def merge_topic_into_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill topic events missing from the shipments table and count inserted rows per shipping mode."""
    shipments = tables.shipments_with_origin(spark, data_dir)
    messages = tables.topic(spark, data_dir).read()
    merged = catch_up(Warehouse(spark, out_dir), shipments, messages)
    return merged.groupBy("shipping_mode").agg(
        F.count_if(~F.col("is_inserted")).alias("rows_before"),
        F.count_if("is_inserted").alias("rows_inserted"),
        m.row_count("rows_after"),
        m.total_sales(),
    )


def resend_missing_orders(
    spark: SparkSession, data_dir: str, topic: Topic | str | None = None
) -> DataFrame:
    """Publish each order missing from the shipments table once, and count the lines sent per order."""
    order_lines = tables.order_lines(spark, data_dir)
    shipments = tables.shipments(spark, data_dir)
    messages = resend.resend_lost_orders(_topic(spark, topic), order_lines, shipments)
    resent_events = events.good_events(messages, ("order_id", "sales"))
    return resent_events.groupBy("order_id").agg(
        m.row_count("resent_lines"), m.total_sales()
    )


def rebuild_serving_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the mode, category, city and route tables from deduplicated shipments and report the corrections."""
    return copies.rebuild_tables(
        Warehouse(spark, out_dir), tables.shipments_with_origin(spark, data_dir)
    )


def compact_category_partials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact per-batch category aggregates into daily rows, preserving exact totals and means."""
    warehouse = Warehouse(spark, out_dir)
    batch_aggregates = CATEGORY_ANALYTICS.rows(
        tables.shipments(spark, data_dir)
    ).filter("category_name IS NOT NULL")
    warehouse.replace(
        layout.CATEGORY_PARTIALS_TABLE, layout.category_partials(batch_aggregates)
    )
    return layout.compact_partials(warehouse)


def shipments_by_order_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite shipments with parsed timestamps, partitioned by order month, and summarize each partition."""
    partitioned = layout.write_by_order_month(
        Warehouse(spark, out_dir), tables.shipments(spark, data_dir)
    )
    return partitioned.groupBy("order_month").agg(
        m.row_count("row_count"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
        F.max("shipped_at").alias("last_shipped_at"),
        F.max("event_at").alias("last_event_at"),
        F.count_if(F.isnull("shipped_at")).alias("unreadable_shipping_dates"),
        F.count_if(F.isnull("event_at")).alias("unreadable_event_times"),
    )


def order_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split orders into a fact table and four consistent dimensions, and return facts joined to dimension names."""
    lines = scratch_table(
        star.deduplicate_order_lines(tables.order_lines(spark, data_dir))
    )
    star_tables = Warehouse(spark, out_dir).replace_all(star.split(lines))
    dim_keys = [dimension.key for dimension in star.DIMENSIONS.values()]
    attrs = (
        "customer_lname",
        "customer_segment",
        "product_name",
        "category_name",
        "department_name",
    )
    return star.join_dimensions(star_tables, *attrs).select(
        "order_item_id", "order_id", *dim_keys, "sales", *attrs
    )


def republish_shipments_as_json(
    spark: SparkSession, data_dir: str, topic: Topic | str | None = None
) -> DataFrame:
    """Republish each stored shipment to a topic once and return the decoded messages."""
    shipments = repartition_if_needed(
        tables.shipments_with_origin(spark, data_dir), by=["record_id"]
    )
    return events.decode(resend.republish(_topic(spark, topic), shipments)).select(
        "record_id",
        F.col("raw_value").cast("string").alias("message"),
        F.expr(" + ".join(f"int({name} IS NULL)" for name in EVENT_FIELDS)).alias(
            "null_fields"
        ),
        "shipment_id",
        "product_name",
        "customer_city",
        "order_item_quantity",
        "sales",
    )


def _topic(spark: SparkSession, topic: Topic | str | None) -> Topic:
    """Return a topic unchanged, wrap a path in a FolderTopic, or create a new FolderTopic if neither is given."""
    return (
        FolderTopic(spark, topic or new_folder(spark, "topic"))
        if isinstance(topic, str | None)
        else topic
    )
