"""Data quality checks for the source topic and the ingested data."""

from pyspark.sql import DataFrame, SparkSession

from cargoloom.operators import monitoring, orders, quality
from cargoloom.session import cached
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources import tables


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges per topic partition, exposing data loss that consumers silently ignore."""
    return monitoring.find_offset_gaps(tables.topic(spark, data_dir).read())


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer outages and spikes by comparing hourly message volume with the preceding day."""
    return monitoring.detect_volume_anomalies(tables.topic(spark, data_dir).read())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed payload keys and value types with the event schema, and report when each was first seen."""
    return monitoring.payload_drift(tables.topic(spark, data_dir).read())


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per hour: batch sizes and the lag from event time to ingestion."""
    return monitoring.ingest_lag(tables.shipments(spark, data_dir))


def shipment_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, placeholders, cardinality and range of every event field."""
    return quality.field_profile(tables.shipments(spark, data_dir))


def shipment_quality_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rows that violate data dictionary or consistency rules, and return counts per rule."""
    with cached(quality.evaluate_rules(tables.shipments(spark, data_dir))) as results:
        outputs = {
            "rule_violations": quality.rule_violations(results),
            "rule_counts": quality.rule_summary(results),
        }
        return Warehouse(spark, out_dir).replace_all(outputs)["rule_counts"]


def serving_constraint_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write stored values that would violate the serving tables' required-key or length constraints."""
    violations = quality.constraint_violations(tables.shipments(spark, data_dir))
    return Warehouse(spark, out_dir).replace("constraint_violations", violations)


def reconcile_orders_with_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write orders whose lines are missing or duplicated in the shipment detail table."""
    mismatches = orders.find_count_mismatches(
        tables.order_lines(spark, data_dir), tables.shipments(spark, data_dir)
    )
    return Warehouse(spark, out_dir).replace("order_discrepancies", mismatches)


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery status changes in resent order lines, by previous and new status."""
    return quality.status_corrections(tables.shipments(spark, data_dir))
