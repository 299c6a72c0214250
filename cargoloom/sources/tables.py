"""Readers for the four input tables in a data directory, each a Parquet file or directory.

A warehouse containing tables with the same names can also be used as a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cargoloom.files import Folder
from cargoloom.schemas import ORDER_FIELDS, ORIGIN, SHIPMENT_FIELDS, to_ddl
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.sources.exports import ExportLinesTable
from cargoloom.sources.topics import FolderTopic


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored shipment events."""
    return (
        spark.read.schema(to_ddl(SHIPMENT_FIELDS))
        .parquet(_resolve_table_path(spark, data_dir, "shipments"))
        .drop("batch")
    )


def shipments_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipment events with their origin (null if absent) to distinguish duplicates from identical source lines."""
    fields = {**SHIPMENT_FIELDS, ORIGIN: "string"}
    return (
        spark.read.schema(to_ddl(fields))
        .parquet(_resolve_table_path(spark, data_dir, "shipments"))
        .drop("batch")
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested order lines."""
    return (
        spark.read.schema(to_ddl(ORDER_FIELDS))
        .parquet(_resolve_table_path(spark, data_dir, "order_lines"))
        .drop("batch")
    )


def exports(spark: SparkSession, data_dir: str) -> ExportLinesTable:
    """Return a source for the CSV exports awaiting publication."""
    return ExportLinesTable(spark, _resolve_table_path(spark, data_dir, "export_lines"))


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a file-backed topic with the shipment topic's retained messages."""
    return FolderTopic(spark, _resolve_table_path(spark, data_dir, "shipment_topic"))


def _resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    folder = Folder(spark, data_dir)
    file_name = f"{table}.parquet"
    if folder.exists(file_name):
        return folder.path_of(file_name)
    warehouse = Warehouse(spark, data_dir)
    return warehouse.location(table) if warehouse.has(table) else folder.path_of(table)
