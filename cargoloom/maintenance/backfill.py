"""Backfill the per-batch tables from stored shipments, matching what the streaming job would have written."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.operators.batch_tables import (
    BATCH_TABLES,
    SERVING_TABLES,
    BatchTable,
    derive_tables,
)
from cargoloom.schemas import MESSAGE_FIELDS, MESSAGE_ID, ORIGIN, SHIPMENT_FIELDS
from cargoloom.session import run_concurrently
from cargoloom.sinks.relational import ServingDatabase
from cargoloom.sinks.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    shipments: DataFrame,
    tables: Sequence[BatchTable] = BATCH_TABLES,
) -> dict[str, DataFrame]:
    """Recompute and overwrite the tables and their rejected rows for all batches, and return them as read back."""
    with derive_tables(shipments, tables) as derived_tables:
        return warehouse.replace_all(derived_tables)


def import_history(warehouse: Warehouse, shipments: DataFrame) -> None:
    """Bootstrap a new warehouse with historical shipments and their per-batch tables, so ingestion can continue."""
    if warehouse.has("shipments"):
        raise ValueError(f"{warehouse.path('shipments')} exists already.")
    record_id, *fields = [
        F.col(name).cast(dtype) for name, dtype in SHIPMENT_FIELDS.items()
    ]
    null_message_id = [
        F.lit(None).cast(MESSAGE_FIELDS[name]).alias(name) for name in MESSAGE_ID
    ]
    origin = (
        F.col(ORIGIN)
        if ORIGIN in shipments.columns
        else F.lit(None).cast("string").alias(ORIGIN)
    )
    backfill(
        warehouse,
        warehouse.replace(
            "shipments", shipments.select(record_id, *null_message_id, *fields, origin)
        ),
    )


def load_serving_tables(
    warehouse: Warehouse,
    database: ServingDatabase,
    tables_by_name: Mapping[str, DataFrame],
    load: Callable[
        [ServingDatabase, BatchTable, DataFrame], None
    ] = ServingDatabase.load,
) -> DataFrame:
    """Load the given serving tables into the database, writing rows it cannot accept to refused_rows.

    Returns one row per table_name with loaded_rows (the database row count after the load) and rejected_rows.
    """
    database.create_tables()
    serving_tables = [table for table in SERVING_TABLES if table.name in tables_by_name]
    load_tasks = [
        partial(load, database, table, tables_by_name[table.name])
        for table in serving_tables
    ]
    write_rejected = partial(
        warehouse.replace, "refused_rows", database.refused_rows(tables_by_name)
    )
    rejected_df, *_ = run_concurrently(warehouse.spark, [write_rejected, *load_tasks])
    counts = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(database.row_count(table.name)).cast("bigint").alias("loaded_rows"),
            F.count_if(F.col("table_name") == table.name).alias("rejected_rows"),
        )
        for table in serving_tables
    ]
    return rejected_df.agg(F.array(*counts).alias("tables")).select(F.inline("tables"))
