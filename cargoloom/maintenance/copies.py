"""Remove duplicate shipments caused by retries and replays, and rebuild the aggregates they inflated."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite
from cargoloom.functions.times import time_id_sort_key
from cargoloom.maintenance.backfill import backfill
from cargoloom.operators import batch_tables
from cargoloom.operators.events import identifying_columns
from cargoloom.schemas import NUMERIC_EVENT_FIELDS
from cargoloom.session import scratch_table
from cargoloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

DEDUPLICATED_TABLE = "shipments_deduplicated"


class _RebuildSpec(NamedTuple):
    """An aggregate table to rebuild, its count column, and a mapping from its key columns to source event fields."""

    table: batch_tables.BatchTable
    count: str
    key: Mapping[str, str]


_REBUILD_SPECS = (
    _RebuildSpec(
        batch_tables.SHIPPING_MODE_STATS,
        "total_shipments",
        {"shipping_mode": "shipping_mode"},
    ),
    _RebuildSpec(
        batch_tables.CATEGORY_ANALYTICS,
        "total_shipments",
        {"category_name": "category_name"},
    ),
    _RebuildSpec(
        batch_tables.CITY_STATS,
        "total_shipments",
        {
            "city_name": "customer_city",
            "state": "customer_state",
            "country": "customer_country",
        },
    ),
    _RebuildSpec(
        batch_tables.ROUTE_ANALYTICS,
        "shipment_count",
        {"origin_city": "order_city", "destination_city": "customer_city"},
    ),
)
_GROUP_KEY_FIELDS = ("table_name", "key_1", "key_2", "key_3")


def first_copies(shipments: DataFrame) -> DataFrame:
    """Return the earliest stored row for each event, with its row count (`copies`) and `last_inserted_at`.

    Rows are duplicates if all event fields match, along with the origin if the table has one. This uses a hash
    aggregation instead of a window, so nothing is sorted and duplicates are combined before the shuffle.
    """
    key_columns = identifying_columns(shipments)
    return (
        shipments.groupBy(*key_columns)
        .agg(
            F.min_by("record_id", time_id_sort_key("inserted_at", "record_id")).alias(
                "record_id"
            ),
            F.min("inserted_at").alias("inserted_at"),
            m.row_count("copies"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
        .select("record_id", *key_columns, "inserted_at", "copies", "last_inserted_at")
    )


def deduplicate_shipments(warehouse: Warehouse, shipments: DataFrame) -> DataFrame:
    """Write `first_copies` to DEDUPLICATED_TABLE, log the kept and removed row counts, and return the table."""
    deduplicated = warehouse.replace(DEDUPLICATED_TABLE, first_copies(shipments))
    log.info(
        "Kept %d rows and removed %d copies",
        *deduplicated.selectExpr("count(*)", "zeroifnull(sum(copies - 1))").first(),
    )
    return deduplicated


def rebuild_tables(warehouse: Warehouse, shipments: DataFrame) -> DataFrame:
    """Rebuild the shipping mode, category, city and route tables from deduplicated events.

    Each event stays in the batch that first stored it. On failure, all four existing tables are left unchanged.
    Returns each group's totals before and after deduplication.
    """
    key_fields = sorted(
        {field for spec in _REBUILD_SPECS for field in spec.key.values()}
    )
    events = scratch_table(
        first_copies(shipments).select(
            *key_fields, *NUMERIC_EVENT_FIELDS, "inserted_at", "copies"
        )
    )
    rebuilt_tables = backfill(
        warehouse, events, [spec.table for spec in _REBUILD_SPECS]
    )

    before = events.select(
        F.inline(
            F.array(
                *[
                    _group_key(table.name, key_mapping.values())
                    for table, _, key_mapping in _REBUILD_SPECS
                ]
            )
        ),
        F.col("copies").alias("shipments_before"),
        (finite("sales") * F.col("copies")).alias("sales_before"),
    )
    after = [
        rebuilt_tables[table.name].select(
            F.inline(F.array(_group_key(table.name, key_mapping))),
            F.col(count_column).alias("shipments_after"),
            F.col("total_sales").alias("sales_after"),
        )
        for table, count_column, key_mapping in _REBUILD_SPECS
    ]
    return (
        before.unionByName(reduce(DataFrame.union, after), allowMissingColumns=True)
        .groupBy(*_GROUP_KEY_FIELDS)
        .agg(
            *m.summed(
                "shipments_before", "shipments_after", "sales_before", "sales_after"
            )
        )
        .filter("shipments_after IS NOT NULL")
    )


def _group_key(table_name: str, key_columns: Iterable[str]) -> Column:
    """Build a table's group key as a struct of _GROUP_KEY_FIELDS, padding unused keys with null."""
    values = [f"'{table_name}'", *key_columns, "string(NULL)", "string(NULL)"]
    return F.struct(
        *[
            F.expr(f"{value} AS {name}")
            for value, name in zip(values, _GROUP_KEY_FIELDS)
        ]
    )
