"""Upsert corrections into the order dataset and reconcile it with stored shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.operators.exports import LINE_ID
from cargoloom.operators.ranking import top_n_per_group
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import ORDER_FIELDS

# When stored rows share an order_item_id, keep the one that sorts highest on these fields.
_STORED_PRECEDENCE = ("days_for_shipping_real", "delivery_status", "sales")


def upsert_order_lines(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per order_item_id: the latest exported line if there is one, otherwise the stored row.

    `outcome` is 'inserted', 'replaced' or 'kept', and `file_name` is the row's source file. Each task
    emits one row per id before the shuffle, so heavily duplicated ids do not cause skew.
    """
    versions = changes.unionByName(
        order_lines.select(*ORDER_FIELDS), allowMissingColumns=True
    )
    stored_ids = (
        order_lines.select("order_item_id")
        .distinct()
        .withColumn("was_stored", F.lit(True))
    )
    outcome = (
        F.when(F.isnull("file_name"), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        top_n_per_group(versions, ["order_item_id"], _precedence(*LINE_ID), 1)
        .join(stored_ids.hint("merge"), "order_item_id", "left")
        .select(*ORDER_FIELDS, outcome.alias("outcome"), "file_name")
    )


def find_count_mismatches(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the orders whose stored shipment row count differs from their distinct order line count.

    Both inputs are unioned and aggregated instead of joined, so very large orders need no skew handling.
    """
    expected = (
        order_lines.select("order_id", "order_item_id")
        .distinct()
        .selectExpr(
            "string(order_id) AS order_id",
            "timestamp(NULL) AS inserted_at",
            "false AS is_stored",
        )
    )
    stored = shipments.selectExpr("order_id", "inserted_at", "true AS is_stored")
    mismatch_type = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("expected_lines") == 0, "unknown")
        .when(F.col("stored_rows") < F.col("expected_lines"), "short")
        .otherwise("surplus")
    )
    return (
        expected.union(stored)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count_if(~F.col("is_stored")).alias("expected_lines"),
            F.count_if("is_stored").alias("stored_rows"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
        .filter("expected_lines != stored_rows")
        .select(
            "order_id",
            "expected_lines",
            "stored_rows",
            mismatch_type.alias("finding"),
            "last_inserted_at",
        )
    )


def find_missing_order_lines(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the deduplicated lines of orders that have no stored shipments.

    Events carry no order line id, so partially stored orders cannot be backfilled this way.
    """
    stored_orders = Lookup(
        shipments.selectExpr("order_id AS order_key").distinct(), ["order_key"]
    )
    keyed_lines = order_lines.filter("order_id IS NOT NULL").withColumn(
        "order_key", F.col("order_id").cast("string")
    )
    missing_lines = stored_orders.join(
        keyed_lines, spread_by=["order_item_id"], how="left_anti"
    )
    return top_n_per_group(
        missing_lines, ["order_id", "order_item_id"], _precedence(), 1
    ).select(*ORDER_FIELDS)


def _precedence(*leading_cols: str) -> list[Column]:
    """Return a sort order that puts a line's preferred version first. A hash breaks ties deterministically."""
    return [
        F.desc_nulls_last(column)
        for column in (*leading_cols, *_STORED_PRECEDENCE, F.xxhash64(*ORDER_FIELDS))
    ]
