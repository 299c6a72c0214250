"""Optimize tables for reads: compact small files, partition shipments by order month, roll up categories by day."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.times import parse_event_time, parse_order_time, utc_date
from cargoloom.sinks.warehouse import Warehouse

SHIPMENTS_BY_MONTH_TABLE = "shipments_by_month"
CATEGORY_PARTIALS_TABLE = "category_partials"

_PARTIAL_SUM_COLUMNS = (
    "batches",
    "total_shipments",
    "total_sales",
    "quantity_sum",
    "quantity_count",
    "price_sum",
    "price_count",
)
# Floating-point sums depend on summation order, so allow this error relative to the sum of absolute values.
_SUM_TOLERANCE = 1e-9


def compact_small_files(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Compact tables with one directory per micro-batch into evenly sized files, leaving the rows unchanged."""
    warehouse.replace_all({name: df.hint("rebalance") for name, df in tables.items()})


def write_by_order_month(warehouse: Warehouse, shipments: DataFrame) -> DataFrame:
    """Write and return SHIPMENTS_BY_MONTH_TABLE: shipments with parsed timestamps, partitioned by order month.

    Only partitions present in the input are overwritten. Rebalancing produces evenly sized files and
    splits a skewed month across multiple tasks.
    """
    with_timestamps = shipments.withColumns(
        {
            "ordered_at": parse_order_time("order_date"),
            "shipped_at": parse_order_time("shipping_date"),
            "event_at": parse_event_time("event_timestamp"),
        }
    )
    month = F.coalesce(
        F.substring_index(utc_date("ordered_at").cast("string"), "-", 2),
        F.lit("unknown"),
    )
    by_month = with_timestamps.withColumn("order_month", month).hint(
        "rebalance", "order_month"
    )
    return warehouse.replace_partitions(
        SHIPMENTS_BY_MONTH_TABLE, by_month, "order_month"
    )


def category_partials(category_analytics: DataFrame) -> DataFrame:
    """Convert per-batch category rows to partial aggregates (sums and counts only) that can be compacted."""
    return category_analytics.withColumn("batches", F.lit(1).cast("bigint")).select(
        utc_date("updated_at").alias("batch_day"),
        "category_name",
        *_PARTIAL_SUM_COLUMNS,
    )


def compact_partials(warehouse: Warehouse) -> DataFrame:
    """Roll up CATEGORY_PARTIALS_TABLE to one row per day and category, and return it.

    The table may contain both compacted and new rows. The result is published only if every category's
    totals are unchanged.
    """
    before = warehouse.read(CATEGORY_PARTIALS_TABLE)
    daily_totals = before.groupBy("batch_day", "category_name").agg(
        *m.summed(*_PARTIAL_SUM_COLUMNS)
    )
    return warehouse.replace(
        CATEGORY_PARTIALS_TABLE, daily_totals, check=partial(check_same_totals, before)
    )


def check_same_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise ValueError if two tables of partial aggregates have different totals for any category."""
    signed_partials = before.withColumn("sign", F.lit(1)).unionByName(
        after.withColumn("sign", F.lit(-1))
    )
    dtypes = dict(before.dtypes)
    mismatch_condition = " OR ".join(
        f"abs(sum(sign * {name})) > {_SUM_TOLERANCE if dtypes[name] == 'double' else 0} * sum(abs({name}))"
        for name in _PARTIAL_SUM_COLUMNS
    )
    mismatch = (
        signed_partials.groupBy("category_name")
        .agg(F.expr(mismatch_condition).alias("differs"))
        .filter("differs")
        .first()
    )
    if mismatch:
        raise ValueError(
            f"Compaction would change the totals of category {mismatch.category_name!r}"
        )
