"""Maintain the orders dataset by loading exports and upserting them as corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.operators.exports import LINE_ID, Exports
from cargoloom.operators.orders import upsert_order_lines
from cargoloom.operators.rows import RowsWithRejects
from cargoloom.schemas import ORDER_FIELDS, to_ddl
from cargoloom.session import cached
from cargoloom.sinks.warehouse import Warehouse


def load_exports(warehouse: Warehouse, export_lines: DataFrame) -> DataFrame:
    """Write export lines to the typed order_exports table and return its order fields with source file and line.

    The same pass writes invalid lines to order_exports_rejected. Both tables have reason and
    line_text columns, which are populated only for rejected rows.
    """
    validated = RowsWithRejects(
        Exports(export_lines).orders(), F.isnotnull("reason"), "order_exports_rejected"
    )
    return warehouse.replace("order_exports", validated).select(*LINE_ID, *ORDER_FIELDS)


def upsert_exports(
    warehouse: Warehouse, order_lines: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Upsert the exports into `order_lines`, write the result to the order_lines table and return it.

    Lines that cannot be upserted go to order_lines_rejected. `order_lines` may be the target table itself.
    """
    with cached(Exports(export_lines).order_changes()) as validated:
        changes = validated.filter("reason IS NULL").select(*LINE_ID, *ORDER_FIELDS)
        rejected = validated.filter("reason IS NOT NULL").select(
            *LINE_ID, "reason", "line_text"
        )
        tables = {
            "order_lines": upsert_order_lines(order_lines, changes),
            "order_lines_rejected": rejected,
        }
        return warehouse.replace_all(tables)["order_lines"]


def update_order_lines(warehouse: Warehouse, export_lines: DataFrame) -> DataFrame:
    """Run `upsert_exports` on the warehouse's order_lines table, creating it if it does not exist."""
    if warehouse.has("order_lines"):
        return upsert_exports(warehouse, warehouse.read("order_lines"), export_lines)
    return upsert_exports(
        warehouse,
        warehouse.spark.read.schema(to_ddl(ORDER_FIELDS)).parquet(),
        export_lines,
    )
