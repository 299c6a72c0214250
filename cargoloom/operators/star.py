"""Model the flat order dataset as a star schema: a fact table with one row per order line, plus dimension tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.operators.ranking import top_n_per_group
from cargoloom.operators.skew import Lookup
from cargoloom.schemas import ORDER_FIELDS

FACTS = "order_facts"


class Dimension(NamedTuple):
    """A dimension table's join key and attribute columns."""

    key: str
    attributes: tuple[str, ...]


DIMENSIONS = {
    "customers": Dimension(
        "customer_id",
        (
            "customer_fname",
            "customer_lname",
            "customer_segment",
            "customer_email",
            "customer_password",
        ),
    ),
    "products": Dimension(
        "product_card_id", ("product_name", "product_description", "product_image")
    ),
    "categories": Dimension("category_id", ("category_name",)),
    "departments": Dimension("department_id", ("department_name",)),
}
_PRECEDENCE = dict.fromkeys(
    ("days_for_shipping_real", "delivery_status", "sales", *ORDER_FIELDS)
)


def deduplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Keep the row per order_item_id that sorts highest by actual shipping days, status, sales, then other fields."""
    order_by = [F.desc_nulls_last(name) for name in _PRECEDENCE]
    return top_n_per_group(order_lines, ["order_item_id"], order_by, 1).select(
        *ORDER_FIELDS
    )


def split(lines: DataFrame) -> dict[str, DataFrame]:
    """Split deduplicated order lines into fact and dimension tables, keyed by table name.

    Conflicting attributes for a key resolve to the most frequent non-null value, with ties going to the lowest.
    """
    attributes = [
        name for dimension in DIMENSIONS.values() for name in dimension.attributes
    ]
    return {
        FACTS: lines.drop(*attributes),
        **{
            name: _build_dimension(lines, *dimension)
            for name, dimension in DIMENSIONS.items()
        },
    }


def join_dimensions(tables: Mapping[str, DataFrame], *attributes: str) -> DataFrame:
    """Left-join the requested dimension attributes to the stored facts. A null foreign key gives null attributes."""
    facts = tables[FACTS]
    for name, (key, dim_attributes) in DIMENSIONS.items():
        dim_df = tables[name].select(
            key, *[attribute for attribute in dim_attributes if attribute in attributes]
        )
        facts = Lookup(dim_df, [key], is_stored=True).join(
            facts, spread_by=["order_item_id"], how="left"
        )
    return facts


def _build_dimension(
    lines: DataFrame, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    unpivoted = lines.filter(F.isnotnull(key)).unpivot(
        key, list(attributes), "attribute", "value"
    )
    sort_key = F.struct(F.isnull("value"), -F.col("count"), "value")
    mode_aggs = [
        F.min(F.when(F.col("attribute") == name, sort_key))["value"].alias(name)
        for name in attributes
    ]
    return (
        unpivoted.groupBy(key, "attribute", "value")
        .count()
        .groupBy(key)
        .agg(*mode_aggs)
    )
