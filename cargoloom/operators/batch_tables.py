"""Schemas, constraints and builders for the ten tables derived from each batch of shipments."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.operators import figures
from cargoloom.operators.rows import RowsWithRejects
from cargoloom.session import cached


@dataclass(frozen=True)
class Field:
    """A column definition. `limit` is its maximum length in the relational database, in characters."""

    kind: str
    required: bool = False
    limit: int | None = None
    is_money: bool = False


@dataclass(frozen=True)
class BatchTable:
    """A table appended to on every batch. `sources` maps renamed columns to their names in the `build` output."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    batch_column: str
    fields: Mapping[str, Field]
    sources: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_keys(self) -> list[str]:
        """Key columns that are required in the table but may be null in source events."""
        return [
            name
            for name, spec in self.fields.items()
            if spec.required and spec.kind == "string"
        ]

    @property
    def rejects_name(self) -> str:
        """Name of the table for rows rejected because a required key is null."""
        return f"{self.name}_rejected"

    @property
    def stored_names(self) -> list[str]:
        """Names of the output tables, including the rejects table if there is one."""
        return [self.name, self.rejects_name] if self.required_keys else [self.name]

    def rows(self, shipments: DataFrame) -> DataFrame:
        """Build the table's rows from `shipments` without enforcing constraints."""
        return self.conform(self.build(shipments))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and rename columns of the `build` output to match the table schema."""
        return self.checked(
            df.selectExpr(
                *[f"{self.sources.get(name, name)} AS {name}" for name in self.fields]
            )
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise TypeError if it does not match the table schema."""
        expected = [(name, spec.kind) for name, spec in self.fields.items()]
        if df.dtypes != expected:
            raise TypeError(
                f"{self.name} has the columns {expected}, but the rows have {df.dtypes}"
            )
        return df

    def violation(self) -> Column:
        """Return a row's first NOT NULL violation, such as 'null_key:city_name', or null if there is none."""
        checks = [
            f"WHEN {name} IS NULL THEN 'null_key:{name}'"
            for name, spec in self.fields.items()
            if spec.required
        ]
        return F.expr(f"CASE {' '.join(checks)} END")


# Maximum string lengths in the serving database, in characters.
MAX_ID_LENGTH = 100
MAX_CARRIER_LENGTH = 100
MAX_MODE_LENGTH = 50
MAX_CATEGORY_LENGTH = 150
MAX_PLACE_LENGTH = 100
MAX_NAME_LENGTH = 200
MAX_STATUS_LENGTH = 50

_TIME = Field("timestamp", required=True)
_COUNT = Field("bigint")
_REAL = Field("double")
_MONEY = Field("double", is_money=True)
_CITY = Field("string", required=True, limit=MAX_PLACE_LENGTH)
_PLACE = Field("string", limit=MAX_PLACE_LENGTH)
_DAYS_PARTIALS = {"days_sum": _COUNT, "days_count": _COUNT}
_QUANTITY_PARTIALS = {"quantity_sum": _COUNT, "quantity_count": _COUNT}

CARRIER_AGGREGATIONS = BatchTable(
    "carrier_aggregations",
    figures.carrier_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "shipping_mode": Field("string"),
        "shipment_count": _COUNT,
        "avg_delivery_days": _REAL,
        "total_sales": _MONEY,
        **_DAYS_PARTIALS,
    },
    sources={"shipment_count": "total_shipments"},
)
CATEGORY_AGGREGATIONS = BatchTable(
    "category_aggregations",
    figures.category_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "category_name": Field("string"),
        "shipment_count": _COUNT,
        "total_sales": _MONEY,
        "avg_quantity": _REAL,
        **_QUANTITY_PARTIALS,
    },
    sources={"shipment_count": "total_shipments"},
)
SHIPMENT_STATS = BatchTable(
    "shipment_stats",
    figures.overall_figures,
    "stats_timestamp",
    {
        "stats_timestamp": _TIME,
        "total_shipments": _COUNT,
        "delivered": _COUNT,
        "in_transit": _COUNT,
        "delayed": _COUNT,
        "avg_delivery_days": _REAL,
        "on_time_delivery_rate": _REAL,
        **_DAYS_PARTIALS,
    },
)
CARRIER_PERFORMANCE = BatchTable(
    "carrier_performance",
    figures.carrier_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "carrier_name": Field("string", required=True, limit=MAX_CARRIER_LENGTH),
        "total_shipments": _COUNT,
        "avg_delivery_days": _REAL,
        "delayed_shipments": _COUNT,
        "late_rate": _REAL,
        "on_time_rate": _REAL,
        "on_time_shipments": _COUNT,
        "total_sales": _MONEY,
        **_DAYS_PARTIALS,
    },
    sources={"carrier_name": "shipping_mode"},
)
ROUTE_ANALYTICS = BatchTable(
    "route_analytics",
    figures.route_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "origin_city": _CITY,
        "destination_city": _CITY,
        "shipment_count": _COUNT,
        "avg_delivery_days": _REAL,
        "total_sales": _MONEY,
        **_DAYS_PARTIALS,
    },
)
CITY_STATS = BatchTable(
    "city_stats",
    figures.city_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "city_name": _CITY,
        "state": _PLACE,
        "country": _PLACE,
        "total_shipments": _COUNT,
        "total_sales": _MONEY,
        "avg_delivery_days": _REAL,
        **_DAYS_PARTIALS,
    },
)
CATEGORY_ANALYTICS = BatchTable(
    "category_analytics",
    figures.category_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "category_name": Field("string", required=True, limit=MAX_CATEGORY_LENGTH),
        "total_shipments": _COUNT,
        "total_sales": _MONEY,
        "avg_quantity": _REAL,
        "avg_price": _MONEY,
        **_QUANTITY_PARTIALS,
        "price_sum": _REAL,
        "price_count": _COUNT,
    },
)
DELAYED_SHIPMENTS = BatchTable(
    "delayed_shipments",
    figures.delayed_lines,
    "detected_at",
    {
        "record_id": Field("bigint", required=True),
        "shipment_id": Field("string", required=True, limit=MAX_ID_LENGTH),
        "order_id": Field("string", limit=MAX_ID_LENGTH),
        "customer_name": Field("string", limit=MAX_NAME_LENGTH),
        "customer_city": _PLACE,
        "shipping_mode": Field("string", limit=MAX_MODE_LENGTH),
        "delay_days": Field("int"),
        "days_late": Field("bigint"),
        "delivery_status": Field("string", limit=MAX_STATUS_LENGTH),
        "late_delivery_risk": Field("int"),
        "detected_at": _TIME,
    },
)
HOURLY_SHIPMENTS = BatchTable(
    "hourly_shipments",
    figures.hourly_figures,
    "created_at",
    {
        "time_basis": Field("string", limit=len("processing")),
        "created_at": _TIME,
        "hour_timestamp": _TIME,
        "shipment_count": _COUNT,
        "total_sales": _MONEY,
    },
)
SHIPPING_MODE_STATS = BatchTable(
    "shipping_mode_stats",
    figures.carrier_figures,
    "updated_at",
    {
        "updated_at": _TIME,
        "shipping_mode": Field("string", required=True, limit=MAX_MODE_LENGTH),
        "total_shipments": _COUNT,
        "avg_delivery_days": _REAL,
        "total_sales": _MONEY,
        **_DAYS_PARTIALS,
    },
)

AGGREGATE_COLLECTIONS = (CARRIER_AGGREGATIONS, CATEGORY_AGGREGATIONS)
SERVING_TABLES = (
    SHIPMENT_STATS,
    CARRIER_PERFORMANCE,
    ROUTE_ANALYTICS,
    CITY_STATS,
    CATEGORY_ANALYTICS,
    DELAYED_SHIPMENTS,
    HOURLY_SHIPMENTS,
    SHIPPING_MODE_STATS,
)
BATCH_TABLES = AGGREGATE_COLLECTIONS + SERVING_TABLES


@contextmanager
def derive_tables(
    shipments: DataFrame, tables: Sequence[BatchTable]
) -> Iterator[dict[str, DataFrame | RowsWithRejects]]:
    """Yield each table's rows, keyed by table name, to be written inside the `with` block.

    Rows with a null required key are routed to the table's `rejects_name` without failing the
    batch. Aggregations shared by several tables are cached and computed only once.
    """
    with ExitStack() as stack:
        dfs_by_builder = {
            build: (
                stack.enter_context(cached(build(shipments)))
                if table_count > 1
                else build(shipments)
            )
            for build, table_count in Counter(table.build for table in tables).items()
        }
        derived = {}
        for table in tables:
            df, has_null_key = (
                table.conform(dfs_by_builder[table.build]),
                table.violation().isNotNull(),
            )
            derived[table.name] = (
                RowsWithRejects(df, has_null_key, table.rejects_name)
                if table.required_keys
                else df
            )
        yield derived
