"""Relational schemas for the serving tables, and schema validation against existing database tables.

The `full` layout stores every field of the warehouse tables. The `classic` layout matches legacy databases:
generated ids, narrower numeric types, some different column names, and averages without their underlying sums.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.operators.batch_tables import (
    MAX_CARRIER_LENGTH,
    DELAYED_SHIPMENTS,
    BatchTable,
)

_DEFAULT_NOW = "DEFAULT CURRENT_TIMESTAMP"
_SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION"}
# JDBC types that can store the values of each Spark type.
_COMPATIBLE_JDBC_TYPES = {
    "string": ("VARCHAR", "NVARCHAR", "LONGVARCHAR", "CLOB"),
    "int": ("INTEGER", "BIGINT"),
    "bigint": ("BIGINT",),
    "double": ("DOUBLE", "FLOAT"),
    "decimal": ("DECIMAL", "NUMERIC"),
    "timestamp": ("TIMESTAMP",),
}


@dataclass(frozen=True)
class StoredColumn:
    """A database column definition and its source `field`, if any.

    `size` is the maximum length of a string, or the precision of a decimal (the scale is always 2).
    """

    name: str
    kind: str
    field: str | None = None
    size: int | None = None
    constraint: str = ""

    @property
    def spark_type(self) -> str:
        return f"decimal({self.size}, 2)" if self.kind == "decimal" else self.kind

    def sql_type(self, units_per_character: int = 1) -> str:
        if self.kind == "string":
            return f"VARCHAR({self.size * units_per_character})"
        return _SQL_TYPES.get(self.kind, self.spark_type.upper())


Layout = Callable[[BatchTable], list[StoredColumn]]


class FoundColumn(NamedTuple):
    """Column metadata reported by the database. A size of 0 means unbounded."""

    jdbc_type: str
    size: int
    scale: int
    is_nullable: bool
    has_default: bool


class Difference(NamedTuple):
    """A column-level schema difference. A blocking difference would cause the load to fail."""

    table_name: str
    column_name: str
    finding: str
    is_blocking: bool


# Classic layout: each table's columns after the id, and the column-to-field mapping where names differ.
_CLASSIC_COLUMNS = {}
_CLASSIC_FIELDS = {
    "timestamp": "stats_timestamp",
    "on_time_rate": "late_rate",
    "status": "delivery_status",
}
_DB_GENERATED_COLUMNS = {
    "id": StoredColumn(
        "id", "int", constraint="GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
    ),
    "created_at": StoredColumn("created_at", "timestamp", constraint=_DEFAULT_NOW),
    "carrier": StoredColumn("carrier", "string", size=MAX_CARRIER_LENGTH),
}


def full(table: BatchTable) -> list[StoredColumn]:
    """Return one column per field, named after the field."""
    return [_column_for_field(table, field) for field in table.fields]


def classic(table: BatchTable) -> list[StoredColumn]:
    """Return the legacy layout. Note that its `on_time_rate` column stores the late rate."""

    def build_column(name: str) -> StoredColumn:
        field = _CLASSIC_FIELDS.get(name, name)
        if field not in table.fields:
            return _DB_GENERATED_COLUMNS[name]
        column = replace(_column_for_field(table, field), name=name)
        if column.kind == "decimal":
            return replace(column, size=10 if name == "avg_price" else 12)
        if column.kind == "timestamp":
            return replace(
                column,
                constraint="NOT NULL" if name.endswith("timestamp") else _DEFAULT_NOW,
            )
        return replace(column, kind="int") if column.kind == "bigint" else column

    return [
        build_column(name) for name in ("id", *_CLASSIC_COLUMNS[table.name].split())
    ]


LAYOUTS: dict[str, Layout] = {"full": full, "classic": classic}


def violation(table: BatchTable, columns: list[StoredColumn]) -> Column:
    """Return a row's first constraint violation, such as 'too_long:city_name', or null if the row is valid."""
    checks = [table.violation()]
    for column in (column for column in columns if column.field):
        value = F.col(column.field)
        if column.kind == "string":
            checks.append(
                F.when(F.length(value) > column.size, f"too_long:{column.field}")
            )
        else:
            cast_failed = value.isNotNull() & value.try_cast(column.spark_type).isNull()
            checks.append(F.when(cast_failed, f"out_of_range:{column.field}"))
    return F.coalesce(*checks)


def diff_schema(
    table: BatchTable, columns: list[StoredColumn], actual: Mapping[str, FoundColumn]
) -> Iterator[Difference]:
    """Yield the differences between a database table's actual columns and the fields to be written."""
    expected = {column.name: column for column in columns if column.field}
    for name, column in expected.items():
        if name not in actual:
            yield Difference(table.name, name, "is missing", True)
        elif not _is_compatible(actual[name], column):
            finding = f"is {actual[name].jdbc_type}({actual[name].size}) and cannot hold {column.sql_type()}"
            yield Difference(table.name, name, finding, True)
        elif not (actual[name].is_nullable or table.fields[column.field].required):
            yield Difference(table.name, name, "refuses nulls", True)
        elif name != column.field:
            yield Difference(table.name, name, f"takes {column.field}", False)
    for name in sorted(actual.keys() - expected.keys()):
        is_required = not (actual[name].is_nullable or actual[name].has_default)
        yield Difference(
            table.name,
            name,
            "needs a value" if is_required else "keeps its default",
            is_required,
        )
    for field in sorted(table.fields.keys() - {column.field for column in columns}):
        yield Difference(table.name, field, "is not stored", False)


def _column_for_field(table: BatchTable, field: str) -> StoredColumn:
    spec = table.fields[field]
    kind, size = ("decimal", 28) if spec.is_money else (spec.kind, spec.limit)
    if field == table.batch_column:
        return StoredColumn(field, kind, field, size, f"{_DEFAULT_NOW} NOT NULL")
    is_measure = kind != "string" and table is not DELAYED_SHIPMENTS
    return StoredColumn(
        field,
        kind,
        field,
        size,
        "NOT NULL" if spec.required else "DEFAULT 0" if is_measure else "",
    )


def _is_compatible(actual: FoundColumn, expected: StoredColumn) -> bool:
    scale = 2 if expected.kind == "decimal" else 0
    is_unbounded = not (expected.size and actual.size)
    is_wide_enough = is_unbounded or (
        actual.scale >= scale and actual.size - actual.scale >= expected.size - scale
    )
    return actual.jdbc_type in _COMPATIBLE_JDBC_TYPES[expected.kind] and is_wide_enough
