"""DataFrame helpers shared by several operators."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RowsWithRejects(NamedTuple):
    """A table's rows, with a condition that routes rejected rows to a rejects table in the same pass."""

    rows: DataFrame
    is_rejected: Column
    rejects_name: str


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions, such as text parsing, so that filters after the `select` do not re-evaluate them.

    Predicate pushdown would copy a plain column's expression into every filter on it. These columns
    are produced by a generator, which acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def with_non_null_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once, and drop rows where any of them is null."""
    return df.select("*", evaluate_once(**columns)).dropna(subset=list(columns))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append one row in which every column is null.

    A rollup or cube over empty input has no grand total row; the extra row guarantees one.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)
