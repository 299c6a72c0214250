"""Ranking operators for reports. Each adds a 1-based list_rank column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def with_global_rank(summary: DataFrame, order_by: SortOrder) -> DataFrame:
    """Rank all rows in a single partition. Use only for summaries of bounded size, such as carriers or hours."""
    return summary.withColumn(
        "list_rank", F.row_number().over(Window.orderBy(*order_by))
    )


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows. Scales to any input size, since each task emits at most `limit` rows."""
    return with_global_rank(df.orderBy(*order_by).limit(limit), order_by)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group. Spark also applies small limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("list_rank", rank).filter(F.col("list_rank") <= limit)


def order_by_sales(tiebreak_col: str) -> SortOrder:
    """Return a descending sort order on sales, rounded to cents so that summation order cannot break a tie."""
    return [F.round("total_sales", 2).desc_nulls_last(), tiebreak_col]
