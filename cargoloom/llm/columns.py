"""Column expressions shared by the text operators. All of them run inside the JVM."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.operators.rows import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def is_held_out(num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the first of `num_folds` deterministic folds. Null IDs are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same name."""
    temp_name = max(df.columns, key=len) + "_record"
    with_struct = df.select("*", evaluate_once(**{temp_name: struct_col}))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one row per `key`, returning the key as `identity` and the full row as a `row` struct.

    The key must uniquely determine the text. Duplicates are pre-aggregated before the shuffle, and a later join on
    `identity` needs no extra shuffle. This only holds for scalar keys: Spark casts struct join keys to a common
    type and reshuffles the text on the cast expression.
    """
    keyed = docs.select(key.alias("identity"), F.struct("*").alias("row"))
    return keyed.groupBy("identity").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    )


def unpack_row_columns(docs: DataFrame, without: Collection[str]) -> list[Column]:
    """Extract the columns of `docs` from the `row` struct, skipping those whose lowercase name is in `without`."""
    return [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in without
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative function such as addition.

    The stride doubles on each pass, so the scan takes O(n log n) steps, compared with O(n^2) for repeated appends.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
