"""Helpers for passing texts to Python workers in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 * 1024 * 1024


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Workers receive bytes so invalid UTF-8 cannot fail the transfer."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_column_batches(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to a column batch by batch, as an Arrow UDF."""
    _limit_arrow_batch_bytes(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return F.arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's Arrow record batches."""
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def broadcast(spark: SparkSession, model: T) -> "Broadcast[T]":
    """Broadcast an object of bounded size to the executors, including its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def chunk_by_size(
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches `target_size`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert sequence lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. It is read at execution time, so it must stay set.

    Spark's default suits narrow rows, but a worker needs many times a text batch's size in memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, _DEFAULT_BATCH_BYTES)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle its class only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
