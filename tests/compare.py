"""Helpers for collecting Spark and DuckDB results as plain Python values and comparing them."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = ("shipments", "shipment_topic", "export_lines", "order_lines")


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as sorted scalars if one column is given."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or ["*"]))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, inputs: Iterable
) -> dict:
    """Evaluate an expression over a `value` column of the given type and map each input to its result."""
    inputs = list(inputs)
    df = spark.range(1).select(
        F.posexplode(F.lit(inputs).cast(f"array<{data_type}>")).alias("place", "value")
    )
    return {
        inputs[row["place"]]: row["result"]
        for row in collect_records(df.select("place", expression.alias("result")))
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance, as summation order can vary."""
    assert len(actual) == len(expected)
    sorted_results = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the row order."""
    exact_keys = [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]
    float_keys = [
        f"{value + 0.0:024.5f}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
