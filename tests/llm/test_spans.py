"""Tests for detecting, merging and replacing text spans."""

import operator
from itertools import accumulate

from pyspark.sql import functions as F

from cargoloom.llm.columns import prefix_scan
from cargoloom.llm.spans import (
    Detector,
    drop_extra_fields,
    format_spans,
    merge_overlapping,
    replace_spans,
)
from tests.compare import evaluate_expression, values

NUMBER_DETECTOR = Detector("number", "[0-9]+")


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    arrays_df = spark.range(40).selectExpr(
        "id", "slice(sequence(1, 40), 1, int(id)) AS numbers"
    )
    expected = [
        (length, list(accumulate(range(1, length + 1)))) for length in range(40)
    ]
    assert (
        values(arrays_df.select("id", prefix_scan(F.col("numbers"), operator.add)))
        == expected
    )


def test_span_offsets_are_in_code_points(spark):
    expected = {"1 📦é 23": "number:0:1,number:5:7", "none": "", "": "", None: ""}
    assert (
        evaluate_expression(
            spark,
            format_spans(NUMBER_DETECTOR.find(F.col("value"))),
            "string",
            expected,
        )
        == expected
    )


def test_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [
        ("b", 2, 3),
        ("a", 0, 6),
        ("c", 5, 8),
        ("d", 8, 9),
        ("e", 8, 12),
        ("f", 20, 21),
    ]
    spans_col = F.expr(f"array({', '.join(map(str, spans))})").cast(
        "array<struct<kind: string, start: int, end: int>>"
    )
    assert values(
        spark.range(1).select(format_spans(merge_overlapping(spans_col)))
    ) == [("a:0:8,d:8:12,f:20:21",)]


def test_replace_spans_preserves_surrounding_text(spark):
    text = F.col("value")
    expected = {
        "1\ufeff📦 23": "#\ufeff📦 #",
        "\ufeffa": "\ufeffa",
        "": "",
        None: None,
        "5 " * 100_000: "# " * 100_000,
    }
    masked = replace_spans(
        text, drop_extra_fields(NUMBER_DETECTOR.find(text)), lambda _: F.lit("#")
    )
    assert evaluate_expression(spark, masked, "string", expected) == expected
