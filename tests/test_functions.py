"""Edge case tests for the shared column expressions. The malformed strings are synthetic."""

import csv
import io
import math
import random
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cargoloom.functions import times
from cargoloom.functions.csv_cells import split_csv_line, cast_cell
from cargoloom.functions.names import normalize_name
from cargoloom.functions.numbers import finite, mean_rounded_to_cents, percent
from cargoloom.functions.offsets import count_distinct_messages, offset_block
from tests.compare import evaluate_expression, collect_records, values


def test_order_time_parsing_is_strict(spark):
    expected = {
        "1/2/2023 3:04": datetime(2023, 1, 2, 3, 4),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "10/1/2023 2:30": datetime(2023, 10, 1, 2, 30),
        **dict.fromkeys(
            [
                "2/29/2023 0:00",
                "13/1/2023 0:00",
                "1/2/2023 24:00",
                "1/2/23 3:04",
                "1/2/0000 3:04",
            ]
        ),
        **dict.fromkeys(
            [
                "1/2/2023 3:04:05",
                " 1/2/2023 3:04",
                "1/2/2023 3:04\n",
                "2023-01-02 03:04",
                "",
                None,
            ]
        ),
    }
    assert (
        evaluate_expression(spark, times.parse_order_time("value"), "string", expected)
        == expected
    )


def test_event_time_parsing_is_strict(spark):
    expected = {
        "2025-03-20T10:00:00": datetime(2025, 3, 20, 10),
        "2025-03-20T10:00:00.5": datetime(2025, 3, 20, 10, 0, 0, 500_000),
        "2025-03-20T23:59:59.000001": datetime(2025, 3, 20, 23, 59, 59, 1),
        **dict.fromkeys(
            [
                "2025-02-30T10:00:00",
                "2025-03-20T24:00:00",
                "2025-03-20T10:00:60",
                "2025-03-20 10:00:00",
            ]
        ),
        **dict.fromkeys(
            ["2025-03-20T10:00:00Z", "2025-03-20T10:00", "2025-03-20", "now", "", None]
        ),
    }
    assert (
        evaluate_expression(spark, times.parse_event_time("value"), "string", expected)
        == expected
    )


@pytest.mark.parametrize(
    ("parse", "layout"),
    [
        (times.parse_order_time, "{1}/{2}/{0:04} {3}:{4:02}"),
        (times.parse_event_time, "{0:04}-{1:02}-{2:02}T{3:02}:{4:02}:00"),
    ],
)
def test_timestamp_parsing_matches_datetime_at_calendar_boundaries(
    spark, parse, layout
):
    def try_make_datetime(*parts: int) -> datetime | None:
        with suppress(ValueError):
            return datetime(*parts)

    boundaries = (
        [0, 1, 1582, 1900, 2024, 9999],
        [0, 2, 10, 12, 13],
        [0, 10, 29, 30, 31, 32],
        [0, 23, 24],
        [0, 59, 60],
    )
    expected = {
        layout.format(*parts): try_make_datetime(*parts)
        for parts in product(*boundaries)
    }
    input_df = spark.createDataFrame(pa.table({"text": list(expected)}))
    assert dict(values(input_df.select("text", parse("text")))) == expected


def test_timestamps_are_bucketed_and_formatted_in_utc(spark):
    timestamp = times.parse_event_time("value")
    parts = F.struct(
        times.utc_date(timestamp),
        times.utc_month(timestamp),
        times.utc_hour_of_day(timestamp),
        times.format_utc(times.utc_hour(timestamp), times.ORDER_TIME_FORMAT),
    )
    actual = evaluate_expression(
        spark,
        parts,
        "string",
        ["2025-03-31T23:59:59.999999", "1969-12-31T23:59:59.5", None],
    )
    assert [tuple(row.values()) for row in actual.values()] == [
        (date(2025, 3, 31), date(2025, 3, 1), 23, "3/31/2025 23:00"),
        (date(1969, 12, 31), date(1969, 12, 1), 23, "12/31/1969 23:00"),
        (None, None, None, None),
    ]


def test_non_finite_numbers_become_null(spark):
    expected = {
        -1.5: -1.5,
        1e308: 1e308,
        **dict.fromkeys([math.nan, math.inf, -math.inf, None]),
    }
    assert evaluate_expression(spark, finite("value"), "double", expected) == expected


def test_percent_is_null_for_zero_or_null_denominator(spark):
    expected = {4: 25.0, 0: None, None: None}
    assert (
        evaluate_expression(spark, percent(F.lit(1), "value"), "bigint", expected)
        == expected
    )


def test_mean_rounded_to_cents_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    groups = [
        [round(rng.uniform(-5, 5), 3) for _ in range(rng.randint(1, 4))]
        for _ in range(300)
    ]
    # The last group's mean is just under half a cent, so rounding to six decimals first would wrongly round it up.
    groups += [[2.675], [0.01] * 10_000 + [0.0] * 10_001]
    rows = [
        {"group": i, "price": price}
        for i, prices in enumerate(groups)
        for price in [*prices, math.nan]
    ]
    means_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .groupBy("group")
        .agg(mean_rounded_to_cents("price"))
    )

    def round_to_cents(amount: Decimal) -> Decimal:
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = [
        float(
            round_to_cents(
                sum(round_to_cents(Decimal(str(price))) for price in prices)
                / len(prices)
            )
        )
        for prices in groups
    ]
    assert values(means_df) == list(enumerate(expected))


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rng, alphabet, rows = random.Random(0), 'a é,"\\#\t\r\n\0\x85\xa0\xff', []
    for _ in range(2000):
        cells = [
            "".join(rng.choices(alphabet, k=rng.randrange(4)))
            for _ in range(rng.randint(2, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        rows.append(
            {
                "text": buffer.getvalue().removesuffix("\r\n"),
                "written": [cell or None for cell in cells],
            }
        )
    parsed_df = spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "cells", split_csv_line(F.col("text"))
    )
    assert [
        row for row in collect_records(parsed_df) if row["cells"] != row["written"]
    ] == []


def test_split_csv_line_handles_any_width_and_malformed_quotes(spark):
    expected = {
        "": [],
        ",": [None, None],
        "a," * 25_000: ["a"] * 25_000 + [None],
        'a,"never, closed': ["a", '"never, closed'],
        '"a"b,c"d,"': ['"a"b', 'c"d', '"'],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    }
    assert (
        evaluate_expression(spark, split_csv_line(F.col("value")), "string", expected)
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "+7": 7,
                "-2.9": -2,
                "007": 7,
                "2147483647.5": 2**31 - 1,
                "2147483648": None,
                " 1": None,
            },
        ),
        (
            "bigint",
            {
                "9007199254740993": 2**53 + 1,
                "9223372036854775808": None,
                "1e3": None,
                None: None,
            },
        ),
        (
            "double",
            {
                "-0.25": -0.25,
                "1" + "0" * 308: 1e308,
                "9" * 309: None,
                "1,5": None,
                "NaN": None,
                "1d": None,
            },
        ),
    ],
)
def test_numeric_cast_accepts_only_plain_decimals_within_range(spark, kind, expected):
    assert (
        evaluate_expression(spark, cast_cell("value", kind), "string", expected)
        == expected
    )


def test_spelling_variants_normalize_to_same_key(spark):
    spellings = [
        "São Brél",
        " SÃO  BRÉL",
        "Sa\u0303o Bre\u0301l",
        "SÃ£o BrÃ©l",
        "sao-brel",
    ]
    keys = evaluate_expression(
        spark,
        normalize_name(F.col("value")),
        "string",
        [*spellings, "Ωρα 2", "?!", "Orn / Sea"],
    )
    assert keys == {
        **dict.fromkeys(spellings, "sao brel"),
        "Ωρα 2": "ωρα 2",
        "?!": "",
        "Orn / Sea": "orn sea",
    }


def test_bitmaps_count_distinct_offsets(spark):
    offsets = [-65, -1, 0, 0, 63, 63, 64, 2**40, 2**40 + 64, 2**63 - 1]
    blocks = spark.createDataFrame(pa.table({"kafka_offset": offsets})).groupBy(
        offset_block()
    )
    assert sum(
        values(blocks.agg(count_distinct_messages().alias("messages")), "messages")
    ) == len(set(offsets))
