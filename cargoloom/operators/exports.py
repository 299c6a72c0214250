"""Parse CSV exports into order lines or shipment events, mapping columns by header name."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions.csv_cells import split_csv_line, cast_cell, line_text
from cargoloom.operators.events import sender_fields
from cargoloom.operators.rows import evaluate_once
from cargoloom.operators.skew import Lookup, repartition_if_needed
from cargoloom.schemas import (
    EVENT_FIELDS,
    EVENT_SOURCES,
    NUMERIC_EVENT_FIELDS,
    ORDER_FIELDS,
)
from cargoloom.session import cut_lineage

LINE_ID = ("file_name", "line_no")

# Lowercase headers that cannot be derived by replacing the field name's underscores with spaces.
_IRREGULAR_HEADERS = {
    "order_date": "order date (dateorders)",
    "shipping_date": "shipping date (dateorders)",
    "payment_type": "type",
    "days_for_shipment_scheduled": "days for shipment (scheduled)",
    "days_for_shipping_real": "days for shipping (real)",
    "late_delivery_risk": "late_delivery_risk",
}

ORDER_HEADERS = {
    name: _IRREGULAR_HEADERS.get(name, name.replace("_", " ")) for name in ORDER_FIELDS
}
EVENT_HEADERS = {name: ORDER_HEADERS[source] for name, source in EVENT_SOURCES.items()}


class Exports:
    """Parser for the lines of CSV export files. The first line of each file is its header.

    `files` has one row per file: the header's line number, the raw (`header_cells`) and normalized
    (`headers`) column names, and the number of non-empty lines after the header (`data_lines`).
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        file_stats = lines.groupBy("file_name").agg(
            F.min("line_no").alias("line_no"),
            F.count_if(F.octet_length("line_bytes") > 0).alias("filled_lines"),
        )
        header_lines = Lookup(file_stats, LINE_ID).join(lines, spread_by=["line_no"])
        self.files = cut_lineage(
            header_lines.withColumn(
                "header_cells", split_csv_line(line_text("line_bytes"))
            ).select(
                "file_name",
                F.col("line_no").alias("header_line_no"),
                "header_cells",
                F.transform("header_cells", _normalize_header).alias("headers"),
                F.expr("filled_lines - int(size(header_cells) > 0) AS data_lines"),
            )
        )

    def header_check(self) -> DataFrame:
        """Report the missing event headers and the number of unused columns for each file."""
        required = F.lit(sorted(set(EVENT_HEADERS.values())))
        missing = F.array_except(required, "headers")
        return self.files.select(
            "file_name",
            F.size("headers").alias("header_cells"),
            F.array_join(missing, "|").alias("missing_headers"),
            F.size(
                F.filter("headers", lambda header: ~F.array_contains(required, header))
            ).alias("unused_cells"),
            "data_lines",
            (F.size(missing) == 0).alias("is_complete"),
        )

    def events(self) -> DataFrame:
        """Parse and validate each data line as an event with the current timestamp.

        Missing columns default to '' or 0, and empty cells become null. `reason` is null for valid
        lines, otherwise the first of 'surplus_cells', 'not_a_number' and 'missing_integer' that applies.
        Rejected lines also include the offending `field_name` and their `line_text`.
        """
        defaults = {
            name: "" if EVENT_FIELDS[name] == "string" else "0"
            for name in EVENT_HEADERS
        }
        numeric_columns = {
            f"_{name}": cast_cell(name, EVENT_FIELDS[name])
            for name in NUMERIC_EVENT_FIELDS
        }
        return (
            self._cells_by_field(EVENT_HEADERS, defaults)
            .withColumns(numeric_columns)
            .select(
                *LINE_ID,
                F.inline(F.array(_first_event_error())),
                *[
                    (
                        F.expr(f"_{name} AS {name}")
                        if name in NUMERIC_EVENT_FIELDS
                        else name
                    )
                    for name in EVENT_HEADERS
                ],
                *sender_fields(),
            )
        )

    def orders(self) -> DataFrame:
        """Parse each data line into a typed order line. Values that fail to cast become null.

        Lines with extra cells and repeated headers get a `reason` and their `line_text`.
        """
        return self._orders(
            F.when(F.col("surplus_cells") > 0, "surplus_cells").when(
                F.col("is_header"), "repeated_header"
            )
        )

    def order_changes(self) -> DataFrame:
        """Parse like `orders`, with stricter validation for upserts: each line must be complete and have an ID."""
        is_whole_number = F.col("order_item_id").rlike(r"\A[^.]*(\.0+)?\z")
        has_id = is_whole_number & cast_cell("order_item_id", "bigint").isNotNull()
        return self._orders(
            F.when(F.col("surplus_cells") > 0, "surplus_cells")
            .when(F.col("surplus_cells") < 0, "missing_cells")
            .when(~has_id, "no_order_item_id")
        )

    def _orders(self, reason: Column) -> DataFrame:
        return (
            self._cells_by_field(ORDER_HEADERS, defaults={})
            .withColumn("reason", reason)
            .select(
                *LINE_ID,
                "reason",
                F.expr("CASE WHEN reason IS NOT NULL THEN line_text END AS line_text"),
                *[
                    cast_cell(name, data_type).alias(name)
                    for name, data_type in ORDER_FIELDS.items()
                ],
            )
        )

    def _cells_by_field(
        self, headers: Mapping[str, str], defaults: Mapping[str, str]
    ) -> DataFrame:
        """Split non-empty data lines into one string column per field, using each file's header.

        Column positions are resolved once per file and joined to the lines. Lines are never grouped by
        file, so a large file is parsed with the same parallelism as it is read.
        """
        positions = ", ".join(
            f"int(array_position(headers, '{header}')) - 1"
            for header in headers.values()
        )
        layouts = self.files.selectExpr(
            "file_name",
            "header_line_no",
            "header_cells",
            f"array({positions}) AS places",
        )
        non_empty = repartition_if_needed(
            self._lines.filter("octet_length(line_bytes) > 0"), by=LINE_ID
        )
        with_layout = Lookup(layouts, ["file_name"], is_stored=True).join(
            non_empty, spread_by=["line_no"]
        )

        def build_cell_expr(index: int, name: str) -> str:
            cell_expr = f"get(cells, places[{index}])"
            return (
                f"if(places[{index}] < 0, '{defaults[name]}', {cell_expr})"
                if name in defaults
                else cell_expr
            )

        decoded = with_layout.filter("line_no > header_line_no").withColumn(
            "line_text", line_text("line_bytes")
        )
        return decoded.select(
            "*", evaluate_once(cells=split_csv_line(F.col("line_text")))
        ).selectExpr(
            *LINE_ID,
            "line_text",
            "size(cells) - size(header_cells) AS surplus_cells",
            "cells = header_cells AS is_header",
            *[
                f"{build_cell_expr(index, name)} AS {name}"
                for index, name in enumerate(headers)
            ],
        )


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the lines rejected by `Exports.events`, with the details needed to fix and resend them."""
    return events.filter("reason IS NOT NULL").select(
        *LINE_ID, "reason", "field_name", "line_text"
    )


def _normalize_header(header: Column) -> Column:
    """Trim and lowercase a header. Only ASCII letters are converted, since all known headers are ASCII."""
    return F.translate(
        F.trim(F.coalesce(header, F.lit(""))), ascii_uppercase, ascii_lowercase
    )


def _first_event_error() -> Column:
    """Return the first validation error as a struct of reason, field_name and line_text, or null.

    Expects the cast numeric values in columns prefixed with an underscore.
    """
    int_fields = [name for name in NUMERIC_EVENT_FIELDS if EVENT_FIELDS[name] == "int"]
    checks = [
        ("surplus_cells > 0", "surplus_cells", "string(NULL)"),
        *[
            (f"{name} IS NOT NULL AND _{name} IS NULL", "not_a_number", f"'{name}'")
            for name in NUMERIC_EVENT_FIELDS
        ],
        *[(f"{name} IS NULL", "missing_integer", f"'{name}'") for name in int_fields],
    ]
    when_clauses = [
        f"WHEN {condition} THEN struct('{reason}' AS reason, {name} AS field_name, line_text)"
        for condition, reason, name in checks
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END")
