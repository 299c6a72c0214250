"""Split CSV lines into cells and cast the cells to typed values.

The layout varies between export files, and validating a line requires its actual cell count.
from_csv would pad or truncate every line to a single schema, and fail the job on a very wide line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.functions.times import parse_order_time

EXPORT_ENCODING = "ISO-8859-1"

# Quotes can only be escaped by doubling them.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
# Matches a comma and the following cell, which may be quoted, have an unclosed quote, or be unquoted.
_CELL_PATTERN = rf',("{_QUOTED_TEXT}(?:"(?=,|\z)|\z)|[^,]*+)'
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
# Numbers up to this length cannot overflow a double, so the range check can skip the cast.
_SAFE_DOUBLE_DIGITS = 308


def line_text(line_bytes: Column | str) -> Column:
    """Decode an export line's bytes to a string."""
    return F.decode(line_bytes, EXPORT_ENCODING)


def split_csv_line(line: Column) -> Column:
    """Split a line into an array of unquoted cells, with empty cells as null. An empty line gives an empty array.

    A cell with malformed quoting keeps its quotes. A cell with an unclosed quote extends to the end of the line.
    """

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = cell.startswith('"') & cell.rlike(rf'\A"{_QUOTED_TEXT}"\z')
        return (
            F.when(cell.isin("", '""'), None).when(is_quoted, unescaped).otherwise(cell)
        )

    cells = F.regexp_extract_all(
        F.concat(F.when(line != "", ",").otherwise(""), line), F.lit(_CELL_PATTERN), 1
    )
    return F.transform(cells, unquote)


def cast_cell(name: str, data_type: str) -> Column:
    """Cast a string column to `data_type`, returning null for invalid values. Integer casts truncate the fraction."""
    if data_type == "string":
        return F.col(name)
    if data_type == "timestamp":
        return parse_order_time(name)
    is_number = f"{name} RLIKE r'{_DECIMAL_PATTERN}'"
    if data_type == "double":
        cast_expr = f"try_cast({name} AS double)"
        is_in_range = f"octet_length({name}) <= {_SAFE_DOUBLE_DIGITS} OR abs({cast_expr}) < double('Infinity')"
        return F.expr(f"CASE WHEN {is_number} AND ({is_in_range}) THEN {cast_expr} END")
    return F.expr(
        f"CASE WHEN {is_number} THEN try_cast(substring_index({name}, '.', 1) AS {data_type}) END"
    )
