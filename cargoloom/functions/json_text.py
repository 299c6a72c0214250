"""JSON serialization of rows, and strict JSON parsing built on from_json.

from_json ignores content after the first value, and it cannot distinguish "3" from 3 when both are
read as strings. Each message is therefore parsed as an array element that must be followed directly
by a sentinel element. Where the JSON type matters, strings are prefixed with a marker before parsing.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.functions.times import EVENT_TIME_FORMAT
from cargoloom.schemas import to_ddl

STRING_MARKER = " "
JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# The key is random so that a message cannot spoof it.
_WRAPPER_KEY = f"k{secrets.token_hex(6)}"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": f"{EVENT_TIME_FORMAT}XXX",
}


def row_json(*columns: Column | str) -> Column:
    """Serialize columns (all by default) to a one-line JSON object, with nulls kept and microsecond UTC timestamps."""
    return F.to_json(F.struct(*columns or ["*"]), _WRITE_OPTIONS)


def decode_payload(raw_value: Column | str) -> Column:
    """Decode a payload to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(raw_value)


def parse_payload(
    payload: Column, field_types: Mapping[str, str] | None = None
) -> Column:
    """Parse a JSON object using `field_types` as its schema, or as a map of strings if none is given.

    Pass the resulting column to `get_parsed_object`. Its `unreadable` field is null only if the
    payload is valid JSON and every value matches its type.
    """
    element_type = (
        f"struct<{to_ddl({**field_types, _WRAPPER_KEY: 'string'})}>"
        if field_types
        else "map<string, string>"
    )
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['),
        payload,
        F.lit(f',{{"{_WRAPPER_KEY}":"end"}}]}}'),
    )
    return F.from_json(
        wrapped,
        f"{_WRAPPER_KEY} array<{element_type}>, unreadable string",
        _READ_OPTIONS,
    )


def get_parsed_object(name: str, even_in_part: bool = False) -> Column:
    """Return the object in a `parse_payload` column, or null if the payload was not exactly one JSON object.

    With `even_in_part`, return a partial result in which only the unparseable fields are null.
    """
    elements = F.col(name)[_WRAPPER_KEY]
    has_sentinel = F.get(elements, 1)[_WRAPPER_KEY].isNotNull()
    return F.when(
        has_sentinel if even_in_part else has_sentinel & F.isnull(f"{name}.unreadable"),
        elements[0],
    )


def mark_strings(payload: Column) -> Column:
    """Prefix every string in a JSON payload, including keys, with STRING_MARKER.

    The marker is inserted after every quote. It is whitespace, so it is harmless after a closing quote.
    """
    return F.replace(payload, F.lit('"'), F.lit(f'"{STRING_MARKER}'))


def quote_numbers(payload: Column) -> Column:
    """Quote every numeric literal so that parsing preserves its exact text. Malformed JSON remains malformed."""
    prefix_pattern = r'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9NI+-]++)*+'
    number_pattern = rf"{JSON_NUMBER}|NaN|[+-]?Infinity|[+-]INF"
    return F.regexp_replace(
        payload, rf"\G({prefix_pattern})({number_pattern})(?=\s*+[,}}\]])", '$1"$2"'
    )


def unmark_string(marked_string: Column) -> Column:
    """Remove the markers added by `mark_strings` from a parsed string."""
    return F.replace(
        F.substr(marked_string, F.lit(2)), F.lit(f'"{STRING_MARKER}'), F.lit('"')
    )


def json_kind(token: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string after `mark_strings`."""
    return (
        F.when(token.startswith(STRING_MARKER), "string")
        .when(token.isNull(), "null")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )
