"""Serialize and deserialize shipment events as JSON messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.functions.json_text import (
    JSON_NUMBER,
    STRING_MARKER,
    mark_strings,
    parse_payload,
    get_parsed_object,
    decode_payload,
    quote_numbers,
    row_json,
)
from cargoloom.functions.numbers import finite
from cargoloom.functions.times import EVENT_TIME_FORMAT, ORDER_TIME_FORMAT, format_utc
from cargoloom.operators.rows import evaluate_once
from cargoloom.schemas import (
    EVENT_FIELDS,
    EVENT_SOURCES,
    MESSAGE_ID,
    NUMERIC_EVENT_FIELDS,
    ORDER_FIELDS,
    ORIGIN,
    SHIPMENT_CREATED,
    json_key,
)

POSITION_COLUMNS = (*MESSAGE_ID, "kafka_timestamp")

_REFORMATTED_NUMBER_PATTERN = r'-?\d++\.\d++(E-?\d++)?|"(NaN|-?Infinity)"'


def sanitize_event_field(field: str, source: str | None = None) -> Column:
    """Read an event field from its column or from `source`, replacing NaN and infinities with null."""
    return (finite if EVENT_FIELDS[field] == "double" else F.expr)(source or field)


def sender_fields() -> list[Column]:
    """Return the fields a producer adds to an order line: the publish timestamp and the event type.

    Identical lines published together yield identical events, distinguishable only by `origin_from_headers`.
    """
    published_at = format_utc(F.current_timestamp(), EVENT_TIME_FORMAT)
    return [
        published_at.alias("event_timestamp"),
        F.lit(SHIPMENT_CREATED).alias("event_type"),
    ]


def order_line_event() -> list[Column]:
    """Map a typed order line to event columns, using the current time as the event timestamp."""

    def format_source(source: str) -> Column:
        return (
            format_utc(source, ORDER_TIME_FORMAT)
            if ORDER_FIELDS[source] == "timestamp"
            else F.col(source)
        )

    columns = [
        format_source(source).cast(EVENT_FIELDS[name]).alias(name)
        for name, source in EVENT_SOURCES.items()
    ]
    return columns + sender_fields()


def encode_event() -> Column:
    """Serialize event fields as single-line UTF-8 JSON. NaN and infinities are not valid JSON and become null."""
    json_fields = [
        sanitize_event_field(name).alias(json_key(name)) for name in EVENT_FIELDS
    ]
    return row_json(*json_fields).cast("binary").alias("raw_value")


def trace_headers(*names: str) -> Column:
    """Build message headers from the named columns so a message can be traced to its origin."""
    headers = (
        f"named_struct('key', '{name}', 'value', binary(string({name})))"
        for name in names
    )
    return F.expr(f"array({', '.join(headers)}) AS headers")


def header_value(name: str, data_type: str = "string") -> Column:
    """Extract a header written by `trace_headers` and cast it to `data_type`."""
    return F.expr(
        f"try_cast(string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS {data_type}) AS {name}"
    )


def origin_from_headers() -> Column:
    """Return the ID of a message's source order line from its headers, or null if absent."""
    line_id = F.concat(header_value("file_name"), F.lit(":"), header_value("line_no"))
    return F.coalesce(header_value(ORIGIN), line_id).alias(ORIGIN)


def identifying_columns(shipments: DataFrame) -> list[str]:
    """Return the deduplication key for stored events: all event fields, plus the origin column if present."""
    return (
        [*EVENT_FIELDS, ORIGIN] if ORIGIN in shipments.columns else list(EVENT_FIELDS)
    )


def fingerprint(fields: Iterable[str]) -> Column:
    """Hash the given fields of a decoded event with SHA-256, as a compact key for shuffles and stored state."""
    # Adding zero normalizes negative zero.
    casts = [
        (
            f"string({name} + 0)"
            if EVENT_FIELDS.get(name) == "double"
            else f"string({name})"
        )
        for name in fields
    ]
    return F.expr(
        f"unhex(sha2(to_json(array({', '.join(casts)})), 256)) AS fingerprint"
    )


def decode(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Parse and validate messages, adding the requested event fields plus `reason` and `bad_fields`.

    `reason` is null for valid messages, otherwise 'no_value', 'not_json_object' or 'wrong_type'. For
    'wrong_type', `bad_fields` lists the numeric fields whose value is not an unquoted number of the
    expected type. Non-finite numbers become null.
    """
    reason = (
        F.when(F.isnull("raw_value"), "no_value")
        .when(F.isnull("_mistyped"), "not_json_object")
        .when(F.col("_mistyped") != "", "wrong_type")
    )
    values = {name: _decoded_value(name) for name in fields}
    decoded = evaluate_once(
        reason=reason, bad_fields=F.expr("nullif(_mistyped, '')"), **values
    )
    return _with_mistyped_fields(_with_parsed_event(messages, fields), fields).select(
        *messages.columns, decoded
    )


def decode_for_cache(messages: DataFrame) -> DataFrame:
    """Decode messages for caching, retaining the raw payload only for invalid messages."""
    return decode(messages).withColumn(
        "raw_value", F.when(F.isnotnull("reason"), F.col("raw_value"))
    )


def good_events(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return the Kafka position and requested fields of each valid message."""
    return (
        decode(messages, fields)
        .filter("reason IS NULL")
        .select(*POSITION_COLUMNS, *fields)
    )


def select_quarantined(decoded: DataFrame) -> DataFrame:
    """Select the messages rejected by `decode`, with the rejection reason and original payload."""
    payload_bytes = F.octet_length("raw_value").cast("bigint").alias("payload_bytes")
    return decoded.filter("reason IS NOT NULL").select(
        *POSITION_COLUMNS, "reason", "bad_fields", payload_bytes, "raw_value"
    )


def recover_events(quarantine: DataFrame) -> DataFrame:
    """Recover events from quarantined messages that become valid once their numeric values are unquoted."""
    quoted_number = rf'("(?:{"|".join(NUMERIC_EVENT_FIELDS)})"\s*:\s*)"({JSON_NUMBER})"'
    unquoted = (
        F.regexp_replace(decode_payload("raw_value"), quoted_number, "$1$2")
        .cast("binary")
        .alias("raw_value")
    )
    return good_events(
        quarantine.filter("reason = 'wrong_type'").select(*POSITION_COLUMNS, unquoted)
    )


def to_archive_records(messages: DataFrame, processed_at: Column) -> DataFrame:
    """Convert messages, including malformed ones, to raw archive records: Kafka position, headers and payload text."""
    payload_text = F.make_valid_utf8("raw_value").alias("raw_value")
    headers = ["headers"] if "headers" in messages.columns else []
    return messages.select(
        *POSITION_COLUMNS, payload_text, *headers, processed_at.alias("processed_at")
    )


def _text_keys(fields: Sequence[str]) -> list[str]:
    return [json_key(name) for name in fields if EVENT_FIELDS[name] == "string"]


def _with_parsed_event(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each payload into an `_event` struct with the requested fields and all numeric fields.

    `_in_doubt` flags payloads that need a second parse: malformed ones, those with a NaN or infinity (which
    may have been quoted), and those with a string that looks like an unquoted float reformatted by the parser.
    """
    field_types = {
        json_key(name): EVENT_FIELDS[name] for name in (*fields, *NUMERIC_EVENT_FIELDS)
    }
    abs_values = ", ".join(
        f"abs(_event.{name})"
        for name in NUMERIC_EVENT_FIELDS
        if EVENT_FIELDS[name] == "double"
    )
    string_values = "".join(f"_event.`{key}`, " for key in _text_keys(fields))
    reparse_conditions = [
        "_event IS NULL OR _parsed.unreadable IS NOT NULL",
        f"greatest({abs_values}, 0) >= double('Infinity')",
        f"concat_ws(';', '', {string_values}'') RLIKE r';({_REFORMATTED_NUMBER_PATTERN});'",
    ]
    return (
        messages.withColumn(
            "_parsed", parse_payload(decode_payload("raw_value"), field_types)
        )
        .withColumn("_event", get_parsed_object("_parsed", even_in_part=True))
        .withColumn("_in_doubt", F.expr(" OR ".join(reparse_conditions)))
    )


def _with_mistyped_fields(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `_mistyped`: the names of fields with a type mismatch, '' if none, or null if the payload is not an object.

    Only payloads flagged `_in_doubt` are reparsed, into `_tokens`, to recover their raw values.
    """
    field_types = {
        f"{STRING_MARKER}{key}": "string"
        for key in (*_text_keys(fields), *NUMERIC_EVENT_FIELDS)
    }
    reparsed = parse_payload(
        quote_numbers(mark_strings(decode_payload("raw_value"))), field_types
    )
    mistyped_names = F.expr(
        f"concat_ws(',', {', '.join(map(_name_if_mistyped, NUMERIC_EVENT_FIELDS))})"
    )
    return (
        parsed.withColumn("_reparsed", F.when(F.col("_in_doubt"), reparsed))
        .withColumn("_tokens", get_parsed_object("_reparsed"))
        .withColumn(
            "_mistyped",
            F.when(~F.col("_in_doubt"), "").when(
                F.isnotnull("_tokens"), mistyped_names
            ),
        )
    )


def _decoded_value(field: str) -> Column:
    """Extract a field from `_event`. An unquoted number in a string field keeps its original formatting."""
    value = f"_event.`{json_key(field)}`"
    token = f"_tokens.`{STRING_MARKER}{json_key(field)}`"
    if EVENT_FIELDS[field] != "string":
        return sanitize_event_field(field, value)
    return F.expr(f"if(contains('+-0123456789IN', left({token}, 1)), {token}, {value})")


def _name_if_mistyped(field: str) -> str:
    """Build SQL that returns the field name if its token is not an unquoted number of the expected type."""
    token = f"_tokens.`{STRING_MARKER}{field}`"
    number = f"try_cast({token} AS {EVENT_FIELDS[field]})"
    is_string = f"startswith({token}, '{STRING_MARKER}')"
    return f"CASE WHEN {is_string} OR {token} IS NOT NULL AND {number} IS NULL THEN '{field}' END"
