"""Parse, format and bucket timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Timestamp formats used by orders and event producers. Neither includes a time zone; both are UTC.
ORDER_TIME_FORMAT = "M/d/yyyy H:mm"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Spark's parsers accept padding, time zones and extra digits; these patterns enforce the exact formats.
_ORDER_TIME_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d\d\z"
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_order_time(text: Column | str) -> Column:
    """Parse an order or shipping date as M/d/yyyy H:mm. Return null for other formats and invalid dates."""
    timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{ORDER_TIME_FORMAT}X")
    )
    return F.when(F.regexp_like(text, F.lit(_ORDER_TIME_PATTERN)), timestamp)


def parse_event_time(text: Column | str) -> Column:
    """Parse a producer timestamp as yyyy-MM-ddTHH:mm:ss with optional fractional seconds. Return null if invalid."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(F.regexp_like(text, F.lit(_EVENT_TIME_PATTERN)), timestamp)


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC using a pattern without commas. Unlike date_format, to_csv accepts a time zone."""
    return F.when(
        F.isnotnull(timestamp),
        F.to_csv(F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}),
    )


def time_id_sort_key(timestamp_col: str, id_col: str) -> Column:
    """Build a decimal sort key that orders rows by timestamp and then by a bigint id.

    A struct would give the same order, but Spark falls back to sort-based aggregation for variable-width values.
    """
    return F.expr(f"unix_micros({timestamp_col}) * {2**64}BD + {id_col}")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR_SECONDS), F.lit(24))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)
