"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

LOCAL_ZONE = "Europe/Berlin"
LOCAL_MINUTE_FORMAT = "dd.MM.yyyy HH:mm"

# Captures date, time and offset of '2025-10-26T12:54:34.36Z' or '2025-10-26 12:54:34.36 +0000 UTC'.
_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})? ?(?:Z|[+-]\d\d(?::?\d\d)?))(?: UTC)?\z"
# Other ISO 8601 variants: no separators, a decimal comma, or omitted seconds or minutes.
_FALLBACK_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``time``."""
    return floor(unix_seconds(time) / bucket_seconds)


def time_bucket_start(time: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of the epoch-aligned bucket containing ``time``."""
    return timestamp_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def to_local_timestamp(time: Column | str, zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(time), epoch)
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def local_day(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return to_local_timestamp(time, zone).cast("date")


def time_text(
    time: Column | str, pattern: str = LOCAL_MINUTE_FORMAT, zone: str = LOCAL_ZONE
) -> Column:
    """Format a timestamp for display in ``zone``, accounting for daylight saving time."""
    return date_format(to_local_timestamp(time, zone), pattern)


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC."""
    return time_text(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'", "UTC")


def parse_instant(text: Column | str) -> Column:
    """Parse a timestamp with an explicit UTC offset; return null for anything else.

    A plain cast would also accept '2025' or a time without an offset, using the session time zone.
    """
    normalized = regexp_replace(
        regexp_extract(text, _FALLBACK_TIMESTAMP_PATTERN, 0),
        _FALLBACK_TIMESTAMP_PATTERN,
        "$1-$2-$3T$4:$5:$6.$7\\0$8",
    )
    fallback_text = regexp_replace(normalized, ":(?=[:.])", ":00")
    standard_text = regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    return coalesce(
        standard_text.try_cast("timestamp"), fallback_text.try_cast("timestamp")
    )
