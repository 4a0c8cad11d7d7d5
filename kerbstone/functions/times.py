"""Date and time functions on epoch milliseconds, in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    day,
    format_string,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    year,
)

from kerbstone.functions.columns import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default duration of a landing window.
WINDOW_MS = 5 * MINUTE_MS

_ISO_LOCAL_PATTERN = r"\A(\d{4}|[+-]\d{4,6})-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def floor_ms(ms: ColumnOrName, period_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``period_ms``, including for times before 1970."""
    return try_subtract(ms, pmod(ms, lit(period_ms)))


def period_index(ms: ColumnOrName, period_ms: int) -> Column:
    """Return ``ms`` divided by ``period_ms``, rounded down."""
    return call_function("div", floor_ms(ms, period_ms), lit(period_ms))


def period_start(ms: ColumnOrName, period_ms: int) -> Column:
    """Return the start of the epoch-aligned period containing ``ms`` as a timestamp."""
    return timestamp_millis(floor_ms(ms, period_ms))


def ms_to_utc_date(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if the value is out of range."""
    return date_from_unix_date(period_index(ms, DAY_MS).try_cast("int"))


def timestamp_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return ms_to_utc_date(unix_millis(timestamp))


def extract_date_parts(ms: ColumnOrName) -> dict[str, Column]:
    """Return the year, month, day and hour of ``ms`` as columns keyed by name."""
    date = ms_to_utc_date(ms)
    return {
        "year": year(date).cast("bigint"),
        "month": month(date).cast("bigint"),
        "day": day(date).cast("bigint"),
        "hour": pmod(period_index(ms, HOUR_MS), lit(24)),
    }


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to ``timestamp``, unaffected by daylight saving time transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * HOUR_MS * 1000)


def format_iso(ms: ColumnOrName) -> Column:
    """Whole seconds, spelled like 2025-01-01T00:05:00+00:00."""
    time_parts = [
        pmod(period_index(ms, unit_ms), lit(modulus))
        for unit_ms, modulus in ((HOUR_MS, 24), (MINUTE_MS, 60), (SECOND_MS, 60))
    ]
    return format_string(
        "%sT%02d:%02d:%02d+00:00", ms_to_utc_date(ms).cast("string"), *time_parts
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    text = as_column(text)
    with_offset = when(
        text.rlike(_ISO_LOCAL_PATTERN + _ISO_OFFSET_PATTERN + r"\z"), text
    ).when(text.rlike(_ISO_LOCAL_PATTERN + r"\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")
