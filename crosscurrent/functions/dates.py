"""Date and timestamp column functions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    replace,
    struct,
    timestamp_seconds,
    to_csv,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HALF_HOUR = 1_800
SECONDS_PER_DAY = 86_400

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a YYYY-MM-DD date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _drop_trailing_digits(number: Column, num_digits: int) -> Column:
    return call_function("div", number, lit(10**num_digits))


def parse_packed_date(packed_timestamp: Column) -> Column:
    """Extract the date from a 14-digit yyyymmddhhmmss integer, or null if the date is invalid.

    This runs once per article, so it uses arithmetic to avoid string formatting and parsing.
    """
    year = _drop_trailing_digits(packed_timestamp, 10)
    month = _drop_trailing_digits(packed_timestamp, 8) % 100
    day = _drop_trailing_digits(packed_timestamp, 6) % 100
    candidate_date = date_add(make_date(year, month, lit(1)), (day - 1).cast("int"))
    return when(
        year.between(1000, 9999) & month.between(1, 12),
        when(dayofmonth(candidate_date) == day, candidate_date),
    )


def parse_packed_timestamp(packed_timestamp: Column) -> Column:
    """Parse a 14-digit yyyymmddhhmmss integer as a timestamp, returning null if it is invalid."""
    hour = _drop_trailing_digits(packed_timestamp, 4) % 100
    minute = _drop_trailing_digits(packed_timestamp, 2) % 100
    second = packed_timestamp % 100
    timestamp = _timestamp_at_second(
        parse_packed_date(packed_timestamp), hour * 3600 + minute * 60 + second
    )
    return when((hour < 24) & (minute < 60) & (second < 60), timestamp)


def _timestamp_at_second(day: Column, second_of_day: Column | int) -> Column:
    return timestamp_seconds(
        unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day
    )


def utc_noon(day: Column) -> Column:
    """Return the timestamp for 12:00:00 UTC on the given date."""
    return _timestamp_at_second(day, SECONDS_PER_DAY // 2)


def window_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / window_seconds)


def slot_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``."""
    return timestamp_seconds(window_index(timestamp, window_seconds) * window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(timestamp, SECONDS_PER_DAY))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC with a Spark pattern. ``date_format`` would use the session zone."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with a +00:00 offset, omitting microseconds if zero."""
    return replace(
        format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"), lit(".000000")
    )
