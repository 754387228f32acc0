"""Timestamp parsing and UTC time bucketing, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Accepted ISO-8601 format: date, time to the second, optional fraction, optional offset.
ISO_INSTANT = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
EPOCH_SECONDS = r"\A\d{10}\z"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC; null for other formats and invalid dates."""
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(ISO_INSTANT), text_with_offset.try_cast("timestamp_ltz"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a ten-digit string as Unix epoch seconds; null for any other input."""
    return when(text.rlike(EPOCH_SECONDS), timestamp_seconds(text.try_cast("long")))


def period_number(time: Column | str, period: timedelta) -> Column:
    """Return a timestamp's period index, counted from the Unix epoch; negative before 1970."""
    epoch_micros = unix_micros(time)
    period_micros = lit(micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index * micros(period))


def floor_to(time: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to a multiple of ``period``, such as a UTC hour or a millisecond."""
    return period_start(period_number(time, period), period)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
