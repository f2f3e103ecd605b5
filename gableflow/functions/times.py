"""Event-time expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_FRACTION_PATTERN = r"(?:\.[0-9]{1,6})?"


def to_microseconds(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def format_duration(length: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_microseconds(length)} microseconds"


def parse_strict_timestamp(text: Column, fractional: bool = False) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC, or return null if invalid. `fractional` allows up to six decimal places."""
    pattern = rf"{_TIMESTAMP_PATTERN}{_FRACTION_PATTERN if fractional else ''}\z"
    return when(text.rlike(pattern), concat(text, lit("Z"))).try_cast("timestamp")


def is_within_interval(time: Column, start: Column, length: timedelta) -> Column:
    """Return whether `time` is between `start` and `start + length`, inclusive."""
    return (time >= start) & (time <= start + lit(length))


def period_index(time: Column, length: timedelta) -> Column:
    """Return the index of the epoch-aligned window of the given length that contains `time`."""
    return floor(unix_micros(time) / to_microseconds(length))


def period_start(time: Column, length: timedelta) -> Column:
    """Return the start of the epoch-aligned window of the given length that contains `time`."""
    return timestamp_micros(period_index(time, length) * to_microseconds(length))


def utc_date(time: Column) -> Column:
    return date_from_unix_date(period_index(time, timedelta(days=1)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
