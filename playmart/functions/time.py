"""Epoch and calendar arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOUR_SECONDS = 3_600


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_epoch_seconds(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to epoch seconds, truncating toward zero."""
    return F.call_function("div", epoch_ms, F.lit(SECOND_MS))


def to_period_index(value: Column, period_length: int) -> Column:
    """Return the index of the period containing the integer ``value``. Rounds down, even for negative values."""
    return F.call_function("div", value, F.lit(period_length)) - (
        value % period_length < 0
    ).cast("int")


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``, returning null if outside the timestamp range."""
    return _epoch() + F.try_multiply(F.expr("INTERVAL 1 SECOND"), epoch_seconds)


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to hours since the epoch, rounding down."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def start_time(epoch_ms: Column) -> Column:
    """Convert an event time to the fact table's format: ``timestamp_ntz`` truncated to seconds."""
    return from_epoch_seconds(to_epoch_seconds(epoch_ms))


def to_utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null if outside the timestamp range."""
    return (
        _epoch() + F.try_multiply(F.expr("INTERVAL '0.001' SECOND"), epoch_ms)
    ).cast("date")


def week_start(date: Column) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(date, F.weekday(date))


def weekday(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def calendar_fields(timestamp: Column) -> list[Column]:
    """Return columns for the hour, day of the month, ISO week, month, calendar year and weekday."""
    return [
        F.hour(timestamp).alias("hour"),
        F.dayofmonth(timestamp).alias("day"),
        F.weekofyear(timestamp).alias("week"),
        F.month(timestamp).alias("month"),
        F.year(timestamp).alias("year"),
        weekday(timestamp).alias("weekday"),
    ]


def start_of_day_ms(date: dt.date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (date - dt.date(1970, 1, 1)).days * DAY_MS


def start_of_day(date: dt.date) -> Column:
    """Return the start of a date as a ``timestamp_ntz`` literal."""
    return F.lit(date.isoformat()).cast("timestamp_ntz")
