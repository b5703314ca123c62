"""Conversions between epoch values and ``timestamp_ntz`` columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_add, unix_millis, window

from tracetally.functions.integers import divide_toward_zero, floor_to

MINUTE = 60
HOUR = 3600
DAY = 86400
NS_PER_MS = 1_000_000
# Timestamps are 64-bit microsecond values. This limit leaves room for a window and a UTC offset.
MAX_EPOCH_MS = 9 * 10**15


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def ns_to_ms(nanoseconds: Column | str) -> Column:
    """Truncate epoch nanoseconds toward zero to milliseconds, the event time resolution."""
    return divide_toward_zero(nanoseconds, NS_PER_MS)


def from_epoch_ms(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MILLISECOND", milliseconds, _epoch())


def from_epoch_us(microseconds: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", microseconds, _epoch())


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC with millisecond precision."""
    return from_epoch_ms(unix_millis(timestamp))


def to_epoch_us(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, with no time zone adjustment."""
    return divide_toward_zero(timestamp - _epoch(), expr("INTERVAL '0.000001' SECOND"))


def to_epoch_ms(timestamp: Column) -> Column:
    """Floor a ``timestamp_ntz`` to epoch milliseconds, with no time zone adjustment."""
    return divide_toward_zero(floor_to(to_epoch_us(timestamp), 1000), 1000)


def to_local_timestamp(milliseconds: Column | str, utc_offset_hours: int) -> Column:
    """Convert epoch milliseconds to local time at a fixed UTC offset, floored to the second."""
    return from_epoch_ms(floor_to(milliseconds, 1000) + utc_offset_hours * HOUR * 1000)


def window_end_ms(milliseconds: Column | str, window_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned window containing the given time."""
    return floor_to(milliseconds, window_seconds * 1000) + window_seconds * 1000


def bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket containing a ``timestamp_ntz``.

    Spark allows one bucket size per ``select`` and drops rows whose timestamp is null.
    """
    return window(timestamp, f"{bucket_seconds} seconds")["start"]
