"""Date and time arithmetic that is independent of the session time zone.

Source timestamps have no time zone and are interpreted as UTC, as are naive Python datetimes.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from strata.functions.logic import as_column

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for comparison with source timestamps."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(' ')}'")


def timestamp_literal(dt: datetime) -> Column:
    """Return a time-zone-aware ``timestamp`` literal, used for load times."""
    return F.expr(f"TIMESTAMP_LTZ '{to_naive_utc(dt).isoformat(' ')}Z'")


def temporal_literal(dt: datetime, data_type: DataType) -> Column:
    """Return a ``date``, ``timestamp`` or ``timestamp_ntz`` literal to match ``data_type``."""
    if isinstance(data_type, TimestampType):
        return timestamp_literal(dt)
    return (
        truncate_to_day(timestamp_ntz_literal(dt))
        if isinstance(data_type, DateType)
        else timestamp_ntz_literal(dt)
    )


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )


def as_timestamp_ntz(column: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp column, with or without a time zone, to ``timestamp_ntz``."""
    return (
        to_utc_timestamp_ntz(column)
        if isinstance(data_type, TimestampType)
        else column.cast("timestamp_ntz")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from one ``timestamp_ntz`` to another, as a decimal."""
    return (
        (as_column(end) - as_column(start))
        .cast("interval second")
        .cast("decimal(20,6)")
    )


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Return whether ``end`` is after ``start`` by at most ``max_gap``; null if either is null."""
    gap = seconds_between(start, end)
    return (gap > 0) & (gap <= max_gap.total_seconds())


def truncate_to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour without ``date_trunc``, which would convert through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), truncate_to_day(timestamp).cast("timestamp_ntz")
    )
