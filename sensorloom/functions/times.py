"""UTC timestamp arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone and
daylight saving time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Return a timezone-aware datetime unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_into_period(timestamp: Column | str, period: timedelta) -> Column:
    """Return the offset of ``timestamp`` from the start of its period, in microseconds."""
    return pmod(unix_micros(timestamp), lit(to_micros(period)))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period. Periods are aligned to the epoch."""
    return timestamp_micros(
        unix_micros(timestamp) - micros_into_period(timestamp, period)
    )


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the period index of ``timestamp`` relative to the epoch, negative before 1970."""
    start_micros = unix_micros(timestamp) - micros_into_period(timestamp, period)
    return call_function("div", start_micros, lit(to_micros(period)))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period. This is the inverse of ``period_number``."""
    return timestamp_micros(period_index.cast("bigint") * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)
