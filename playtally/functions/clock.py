"""Time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session time
zone and shift any that fall in a daylight-saving gap. These helpers avoid that conversion, so their
results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.rules import LOCAL_OFFSET_HOURS

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MINUTES_PER_DAY = DAY // MINUTE


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset."""
    return _to_column(timestamp) + interval(offset)


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp at the start of a date."""
    return _to_column(date).cast("timestamp_ntz")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def to_local_time(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to the players' local time (fixed offset, no daylight saving)."""
    return shift(timestamp, LOCAL_OFFSET_HOURS * HOUR)


def to_local_hour(utc_hour: Column | str) -> Column:
    """Convert a UTC hour of day to the players' local hour."""
    return (_to_column(utc_hour) + LOCAL_OFFSET_HOURS) % 24


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the minutes since midnight, 0 to 1439."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def at_minute(date: Column | str, minute: Column | str) -> Column:
    """Return the timestamp the given number of minutes after the start of a date."""
    return start_of_day(date) + _to_column(minute) * interval(MINUTE)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated towards zero."""
    return F.call_function("div", _to_column(end) - _to_column(start), interval(unit))


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return a monotonic bucket index: the number of whole ``duration`` intervals since the Unix epoch."""
    return elapsed(_epoch(), timestamp, duration)


def truncate_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``unit``."""
    remainder_micros = F.pmod(
        time_bucket(timestamp, MICROSECOND), F.lit(unit // MICROSECOND)
    )
    return _to_column(timestamp) - remainder_micros * interval(MICROSECOND)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware timestamp, the only type that watermarks accept."""
    return F.timestamp_micros(time_bucket(timestamp, MICROSECOND))


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return _epoch() + F.unix_micros(instant) * interval(MICROSECOND)


def is_day_closed(
    date: Column | str, latest_time: Column, grace_seconds: int
) -> Column:
    """Return whether ``latest_time`` is at least the grace period past the end of ``date``."""
    return shift(start_of_day(date), DAY + grace_seconds * SECOND) <= latest_time
