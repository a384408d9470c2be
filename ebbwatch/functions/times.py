"""Arithmetic on timezone-naive timestamps.

All calculations use interval arithmetic on ``TIMESTAMP_NTZ``. Spark's ``timestamp_diff`` and
``unix_micros`` would convert through the session time zone and shift times around DST transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    get,
    hour,
    lit,
    trim,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400

# Six-hour buckets of the day, starting at midnight.
DAYPARTS = ("night", "morning", "afternoon", "evening")

# Supported timestamp string formats: date with time, and epoch milliseconds.
_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"

TimeLike = Column | str | datetime | None


def as_timestamp(time: TimeLike) -> Column:
    """Convert a column, column name or datetime literal to a timezone-naive timestamp column."""
    if isinstance(time, Column):
        return time
    if isinstance(time, str):
        return col(time)
    return lit(None if time is None else time.isoformat()).cast("timestamp_ntz")


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def elapsed_micros(start: TimeLike, end: TimeLike) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return call_function(
        "div", as_timestamp(end) - as_timestamp(start), _microsecond_interval()
    )


def elapsed_seconds(start: TimeLike, end: TimeLike) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return elapsed_micros(start, end) / 1e6


def elapsed_days(start: TimeLike, end: TimeLike) -> Column:
    """Return the 24-hour days from ``start`` to ``end``, floored, so -1 minute is day -1."""
    return floor(elapsed_micros(start, end) / (SECONDS_PER_DAY * 1e6))


def epoch_seconds(time: TimeLike) -> Column:
    """Return the fractional seconds since the Unix epoch."""
    return elapsed_seconds(EPOCH, time)


def shift_days(time: TimeLike, days: Column | int) -> Column:
    """Shift ``time`` by whole days, preserving the time of day."""
    return as_timestamp(time) + expr("INTERVAL '1' DAY") * days


def in_time_range(time: TimeLike, start: TimeLike, end: TimeLike) -> Column:
    """Check whether ``time`` is in the half-open interval ``[start, end)``."""
    return (as_timestamp(time) >= as_timestamp(start)) & (
        as_timestamp(time) < as_timestamp(end)
    )


def date_of(time: TimeLike) -> Column:
    """Return the calendar date, without time zone conversion."""
    return as_timestamp(time).cast("date")


def daypart_index(time: TimeLike) -> Column:
    """Return the ``DAYPARTS`` index of the six-hour bucket containing ``time``."""
    return (hour(as_timestamp(time)) / 6).cast("int")


def on_weekend(time: TimeLike) -> Column:
    """Check whether ``time`` falls on a Saturday or Sunday."""
    return weekday(date_of(time)) >= 5


def calendar_parts(time: TimeLike) -> dict[str, Column]:
    """Return date, hour, weekday (Monday is 0), daypart and weekend flag, keyed by column name."""
    return {
        "event_date": date_of(time),
        "hour_of_day": hour(as_timestamp(time)),
        "day_of_week": weekday(date_of(time)),
        "daypart": get(lit(list(DAYPARTS)), daypart_index(time)),
        "on_weekend": on_weekend(time),
    }


def from_epoch(epoch_time: Column, unit: str = "ms") -> Column:
    """Convert Unix epoch time in ``unit`` (``s``, ``ms``, ``us`` or ``ns``) to a timestamp."""
    epoch_time = epoch_time.cast("bigint")
    if unit == "ns":
        micros = call_function("div", epoch_time, lit(1_000))
    else:
        micros = epoch_time * {"s": 1_000_000, "ms": 1_000, "us": 1}[unit]
    return as_timestamp(EPOCH) + _microsecond_interval() * micros


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` or 13-digit epoch milliseconds, or return null.

    Surrounding spaces and a ``T`` separator are accepted. The format is validated first because a
    plain cast would also accept truncated values and fill in the missing fields.
    """
    text = trim(text)
    return when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_EPOCH_MILLIS_PATTERN), from_epoch(text.try_cast("bigint"))
    )
