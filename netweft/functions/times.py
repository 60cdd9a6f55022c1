"""Arithmetic on `timestamp_ntz` values that does not depend on the session time zone.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` first convert a `timestamp_ntz` to the
session time zone, which shifts any time in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    sequence,
    transform,
    trunc,
    unix_micros,
    window,
)

from netweft.functions.numbers import integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

GRAINS = ("hour", "day", "week", "month", "quarter", "year")

# A (start, end) time range, inclusive at both ends.
Period = tuple[datetime, datetime]

_UNIX_EPOCH = datetime(1970, 1, 1)


def _to_column(ts: Column | str) -> Column:
    return col(ts) if isinstance(ts, str) else ts


def utc_now() -> datetime:
    """Return the current time as a naive datetime in UTC, the warehouse's time zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A timezone-aware `moment` is converted to UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for `F.window`."""
    return f"{duration // MICROSECOND} microseconds"


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing `ts`.

    Uses Spark's tumbling window, which is integer arithmetic and many times cheaper per row
    than the calendar functions. As with any time window, rows with a null timestamp are dropped
    and only one window is allowed per `select` or `groupBy`.
    """
    return window(ts, format_duration(width)).getField("start")


def truncate(ts: Column | str, grain: str) -> Column:
    """Truncate a timestamp or date to one of `GRAINS`, preserving nulls. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    day = _to_column(ts).cast("date")
    if grain == "hour":
        return day.cast("timestamp_ntz") + lit(HOUR) * hour(
            _to_column(ts).cast("timestamp_ntz")
        )
    return (day if grain == "day" else trunc(day, grain)).cast("timestamp_ntz")


def period_index(ts: Column | str, width: timedelta) -> Column:
    """How many whole periods of `width`, in whole seconds, lie between year 1 and `ts`."""
    return integer_divide(
        (_to_column(ts) - timestamp(datetime.min)).cast("long"), width // SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed time in fractional hours."""
    return seconds_between(start, end).cast("double") / (HOUR // SECOND)


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed, so 10:00:59 to 10:01:00 counts as one minute."""
    return period_index(end, MINUTE) - period_index(start, MINUTE)


def hour_sequence(start: Column, end: Column) -> Column:
    """Build an array of hourly timestamps from `start` to `end`, inclusive."""
    offsets = sequence(lit(0), period_index(end, HOUR) - period_index(start, HOUR))
    return transform(offsets, lambda offset: start + lit(HOUR) * offset)


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    return timestamp(_UNIX_EPOCH) + lit(MICROSECOND) * unix_micros(instant)
