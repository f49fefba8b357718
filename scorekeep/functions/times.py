"""Arithmetic on TIMESTAMP_NTZ values that represent UTC.

`date_trunc`, `timestampdiff` and `unix_timestamp` first convert these values to the session time
zone, which shifts the hours around a daylight saving transition. These functions use interval
arithmetic instead, so their results do not depend on the session time zone.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from scorekeep.functions.numbers import quotient
from scorekeep.model import CHALLENGE, CREATION_DELAY, CURRENT, Track

EPOCH = datetime(1970, 1, 1)
MAX_TIMESTAMP = datetime(9999, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Span = timedelta | Column


def utc_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC. A naive `dt` is assumed to be UTC already."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def extent(time: str) -> Column:
    """Aggregate the column `time` into a struct of its minimum and maximum."""
    return struct(F.min(time), F.max(time))


def within_extent(time: str, bounds: Sequence[datetime | None]) -> Column:
    """Build a range filter from the result of `extent`, suitable for Parquet predicate pushdown.

    The filter is always false if the extent is empty.
    """
    start, end = bounds
    return (
        lit(False)
        if start is None
        else col(time).between(utc_literal(start), utc_literal(end))
    )


def whole_units(duration: Span, unit: Span) -> Column:
    """Return the number of whole `unit`s in `duration`, truncated toward zero."""
    return quotient(lit(duration), lit(unit))


def micros(duration: Span) -> Column:
    """Convert `duration` to microseconds."""
    return whole_units(duration, MICROSECOND)


def in_units(duration: Span, unit: Span) -> Column:
    """Convert `duration` to a signed, fractional number of `unit`s."""
    return micros(duration) / micros(unit)


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros(time - utc_literal(EPOCH))


def as_instant(time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the equivalent TIMESTAMP_LTZ, as watermarks require."""
    return timestamp_micros(epoch_micros(time))


def from_instant(time: Column) -> Column:
    """Convert a TIMESTAMP_LTZ to the equivalent TIMESTAMP_NTZ in UTC."""
    return utc_literal(EPOCH) + lit(MICROSECOND) * unix_micros(time)


def window_start(time: Column, width: Span) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `time`."""
    return time - lit(MICROSECOND) * pmod(epoch_micros(time), micros(width))


def track_setting(getter: Callable[[Track], object]) -> Column:
    """Look up a setting for the row's `track`. Unknown tracks default to the hourly track."""
    is_challenge = col("track") == CHALLENGE.name
    return when(is_challenge, lit(getter(CHALLENGE))).otherwise(lit(getter(CURRENT)))


def track_window() -> Column:
    """Return the window length of the row's `track`."""
    return track_setting(lambda track: track.window)


def creation_time(start: Column, width: Span) -> Column:
    """Return the scheduled evaluation creation time for the window beginning at `start`."""
    return start + (lit(width) + lit(CREATION_DELAY))


def schedule_columns(width: Span) -> dict[str, Column]:
    """Derive the `test_set_to` and `created_at` columns from `test_set_from`."""
    start = col("test_set_from")
    return {
        "test_set_to": start + lit(width),
        "created_at": creation_time(start, width),
    }
