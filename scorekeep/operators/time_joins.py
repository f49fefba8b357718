"""Range and as-of joins, written as equi-joins so cost scales with matches, not rows per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    explode,
    lit,
    log,
    sequence,
    struct,
)

from scorekeep.functions.logic import all_not_null
from scorekeep.functions.numbers import quotient
from scorekeep.functions.times import epoch_micros, micros
from scorekeep.operators.frames import union_all
from scorekeep.operators.hot_keys import salted_join
from scorekeep.operators.series import with_running_maxima
from scorekeep.session import materialize

BASE_BIN_WIDTH = timedelta(hours=6)
BIN_GROWTH_FACTOR = 8


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Inner join on `keys` and `start <= at < end`. Reads both sides twice.

    Each interval uses the smallest bin width that is at least its duration, so it overlaps at most
    two bins regardless of its length. Each point is looked up once for every bin width that its
    key uses.
    """
    bin_level = ceil(
        log(
            float(BIN_GROWTH_FACTOR),
            micros(col(end) - col(start)) / micros(BASE_BIN_WIDTH),
        )
    )
    intervals_with_width = intervals.filter(col(start) < col(end)).withColumn(
        "_width",
        ceil(micros(BASE_BIN_WIDTH) * F.pow(lit(BIN_GROWTH_FACTOR), bin_level)),
    )
    first_bin = quotient(epoch_micros(col(start)), col("_width"))
    last_bin = quotient(epoch_micros(col(end)) - 1, col("_width"))
    binned_intervals = intervals_with_width.withColumn(
        "_cell", explode(sequence(first_bin, last_bin))
    )
    bin_widths = intervals_with_width.select(*keys, "_width").distinct()
    binned_points = salted_join(points, bin_widths, keys, spread_by=[at]).withColumn(
        "_cell", quotient(epoch_micros(col(at)), col("_width"))
    )
    return (
        binned_points.join(binned_intervals, [*keys, "_width", "_cell"])
        .filter((col(start) <= col(at)) & (col(at) < col(end)))
        .drop("_width", "_cell")
    )


def get_latest_as_of(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    name: str,
) -> DataFrame:
    """Return the latest event with `since <= at` for each distinct key and `at` in `points`.

    The event's non-key columns are returned in the struct `name`, which is null if there is no
    event yet. Timestamp ties are broken by the remaining columns. Both sides are reduced to one row
    per key and timestamp before sorting, so duplicate rows do not cause skew.
    """
    payload_cols = [column for column in events.columns if column not in (*keys, since)]
    query_rows = points.select(*keys, at, lit(True).alias("_asked"))
    event_rows = events.select(
        *keys, col(since).alias(at), struct(since, *payload_cols).alias("_event")
    )
    timeline = materialize(
        union_all([query_rows, event_rows])
        .filter(all_not_null(*keys, at))
        .groupBy(*keys, at)
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
    )
    forward_filled = with_running_maxima(timeline, keys, at, {name: col("_event")})
    return forward_filled.filter("_asked").select(*keys, at, name)
