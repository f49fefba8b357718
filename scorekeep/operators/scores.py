"""Clean raw judge scores and aggregate them into statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    min_by,
    rint,
    struct,
    when,
)

from scorekeep.functions.numbers import (
    from_hundredths,
    quotient,
    rounded_deviation,
    rounded_mean,
)
from scorekeep.functions.times import SECOND, Span, creation_time, window_start
from scorekeep.model import CREATION_DELAY, SCORE_RANGE, Track

IDS_PER_BLOCK = 256


def is_valid_score() -> Column:
    """Return whether `score` is within `SCORE_RANGE`."""
    return col("score").between(*SCORE_RANGE)


def is_late_score(window_duration: Span) -> Column:
    """Return whether the score was given after the evaluation of its window was due.

    The cheaper delay check comes first, since most scores are too prompt to be late for any window.
    """
    scored_at = col("scored_at")
    item_time = col("item_time")
    is_delayed = scored_at - item_time > lit(CREATION_DELAY)
    return is_delayed & (
        scored_at
        > creation_time(window_start(item_time, window_duration), window_duration)
    )


def with_points(scores: DataFrame) -> DataFrame:
    """Add `points`: the two-decimal score as an integer number of hundredths."""
    return scores.withColumn(
        "points", rint(col("score").cast("double") * 100).cast("bigint")
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows with an in-range score and add `points`."""
    return with_points(scores.filter(is_valid_score()))


def assign_test_sets(scores: DataFrame, track: Track) -> DataFrame:
    """Filter to `track` and add `test_set_from`, the start of the window containing `item_time`."""
    window = F.window("item_time", f"{track.window // SECOND} seconds")
    return scores.filter(col("track") == track.name).withColumn(
        "test_set_from", window["start"]
    )


def deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered scores and select `columns`.

    Rows with the same `score_id` are duplicates. They are combined map-side within blocks of
    consecutive ids, so group size is bounded regardless of skew by suite, item or score. Unlike
    DISTINCT, this keeps scores that arrived together in one partition, which greatly reduces the
    shuffle in the downstream aggregation.
    """
    return (
        scores.groupBy(quotient(col("score_id"), IDS_PER_BLOCK))
        .agg(collect_set(struct("score_id", *columns)).alias("block"))
        .select(inline("block"))
        .drop("score_id")
    )


def counted_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` and `points` for the valid, deduplicated scores."""
    return deduplicate_scores(filter_valid_scores(scores), *columns, "points")


def sum_aggregates() -> list[Column]:
    """Return the aggregates needed for a mean: the count (`scores`) and sum (`total`)."""
    return [F.count("*").alias("scores"), F.sum("points").alias("total")]


def moment_aggregates() -> list[Column]:
    """Return the aggregates needed to compute all statistics of an entry."""
    return [
        *sum_aggregates(),
        F.sum(col("points") * col("points")).alias("squares"),
        F.min("points").alias("lowest"),
        F.max("points").alias("highest"),
        F.max("duration_sec").alias("task_duration_sec"),
    ]


def merged_moment_aggregates() -> list[Column]:
    """Return the aggregates that merge partial results of `moment_aggregates`."""
    return [
        *[F.sum(name).alias(name) for name in ("scores", "total", "squares")],
        F.min("lowest").alias("lowest"),
        *[F.max(name).alias(name) for name in ("highest", "task_duration_sec")],
    ]


def with_statistics(moments: DataFrame) -> DataFrame:
    """Add `avg`, `min`, `max` and `std` from `moment_aggregates`, exactly rounded to hundredths."""
    count, total = col("scores"), col("total")
    stats_in_hundredths = {
        "avg": rounded_mean(total, count),
        "min": col("lowest"),
        "max": col("highest"),
        "std": rounded_deviation(total, col("squares"), count),
    }
    return moments.withColumns(
        {name: from_hundredths(value) for name, value in stats_in_hundredths.items()}
    )


def best_model(fields: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate rows from `with_statistics` into a struct of the winning model's `fields`.

    Scores have no lineup position, so the model name is the final tiebreaker.
    """
    sort_key = struct(
        (-col("avg")).alias("avg"),
        "std",
        col("task_duration_sec").isNull().alias("untimed"),
        "task_duration_sec",
        "model_name",
    )
    return min_by(struct(*fields), sort_key if among is None else when(among, sort_key))
