"""Change point detection in hourly score series using binary segmentation.

Splitting n scores with sum T after the first k, whose sum is L, reduces the sum of squared errors
(SSE) by (L * n - T * k)**2 / (n * k * (n - k)). Evaluating a split therefore only requires running
sums, and with scores in integer hundredths the gain is an exact fraction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    transform,
)

from scorekeep.functions.numbers import mean_score, quotient, to_hundredths
from scorekeep.model import SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.frames import union_all
from scorekeep.operators.results import get_hourly_scores
from scorekeep.operators.series import with_running_sums
from scorekeep.session import materialize, materialize_and_measure

ROWS_PER_TASK = 250_000

# Shortlist splits whose floating-point gain exceeds this ratio of the best, then compare exactly.
SHORTLIST_RATIO = 0.999

# A segment covers the positions in (`start`, `end`] and stores the running sum at both bounds.
SEGMENT_KEY = (*SERIES_KEYS, "start", "start_sum", "end", "end_sum")


@dataclass(frozen=True)
class SplitCriterion:
    """A split needs `min_rows` on each side and a gain above `min_saving` squared hundredths."""

    min_rows: int
    min_saving: Fraction

    def best(
        self, left_counts: np.ndarray, left_sums: np.ndarray, length: int, total: int
    ) -> int | None:
        """Return the index of the first split with the highest gain, or None if none qualifies."""
        if len(left_counts) == 0:
            return None
        n_left = left_counts.astype(float)
        approx_gains = (left_sums * float(length) - total * n_left) ** 2 / (
            length * n_left * (length - n_left)
        )
        threshold = SHORTLIST_RATIO * max(approx_gains.max(), float(self.min_saving))

        def exact_gain(index: int) -> Fraction:
            count = int(left_counts[index])
            left_sum = int(left_sums[index])
            return Fraction(
                (left_sum * length - total * count) ** 2,
                length * count * (length - count),
            )

        best_index = max(
            np.flatnonzero(approx_gains > threshold), key=exact_gain, default=None
        )
        return (
            None
            if best_index is None or exact_gain(best_index) <= self.min_saving
            else int(best_index)
        )

    def segments(self, points: np.ndarray) -> Iterator[dict[str, int]]:
        """Yield the `start`, `end` and `total` of each final segment of `points`."""
        prefix_sums = np.concatenate([[0], np.cumsum(points)])
        pending = [(0, len(points))]
        while pending:
            start, end = pending.pop()
            total = int(prefix_sums[end] - prefix_sums[start])
            splits = np.arange(start + self.min_rows, end - self.min_rows + 1)
            best_index = self.best(
                splits - start,
                prefix_sums[splits] - prefix_sums[start],
                end - start,
                total,
            )
            if best_index is None:
                yield {"start": start, "end": end, "total": total}
            else:
                pending += [
                    (start, int(splits[best_index])),
                    (int(splits[best_index]), end),
                ]


def _segment_short_groups(
    df: DataFrame, keys: tuple[str, ...], criterion: SplitCriterion
) -> DataFrame:
    """Segment groups that are each known to fit in a single task."""

    @pandas_udf("array<struct<start: int, end: int, total: bigint>>")
    def segment_series(series: pd.Series) -> pd.Series:
        return series.map(lambda points: list(criterion.segments(points)))

    timestamps = col("hours.test_set_from")
    segment_summaries = transform(
        "segments",
        lambda segment: struct(
            get("times", segment["start"]).alias("first_from"),
            get("times", segment["end"] - 1).alias("last_from"),
            (segment["end"] - segment["start"]).cast("bigint").alias("evaluations"),
            segment["total"].alias("total"),
        ),
    )
    return (
        df.groupBy(*keys)
        .agg(sort_array(collect_list(struct("test_set_from", "points"))).alias("hours"))
        .withColumns({"times": timestamps, "segments": segment_series("hours.points")})
        .select(*SERIES_KEYS, inline(segment_summaries))
    )


def _join_segment_rows(
    segments: DataFrame, scores: DataFrame, page_size: int
) -> DataFrame:
    pages = sequence(
        quotient(col("start") + 1, page_size), quotient(col("end"), page_size)
    )
    return (
        scores.withColumn("page", quotient(col("position"), page_size))
        .join(segments.withColumn("page", explode(pages)), [*SERIES_KEYS, "page"])
        .where(col("position").between(col("start") + 1, col("end")))
    )


def _find_best_splits(
    segments: DataFrame, scores: DataFrame, criterion: SplitCriterion, page_size: int
) -> DataFrame:
    """Return each splittable segment with the `position` and `running_sum` of its best split."""

    def select_best_split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        start, start_sum, end, end_sum = (
            int(pdf[name].iloc[0]) for name in SEGMENT_KEY[-4:]
        )
        best_index = criterion.best(
            pdf["position"].to_numpy() - start,
            pdf["running_sum"].to_numpy() - start_sum,
            end - start,
            end_sum - start_sum,
        )
        return pdf.iloc[[] if best_index is None else [best_index]]

    has_min_rows = col("position").between(
        col("start") + criterion.min_rows, col("end") - criterion.min_rows
    )
    splits = _join_segment_rows(
        segments, scores.drop("test_set_from", "points"), page_size
    ).where(has_min_rows)
    best_per_page = splits.groupBy(*SERIES_KEYS, "page", "start").applyInPandas(
        select_best_split, splits.schema
    )
    return (
        best_per_page.groupBy(*SERIES_KEYS, "start")
        .applyInPandas(select_best_split, splits.schema)
        .drop("page")
    )


def _segment_long_series(
    hourly_scores: DataFrame,
    series: DataFrame,
    criterion: SplitCriterion,
    rows_per_task: int,
) -> DataFrame:
    """Split long series across the cluster, one level per pass, until segments fit in a task."""
    running_sum_inputs = {"position": lit(1), "running_sum": col("points")}
    scores = materialize(
        with_running_sums(
            hourly_scores, SERIES_KEYS, "test_set_from", running_sum_inputs
        )
    )
    is_long = col("end") - col("start") > rows_per_task
    zero = lit(0).cast("bigint")
    segments = series.withColumns(
        {"start": zero, "start_sum": zero, "steady": lit(False)}
    )
    is_pending = is_long & ~col("steady")
    while not (pending := segments.where(is_pending).select(*SEGMENT_KEY)).isEmpty():
        splits = materialize(
            _find_best_splits(pending, scores, criterion, rows_per_task)
        )
        child_segments = [
            splits.withColumns(
                {bound: col("position"), f"{bound}_sum": col("running_sum")}
            )
            for bound in ("start", "end")
        ]
        unsplit_segments = pending.join(splits, [*SERIES_KEYS, "start"], "left_anti")
        segments = materialize(
            union_all(
                [
                    segments.where(~is_pending),
                    union_all(child_segments).select(
                        *SEGMENT_KEY, lit(False).alias("steady")
                    ),
                    unsplit_segments.withColumn("steady", lit(True)),
                ]
            ).hint("rebalance")
        )

    segment_rows = _join_segment_rows(segments, scores, rows_per_task)
    steady_segments = (
        segment_rows.where("steady")
        .groupBy(*SERIES_KEYS, "start")
        .agg(
            F.min("test_set_from").alias("first_from"),
            F.max("test_set_from").alias("last_from"),
            F.count("*").alias("evaluations"),
            F.sum("points").alias("total"),
        )
    )
    short_segments = _segment_short_groups(
        segment_rows.where(~col("steady")), (*SERIES_KEYS, "start"), criterion
    )
    return short_segments.unionByName(steady_segments.drop("start"))


def detect_change_points(
    current: DataFrame,
    min_rows: int = 6,
    min_saving: float = 0.25,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the segments between change points in each series, with their mean score.

    A segment is split where the SSE reduction is largest, provided that the reduction exceeds
    `min_saving`. `rows_per_task` bounds memory use per task and does not affect the result.
    """
    criterion = SplitCriterion(min_rows, Fraction(str(min_saving)) * 100**2)
    hourly_scores = materialize(
        get_hourly_scores(current).select(
            *SLOT_KEYS, to_hundredths(col("score")).alias("points")
        )
    )
    long_series, num_long_series = materialize_and_measure(
        hourly_scores.groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("end"), F.sum("points").alias("end_sum"))
        .where(col("end") > rows_per_task),
        F.count("*"),
    )
    if not num_long_series:
        segments = _segment_short_groups(hourly_scores, SERIES_KEYS, criterion)
    else:
        short_series_scores = hourly_scores.join(
            long_series, list(SERIES_KEYS), "left_anti"
        )
        long_series_scores = hourly_scores.join(
            long_series, list(SERIES_KEYS), "left_semi"
        )
        segments = _segment_short_groups(
            short_series_scores, SERIES_KEYS, criterion
        ).unionByName(
            _segment_long_series(
                long_series_scores, long_series, criterion, rows_per_task
            )
        )
    mean = mean_score(col("total"), col("evaluations"))
    return segments.withColumn("mean_score", mean).drop("total")
