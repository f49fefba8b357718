"""Trends in scores and serving models over time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from scorekeep.functions.logic import all_not_null
from scorekeep.functions.numbers import quotient
from scorekeep.functions.times import DAY, MICROSECOND, epoch_micros
from scorekeep.model import SCORE_RANGE, SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.ranking import get_latest_per_key
from scorekeep.operators.results import get_hourly_scores, unpack, get_valid_entries
from scorekeep.operators.series import find_consecutive_runs

NEGLIGIBLE_STD = 1e-6
BASELINES_PER_BLOCK = 7
UNITS_PER_HUNDREDTH = 10**10


def pooled_daily_stats(evals: DataFrame) -> DataFrame:
    """Pool per-window statistics into daily statistics over all items for each model.

    The pooled variance is the mean within-window variance plus the variance of the window means.
    Means are centered on the midpoint of the score range to keep the second term numerically stable.
    """
    size = col("test_set_size")
    valid_evals = evals.filter(all_not_null("type", "test_set_from") & (size > 0))
    entries = get_valid_entries(valid_evals, ["min", "max", "std"]).filter(
        all_not_null("min", "max", "std")
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(size * value) / F.sum(size)

    centered_avg = col("avg") - sum(SCORE_RANGE) / 2
    between_variance = when(
        F.min("avg") < F.max("avg"),
        weighted_mean(centered_avg * centered_avg) - weighted_mean(centered_avg) ** 2,
    )
    std = sqrt(
        weighted_mean(col("std") * col("std")) + greatest(between_variance, lit(0.0))
    )
    eval_date = col("test_set_from").cast("date").alias("eval_date")
    return entries.groupBy("track", eval_date, "type", "model_name").agg(
        count("*").alias("entries"),
        F.sum(size).alias("items"),
        weighted_mean(col("avg")).alias("pooled_avg"),
        F.min("min").alias("pooled_min"),
        F.max("max").alias("pooled_max"),
        when(std < NEGLIGIBLE_STD, 0.0).otherwise(std).alias("pooled_std"),
    )


def build_serving_history(current: DataFrame) -> DataFrame:
    """Return each model's serving periods per series. Missing hours do not end a period."""
    current_results = unpack(current.filter(all_not_null(*SLOT_KEYS))).filter(
        all_not_null("win_model")
    )
    hourly_models = get_latest_per_key(
        current_results.select("id", *SLOT_KEYS, "win_model"), SLOT_KEYS, "id"
    )
    return find_consecutive_runs(
        hourly_models, SERIES_KEYS, "test_set_from", "win_model"
    ).select(
        *SERIES_KEYS,
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("win_model").alias("model_name"),
        col("previous_value").alias("previous_model"),
        col("length").alias("evaluations"),
    )


def _with_baseline_sums(hourly_scores: DataFrame, baseline: timedelta) -> DataFrame:
    """Add the exact count, sum and sum of squares of `units` over each row's baseline window.

    The new columns are `n`, `total` and `squares`. Each series is partitioned into time blocks,
    and rows within a block's lookback range are replicated into it. Each sum is the difference of
    two cumulative sums so that, unlike with a sliding frame, the cost does not depend on the
    number of rows in the baseline.
    """
    lookback_micros = baseline // MICROSECOND
    time, units = col("time"), col("units")
    primary_block = quotient(time, BASELINES_PER_BLOCK * lookback_micros)
    target_blocks = sequence(
        primary_block,
        quotient(time + lookback_micros, BASELINES_PER_BLOCK * lookback_micros),
    )
    window = Window.partitionBy(*SERIES_KEYS, "block").orderBy("time")

    def sum_over_baseline(value: Column) -> Column:
        sum_before_row = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        sum_before_baseline = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, -lookback_micros - 1)
        )
        return sum_before_row - zeroifnull(sum_before_baseline)

    terms = {"n": lit(1), "total": units, "squares": units * units}
    return (
        hourly_scores.withColumn("time", epoch_micros(col("test_set_from")))
        .withColumn("block", explode(target_blocks))
        .withColumns({name: sum_over_baseline(term) for name, term in terms.items()})
        .filter(col("block") == primary_block)
    )


def detect_score_drops(
    current: DataFrame,
    baseline: timedelta = DAY,
    min_rows: int = 12,
    z_threshold: int = 3,
) -> DataFrame:
    """Find hours more than `z_threshold` sample standard deviations below their baseline mean."""
    units, n = col("units"), col("n")
    scaled_score = F.round(col("score") * (100 * UNITS_PER_HUNDREDTH)).cast(
        "decimal(13,0)"
    )
    df = _with_baseline_sums(
        get_hourly_scores(current).withColumn("units", scaled_score), baseline
    )

    # Center the baseline on the row's own score, in hundredths. For scores with two decimal
    # places every term is then an integer, so rounding error cannot affect the comparison.
    centered_sum = (col("total") - n * units).cast(
        "decimal(26,0)"
    ) / UNITS_PER_HUNDREDTH
    centered_squares = col("squares") - 2 * units * col("total") + n * units * units
    centered_squares = centered_squares / UNITS_PER_HUNDREDTH / UNITS_PER_HUNDREDTH
    df = df.withColumns(
        {
            "lead": centered_sum.cast("double"),
            "squares": centered_squares.cast("double"),
        }
    )
    centered_sum = col("lead")
    scaled_variance = greatest(
        n * col("squares") - centered_sum * centered_sum, lit(0.0)
    )
    is_drop = (centered_sum > 0) & (
        centered_sum * centered_sum * (n - 1) > z_threshold**2 * n * scaled_variance
    )
    return df.filter((n >= max(min_rows, 2)) & is_drop).select(
        "id",
        *SLOT_KEYS,
        "score",
        n.alias("baseline_rows"),
        (col("score") + centered_sum / n / 100).alias("baseline_avg"),
        (sqrt(scaled_variance / (n * (n - 1))) / 100).alias("baseline_std"),
    )
