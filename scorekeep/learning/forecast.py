"""Forecasting the next hourly score of each series."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, cos, hour, lit, sin

from scorekeep.functions.numbers import clamp
from scorekeep.functions.times import utc_literal
from scorekeep.model import SCORE_RANGE, SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.results import get_hourly_scores
from scorekeep.operators.series import with_running_sums, with_trailing_means
from scorekeep.session import materialize

HISTORY_ROWS = 24
RECENT_MEAN_WINDOWS = {"previous": 1, "last_3": 3, "last_8": 8}
RIDGE_PENALTY = 1e-3


def _build_features() -> list[Column]:
    """Build features: short-term means minus the long-term mean, and a cyclical hour encoding."""
    angle = hour("test_set_from") * (2 * math.pi / 24)
    return [
        *[col(name) - col("level") for name in RECENT_MEAN_WINDOWS],
        sin(angle),
        cos(angle),
    ]


def _fit_correction(train_df: DataFrame) -> Column:
    """Fit a ridge regression and return the correction to `level`, or 0 without training data."""
    if train_df.isEmpty():
        return lit(0.0)
    examples = train_df.select(
        array_to_vector(array(*_build_features())).alias("features"),
        (col("score") - col("level")).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(examples)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _build_features())
    )
    return sum(terms, lit(model.intercept))


def forecast_scores(current: DataFrame, cut_off: datetime) -> DataFrame:
    """Return one-step-ahead forecasts from `cut_off` onward, trained on the hours before it.

    Each forecast is the mean of the last 24 scores plus a correction fitted across all series.
    Rows include the `actual` and `previous` score for comparison with a naive no-change baseline.
    """
    hourly_scores = materialize(get_hourly_scores(current).drop("id"))
    numbered = with_running_sums(
        hourly_scores, SERIES_KEYS, "test_set_from", {"position": lit(1)}
    )
    window_sizes = {"level": HISTORY_ROWS, **RECENT_MEAN_WINDOWS}
    features_df = with_trailing_means(
        numbered, SERIES_KEYS, "position", "score", window_sizes
    )
    features_df = materialize(features_df.filter(col("position") > HISTORY_ROWS))
    is_train = col("test_set_from") < utc_literal(cut_off)
    forecast = col("level") + _fit_correction(features_df.filter(is_train))
    return features_df.filter(~is_train).select(
        *SLOT_KEYS,
        col("score").alias("actual"),
        "previous",
        clamp(forecast, *SCORE_RANGE).alias("forecast"),
    )
