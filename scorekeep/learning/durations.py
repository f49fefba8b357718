"""Regression of task duration on test set size, for planning evaluation runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from scorekeep.functions.logic import all_not_null
from scorekeep.model import DURATION_RANGE, TEST_SET_SIZE_RANGE
from scorekeep.operators.results import unpack


def fit_duration_regression(evals: DataFrame) -> DataFrame:
    """Fit a least-squares line of duration on size per model, excluding out-of-range values."""
    valid_size_evals = evals.filter(col("test_set_size").between(*TEST_SET_SIZE_RANGE))
    duration_sec = col("task_duration_sec")
    size_thousands = col("test_set_size") / 1000
    sizes_vary = F.min(size_thousands) < F.max(size_thousands)
    both_vary = sizes_vary & (F.min(duration_sec) < F.max(duration_sec))
    return (
        unpack(valid_size_evals, ["model_name", "task_duration_sec"])
        .select("test_set_size", inline("entries"))
        .filter(all_not_null("model_name") & duration_sec.between(*DURATION_RANGE))
        .groupBy("model_name")
        .agg(
            count("*").alias("entries"),
            when(sizes_vary, regr_intercept(duration_sec, size_thousands)).alias(
                "base_sec"
            ),
            when(sizes_vary, regr_slope(duration_sec, size_thousands)).alias(
                "sec_per_1000_items"
            ),
            when(both_vary, regr_r2(duration_sec, size_thousands)).alias("r_squared"),
        )
    )
