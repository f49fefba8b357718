"""Validation predicates for evaluations. Each returns null if any of its inputs is null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from scorekeep.functions.logic import all_of, all_not_null
from scorekeep.model import SCORE_RANGE, TASK_TYPES


def has_known_type() -> Column:
    """Check that `type` exactly matches one of the task types."""
    return col("type").isin(*TASK_TYPES)


def times_in_order() -> Column:
    """Check that `test_set_from` < `test_set_to` < `created_at`."""
    start_col = "test_set_from"
    end_col = "test_set_to"
    created_col = "created_at"
    is_ordered = (col(start_col) < col(end_col)) & (col(end_col) < col(created_col))
    return when(all_not_null(start_col, end_col, created_col), is_ordered)


def statistics_in_order(entry: Column, strictly: bool = False) -> Column:
    """Check that an entry's `min`, `avg` and `max` are in order and within the score range."""
    minimum = entry["min"]
    mean = entry["avg"]
    maximum = entry["max"]
    is_ordered = (
        (minimum < mean) & (mean < maximum)
        if strictly
        else mean.between(minimum, maximum)
    )
    is_in_range = (minimum >= SCORE_RANGE[0]) & (maximum <= SCORE_RANGE[1])
    is_complete = all_of(value.isNotNull() for value in (minimum, mean, maximum))
    return when(is_complete, is_ordered & is_in_range)
