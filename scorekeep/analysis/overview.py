"""Exploratory counts, previews and lookups for evaluations with a `track` column."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from scorekeep.functions import results
from scorekeep.functions.json_values import number_at
from scorekeep.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    in_units,
    utc_literal,
    whole_units,
    window_start,
)
from scorekeep.operators.ranking import get_top_n_per_key
from scorekeep.operators.results import result_text, unpack, with_parsed_result


def count_by_type(evals: DataFrame) -> DataFrame:
    """Count rows per track and task type."""
    return (
        evals.groupBy("track", "type")
        .agg(count("*").alias("cnt"))
        .orderBy("track", "type")
    )


def summarize_size_by_type(evals: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum test set size per track and task type."""
    return (
        evals.groupBy("track", "type")
        .agg(
            avg("test_set_size").alias("avg_test_set_size"),
            F.min("test_set_size").alias("min_test_set_size"),
            F.max("test_set_size").alias("max_test_set_size"),
        )
        .orderBy("track", "type")
    )


def compute_totals_by_type(evals: DataFrame) -> DataFrame:
    """Compute row, distinct id and item counts and the period range per track and task type."""
    return evals.groupBy("track", "type").agg(
        count("*").alias("cnt"),
        count_distinct("id").alias("distinct_ids"),
        F.sum("test_set_size").alias("total_size"),
        F.min("test_set_from").alias("first_from"),
        F.max("test_set_from").alias("last_from"),
    )


def count_by_period(evals: DataFrame) -> DataFrame:
    """Count rows per suite and period, and flag counts equal to four, the number of task types."""
    counts = evals.groupBy("track", "suite_id", "test_set_from").agg(
        count("*").alias("cnt")
    )
    return counts.withColumn("has_four", col("cnt") == 4)


def get_first_periods(evals: DataFrame, limit: int = 10) -> DataFrame:
    """Return row counts for each track's earliest periods, plus its total rows and periods."""
    period_counts = evals.groupBy("track", "test_set_from").agg(count("*").alias("cnt"))
    track_totals = period_counts.groupBy("track").agg(
        F.sum("cnt").alias("total_rows"), count("test_set_from").alias("unique_times")
    )
    earliest_periods = get_top_n_per_key(
        period_counts, ["track"], ["test_set_from"], limit
    ).drop("place")
    return earliest_periods.join(track_totals, "track")


def get_first_dates(evals: DataFrame, limit: int = 10) -> DataFrame:
    """Return row counts for each track's earliest calendar dates."""
    eval_date = col("test_set_from").cast("date").alias("eval_date")
    daily_counts = evals.groupBy("track", eval_date).agg(count("*").alias("eval_count"))
    return get_top_n_per_key(daily_counts, ["track"], ["eval_date"], limit).drop(
        "place"
    )


def get_first_period_types(evals: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` (period, task type) rows per suite and track."""
    sort_cols = ["test_set_from", "type"]
    first_rows = get_top_n_per_key(
        evals, ["suite_id", "track"], sort_cols, limit, place="row_no"
    )
    return first_rows.select("track", "suite_id", "row_no", *sort_cols)


def compute_time_differences(evals: DataFrame, limit: int = 10) -> DataFrame:
    """Compute the window length and creation delay of each suite's earliest evaluations."""
    timestamp_cols = ("test_set_from", "test_set_to", "created_at")
    start, end, created = (window_start(col(name), SECOND) for name in timestamp_cols)
    return get_top_n_per_key(
        evals, ["suite_id", "track"], ["test_set_from", "id"], limit
    ).select(
        "track",
        "id",
        "suite_id",
        *timestamp_cols,
        in_units(end - start, HOUR).alias("hours_diff_set"),
        in_units(created - end, MINUTE).alias("minutes_diff_created"),
        whole_units(col("test_set_to") - col("test_set_from"), HOUR).alias("hour_diff"),
    )


def _eval_json_as_text(evals: DataFrame) -> Column:
    """Return `eval_json` as text. Stored text is kept as is, as parsing rounds extreme numbers."""
    return when(col("result").isNotNull(), result_text(evals))


def preview(evals: DataFrame, limit: int = 3) -> DataFrame:
    """Return one table's full rows with the lowest ids, with `eval_json` as text if parseable.

    The id cutoff is computed from the id column alone, so wide columns are read only from row
    groups that may contain a matching id.
    """
    id_cutoff = evals.select("id").orderBy("id").limit(limit).agg(F.max("id")).scalar()
    first_rows = with_parsed_result(evals.filter(col("id") <= id_cutoff))
    return first_rows.withColumn("eval_json", _eval_json_as_text(evals)).drop("result")


def period_lookup(current_evals: DataFrame, period: datetime) -> DataFrame:
    """Return the evaluations that start at `period`, with their results, sorted by task type.

    The secondary sort on id lets rows of the same type be distributed across partitions.
    """
    period_evals = current_evals.filter(
        col("test_set_from") == utc_literal(period)
    ).orderBy("type", "id")
    result = col("result")
    return with_parsed_result(period_evals).select(
        "id",
        "suite_id",
        "test_set_from",
        "type",
        _eval_json_as_text(current_evals).alias("eval_json"),
        results.declared_winner(result).alias("win_model"),
        number_at(result, "$.eval[0].avg").alias("avg"),
    )


def table_summary(evals: DataFrame) -> DataFrame:
    """Return row and period counts, time coverage and mean entries per result for each track."""
    first_from = F.min("test_set_from")
    last_to = F.max("last_to")
    return (
        unpack(evals, ["avg"])
        .groupBy("track", "test_set_from")
        .agg(
            count("*").alias("rows"),
            F.max("test_set_to").alias("last_to"),
            count_if("readable").alias("readable"),
            F.sum(results.entry_count(col("entries"))).alias("entries"),
        )
        .groupBy("track")
        .agg(
            F.sum("rows").alias("total_rows"),
            count("test_set_from").alias("unique_times"),
            first_from.alias("first_from"),
            last_to.alias("last_to"),
            in_units(last_to - first_from, DAY).alias("days_covered"),
            try_divide(F.sum("entries"), F.sum("readable")).alias("entries_per_row"),
        )
    )
