"""Ordered time series operations that avoid sorting a whole series in one task.

A window partitioned only by the series key sends a long series to a single task. These operators
also partition by time block, then combine the blocks using one or two rows from each.
Every operator expects non-null keys and timestamps, and at most one row per key and timestamp.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from scorekeep.functions.logic import null_as_false
from scorekeep.functions.numbers import quotient
from scorekeep.functions.times import window_start
from scorekeep.operators.frames import repartition_for_sort

BLOCK_DURATION = timedelta(days=7)
ROWS_PER_PAGE = 4096


def _with_time_block(rows: DataFrame, time: str, block: timedelta) -> DataFrame:
    return rows.withColumn("_block", window_start(col(time), block))


def _lane(is_boundary: Column) -> Column:
    """Return a partition key: null to group all boundary rows together, otherwise `_block`."""
    return when(~is_boundary, col("_block"))


def with_previous_time(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    output_col: str,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add `output_col`: the previous row's timestamp, or null for the first row of a series."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    previous_time = lag(time).over(block_window)
    next_time = lead(time).over(block_window)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(time)
    return (
        _with_time_block(rows, time, block)
        .withColumns(
            {
                output_col: previous_time,
                "_lane": _lane(previous_time.isNull() | next_time.isNull()),
            }
        )
        .withColumn(output_col, coalesce(output_col, lag(time).over(boundary_window)))
        .drop("_block", "_lane")
    )


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return one row per consecutive run of the same non-null `value_col` (gaps and islands).

    Besides the keys and `value_col`, a run has `first_time`, `last_time`, its `length` in rows, the
    `previous_value` of the preceding run and the `next_time` at which the following run starts.
    """
    row_window = Window.partitionBy(*keys, "_block").orderBy(time)
    segment_window = Window.partitionBy(*keys, "_block").orderBy("first_time")
    value_changed = ~lag(value_col).over(row_window).eqNullSafe(col(value_col))
    is_block_start = col("previous_value").isNull()
    is_block_end = col("next_time").isNull()
    segments = (
        repartition_for_sort(_with_time_block(rows, time, block), *keys, "_block")
        .withColumn("_changed", value_changed)
        .withColumn("_piece", count_if("_changed").over(row_window))
        .groupBy(*keys, "_block", "_piece", value_col)
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            count("*").alias("length"),
        )
        .withColumns(
            {
                "previous_value": lag(value_col).over(segment_window),
                "next_time": lead("first_time").over(segment_window),
            }
        )
        .withColumn("_lane", _lane(is_block_start | is_block_end))
    )

    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("first_time")
    is_run_start = ~null_as_false(col("previous_value") == col(value_col))
    return (
        repartition_for_sort(segments, *keys, "_lane")
        .withColumns(
            {
                "previous_value": coalesce(
                    "previous_value", lag(value_col).over(boundary_window)
                ),
                "next_time": coalesce(
                    "next_time", lead("first_time").over(boundary_window)
                ),
            }
        )
        .withColumn("_run", count_if(is_run_start).over(boundary_window))
        .groupBy(*keys, "_lane", "_run", value_col)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("length").alias("length"),
            min_by("previous_value", "first_time").alias("previous_value"),
            max_by("next_time", "first_time").alias("next_time"),
        )
        .drop("_lane", "_run")
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    block: timedelta,
) -> DataFrame:
    rows_with_block = _with_time_block(rows, time, block)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            *keys,
            "_block",
            *[
                aggregate(col(name)).over(prior_blocks_window).alias(f"_before_{name}")
                for name in values
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows_with_block.join(prefix_aggregates, [*keys, "_block"]).select(
        *rows.columns,
        *[
            combine(
                col(f"_before_{name}"), aggregate(value).over(running_window)
            ).alias(name)
            for name, value in values.items()
        ],
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add the running sum of each of `values`, including the current row. Reads `rows` twice."""
    return _with_running_aggregates(
        rows,
        keys,
        time,
        values,
        F.sum,
        lambda prefix_sum, block_sum: zeroifnull(prefix_sum) + block_sum,
        block,
    )


def with_running_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, Column],
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add the running max of each of `values`, including the current row. Reads `rows` twice."""
    return _with_running_aggregates(rows, keys, time, values, F.max, greatest, block)


def with_trailing_means(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    window_sizes: Mapping[str, int],
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Add trailing moving averages of `value_col`, excluding the current row.

    `window_sizes` maps each output column to its number of preceding rows. `position_col` must
    number the rows of a series without gaps. The series is partitioned into overlapping pages, so
    each page includes the lookback rows that its first row needs.
    """
    max_lookback = max(window_sizes.values())
    page_size = max(rows_per_page, max_lookback)
    primary_page = quotient(col(position_col), page_size)
    pages = sequence(
        primary_page, quotient(col(position_col) + max_lookback, page_size)
    )
    page_window = Window.partitionBy(*keys, "_page").orderBy(position_col)
    means = {
        name: avg(value_col).over(page_window.rowsBetween(-n, -1))
        for name, n in window_sizes.items()
    }
    return (
        rows.withColumn("_page", explode(pages))
        .withColumns(means)
        .filter(col("_page") == primary_page)
        .drop("_page")
    )
