"""Test generic operators against plain Python, using small blocks to exercise block boundaries."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby
from statistics import mean

import pytest
from pyspark.sql.functions import col

from scorekeep.operators import series
from scorekeep.operators.scores import deduplicate_scores
from scorekeep.operators.time_joins import get_latest_as_of, range_join
from tests.support import assert_same_rows, collect_rows

BLOCK_DURATIONS = [timedelta(hours=1), timedelta(hours=7), timedelta(days=400)]
BEFORE_EPOCH = datetime(1969, 12, 28)


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(0)
    return {
        key: [
            (BEFORE_EPOCH + timedelta(hours=hour), rng.choice(values))
            for hour in sorted(rng.sample(range(300), length))
        ]
        for key, (length, values) in enumerate(
            [(1, [1]), (90, [1]), (200, [1, 1, 1, 2, 3])]
        )
    }


@pytest.fixture(scope="module")
def rows(spark, histories):
    records = [(key, *row) for key, history in histories.items() for row in history]
    return spark.createDataFrame(records, "key INT, time TIMESTAMP_NTZ, value INT")


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_previous_time_crosses_block_boundaries(rows, histories, block):
    expected = [
        {
            "key": key,
            "time": time,
            "value": value,
            "before": history[n - 1][0] if n else None,
        }
        for key, history in histories.items()
        for n, (time, value) in enumerate(history)
    ]
    actual = series.with_previous_time(rows, ["key"], "time", "before", block)
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_consecutive_runs_are_merged_across_blocks(rows, histories, block):
    expected = []
    for key, history in histories.items():
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[1])]
        for previous_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            expected.append(
                {
                    "key": key,
                    "value": run[0][1],
                    "first_time": run[0][0],
                    "last_time": run[-1][0],
                    "length": len(run),
                    "previous_value": previous_run and previous_run[0][1],
                    "next_time": next_run and next_run[0][0],
                }
            )
    assert_same_rows(
        collect_rows(
            series.find_consecutive_runs(rows, ["key"], "time", "value", block)
        ),
        expected,
    )


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
@pytest.mark.parametrize(
    "operator, step",
    [(series.with_running_sums, int.__add__), (series.with_running_maxima, max)],
)
def test_running_aggregates_accumulate_across_blocks(
    rows, histories, block, operator, step
):
    expected = [
        {"key": key, "time": time, "value": value, "so_far": cumulative}
        for key, history in histories.items()
        for (time, value), cumulative in zip(
            history, accumulate((v for _, v in history), step)
        )
    ]
    actual = operator(rows, ["key"], "time", {"so_far": col("value")}, block)
    assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("rows_per_page", [1, 7, 1000])
def test_trailing_means_cross_page_boundaries(spark, rows_per_page):
    values = [n * n % 11 for n in range(40)]
    df = spark.createDataFrame(
        [(0, *row) for row in enumerate(values)], "key INT, n INT, v INT"
    )
    actual = series.with_trailing_means(
        df, ["key"], "n", "v", {"mean": 5}, rows_per_page
    )
    expected = [
        {
            "key": 0,
            "n": n,
            "v": v,
            "mean": float(mean(values[max(0, n - 5) : n])) if n else None,
        }
        for n, v in enumerate(values)
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_range_join_matches_intervals_of_any_length(spark, rows, histories):
    lengths = [timedelta(microseconds=n) for n in (-5, 0, 1, 2)]
    lengths += [timedelta(hours=n) for n in (1, 6, 7, 48, 49, 24 * 365 * 5000)]
    intervals = [
        (key, start, start + length)
        for key in (1, 2, 3)
        for start in (
            BEFORE_EPOCH + timedelta(hours=hour) for hour in range(0, 300, 13)
        )
        for length in lengths
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
    )
    expected = [
        {"key": key, "time": time, "value": value, "start": start, "end": end}
        for key, start, end in intervals
        for time, value in histories.get(key, [])
        if start <= time < end
    ]
    actual = range_join(rows, intervals_df, ["key"], "time", "start", "end")
    assert_same_rows(collect_rows(actual), expected)


def test_as_of_join_returns_latest_event_with_unbounded_lookback(
    spark, rows, histories
):
    times = [
        BEFORE_EPOCH + timedelta(hours=hour) for hour in (-90_000, 50, 50, 120, 900)
    ]
    events = [
        (key, time, n)
        for key in (1, 2)
        for n, time in enumerate(times)
        if key == 1 or n
    ]
    events_df = spark.createDataFrame(events, "key INT, since TIMESTAMP_NTZ, n INT")
    expected = [
        {
            "key": key,
            "time": time,
            "n": max(
                (n for k, since, n in events if k == key and since <= time),
                default=None,
            ),
        }
        for key, history in histories.items()
        for time, _ in history
    ]
    actual = get_latest_as_of(
        rows.union(rows), events_df, ["key"], "time", "since", "event"
    )
    assert_same_rows(collect_rows(actual.select("key", "time", "event.n")), expected)


@pytest.mark.parametrize("tasks", [1, 5])
def test_deduplicates_scores_within_and_across_partitions(spark, tasks):
    ids = [-(2**63), *range(-40_000, 40_000, 97), 2**63 - 1]
    scores = [(score_id, score_id, [None, "", "é"][score_id % 3]) for score_id in ids]
    duplicated_df = spark.createDataFrame(
        scores * 3, "score_id BIGINT, item_id BIGINT, model_name STRING"
    )
    actual = deduplicate_scores(
        duplicated_df.repartition(tasks), "item_id", "model_name"
    ).collect()
    assert sorted(map(tuple, actual)) == [row[1:] for row in scores]
