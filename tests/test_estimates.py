"""Tests comparing approximate queries with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from scorekeep.functions.times import DAY, utc_literal
from scorekeep.jobs.item_sketches import ItemSketches
from scorekeep.plans import judging
from tests.brute_force import counted_scores, group_rows
from tests.support import START, read_rows


def test_distinct_item_estimates_are_close_to_exact_counts(spark, data_dir):
    expected = {}
    for (model,), scores in group_rows(counted_scores(data_dir), "model_name").items():
        daily_items = {(row["item_time"].date(), row["item_id"]) for row in scores}
        for day in {day for day, _ in daily_items}:
            expected[model, day] = (
                len({item for item_date, item in daily_items if item_date == day}),
                len({item for item_date, item in daily_items if item_date <= day}),
            )
    rows = judging.approx_distinct_items(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.03, abs=2)


def test_sketches_merge_overlapping_batches_with_bounded_size(spark, schema):
    def make_scores(start_id, end_id, day):
        return spark.range(start_id, end_id).select(
            col("id").alias("item_id"),
            lit("m").alias("model_name"),
            lit(3).alias("score"),
            utc_literal(START + day * DAY).alias("item_time"),
        )

    sketches = ItemSketches(spark, schema)
    sketches.add(make_scores(0, 300_000, day=0))
    sketches.add(
        make_scores(200_000, 400_000, day=0).union(make_scores(300_000, 900_000, day=1))
    )
    first_day, second_day = sketches.estimates().orderBy("item_date").collect()
    assert first_day[2:] == pytest.approx((400_000, 400_000), rel=0.03)
    assert second_day[2:] == pytest.approx((600_000, 900_000), rel=0.03)
    assert sketches.table.read().agg(F.max(length("sketch"))).first()[0] < 17_000


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    scores_by_id = {row["score_id"]: row for row in read_rows(data_dir, "judge_scores")}
    groups = group_rows(scores_by_id.values(), "track", "judge_name")
    rows = judging.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        delays = sorted(
            (s["scored_at"] - s["item_time"]).total_seconds() for s in groups[row[:2]]
        )
        assert (row.scores, row.max_delay_sec) == (len(delays), delays[-1])
        for quantile, estimate in {
            0.5: row.p50_sec,
            0.9: row.p90_sec,
            0.99: row.p99_sec,
        }.items():
            assert bisect_left(delays, estimate) <= (quantile + 0.001) * len(delays) + 1
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.001) * len(delays) - 1
            )
