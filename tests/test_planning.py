"""Tests for run planning and for validation rules on tables with a single injected fault."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, desc, to_json

from scorekeep.analysis import overview, validation
from scorekeep.jobs.planning import plan_runs
from scorekeep.model import (
    CHALLENGE,
    CREATION_DELAY,
    CURRENT,
    SLOT_KEYS,
    TASK_TYPES,
    TRACKS,
)
from scorekeep.operators.frames import union_all
from scorekeep.plans import loads
from scorekeep.sources.inputs import with_track
from tests.brute_force import group_rows
from tests.samples import sample_evaluations
from tests.support import (
    MINUTE,
    START,
    assert_same_rows,
    make_candidate,
    make_dataframe,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def suites(spark):
    return make_dataframe(
        spark, "eval_suites", [{"suite_id": 1, "start_time": START, "num_periods": 125}]
    )


@pytest.fixture(scope="module")
def candidates(spark):
    return make_dataframe(
        spark, "candidate_models", [make_candidate(f"m{n}") for n in range(22)]
    )


@pytest.fixture(scope="module")
def samples(suites, candidates):
    return union_all(
        with_track(sample_evaluations(suites, candidates, t), t) for t in TRACKS
    )


def test_plan_covers_every_slot_and_position(spark, data_dir):
    rows = collect_rows(loads.plan_eval_runs(spark, data_dir))
    model_names = {row["model_name"] for row in read_rows(data_dir, "candidate_models")}
    for lineup in group_rows(rows, "track", *SLOT_KEYS).values():
        assert len({row["model_name"] for row in lineup}) == len(lineup)
    for group in group_rows(rows, "track", "pos").values():
        counts, expected_count = Counter(row.pop("model_name") for row in group), len(
            group
        ) / len(model_names)
        assert counts.keys() == model_names
        assert all(
            abs(count - expected_count) <= 5 * math.sqrt(expected_count)
            for count in counts.values()
        )

    expected = [
        {
            "track": track.name,
            "suite_id": suite["suite_id"],
            "type": task_type,
            "test_set_from": suite["start_time"] + period * track.window,
            "test_set_to": suite["start_time"] + (period + 1) * track.window,
            "created_at": suite["start_time"]
            + (period + 1) * track.window
            + CREATION_DELAY,
            "pos": position + 1,
        }
        for suite in read_rows(data_dir, "eval_suites")
        for track in TRACKS
        for period in range(suite["num_periods"])
        for task_type in TASK_TYPES
        for position in range(track.lineup_size)
    ]
    assert_same_rows(rows, expected)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(suites, candidates):
    plan = sorted(plan_runs(suites, candidates, seed=7).collect())
    reordered = candidates.orderBy(desc("model_name")).repartition(3)
    assert sorted(plan_runs(suites.repartition(5), reordered, seed=7).collect()) == plan
    assert sorted(plan_runs(suites, candidates, seed=8).collect()) != plan


@pytest.mark.parametrize("size", [0, 3])
def test_model_name_is_null_when_candidates_are_exhausted(suites, candidates, size):
    plan = plan_runs(suites, candidates.limit(size)).collect()
    assert len(plan) == 3000
    assert all((row.model_name is None) == (row.pos > size) for row in plan)


def test_plan_samples_from_large_candidate_pool(spark, suites):
    candidates_df = spark.range(200_000).selectExpr("string(id) AS model_name")
    sampled_ids = {
        int(row.model_name) for row in plan_runs(suites, candidates_df).collect()
    }
    assert len(sampled_ids) > 2900 and max(sampled_ids) > 190_000


def test_full_plan_produces_500_rows_per_track(samples):
    summary = {row.track: row[1:] for row in overview.table_summary(samples).collect()}
    assert summary == {
        "current": (500, 125, START, datetime(2025, 12, 20, 5), 125 / 24, 1.0),
        "challenge": (500, 125, START, datetime(2026, 1, 15, 6), 31.25, 5.0),
    }
    assert {row.cnt for row in overview.count_by_type(samples).collect()} == {125}
    assert {row.cnt for row in overview.count_by_period(samples).collect()} == {4}
    dates = (
        overview.get_first_dates(samples).orderBy(desc("track"), "eval_date").collect()
    )
    assert [row.eval_count for row in dates] == [96] * 5 + [20] + [16] * 10


def shift_timestamps(*columns):
    return lambda rows: rows[0].update(
        {name: rows[0][name] + MINUTE for name in columns}
    )


def override_columns(**overrides):
    return lambda rows: rows[0].update(overrides)


def override_entry_fields(**overrides):
    return lambda rows: rows[0]["result"]["eval"][0].update(overrides)


def get_entries_winner_first(rows):
    entries = rows[0]["result"]["eval"]
    return sorted(
        entries, key=lambda entry: entry["model_name"] != rows[0]["result"]["win_model"]
    )


def drop_inner_period(rows):
    del rows[40:44]


def rename_served_model(rows):
    rows[0]["result"]["win_model"] = rows[0]["result"]["eval"][0]["model_name"] = (
        "stranger"
    )


def crown_a_loser(rows):
    rows[0]["result"]["win_model"] = get_entries_winner_first(rows)[1]["model_name"]


def list_a_model_twice(rows):
    get_entries_winner_first(rows)[4]["model_name"] = get_entries_winner_first(rows)[3][
        "model_name"
    ]


MISSING_ROW_VIOLATIONS = {
    "row_count": 1,
    "rows_per_type": 1,
    "rows_per_period": 1,
    "types_per_period": 1,
}
DUPLICATE_LOAD_VIOLATIONS = {
    "row_count": 1,
    "rows_per_type": 4,
    "rows_per_period": 125,
    "types_per_period": 125,
}
OUTAGE_VIOLATIONS = {
    "row_count": 1,
    "rows_per_type": 4,
    "period_count": 1,
    "period_step": 1,
}

CORRUPTION_CASES = [
    (CURRENT, lambda rows: None, {}),
    (CHALLENGE, lambda rows: None, {}),
    (CURRENT, lambda rows: rows.pop(), MISSING_ROW_VIOLATIONS),
    (
        CURRENT,
        lambda rows: rows.extend([r | {"id": -r["id"]} for r in rows]),
        DUPLICATE_LOAD_VIOLATIONS,
    ),
    (CHALLENGE, drop_inner_period, OUTAGE_VIOLATIONS),
    (CURRENT, shift_timestamps("test_set_to", "created_at"), {"window_length": 1}),
    (CURRENT, shift_timestamps("created_at"), {"created_delay": 1}),
    (
        CURRENT,
        override_columns(created_at=START + 60 * MINUTE),
        {"created_delay": 1, "time_order": 1},
    ),
    (CURRENT, override_columns(test_set_size=4999), {"size_range": 1}),
    (CURRENT, override_columns(test_set_size=None), {"not_null": 1}),
    (CURRENT, override_columns(eval_model="x"), {"judge_list": 1}),
    (
        CURRENT,
        override_columns(type="X"),
        {"known_type": 1, "rows_per_type": 2, "types_per_period": 1},
    ),
    (CURRENT, override_columns(eval_json="pending"), {"not_null": 1}),
    (CURRENT, override_columns(id=2), {"repeated_ids": 1}),
    (CURRENT, override_entry_fields(min=3, avg=3, max=4), {"strict_order": 1}),
    (CURRENT, override_entry_fields(max=5.01), {"strict_order": 1, "loose_order": 1}),
    (CURRENT, override_entry_fields(task_duration_sec=301), {"duration_range": 1}),
    (CURRENT, override_entry_fields(std=0.9), {"std_range": 1}),
    (CURRENT, rename_served_model, {"known_models": 1}),
    (CURRENT, override_entry_fields(model_name=None), {"winner": 1}),
    (CHALLENGE, crown_a_loser, {"winner": 1}),
    (CHALLENGE, list_a_model_twice, {"distinct_models": 1}),
    (
        CHALLENGE,
        lambda r: r[0]["result"]["eval"].remove(get_entries_winner_first(r)[4]),
        {"entry_count": 1},
    ),
]


@pytest.fixture(scope="module")
def sample_rows(samples):
    serialized_df = samples.withColumn("result", to_json("eval_json")).drop("eval_json")
    return group_rows(
        collect_rows(serialized_df.orderBy("test_set_from", "type")), "track"
    )


@pytest.mark.parametrize("track, damage, expected", CORRUPTION_CASES)
def test_each_corruption_violates_exactly_the_expected_rules(
    spark, suites, candidates, sample_rows, track, damage, expected
):
    rows = [
        row | {"id": i + 1, "result": json.loads(row["result"])}
        for i, row in enumerate(sample_rows[(track.name,)])
    ]
    damage(rows)
    rows = [{"eval_json": json.dumps(row["result"])} | row for row in rows]
    evals = with_track(make_dataframe(spark, track.table, rows), track)
    reports = [
        validation.check_grid(evals, suites),
        validation.check_rows(evals),
        validation.check_results(evals, candidates),
        validation.check_ids(evals).unpivot(
            "track", ["missing_ids", "repeated_ids"], "rule", "violations"
        ),
    ]
    violations_df = union_all(reports).filter(
        (col("violations") > 0) & (col("track") == track.name)
    )
    assert dict(violations_df.select("rule", "violations").collect()) == expected
