"""Test ratings and model fits against brute-force references, and predictions on held-out data."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from scorekeep.learning import elo
from scorekeep.learning.bootstrap import (
    draw_resample_counts,
    estimate_win_probabilities,
)
from scorekeep.learning.change_points import detect_change_points
from scorekeep.model import CHALLENGE, CURRENT, SLOT_KEYS
from scorekeep.plans import fits, loads
from scorekeep.session import session_settings
from scorekeep.sources.inputs import InputTables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_candidate,
    entry,
    evaluation,
    read_rows,
    make_result_json,
    collect_rows,
    score,
    write_tables,
)


def make_challenge_rows(*lineups, suite_per_row=False):
    return [
        evaluation(
            CHALLENGE,
            n,
            id=n,
            suite_id=n if suite_per_row else 1,
            eval_json=make_result_json(entries),
        )
        for n, entries in enumerate(lineups)
    ]


def hours(values):
    return [
        evaluation(period=n, id=n, eval_json=make_result_json([entry("m", value)]))
        for n, value in enumerate(values)
    ]


@pytest.mark.parametrize(
    "query, expected",
    [
        (fits.elo_ratings, brute_force.elo),
        (fits.bradley_terry_strength, brute_force.bradley_terry),
        (fits.difficulty_adjusted_ability, brute_force.abilities),
        (fits.score_change_points, brute_force.change_points),
    ],
)
def test_exact_fits_match_brute_force(spark, data_dir, query, expected):
    assert_same_rows(collect_rows(query(spark, data_dir)), list(expected(data_dir)))


@pytest.mark.parametrize("tracked_models", [3, elo.TRACKED_MODELS])
def test_blockwise_elo_ratings_match_brute_force(
    spark, awkward_dir, monkeypatch, tracked_models
):
    monkeypatch.setattr(elo, "TRACKED_MODELS", tracked_models)
    challenges = InputTables(spark, awkward_dir).table(CHALLENGE.table)
    ratings = elo.compute_elo_ratings(challenges, rows_per_block=60)
    assert_same_rows(collect_rows(ratings), list(brute_force.elo(awkward_dir)))


def test_strengths_are_finite_for_undefeated_models_and_disconnected_groups(
    spark, tmp_path
):
    lineups = [[entry("a", 4.5), entry("b", 4.0), entry("c", 3.0)]] * 40
    input_dir = write_tables(
        tmp_path,
        challenge_model_eval=make_challenge_rows(
            *lineups, [entry("x", 4.0), entry("y", 3.0)]
        ),
    )
    strengths = collect_rows(fits.bradley_terry_strength(spark, input_dir))
    assert_same_rows(strengths, list(brute_force.bradley_terry(input_dir)))


def test_change_points_match_brute_force_for_oversized_series(spark, awkward_dir):
    segments = detect_change_points(
        InputTables(spark, awkward_dir).table(CURRENT.table), rows_per_task=60
    )
    assert_same_rows(
        collect_rows(segments), list(brute_force.change_points(awkward_dir))
    )


@pytest.mark.parametrize("rows_per_task", [5, 1000])
@pytest.mark.parametrize(
    "values, lengths",
    [
        pytest.param([3.0] * 8 + [3.25] * 8, [16], id="saving equals the threshold"),
        pytest.param(
            [3.0] * 6 + [3.5] + [4.0] * 6, [6, 7], id="tie goes to the earlier cut"
        ),
    ],
)
def test_change_points_handle_thresholds_and_ties_exactly(
    spark, tmp_path, values, lengths, rows_per_task
):
    inputs = InputTables(
        spark, write_tables(tmp_path, current_model_eval=hours(values))
    )
    segments = detect_change_points(
        inputs.table(CURRENT.table), rows_per_task=rows_per_task
    )
    assert [
        row.evaluations for row in segments.orderBy("first_from").collect()
    ] == lengths


def assert_win_probabilities_close(rows, input_dir):
    actual = {
        (*[r[k] for k in SLOT_KEYS], r["model_name"], r["items"]): r["win_chance"]
        for r in rows
    }
    expected = dict(brute_force.compute_win_probabilities(input_dir))
    assert len(rows) == len(expected) and actual.keys() == expected.keys()
    errors = [abs(actual[key] - expected[key]) for key in expected]
    assert max(errors) < 0.1 and np.mean(errors) < 0.02
    for test_set in brute_force.group_rows(rows, *SLOT_KEYS).values():
        assert sum(row["win_chance"] for row in test_set) == pytest.approx(1)


def test_win_probabilities_approximate_brute_force(spark, data_dir):
    assert_win_probabilities_close(
        collect_rows(fits.bootstrap_win_chance(spark, data_dir)), data_dir
    )


def test_large_test_set_is_resampled_in_blocks(spark, tmp_path):
    scores = np.random.default_rng(3).integers(1, 6, size=(300, 2))
    rows = [
        {"item_id": item, "model_name": model, "value": pair[column]}
        for item, pair in enumerate(scores)
        for model, column in [("a", 0), ("twin-of-a", 0), ("b", 1)]
    ]
    rows += [{"model_name": "rare", "value": 5}, {"suite_id": 2, "value": 3}]
    input_dir = write_tables(
        tmp_path, judge_scores=[score(n, **row) for n, row in enumerate(rows)]
    )
    actual = estimate_win_probabilities(
        InputTables(spark, input_dir).table("judge_scores"), items_per_block=40
    )
    assert_win_probabilities_close(collect_rows(actual), input_dir)


@pytest.mark.parametrize("sizes", [[5000], [1700, 1600, 1699, 1]])
def test_resample_size_equals_test_set_size(sizes):
    counts = np.vstack(
        [draw_resample_counts(sizes, block, 400, seed=0) for block in range(len(sizes))]
    )
    assert counts.shape == (5000, 400) and set(counts.sum(axis=0)) == {5000}
    assert counts.var() == pytest.approx(1, abs=0.01)
    assert np.abs(counts.mean(axis=1) - 1).max() < 0.3


def test_forecasts_outperform_previous_score_baseline(spark, sample_dir):
    rows = collect_rows(fits.forecast_next_score(spark, sample_dir))
    pdf = pd.DataFrame(rows)
    assert len(pdf) >= 500 and pdf.forecast.between(1, 5).all()
    mae = pdf[["forecast", "previous"]].sub(pdf.actual, axis=0).abs().mean()
    assert mae.forecast < 0.95 * mae.previous

    expected = [
        dict(
            zip(SLOT_KEYS, (*key, time)),
            actual=float(value),
            previous=float(series[n - 1][1]),
        )
        for key, series in brute_force.build_hourly_series(sample_dir).items()
        for n, (time, value) in enumerate(series)
        if n >= 24 and time >= fits.FORECAST_CUT_OFF
    ]
    assert_same_rows(
        [{k: v for k, v in r.items() if k != "forecast"} for r in rows], expected
    )


def test_current_and_future_scores_do_not_leak_into_forecasts(spark, tmp_path_factory):
    values = np.random.default_rng(0).integers(300, 400, 130) / 100

    def compute_forecasts(values):
        input_dir = write_tables(
            tmp_path_factory.mktemp("hours"), current_model_eval=hours(values)
        )
        rows = (
            fits.forecast_next_score(spark, input_dir)
            .orderBy("test_set_from")
            .collect()
        )
        return [row.forecast for row in rows]

    original = compute_forecasts(values)
    altered = compute_forecasts([*values[:100], *[1.5] * 30])
    assert altered[:5] == pytest.approx(original[:5])
    assert altered[5] != pytest.approx(original[5])


def test_forecasts_are_in_range_without_training_data(spark, awkward_dir):
    forecasts = [
        row.forecast for row in fits.forecast_next_score(spark, awkward_dir).collect()
    ]
    assert forecasts and all(1 <= forecast <= 5 for forecast in forecasts)


def test_predictions_cover_every_suite_and_candidate(spark, data_dir):
    candidates, suite_means = brute_force.compute_suite_means(data_dir)
    rows = collect_rows(fits.predict_untried_models(spark, data_dir))
    assert all(1 <= row.pop("predicted_avg") <= 5 for row in rows)
    expected = [
        {
            "suite_id": suite,
            "model_name": model,
            "observed_avg": model_means.get(model),
            "held_out": len(model_means) >= 8 and model == next(iter(model_means)),
        }
        for suite, model_means in suite_means.items()
        for model in candidates
    ]
    assert_same_rows(rows, expected)


def test_predictions_outperform_model_means_on_held_out_pairs(spark, sample_dir):
    pdf = fits.predict_untried_models(spark, sample_dir).toPandas()
    held_out = pdf[pdf.held_out]
    model_means = pdf[~pdf.held_out].groupby("model_name").observed_avg.mean()

    def compute_rmse(predictions):
        return np.sqrt(((predictions - held_out.observed_avg) ** 2).mean())

    assert len(held_out) >= 100
    assert compute_rmse(held_out.predicted_avg) <= 0.75 * compute_rmse(
        held_out.model_name.map(model_means)
    )


def test_held_out_scores_do_not_leak_into_predictions(spark, tmp_path_factory):
    scores = np.random.default_rng(0).integers(300, 450, size=(12, 7)) / 100

    def compute_predictions(held_out_score):
        lineups = [
            [
                entry(f"m{(suite + n) % 8}", avg)
                for n, avg in enumerate([held_out_score, *row])
            ]
            for suite, row in enumerate(scores)
        ]
        input_dir = write_tables(
            tmp_path_factory.mktemp("suites"),
            challenge_model_eval=make_challenge_rows(*lineups, suite_per_row=True),
            candidate_models=[make_candidate(f"m{n}") for n in range(9)],
        )
        return collect_rows(
            fits.predict_untried_models(spark, input_dir).drop("observed_avg")
        )

    assert_same_rows(compute_predictions(1.5), compute_predictions(4.5))


def build_new_item_examples(input_dir, cut_off):
    known_item_ids = {row["item_id"] for row in read_rows(input_dir, "test_items")}
    scores_by_item = brute_force.group_rows(
        brute_force.counted_scores(input_dir), "item_id"
    )
    return [
        {
            "item_id": item,
            "model_name": model,
            "is_low": brute_force.exact_mean(model_scores) < 3,
        }
        for (item,), rows in scores_by_item.items()
        if item in known_item_ids and min(row["item_time"] for row in rows) >= cut_off
        for (model,), model_scores in brute_force.group_rows(rows, "model_name").items()
    ]


def test_low_score_risk_meets_auc_threshold_on_new_items(spark, sample_dir):
    pdf = fits.predict_low_scores(spark, sample_dir).toPandas()
    expected = build_new_item_examples(sample_dir, fits.NEW_ITEM_CUT_OFF)
    assert_same_rows(pdf.drop(columns="risk").to_dict("records"), expected)
    n_pos = pdf.is_low.sum()
    n_neg = (~pdf.is_low).sum()
    auc = (pdf.risk.rank()[pdf.is_low].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert pdf.risk.between(0, 1).all() and auc >= 0.68


@pytest.mark.parametrize("cut_off", [datetime(2000, 1, 1), datetime(2026, 3, 7, 1)])
def test_predicts_risk_for_edge_case_prompts_with_or_without_training_data(
    spark, awkward_dir, cut_off
):
    rows = collect_rows(fits.predict_low_scores(spark, awkward_dir, cut_off))
    assert rows and all(0 <= row.pop("risk") <= 1 for row in rows)
    assert_same_rows(rows, build_new_item_examples(awkward_dir, cut_off))


@pytest.mark.parametrize(
    "query", [fits.predict_low_scores, fits.cluster_suites, fits.forecast_next_score]
)
def test_inference_succeeds_after_table_load_in_same_session(spark, data_root, query):
    input_dir = f"{data_root}/sf0.001"
    loads.load_current_evals(spark, input_dir)
    assert query(spark, input_dir).collect()


def test_clusters_are_compact_and_suites_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    candidates, suite_means = brute_force.compute_suite_means(sample_dir)
    pdf = fits.cluster_suites(spark, sample_dir).toPandas()
    model_counts = {
        suite: len(means) for suite, means in suite_means.items() if len(means) >= 8
    }
    assert dict(zip(pdf.suite_id, pdf.tried_models)) == model_counts
    assert set(pdf.cluster_no) == {0, 1, 2, 3}

    scores = pd.DataFrame(
        [suite_means[suite] for suite in pdf.suite_id], columns=candidates
    )
    profiles = scores.sub(scores.mean(axis=1), axis=0).fillna(0)
    centroids = profiles.groupby(pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[pdf.index, pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (pdf.distance**2).sum() <= 0.75 * total_sum_of_squares


@pytest.mark.parametrize("favourites", [[0] * 5, [0, 0, 1, 1], [0] * 200 + [1, 2, 3]])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, favourites):
    lineups = [
        [entry(f"m{n}", 3.0 + (n == best)) for n in range(8)] for best in favourites
    ]
    input_dir = write_tables(
        tmp_path,
        challenge_model_eval=make_challenge_rows(*lineups, suite_per_row=True),
        candidate_models=[make_candidate(f"m{n}") for n in range(8)],
    )
    members = defaultdict(set)
    for row in fits.cluster_suites(spark, input_dir).collect():
        members[row.cluster_no].add(favourites[row.suite_id])
        assert row.distance == pytest.approx(0, abs=1e-9)
    assert sorted(map(tuple, members.values())) == [
        (best,) for best in sorted(set(favourites))
    ]


def test_near_duplicate_profile_gets_its_own_cluster(spark, tmp_path):
    profiles = [[3.0] * 8, [5.0, 1.0] * 4, [3.2] + [3.0] * 7] * 60 + [
        [3.0] * 7 + [3.01]
    ]
    lineups = [
        [entry(f"m{n}", avg) for n, avg in enumerate(profile)] for profile in profiles
    ]
    input_dir = write_tables(
        tmp_path,
        challenge_model_eval=make_challenge_rows(*lineups, suite_per_row=True),
        candidate_models=[make_candidate(f"m{n}") for n in range(8)],
    )
    pdf = fits.cluster_suites(spark, input_dir).toPandas()
    assert sorted(pdf.cluster_no.value_counts()) == [1, 60, 60, 60]
    assert pdf.distance.max() < 1e-9


@pytest.mark.parametrize(
    "query",
    [
        fits.bootstrap_win_chance,
        fits.cluster_suites,
        fits.predict_low_scores,
        fits.predict_untried_models,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, sample_dir, query):
    baseline = collect_rows(query(spark, sample_dir))
    shuffle_config = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_config):
        assert_same_rows(collect_rows(query(spark, sample_dir)), baseline)
