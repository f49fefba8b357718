"""Compare the serving model with its challengers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from scorekeep.functions import results
from scorekeep.functions.logic import all_not_null
from scorekeep.functions.numbers import fraction_sort_key, mean_score, to_hundredths
from scorekeep.functions.times import DAY, MINUTE, in_units
from scorekeep.model import SCORE_RANGE, SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.frames import with_column_computed_once
from scorekeep.operators.hot_keys import salted_join
from scorekeep.operators.ranking import get_first_per_key, get_latest_per_key
from scorekeep.operators.results import unpack
from scorekeep.operators.series import find_consecutive_runs
from scorekeep.operators.time_joins import get_latest_as_of, range_join
from scorekeep.session import run_concurrently, materialize


def _with_usable_entries(evals: DataFrame) -> DataFrame:
    unpacked = unpack(evals.filter(all_not_null(*SLOT_KEYS)), ["model_name", "avg"])
    return with_column_computed_once(
        unpacked, "usable", F.filter("entries", results.is_usable)
    )


def _with_best_avg(evals: DataFrame, output_col: str) -> DataFrame:
    df = _with_usable_entries(evals.filter(all_not_null("test_set_to")))
    return df.withColumn(output_col, array_max("usable.avg")).filter(
        all_not_null(output_col)
    )


def current_vs_challenger(current: DataFrame, challenges: DataFrame) -> DataFrame:
    """Compare each challenge's best score with the serving model's scores in the same window.

    Both sides are reduced to distinct windows and scores before the range join, so duplicate rows
    for a slot do not increase the cost of that join.
    """
    comparison_keys = [*SLOT_KEYS, "test_set_to", "best_avg"]
    challenge_scores = _with_best_avg(challenges, "best_avg").select(
        "id", *comparison_keys
    )
    hourly_scores = (
        _with_best_avg(current, "score")
        .groupBy(*SERIES_KEYS, col("test_set_from").alias("hour"), "score")
        .agg(F.count("*").alias("rows"))
    )
    challenge_scores, hourly_scores = run_concurrently(
        current.sparkSession, materialize, [challenge_scores, hourly_scores]
    )
    row_count, score = col("rows"), col("score")
    window_stats = (
        range_join(
            hourly_scores,
            challenge_scores.select(*comparison_keys).distinct(),
            SERIES_KEYS,
            at="hour",
            start="test_set_from",
            end="test_set_to",
        )
        .groupBy(*comparison_keys)
        .agg(
            F.sum(row_count).alias("current_rows"),
            (F.sum(row_count * score) / F.sum(row_count)).alias("current_avg"),
            F.sum(when(score < col("best_avg"), row_count)).alias("beaten_rows"),
        )
    )
    return salted_join(
        challenge_scores, window_stats, comparison_keys, spread_by=["id"], how="left"
    ).select(
        col("id").alias("challenge_id"),
        *SERIES_KEYS,
        "best_avg",
        zeroifnull("current_rows").alias("current_rows"),
        "current_avg",
        zeroifnull("beaten_rows").alias("beaten_rows"),
    )


def _compute_model_means(evals: DataFrame) -> DataFrame:
    """Return each model's entry count, mean score and latest row listing it first, per series."""
    listed_first = when(col("index") == 0, struct("test_set_from", "id"))
    total = F.sum(to_hundredths(col("entry.avg")))
    count = F.count("*")
    return (
        _with_usable_entries(evals)
        .select("id", *SLOT_KEYS, posexplode("usable").alias("index", "entry"))
        .groupBy(*SERIES_KEYS, "entry.model_name")
        .agg(
            count.alias("entries"),
            mean_score(total, count).alias("mean"),
            fraction_sort_key(total, count).alias("exact_mean"),
            F.max(listed_first).alias("last_served"),
        )
    )


def recommend_switch(current: DataFrame, challenges: DataFrame) -> DataFrame:
    """Report whether the best challenger outscores the serving model in each series."""
    serving = get_first_per_key(
        _compute_model_means(current), SERIES_KEYS, [desc("last_served")]
    ).alias("serving")
    best = get_first_per_key(
        _compute_model_means(challenges),
        SERIES_KEYS,
        [desc("exact_mean"), desc("entries"), "model_name"],
    ).alias("best")
    is_different_model = col("best.model_name") != col("serving.model_name")
    is_better = col("best.exact_mean") > col("serving.exact_mean")
    return serving.join(best, list(SERIES_KEYS)).select(
        *SERIES_KEYS,
        col("serving.model_name").alias("serving_model"),
        col("serving.mean").alias("serving_avg"),
        col("best.model_name").alias("best_model"),
        col("best.mean").alias("best_avg"),
        col("best.entries").alias("contests"),
        (is_different_model & is_better).alias("should_switch"),
    )


def latest_known_winner(current: DataFrame, challenges: DataFrame) -> DataFrame:
    """Compare each hour's serving model with the latest winner published as of the hour's start."""
    current_results = unpack(current.filter(all_not_null(*SLOT_KEYS))).filter(
        all_not_null("win_model")
    )
    hourly_models = materialize(current_results.select("id", *SLOT_KEYS, "win_model"))
    challenge_results = unpack(challenges.filter(all_not_null("type", "created_at")))
    winners = challenge_results.filter(all_not_null("win_model")).select(
        *SERIES_KEYS, "created_at", "id", "win_model"
    )
    latest_winners = get_latest_as_of(
        hourly_models,
        winners,
        SERIES_KEYS,
        at="test_set_from",
        since="created_at",
        name="known",
    )
    age = col("test_set_from") - col("known.created_at")
    return salted_join(
        hourly_models, latest_winners, SLOT_KEYS, spread_by=["id"], how="left"
    ).select(
        col("id").alias("current_id"),
        col("win_model").alias("serving_model"),
        col("known.id").alias("challenge_id"),
        col("known.win_model").alias("known_winner"),
        in_units(age, MINUTE).alias("age_minutes"),
        (col("win_model") == col("known.win_model")).alias("follows_winner"),
    )


def compute_switch_effects(
    current: DataFrame, max_window: timedelta = DAY
) -> DataFrame:
    """Compute the mean hourly score before and after each change of serving model.

    Each window extends at most `max_window` from the switch and never crosses another switch. A
    serving period therefore yields two short windows, one at its start and one at its end, and
    each hour falls in at most two windows.
    """
    score = get("entries", 0)["avg"]
    scores = unpack(current.filter(all_not_null(*SLOT_KEYS)), ["avg"]).select(
        "id", *SLOT_KEYS, "win_model", score.alias("score")
    )
    valid_scores = scores.filter(
        all_not_null("win_model") & col("score").between(*SCORE_RANGE)
    )
    hourly_scores = materialize(
        get_latest_per_key(valid_scores, SLOT_KEYS, "id").drop("id")
    )

    def build_window(switched_at: Column, start: Column, end: Column) -> Column:
        return struct(
            switched_at.alias("switched_at"), start.alias("start"), end.alias("end")
        )

    valid_from = col("first_time")
    valid_to = col("next_time")
    width = lit(max_window)
    head_window = when(
        all_not_null("previous_value"),
        build_window(valid_from, valid_from, least(valid_to, valid_from + width)),
    )
    tail_window = build_window(
        valid_to, greatest(valid_from, valid_to - width), valid_to
    )
    windows = materialize(
        find_consecutive_runs(hourly_scores, SERIES_KEYS, "test_set_from", "win_model")
        .select(*SERIES_KEYS, "previous_value", inline(array(head_window, tail_window)))
        .filter(all_not_null("switched_at"))
    )

    is_after = col("test_set_from") >= col("switched_at")
    score_before = when(~is_after, col("score"))
    score_after = when(is_after, col("score"))
    return (
        range_join(
            hourly_scores,
            windows,
            SERIES_KEYS,
            at="test_set_from",
            start="start",
            end="end",
        )
        .groupBy(*SERIES_KEYS, "switched_at")
        .agg(
            F.max(when(is_after, col("previous_value"))).alias("old_model"),
            F.max(when(is_after, col("win_model"))).alias("new_model"),
            F.count(score_before).alias("hours_before"),
            avg(score_before).alias("avg_before"),
            F.count(score_after).alias("hours_after"),
            avg(score_after).alias("avg_after"),
        )
        .withColumn("gain", col("avg_after") - col("avg_before"))
    )
