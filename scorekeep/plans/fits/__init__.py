"""Queries for ratings, model fitting and predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorekeep.learning import (
    ability,
    bootstrap,
    change_points,
    durations,
    elo,
    forecast,
    low_scores,
    strength,
    suite_profiles,
)
from scorekeep.model import CHALLENGE, CURRENT
from scorekeep.sources.inputs import InputTables

FORECAST_CUT_OFF = datetime(2025, 12, 19)
NEW_ITEM_CUT_OFF = datetime(2026, 1, 5)


def bootstrap_win_chance(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Estimate each challenger's win probability by bootstrap resampling of the test items."""
    return bootstrap.estimate_win_probabilities(
        InputTables(spark, sf_dir).table("judge_scores"), seed=seed
    )


def bradley_terry_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Bradley-Terry strengths per task type, comparable across different challenges."""
    return strength.fit_bradley_terry(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def elo_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Elo ratings per suite and task type, giving recent challenges more weight."""
    return elo.compute_elo_ratings(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def difficulty_adjusted_ability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate model ability, adjusted for item difficulty."""
    return ability.estimate_adjusted_ability(
        InputTables(spark, sf_dir).table("judge_scores")
    )


def score_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each hourly score series into stable segments at its change points."""
    return change_points.detect_change_points(
        InputTables(spark, sf_dir).evaluations_to_parse(CURRENT)
    )


def duration_by_size_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regression of task duration on test set size for each model."""
    return durations.fit_duration_regression(
        InputTables(spark, sf_dir).evaluations_to_parse()
    )


def forecast_next_score(
    spark: SparkSession, sf_dir: str, cut_off: datetime = FORECAST_CUT_OFF
) -> DataFrame:
    """Train a next-hour score model and forecast the hours from `cut_off` onward."""
    return forecast.forecast_scores(
        InputTables(spark, sf_dir).evaluations_to_parse(CURRENT), cut_off
    )


def predict_untried_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each candidate's score in the suites that have not evaluated it."""
    inputs = InputTables(spark, sf_dir)
    return suite_profiles.predict_untried(
        inputs.evaluations_to_parse(CHALLENGE), inputs.table("candidate_models")
    )


def predict_low_scores(
    spark: SparkSession, sf_dir: str, cut_off: datetime = NEW_ITEM_CUT_OFF
) -> DataFrame:
    """Train on prompts to predict low-score risk for items first seen at or after `cut_off`."""
    inputs = InputTables(spark, sf_dir)
    return low_scores.predict_low_score_risk(
        inputs.table("judge_scores"), inputs.table("test_items"), cut_off
    )


def cluster_suites(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Cluster suites by which models perform well in them."""
    inputs = InputTables(spark, sf_dir)
    return suite_profiles.cluster_suites(
        inputs.evaluations_to_parse(CHALLENGE),
        inputs.table("candidate_models"),
        seed=seed,
    )
