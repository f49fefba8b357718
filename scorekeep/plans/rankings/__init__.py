"""Queries for model rankings, serving history and score trends."""

from pyspark.sql import DataFrame, SparkSession

from scorekeep.analysis import challenges, switching, trends
from scorekeep.model import CHALLENGE, CURRENT
from scorekeep.sources.inputs import InputTables


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the models of each task type by challenge win rate."""
    return challenges.build_leaderboard(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count head-to-head wins for each pair of models that competed in the same challenge."""
    return challenges.head_to_head(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def winner_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each challenge's runner-up, deciding criterion and winning margin."""
    return challenges.compute_winner_margins(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def winner_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the models that won three or more consecutive challenges."""
    return challenges.winner_streaks(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def quality_speed_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the models on the Pareto frontier of score and duration."""
    return challenges.quality_speed_frontier(
        InputTables(spark, sf_dir).evaluations_to_parse(CHALLENGE)
    )


def pooled_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate window statistics per day and model, weighted by test set size."""
    return trends.pooled_daily_stats(InputTables(spark, sf_dir).evaluations_to_parse())


def serving_model_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse hourly evaluations into each model's serving intervals."""
    return trends.build_serving_history(
        InputTables(spark, sf_dir).evaluations_to_parse(CURRENT)
    )


def score_drop_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag hourly scores that fall far below their trailing 24-hour baseline."""
    return trends.detect_score_drops(
        InputTables(spark, sf_dir).evaluations_to_parse(CURRENT)
    )


def current_vs_challenger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each challenge's best score with the serving model's during the same hours."""
    inputs = InputTables(spark, sf_dir)
    return switching.current_vs_challenger(
        inputs.evaluations_to_parse(CURRENT), inputs.evaluations_to_parse(CHALLENGE)
    )


def recommend_model_switch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend whether to switch to the best challenger, per suite and task type."""
    inputs = InputTables(spark, sf_dir)
    return switching.recommend_switch(
        inputs.evaluations_to_parse(CURRENT), inputs.evaluations_to_parse(CHALLENGE)
    )


def latest_known_winner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the serving model was the latest known challenge winner as of each hour."""
    inputs = InputTables(spark, sf_dir)
    return switching.latest_known_winner(
        inputs.evaluations_to_parse(CURRENT), inputs.evaluations_to_parse(CHALLENGE)
    )


def switch_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the score change within a day of each serving model switch."""
    return switching.compute_switch_effects(
        InputTables(spark, sf_dir).evaluations_to_parse(CURRENT)
    )
