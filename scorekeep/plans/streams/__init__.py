"""Queries that replay an input table through the streaming jobs, including stops and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorekeep.model import CHALLENGE, CURRENT
from scorekeep.sources.inputs import InputTables
from scorekeep.sources.tables import create_scratch_schema
from scorekeep.streaming.deliveries import DeliveryIngestJob, LatestWinnersJob
from scorekeep.streaming.feeds import replay
from scorekeep.streaming.scores import (
    ChallengeWinnersJob,
    CompletePanelsJob,
    HourlyStatsJob,
)


def stream_append_evals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each delivered evaluation exactly once and quarantine schema violations."""
    job = DeliveryIngestJob(spark, create_scratch_schema(spark))
    replay(
        InputTables(spark, sf_dir).table("incoming_evals"), "received_at", job.writer
    )
    return job.read()


def stream_latest_winner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest declared winner per track, suite and task type."""
    job = LatestWinnersJob(spark, create_scratch_schema(spark))
    replay(
        InputTables(spark, sf_dir).table("incoming_evals"), "received_at", job.writer
    )
    return job.read()


def stream_hourly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the serving models' hourly statistics, including late-arriving scores."""
    job = HourlyStatsJob(spark, create_scratch_schema(spark))
    scores_df = (
        InputTables(spark, sf_dir)
        .table("judge_scores")
        .filter(col("track") == CURRENT.name)
    )
    replay(scores_df.drop("item_id", "judge_name"), "scored_at", job.writer)
    return job.read()


def stream_challenge_winners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each challenge winner once, using the scores available at its deadline."""
    job = ChallengeWinnersJob(spark, create_scratch_schema(spark))
    scores_df = (
        InputTables(spark, sf_dir)
        .table("judge_scores")
        .filter(col("track") == CHALLENGE.name)
    )
    replay(scores_df.drop("item_id", "judge_name"), "scored_at", job.writer, close=True)
    return job.read()


def stream_complete_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an answer's panel score as soon as every judge has scored it on time."""
    inputs = InputTables(spark, sf_dir)
    job = CompletePanelsJob(
        inputs.table("candidate_models"), create_scratch_schema(spark)
    )
    scores_df = inputs.table("judge_scores").drop("suite_id", "type", "duration_sec")
    replay(scores_df, "scored_at", job.writer)
    return job.read()
