"""Queries on raw judge scores: feed health, judge behavior and item statistics."""

from pyspark.sql import DataFrame, SparkSession

from scorekeep.analysis import feed, items, judges
from scorekeep.jobs.item_sketches import ItemSketches
from scorekeep.sources.inputs import InputTables
from scorekeep.sources.tables import create_scratch_schema


def incomplete_judging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the answers that still lack a valid score from a panel judge."""
    inputs = InputTables(spark, sf_dir)
    return feed.find_incomplete_judging(
        inputs.table("judge_scores"), inputs.table("candidate_models")
    )


def score_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate, invalid, early and late scores per day and judge."""
    return feed.summarize_feed_health(InputTables(spark, sf_dir).table("judge_scores"))


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of each judge's scoring delay."""
    return feed.compute_delay_quantiles(
        InputTables(spark, sf_dir).table("judge_scores")
    )


def judge_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure pairwise agreement between judges on the same answers."""
    return judges.compute_judge_agreement(
        InputTables(spark, sf_dir).table("judge_scores")
    )


def judge_family_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each judge's bias toward models in its own family."""
    inputs = InputTables(spark, sf_dir)
    return judges.compute_family_bias(
        inputs.table("judge_scores"), inputs.table("candidate_models")
    )


def judge_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each judge's daily score drift relative to the previous week."""
    return judges.compute_judge_drift(InputTables(spark, sf_dir).table("judge_scores"))


def winner_without_judge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether each challenge winner would still win with one judge left out."""
    return judges.compute_leave_one_judge_out_winners(
        InputTables(spark, sf_dir).table("judge_scores")
    )


def paired_item_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare challengers on the same items using a paired test statistic."""
    return items.compare_model_pairs(InputTables(spark, sf_dir).table("judge_scores"))


def hardest_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each suite's ten lowest-scoring items with their prompts."""
    inputs = InputTables(spark, sf_dir)
    return items.find_hardest_items(
        inputs.table("judge_scores"), inputs.table("test_items")
    )


def scores_by_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each model's scores by item language and channel, with subtotals."""
    inputs = InputTables(spark, sf_dir)
    return items.aggregate_scores_by_slice(
        inputs.table("judge_scores"), inputs.table("test_items")
    )


def score_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact score percentiles per suite and model."""
    return items.compute_score_percentiles(
        InputTables(spark, sf_dir).table("judge_scores")
    )


def approx_distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's distinct test item count from daily sketches."""
    sketches = ItemSketches(spark, create_scratch_schema(spark))
    sketches.add(InputTables(spark, sf_dir).table("judge_scores"))
    return sketches.estimates()
