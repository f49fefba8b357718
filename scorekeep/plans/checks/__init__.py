"""Data quality checks on stored evaluations."""

from pyspark.sql import DataFrame, SparkSession

from scorekeep.analysis import coverage, drift, feed, validation
from scorekeep.sources.inputs import InputTables


def validate_grid_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each suite's rows form its planned grid of periods by task types."""
    inputs = InputTables(spark, sf_dir)
    return validation.check_grid(inputs.evaluations(), inputs.table("eval_suites"))


def validate_row_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every row's nulls, window, creation delay, size, task type and judge list."""
    return validation.check_rows(InputTables(spark, sf_dir).evaluations_to_parse())


def validate_result_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every nested result's winner, participants, model names and statistics."""
    inputs = InputTables(spark, sf_dir)
    return validation.check_results(
        inputs.evaluations_to_parse(), inputs.table("candidate_models")
    )


def validate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that every stored row has a unique, non-null id."""
    return validation.check_ids(InputTables(spark, sf_dir).evaluations())


def missing_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the planned evaluations that were never stored, for backfilling."""
    inputs = InputTables(spark, sf_dir)
    return coverage.find_missing_slots(
        inputs.evaluations(), inputs.table("eval_suites")
    )


def period_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps and misaligned start times in each suite's sequence of periods."""
    return coverage.find_period_gaps(InputTables(spark, sf_dir).evaluations())


def overlapping_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find evaluations with overlapping windows, which would double-count items."""
    return coverage.find_overlapping_windows(InputTables(spark, sf_dir).evaluations())


def corrected_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List redelivered slots and whether the correction changed the winner."""
    return feed.find_corrected_slots(InputTables(spark, sf_dir).table("incoming_evals"))


def unknown_model_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List stored model names that are not candidates, each with its most likely match."""
    inputs = InputTables(spark, sf_dir)
    return drift.unknown_model_names(
        inputs.evaluations_to_parse(), inputs.table("candidate_models")
    )


def judge_panel_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize which judge panels scored the evaluations, normalizing spelling variants."""
    inputs = InputTables(spark, sf_dir)
    return drift.summarize_panel_usage(
        inputs.evaluations(), inputs.table("candidate_models")
    )


def result_shape_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the keys and value types in the results to detect schema drift."""
    return drift.profile_result_shapes(
        InputTables(spark, sf_dir).evaluations_to_parse()
    )
