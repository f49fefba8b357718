"""Counts, previews and lookups on stored evaluations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorekeep.analysis import overview
from scorekeep.model import CURRENT, FIRST_PERIOD, TRACKS
from scorekeep.operators.frames import union_all
from scorekeep.sources.inputs import InputTables, with_track


def table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each table: rows, periods, days covered and entries per row."""
    return overview.table_summary(InputTables(spark, sf_dir).evaluations_to_parse())


def count_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the evaluations of each table per task type."""
    return overview.count_by_type(InputTables(spark, sf_dir).evaluations())


def count_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each suite's rows per period to find periods without the expected four."""
    return overview.count_by_period(InputTables(spark, sf_dir).evaluations())


def count_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the evaluations on each table's first ten dates."""
    return overview.get_first_dates(InputTables(spark, sf_dir).evaluations())


def size_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum test set size per table and task type."""
    return overview.summarize_size_by_type(InputTables(spark, sf_dir).evaluations())


def first_ten_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each table's ten earliest periods with its total row and period counts."""
    return overview.get_first_periods(InputTables(spark, sf_dir).evaluations())


def first_period_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each suite's first twenty combinations of period and task type."""
    return overview.get_first_period_types(InputTables(spark, sf_dir).evaluations())


def time_field_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the window length and creation delay of each suite's ten earliest evaluations."""
    return overview.compute_time_differences(InputTables(spark, sf_dir).evaluations())


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first three rows of each table with all columns."""
    inputs = InputTables(spark, sf_dir)
    return union_all(
        with_track(overview.preview(inputs.table(track.table)), track)
        for track in TRACKS
    )


def period_lookup(
    spark: SparkSession, sf_dir: str, period: datetime = FIRST_PERIOD
) -> DataFrame:
    """Fetch the current evaluations of one period with their nested results."""
    return overview.period_lookup(
        InputTables(spark, sf_dir).table(CURRENT.table), period
    )
