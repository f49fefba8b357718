"""Maintenance and export queries for stored evaluations."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from scorekeep.jobs import maintenance
from scorekeep.jobs.export import export_entries
from scorekeep.model import SLOT_KEYS
from scorekeep.session import make_scratch_path
from scorekeep.sources.inputs import InputTables
from scorekeep.sources.store import EvalStore, create_scratch_store
from scorekeep.sources.tables import create_scratch_schema

ARCHIVE_CUT_OFF = datetime(2025, 12, 17)


def _copy_to_scratch_store(spark: SparkSession, sf_dir: str) -> EvalStore:
    return create_scratch_store(
        InputTables(spark, sf_dir).evaluations_to_parse(), results_as_text=True
    )


def remove_repeated_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate copies of the tables, keeping and returning the latest row per slot."""
    store = _copy_to_scratch_store(spark, sf_dir)
    duplicate_counts_df = maintenance.run_on_both_tables(
        store, maintenance.remove_repeats
    ).drop(*SLOT_KEYS)
    deduplicated_df = store.read().select("track", "id", *SLOT_KEYS, "test_set_size")
    return deduplicated_df.join(
        duplicate_counts_df, ["track", "id"], "left"
    ).withColumn("removed_rows", zeroifnull("removed_rows"))


def quarantine_invalid_evals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid evaluations from copies of the tables and list their rule violations."""
    quarantined_df = maintenance.run_on_both_tables(
        _copy_to_scratch_store(spark, sf_dir), maintenance.quarantine_faulty
    )
    return quarantined_df.select("track", "id", "suite_id", "faults")


def repair_winners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct the declared winners that violate the winner rule, in copies of the tables."""
    return maintenance.run_on_both_tables(
        _copy_to_scratch_store(spark, sf_dir), maintenance.repair_winners
    )


def repair_model_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct misspelled model names that clearly match a candidate, in copies of the tables."""
    candidates_df = InputTables(spark, sf_dir).table("candidate_models")
    job = partial(maintenance.repair_model_names, candidates=candidates_df)
    return maintenance.run_on_both_tables(_copy_to_scratch_store(spark, sf_dir), job)


def migrate_score_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert results on the legacy 0 to 1 scale to the 1 to 5 scale, in copies of the tables."""
    return maintenance.run_on_both_tables(
        _copy_to_scratch_store(spark, sf_dir), maintenance.migrate_scale
    )


def archive_old_evals(
    spark: SparkSession, sf_dir: str, before: datetime = ARCHIVE_CUT_OFF
) -> DataFrame:
    """Archive the evaluations that start earlier than `before`, from copies of the tables."""
    job = partial(maintenance.archive, before=before)
    return maintenance.run_on_both_tables(_copy_to_scratch_store(spark, sf_dir), job)


def compact_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster copies of the tables by task type and time, and count each type's files."""
    return maintenance.run_on_both_tables(
        _copy_to_scratch_store(spark, sf_dir), maintenance.compact
    )


def export_flat_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one typed row per entry, partitioned by task type, and read the export back."""
    return export_entries(
        InputTables(spark, sf_dir).evaluations_to_parse(),
        table=f"{create_scratch_schema(spark)}.flat_entries",
        folder=make_scratch_path(spark, "flat_entries"),
    )
