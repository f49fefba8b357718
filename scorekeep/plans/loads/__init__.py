"""Queries that load the evaluation tables."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scorekeep.analysis.overview import compute_totals_by_type
from scorekeep.functions.times import track_setting
from scorekeep.jobs import deliveries, loading, planning
from scorekeep.jobs.assemble import assemble
from scorekeep.jobs.ingest import LineIngest
from scorekeep.jobs.intake import DeliveryBatch, BatchLoader, count_deliveries_per_day
from scorekeep.jobs.rollup import WindowStatistics, roll_up
from scorekeep.model import CHALLENGE, CURRENT, ENTRY_FIELDS, SLOT_KEYS, Track
from scorekeep.operators.results import flat_entries, unpack
from scorekeep.session import make_scratch_path
from scorekeep.sources.inputs import InputTables
from scorekeep.sources.lines import write_lines
from scorekeep.sources.store import EvalStore, create_scratch_store
from scorekeep.sources.tables import create_scratch_schema

PLAIN_COLUMNS = (
    "suite_id",
    "type",
    "eval_model",
    "test_set_from",
    "test_set_to",
    "test_set_size",
    "created_at",
)
ENTRY_COLUMNS = ("id", *PLAIN_COLUMNS, "win_model", "entry_no", *ENTRY_FIELDS)
NUM_TRIAL_BATCHES = 3


def _round_trip_entries(evals_df: DataFrame, track: Track) -> DataFrame:
    """Load `evals_df` into a new table and read it back as one row per entry."""
    spark = evals_df.sparkSession
    table = EvalStore(spark, create_scratch_schema(spark))[track]
    loading.load(table, evals_df)
    return flat_entries(table.read()).select(*ENTRY_COLUMNS)


def create_load_and_check(
    spark: SparkSession, sf_dir: str, schema: str | None = None
) -> DataFrame:
    """Create both tables in `schema`, load them from per-model results and validate each suite."""
    inputs = InputTables(spark, sf_dir)
    report = loading.load_and_check(
        schema or create_scratch_schema(spark),
        partial(assemble, inputs.table("model_results")),
        inputs.table("eval_suites"),
    )
    return report.checks


def load_current_evals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the serving model's hourly results as nested evaluations."""
    evals_df = assemble(InputTables(spark, sf_dir).table("model_results"), CURRENT)
    return _round_trip_entries(evals_df, CURRENT).drop("entry_no")


def load_challenge_evals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the challengers' results as six-hour evaluations, each with its winner."""
    evals_df = assemble(InputTables(spark, sf_dir).table("model_results"), CHALLENGE)
    return _round_trip_entries(evals_df, CHALLENGE)


def backfill_missing_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing planned slots from per-model results, in copies of the tables."""
    inputs = InputTables(spark, sf_dir)
    store = create_scratch_store(inputs.evaluations(), results_as_text=True)
    added_df = loading.backfill(
        store, inputs.table("model_results"), inputs.table("eval_suites")
    )
    return unpack(added_df).select("track", *SLOT_KEYS, "test_set_size", "win_model")


def rollup_current_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate raw judge scores into stored hourly evaluations of the serving model."""
    evals_df = roll_up(InputTables(spark, sf_dir).table("judge_scores"), CURRENT)
    return _round_trip_entries(evals_df, CURRENT).drop(
        "eval_model", "entry_no", "model_name"
    )


def rollup_challenge_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate raw judge scores into stored six-hour challenges, each with its winner."""
    evals_df = roll_up(InputTables(spark, sf_dir).table("judge_scores"), CHALLENGE)
    return _round_trip_entries(evals_df, CHALLENGE).drop("eval_model", "entry_no")


def refresh_late_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store on-time window statistics, merge late-arriving scores and return the changes."""
    scores_df = InputTables(spark, sf_dir).table("judge_scores")
    window_stats = WindowStatistics(spark, create_scratch_schema(spark))
    window_stats.store_on_time(scores_df)
    return window_stats.merge_late(scores_df)


def plan_eval_runs(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Generate every suite's slots and reproducibly sample the models to evaluate in each."""
    inputs = InputTables(spark, sf_dir)
    return planning.plan_runs(
        inputs.table("eval_suites"), inputs.table("candidate_models"), seed
    )


def append_incoming_evals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the deliveries to copies of the tables twice, and show which run added each row."""
    inputs = InputTables(spark, sf_dir)
    store = create_scratch_store(inputs.evaluations_to_parse())
    incoming_df = inputs.table("incoming_evals")
    runs = [deliveries.append_deliveries(store, incoming_df) for _ in range(2)]
    load_run = sum(
        (col("id") > track_setting(lambda track: run.appended[track].after_id)).cast(
            "int"
        )
        for run in runs
    )
    return unpack(store.read()).select(
        "track",
        "id",
        load_run.alias("load_run"),
        *SLOT_KEYS,
        "test_set_size",
        "win_model",
    )


def drop_and_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop copies of both tables, reload them from the deliveries and return totals by type."""
    inputs = InputTables(spark, sf_dir)
    old_store = create_scratch_store(inputs.evaluations(), results_as_text=True)
    store = EvalStore(spark, old_store.schema)
    deliveries.reload_from_deliveries(store, inputs.table("incoming_evals"))
    return compute_totals_by_type(store.read())


def upsert_corrected_evals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries into copies of the tables: update existing slots, insert new ones."""
    inputs = InputTables(spark, sf_dir)
    store = create_scratch_store(inputs.evaluations_to_parse())
    merged_df = deliveries.upsert_deliveries(
        store, inputs.table("incoming_evals"), examine=unpack
    )
    old_id = when(col("action") != "inserted", col("id")).alias("old_id")
    return merged_df.select(
        "track",
        "id",
        old_id,
        "action",
        *SLOT_KEYS,
        "test_set_size",
        "created_at",
        "win_model",
    )


def ingest_eval_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest JSON Lines export files, storing valid lines and quarantining the rest."""
    lines_dir = make_scratch_path(spark, "lines")
    write_lines(InputTables(spark, sf_dir).table("eval_lines"), lines_dir)
    ingest = LineIngest(spark, create_scratch_schema(spark))
    ingest.run(lines_dir)
    return unpack(ingest.read()).select(
        "track", "status", *PLAIN_COLUMNS, "win_model", "bad_line"
    )


def resume_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load deliveries in batches, simulate a mid-batch failure, resume and return daily totals."""
    incoming_df = InputTables(spark, sf_dir).table("incoming_evals")
    schema = create_scratch_schema(spark)
    days = sorted(count_deliveries_per_day(incoming_df))
    days_per_batch = max(1, (len(days) - 1) // (NUM_TRIAL_BATCHES - 1))

    def inject_failure(batch: DeliveryBatch) -> None:
        if batch.last_day >= days[len(days) // 2]:
            raise InterruptedError(f"stopped before noting {batch}")

    with suppress(InterruptedError):
        BatchLoader(spark, schema).run(
            incoming_df, days_per_batch, before_noting=inject_failure
        )
    restarted_loader = BatchLoader(spark, schema)
    for _ in range(2):
        restarted_loader.run(incoming_df, days_per_batch)
    return restarted_loader.intake.daily_totals()
