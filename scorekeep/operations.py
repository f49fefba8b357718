"""Entry points for jobs on live tables. Each takes a Spark session and the tables' catalog schema.

`inputs` is a folder of input tables, or `catalog:<schema>`. `panel` is the list of judges written
to each loaded row, already serialized in its storage format.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorekeep.analysis.overview import table_summary
from scorekeep.functions.times import MAX_TIMESTAMP, EPOCH, utc_literal
from scorekeep.jobs import deliveries, loading, maintenance, rollup
from scorekeep.jobs.assemble import assemble
from scorekeep.jobs.export import export_entries
from scorekeep.jobs.ingest import LineIngest
from scorekeep.jobs.intake import BatchLoader
from scorekeep.model import JUDGE_PANEL_TEXT, Track
from scorekeep.sources.inputs import SCHEMAS, InputTables
from scorekeep.sources.store import EvalStore
from scorekeep.streaming.deliveries import DeliveryIngestJob, LatestWinnersJob
from scorekeep.streaming.feeds import FileFeed
from scorekeep.streaming.scores import (
    ChallengeWinnersJob,
    CompletePanelsJob,
    HourlyStatsJob,
)


def create(spark: SparkSession, schema: str) -> None:
    """Create both evaluation tables if they do not exist."""
    EvalStore(spark, schema).create()


def load(
    spark: SparkSession, schema: str, inputs: str, panel: str = JUDGE_PANEL_TEXT
) -> DataFrame:
    """Append the evaluations assembled from `model_results`, and validate every suite."""
    source = InputTables(spark, inputs)
    build_evaluations = partial(assemble, source.table("model_results"), panel=panel)
    return loading.load_and_check(
        schema, build_evaluations, source.table("eval_suites")
    ).checks


def backfill(
    spark: SparkSession, schema: str, inputs: str, panel: str = JUDGE_PANEL_TEXT
) -> DataFrame:
    """Backfill missing planned slots from `model_results`, and count the rows added per suite."""
    source = InputTables(spark, inputs)
    store = EvalStore(spark, schema)
    results = source.table("model_results")
    suites = source.table("eval_suites")
    return (
        loading.backfill(store, results, suites, panel)
        .groupBy("track", "suite_id")
        .count()
    )


def roll_up(
    spark: SparkSession,
    schema: str,
    inputs: str,
    since: datetime = EPOCH,
    until: datetime = MAX_TIMESTAMP,
    panel: str = JUDGE_PANEL_TEXT,
) -> DataFrame:
    """Append the evaluations due from `since` to `until`, aggregated from `judge_scores`."""
    source = InputTables(spark, inputs)
    scores = source.table("judge_scores")

    def build_evaluations(track: Track) -> DataFrame:
        return rollup.roll_up(
            rollup.filter_due_scores(scores, track, since, until), track, panel
        )

    return loading.load_and_check(
        schema, build_evaluations, source.table("eval_suites")
    ).checks


def append(spark: SparkSession, schema: str, inputs: str) -> None:
    """Append the valid `incoming_evals`. Not idempotent: a rerun appends duplicates."""
    incoming = InputTables(spark, inputs).table("incoming_evals")
    deliveries.append_deliveries(EvalStore(spark, schema), incoming)


def upsert(spark: SparkSession, schema: str, inputs: str) -> DataFrame:
    """Merge `incoming_evals` into the tables, and count the rows kept, updated and inserted."""
    incoming = InputTables(spark, inputs).table("incoming_evals")
    merged = deliveries.upsert_deliveries(EvalStore(spark, schema), incoming)
    return merged.groupBy("track", "action").count()


def catch_up(
    spark: SparkSession, schema: str, inputs: str, days_per_batch: int = 1
) -> None:
    """Load `incoming_evals` exactly once, through yesterday, reprocessing days with late data."""
    midnight = datetime.now(timezone.utc).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    incoming = InputTables(spark, inputs).table("incoming_evals")
    received_before_today = incoming.filter(col("received_at") < utc_literal(midnight))
    BatchLoader(spark, schema).run(received_before_today, days_per_batch)


def ingest(spark: SparkSession, schema: str, folder: str) -> None:
    """Append the valid records from the JSON Lines export in `folder`, and quarantine the rest."""
    LineIngest(spark, schema).run(folder)


def summarize(spark: SparkSession, schema: str) -> DataFrame:
    """Report the row count, period count and time range of each table."""
    return table_summary(EvalStore(spark, schema).read())


def deduplicate_slots(spark: SparkSession, schema: str) -> DataFrame:
    """Keep only the latest row per slot, and list the slots that had duplicates."""
    return maintenance.run_on_both_tables(
        EvalStore(spark, schema), maintenance.remove_repeats
    )


def quarantine(spark: SparkSession, schema: str) -> DataFrame:
    """Move invalid rows to the quarantine tables, and list their validation errors."""
    quarantined = maintenance.run_on_both_tables(
        EvalStore(spark, schema), maintenance.quarantine_faulty
    )
    return quarantined.select("track", "id", "suite_id", "faults")


def repair_winners(spark: SparkSession, schema: str) -> DataFrame:
    """Correct the declared winners that violate the winner rule, and list them."""
    return maintenance.run_on_both_tables(
        EvalStore(spark, schema), maintenance.repair_winners
    )


def repair_names(spark: SparkSession, schema: str, inputs: str) -> DataFrame:
    """Correct and list misspelled model names that clearly match one of the `candidate_models`."""
    candidates = InputTables(spark, inputs).table("candidate_models")
    job = partial(maintenance.repair_model_names, candidates=candidates)
    return maintenance.run_on_both_tables(EvalStore(spark, schema), job)


def migrate_scale(spark: SparkSession, schema: str) -> DataFrame:
    """Migrate results from the legacy 0 to 1 scale, and list the converted entries."""
    return maintenance.run_on_both_tables(
        EvalStore(spark, schema), maintenance.migrate_scale
    )


def archive(spark: SparkSession, schema: str, before: datetime) -> DataFrame:
    """Move the evaluations that start earlier than `before` to the archive tables."""
    job = partial(maintenance.archive, before=before)
    return maintenance.run_on_both_tables(EvalStore(spark, schema), job)


def undo(spark: SparkSession, schema: str, track: str) -> None:
    """Roll back the latest change to the table of `track`, but not to its archive or quarantine."""
    tables_by_track = {
        table.track.name: table for table in EvalStore(spark, schema).tables
    }
    tables_by_track[track].undo()


def compact(spark: SparkSession, schema: str) -> DataFrame:
    """Compact both tables into a few files sorted by task type and time."""
    return maintenance.run_on_both_tables(EvalStore(spark, schema), maintenance.compact)


def export(spark: SparkSession, schema: str, folder: str) -> None:
    """Export one typed row per entry to the table `flat_entries`, stored in `folder`."""
    export_entries(EvalStore(spark, schema).read(), f"{schema}.flat_entries", folder)


def stream_deliveries(
    spark: SparkSession, schema: str, feed: str, progress: str
) -> None:
    """Stream new delivery files from `feed` into the tables, and update the latest winners."""
    source = FileFeed(spark, feed, SCHEMAS["incoming_evals"])
    source.catch_up(DeliveryIngestJob(spark, schema).writer, f"{progress}/intake")
    source.catch_up(
        LatestWinnersJob(spark, schema).writer, f"{progress}/latest_winners"
    )


def stream_scores(
    spark: SparkSession, schema: str, feed: str, progress: str, inputs: str
) -> None:
    """Stream new score files from `feed` to update statistics, winners and panel scores."""
    source = FileFeed(spark, feed, SCHEMAS["judge_scores"])
    panels_job = CompletePanelsJob(
        InputTables(spark, inputs).table("candidate_models"), schema
    )
    source.catch_up(HourlyStatsJob(spark, schema).writer, f"{progress}/hourly_stats")
    source.catch_up(
        ChallengeWinnersJob(spark, schema).writer, f"{progress}/challenge_winners"
    )
    source.catch_up(panels_job.writer, f"{progress}/panel_scores")
