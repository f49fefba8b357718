"""The main job that creates, loads and validates both tables, and a backfill for missing slots."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorekeep.analysis.coverage import find_missing_slots
from scorekeep.analysis.validation import summarize_load
from scorekeep.functions.times import extent, within_extent
from scorekeep.jobs.assemble import assemble
from scorekeep.model import JUDGE_PANEL_TEXT, SLOT_KEYS, Track
from scorekeep.operators.frames import union_all
from scorekeep.session import materialize_and_measure
from scorekeep.sources.inputs import with_track
from scorekeep.sources.store import EvalStore, EvalTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """A run's loaded row count per track and its validation results per track and suite."""

    rows_loaded: dict[Track, int]
    checks: DataFrame


def load(table: EvalTable, evals: DataFrame) -> int:
    """Append `evals` to `table`, creating it if needed, and return the number of rows added."""
    table.create()
    row_count = table.append(evals).rows
    log.info("loaded %d rows into %s", row_count, table.name)
    return row_count


def load_and_check(
    schema: str, get_evaluations: Callable[[Track], DataFrame], suites: DataFrame
) -> LoadReport:
    """Load each track into its table in `schema` and validate the tables against the suites' plans.

    Failed checks are reported without failing the run. Not idempotent: a rerun appends again.
    """
    store = EvalStore(suites.sparkSession, schema)
    store.create()
    rows_loaded = {
        table.track: load(table, get_evaluations(table.track)) for table in store.tables
    }
    return LoadReport(rows_loaded, summarize_load(store.read(), suites))


def backfill(
    store: EvalStore,
    results: DataFrame,
    suites: DataFrame,
    panel: str = JUDGE_PANEL_TEXT,
) -> DataFrame:
    """Backfill the missing planned slots from `results` and return the rows added.

    Unlike a load, this is idempotent: slots that already have a row are skipped.
    """
    store.create()
    missing_slots_df, period_bounds = materialize_and_measure(
        find_missing_slots(store.read(), suites), extent("test_set_from")
    )
    in_range_df = results.filter(within_extent("test_set_from", period_bounds))

    def backfill_table(table: EvalTable) -> DataFrame:
        evals_df = with_track(assemble(in_range_df, table.track, panel), table.track)
        appended = table.append(
            evals_df.join(missing_slots_df, ["track", *SLOT_KEYS], "left_semi")
        )
        return with_track(
            table.read().filter(col("id") > appended.after_id), table.track
        )

    return union_all(store.on_each_table(backfill_table).values())
