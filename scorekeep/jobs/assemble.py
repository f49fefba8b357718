"""Assemble per-model results into nested evaluations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from scorekeep.functions.logic import all_of, all_not_null
from scorekeep.functions.numbers import is_finite
from scorekeep.functions.results import build_result
from scorekeep.functions.times import schedule_columns
from scorekeep.model import (
    CURRENT,
    JUDGE_PANEL_TEXT,
    SCORE_RANGE,
    SLOT_KEYS,
    STATISTICS,
    Track,
)
from scorekeep.operators.frames import group_without_partial_agg
from scorekeep.operators.ranking import get_latest_per_key


def build_evaluations(
    slots: DataFrame, track: Track, entries: Column, panel: str
) -> DataFrame:
    """Build evaluation rows from each slot's keys, `test_set_size` and `entries`."""
    return (
        slots.select(*SLOT_KEYS, "test_set_size", entries.alias("entries"))
        .withColumn("eval_model", lit(panel))
        .withColumn("eval_json", build_result(col("entries")))
        .withColumns(schedule_columns(track.window))
        .drop("entries")
    )


def get_final_results(results: DataFrame, track: Track) -> DataFrame:
    """Return the latest result per slot and lineup position, dropping it if it is incomplete.

    A failed retry does not fall back to an earlier result.
    """
    track_results = results.filter(col("track") == track.name)
    latest_results = get_latest_per_key(
        track_results, [*SLOT_KEYS, "pos"], "reported_at", "result_id"
    )
    has_finite_scores = all_of(is_finite(col(f"{name}_score")) for name in STATISTICS)
    return latest_results.filter(
        has_finite_scores
        & all_not_null("model_name", "test_set_size", "task_duration_sec")
    )


def assemble(
    results: DataFrame, track: Track, panel: str = JUDGE_PANEL_TEXT
) -> DataFrame:
    """Build one evaluation, ready to append, for each slot of `track` with a complete result.

    Statistics are clamped and rounded first, so the winner is consistent with the stored values. A
    challenge includes every model that reported; the current track includes only the first.
    `panel` is the serialized list of judges and is stored as is.
    """
    lower_bound, upper_bound = SCORE_RANGE
    entry = struct(
        "model_name",
        F.round("avg_score", 2).alias("avg"),
        F.round(greatest("min_score", lit(float(lower_bound))), 2).alias("min"),
        F.round(least("max_score", lit(float(upper_bound))), 2).alias("max"),
        F.round("std_score", 2).alias("std"),
        "task_duration_sec",
    )
    entry_with_pos = struct("pos", "test_set_size", entry.alias("entry"))
    lineup = (
        array(F.min(entry_with_pos))
        if track == CURRENT
        else sort_array(collect_list(entry_with_pos))
    )
    slots = (
        group_without_partial_agg(get_final_results(results, track), *SLOT_KEYS)
        .agg(lineup.alias("lineup"))
        .withColumn("test_set_size", array_max("lineup.test_set_size"))
    )
    return build_evaluations(slots, track, col("lineup.entry"), panel)
