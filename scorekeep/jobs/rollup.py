"""Aggregate raw judge scores into evaluations and merge late-arriving scores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    greatest,
    grouping,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scorekeep.functions.numbers import from_hundredths, mean_score
from scorekeep.functions.times import (
    MICROSECOND,
    extent,
    track_window,
    utc_literal,
    window_start,
    within_extent,
)
from scorekeep.jobs.assemble import build_evaluations
from scorekeep.model import (
    CREATION_DELAY,
    CURRENT,
    ENTRY_FIELDS,
    JUDGE_PANEL_TEXT,
    SLOT_KEYS,
    TRACK_NAMES,
    Track,
)
from scorekeep.operators.scores import (
    counted_scores,
    assign_test_sets,
    is_late_score,
    moment_aggregates,
    sum_aggregates,
    with_statistics,
)
from scorekeep.session import materialize, materialize_and_measure
from scorekeep.sources.tables import UpsertTable

WINDOW_KEY = ("track", *SLOT_KEYS, "model_name")
_SUMMARY_TYPE = "STRUCT<scores: BIGINT, total: BIGINT, lowest: BIGINT, highest: BIGINT>"


def filter_due_scores(
    scores: DataFrame, track: Track, since: datetime, until: datetime
) -> DataFrame:
    """Return the scores in the windows of `track` that are due in [`since`, `until`).

    Scheduled runs over adjacent intervals process each window once, in full, and scan no others.
    """

    def get_first_due_window(timestamp: datetime) -> Column:
        return window_start(
            utc_literal(timestamp) - lit(CREATION_DELAY + MICROSECOND), track.window
        )

    item_time = col("item_time")
    return scores.filter(
        (item_time >= get_first_due_window(since))
        & (item_time < get_first_due_window(until))
    )


def roll_up(
    scores: DataFrame, track: Track, panel: str = JUDGE_PANEL_TEXT
) -> DataFrame:
    """Return one evaluation per test set of `track` that has a valid score, ready to be appended.

    The challenge track lists every scored model, sorted by name. The current track lists only the
    serving model, which is the one with the most scores. One pass aggregates a test set to a row per
    model and a row per item. Items are then counted by partial aggregation, so no single task has to
    process an entire test set.
    """
    counted_df = counted_scores(
        assign_test_sets(scores, track),
        *SLOT_KEYS,
        "item_id",
        "model_name",
        "duration_sec",
    )
    grouping_sets = [[*SLOT_KEYS, "model_name"], [*SLOT_KEYS, "item_id"]]
    aggregated_df = counted_df.groupingSets(
        grouping_sets, *SLOT_KEYS, "model_name", "item_id"
    ).agg(*moment_aggregates(), (grouping("item_id") == 1).alias("is_model"))

    def when_model_row(value: Column) -> Column:
        return when(col("is_model"), value)

    entry = when_model_row(struct(*ENTRY_FIELDS))
    if track == CURRENT:
        entries = array(
            min_by(entry, when_model_row(struct(-col("scores"), "model_name")))
        )
    else:
        entries = sort_array(collect_list(entry))
    slots_df = (
        with_statistics(aggregated_df)
        .groupBy(*SLOT_KEYS)
        .agg(
            entries.alias("entries"),
            count("item_id").cast("int").alias("test_set_size"),
        )
    )
    return build_evaluations(slots_df, track, col("entries"), panel)


class WindowStatistics:
    """Score statistics per window and model, updated as late scores arrive.

    Each row stores an on-time summary and an overall summary. Every refresh recomputes the overall
    summary from the on-time one, so late scores are never double counted.
    """

    def __init__(self, spark: SparkSession, schema: str):
        columns = (
            "track STRING, suite_id BIGINT, type STRING, test_set_from TIMESTAMP_NTZ, "
            f"model_name STRING, on_time {_SUMMARY_TYPE}, overall {_SUMMARY_TYPE}"
        )
        self.table = UpsertTable(
            spark, schema, "window_statistics", columns, WINDOW_KEY
        )
        self.table.create()

    def store_on_time(self, scores: DataFrame) -> None:
        """Upsert statistics for the scores that arrived before their evaluation was due."""
        on_time_df = _summarize_windows(
            scores.filter(~is_late_score(track_window())), "on_time"
        )
        self.table.upsert(on_time_df.withColumn("overall", col("on_time")), version=0)

    def merge_late(self, scores: DataFrame) -> DataFrame:
        """Merge the late rows of `scores` and return the changed groups with old and new statistics.

        `scores` must contain all late scores for the windows it affects. Stored windows outside
        that time range are not read.
        """
        late_df, window_bounds = materialize_and_measure(
            _summarize_windows(scores.filter(is_late_score(track_window())), "late"),
            extent("test_set_from"),
        )
        stored_df = self.table.read().filter(
            within_extent("test_set_from", window_bounds)
        )
        merged_summary = struct(
            (zeroifnull("on_time.scores") + col("late.scores")).alias("scores"),
            (zeroifnull("on_time.total") + col("late.total")).alias("total"),
            least("on_time.lowest", "late.lowest").alias("lowest"),
            greatest("on_time.highest", "late.highest").alias("highest"),
        )
        changed_df = materialize(
            late_df.join(stored_df, list(WINDOW_KEY), "left")
            .withColumnRenamed("overall", "before")
            .withColumn("overall", merged_summary)
            .filter(~col("overall").eqNullSafe(col("before")))
        )
        self.table.upsert(changed_df, version=zeroifnull("version") + 1)
        return changed_df.select(
            *WINDOW_KEY,
            zeroifnull("before.scores").alias("old_count"),
            mean_score(col("before.total"), col("before.scores")).alias("old_avg"),
            col("overall.scores").alias("new_count"),
            mean_score(col("overall.total"), col("overall.scores")).alias("new_avg"),
            from_hundredths(col("overall.lowest")).alias("new_min"),
            from_hundredths(col("overall.highest")).alias("new_max"),
        )


def _summarize_windows(scores: DataFrame, output_column: str) -> DataFrame:
    windowed_df = scores.filter(col("track").isin(*TRACK_NAMES)).withColumn(
        "test_set_from", window_start(col("item_time"), track_window())
    )
    summary = struct(
        *sum_aggregates(),
        F.min("points").alias("lowest"),
        F.max("points").alias("highest"),
    )
    return (
        counted_scores(windowed_df, *WINDOW_KEY)
        .groupBy(*WINDOW_KEY)
        .agg(summary.alias(output_column))
    )
