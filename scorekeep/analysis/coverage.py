"""Detect gaps and overlaps in the time coverage of stored evaluations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from scorekeep.functions.logic import null_as_false, all_not_null
from scorekeep.functions.numbers import quotient
from scorekeep.functions.rules import has_known_type
from scorekeep.functions.times import SECOND, in_units, micros, track_window
from scorekeep.model import SERIES_KEYS, SLOT_KEYS, TASK_TYPES
from scorekeep.operators.frames import spread
from scorekeep.operators.grid import generate_planned_periods
from scorekeep.operators.hot_keys import salted_join
from scorekeep.operators.series import with_previous_time
from scorekeep.operators.time_joins import range_join
from scorekeep.session import materialize

PERIOD_KEY = ("track", "suite_id", "test_set_from")


def find_missing_slots(evals: DataFrame, suites: DataFrame) -> DataFrame:
    """Find planned slots with no evaluation. `whole_period` flags periods missing all task types.

    The join runs at period granularity; only the missing task types are exploded into slots.
    """
    stored_periods = (
        evals.filter(has_known_type())
        .groupBy(*PERIOD_KEY)
        .agg(*[bool_or(col("type") == name).alias(name) for name in TASK_TYPES])
    )
    missing_types = array_compact(
        array(*[when(~null_as_false(col(name)), name) for name in TASK_TYPES])
    )
    return (
        generate_planned_periods(suites)
        .join(stored_periods, list(PERIOD_KEY), "left")
        .withColumn("whole_period", col(TASK_TYPES[0]).isNull())
        .withColumn("type", explode(missing_types))
        .withColumn("test_set_to", col("test_set_from") + track_window())
        .select("track", *SLOT_KEYS, "test_set_to", "whole_period")
    )


def find_period_gaps(evals: DataFrame) -> DataFrame:
    """Find consecutive periods of a suite that are not exactly one step apart.

    A gap that is a multiple of the step is an outage. Any other gap means a period is misaligned
    with the schedule.
    """
    periods = evals.filter(all_not_null("test_set_from")).select(*PERIOD_KEY).distinct()
    gap = col("test_set_from") - col("previous_from")
    step = track_window()
    return (
        with_previous_time(
            periods, ["suite_id", "track"], "test_set_from", "previous_from"
        )
        .filter(gap != step)
        .select(
            "track",
            "suite_id",
            "previous_from",
            col("test_set_from").alias("next_from"),
            in_units(gap, SECOND).alias("gap_seconds"),
            when(micros(gap) % micros(step) == 0, "outage")
            .otherwise("off_grid")
            .alias("kind"),
            quotient(micros(gap) - 1, micros(step)).alias("missed_periods"),
        )
    )


def find_overlapping_windows(evals: DataFrame) -> DataFrame:
    """Find pairs of rows in the same series whose time windows overlap but are not identical.

    Two windows overlap when the later one starts inside the earlier one. The range join runs on
    distinct windows, so duplicates of a slot are never compared with each other. Rows are then
    joined with salts on both sides to distribute heavily duplicated windows across tasks.
    """
    keys = ["track", *SERIES_KEYS]
    window_keys = [*keys, "test_set_from", "test_set_to"]
    has_valid_window = all_not_null("type") & (
        col("test_set_from") < col("test_set_to")
    )
    valid_evals = materialize(evals.filter(has_valid_window).select(*window_keys, "id"))
    windows = materialize(
        valid_evals.groupBy(*window_keys).agg(floor(sqrt(count("*"))).alias("lanes"))
    )

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.toDF(*keys, f"{side}_from", f"{side}_to", f"{side}_{df.columns[-1]}")

    overlaps = materialize(
        range_join(
            prefix_columns(windows, "late"),
            prefix_columns(windows, "early"),
            keys,
            at="late_from",
            start="early_from",
            end="early_to",
        ).filter("early_from < late_from OR early_to < late_to")
    )
    salted_keys = [
        *keys,
        "early_from",
        "early_to",
        "early_lane",
        "late_from",
        "late_to",
        "late_lane",
    ]

    def build_salted_side(side: str, other_side: str) -> DataFrame:
        join_keys = [*keys, f"{side}_from", f"{side}_to"]
        other_salts = explode(sequence(lit(0), col(f"{other_side}_lanes") - 1))
        return (
            salted_join(
                prefix_columns(valid_evals, side),
                overlaps,
                join_keys,
                spread_by=[f"{side}_id"],
            )
            .withColumn(f"{side}_lane", pmod(xxhash64(f"{side}_id"), f"{side}_lanes"))
            .withColumn(f"{other_side}_lane", other_salts)
            .transform(spread, *salted_keys)
        )

    pairs = build_salted_side("early", "late").join(
        build_salted_side("late", "early"), salted_keys
    )
    return pairs.select(
        "track",
        least("early_id", "late_id").alias("id_a"),
        greatest("early_id", "late_id").alias("id_b"),
        *SERIES_KEYS,
        col("late_from").alias("overlap_from"),
        least("early_to", "late_to").alias("overlap_to"),
    )
