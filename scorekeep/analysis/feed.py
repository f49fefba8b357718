"""Data quality reports on input feeds: missing, duplicate, invalid, late and corrected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from scorekeep.functions.logic import null_as_false, all_not_null
from scorekeep.functions.times import SECOND, in_units, track_window
from scorekeep.model import ANSWER_KEYS, SLOT_KEYS, TRACK_NAMES
from scorekeep.operators.results import unpack
from scorekeep.operators.scores import is_late_score, is_valid_score, deduplicate_scores
from scorekeep.sources.inputs import collect_judge_names

DELAY_PERCENTILES = (50, 90, 99)
QUANTILE_ACCURACY = 5000


def find_incomplete_judging(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find (answer, panel judge) pairs with no valid score and count their failed attempts."""
    pending_judges = [
        when(
            ~null_as_false(bool_or((col("judge_name") == judge) & is_valid_score())),
            judge,
        )
        for judge in collect_judge_names(candidates)
    ]
    missing_scores = (
        scores.groupBy(*ANSWER_KEYS)
        .agg(array(*pending_judges).cast("array<string>").alias("owing"))
        .select(*ANSWER_KEYS, explode("owing").alias("judge_name"))
        .filter(col("judge_name").isNotNull())
    )
    failed_attempts = (
        scores.filter(col("score").isNull() | ~is_valid_score())
        .groupBy(*ANSWER_KEYS, "judge_name")
        .agg(
            count_distinct("score_id").alias("attempts"),
            F.max("scored_at").alias("last_attempt_at"),
        )
    )
    return missing_scores.join(
        failed_attempts, [*ANSWER_KEYS, "judge_name"], "left"
    ).select(
        "track",
        "item_id",
        "item_time",
        "model_name",
        "judge_name",
        zeroifnull("attempts").alias("attempts"),
        "last_attempt_at",
    )


def summarize_feed_health(scores: DataFrame) -> DataFrame:
    """Count received rows, and distinct scores by quality issue, per track, day and judge."""
    keys = ["track", "item_date", "judge_name"]
    quality_flags = {
        "null_scores": col("score").isNull(),
        "out_of_range": ~is_valid_score(),
        "early_scores": col("scored_at") < col("item_time"),
        "late_scores": is_late_score(track_window()),
    }
    dated_scores = scores.withColumn("item_date", col("item_time").cast("date"))
    quality_counts = (
        deduplicate_scores(
            dated_scores.withColumns(quality_flags), "suite_id", *keys, *quality_flags
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("scores"),
            *[count_if(name).alias(name) for name in quality_flags],
            count_distinct("suite_id").alias("suites"),
        )
    )
    return (
        dated_scores.groupBy(*keys)
        .agg(count("*").alias("received_rows"))
        .join(quality_counts, keys)
    )


def compute_delay_quantiles(scores: DataFrame) -> DataFrame:
    """Compute each judge's scoring delay quantiles in seconds (relative rank error <= 1/5000)."""
    delay = in_units(col("scored_at") - col("item_time"), SECOND)
    probabilities = [percent / 100 for percent in DELAY_PERCENTILES]
    quantiles = percentile_approx("delay", probabilities, QUANTILE_ACCURACY)
    return (
        deduplicate_scores(
            scores.withColumn("delay", delay), "track", "judge_name", "delay"
        )
        .groupBy("track", "judge_name")
        .agg(
            count("*").alias("scores"),
            *[quantiles[i].alias(f"p{p}_sec") for i, p in enumerate(DELAY_PERCENTILES)],
            F.max("delay").alias("max_delay_sec"),
        )
    )


def find_corrected_slots(deliveries: DataFrame) -> DataFrame:
    """Find slots with multiple valid deliveries and flag whether the winner changed."""
    slot_keys = ["track", *SLOT_KEYS]
    valid_deliveries = deliveries.filter(
        col("track").isin(*TRACK_NAMES) & all_not_null(*deliveries.columns)
    )
    version = struct("received_at", "delivery_id", "win_model")
    first, last = F.min(version), F.max(version)
    return (
        unpack(valid_deliveries)
        .filter("readable")
        .select(*slot_keys, "received_at", "delivery_id", "win_model")
        .distinct()
        .groupBy(*slot_keys)
        .agg(
            count("*").alias("deliveries"),
            first["received_at"].alias("first_received_at"),
            last["received_at"].alias("last_received_at"),
            first["win_model"].alias("first_winner"),
            last["win_model"].alias("last_winner"),
        )
        .filter(col("deliveries") > 1)
        .withColumn(
            "winner_changed", ~col("first_winner").eqNullSafe(col("last_winner"))
        )
    )
