"""Judge reliability metrics: agreement, drift, bias and influence on winners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from scorekeep.functions.logic import null_as_false
from scorekeep.functions.numbers import comoment, mean_score
from scorekeep.model import ANSWER_KEYS, CHALLENGE, SLOT_KEYS
from scorekeep.operators.frames import group_without_partial_agg, repartition_for_sort
from scorekeep.operators.matchups import generate_matchups
from scorekeep.operators.ranking import get_latest_per_key
from scorekeep.operators.scores import (
    best_model,
    counted_scores,
    assign_test_sets,
    merged_moment_aggregates,
    moment_aggregates,
    filter_valid_scores,
    with_statistics,
)

TYPED_ANSWER_KEY = (*ANSWER_KEYS, "type")
CLOSE_GAP_HUNDREDTHS = 50
UNKNOWN_FAMILY = "unknown"


def _get_latest_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each answer and judge."""
    latest_scores = get_latest_per_key(
        filter_valid_scores(scores),
        [*TYPED_ANSWER_KEY, "judge_name"],
        "scored_at",
        "score_id",
    )
    return latest_scores.select(*TYPED_ANSWER_KEY, "judge_name", "points")


def compute_judge_agreement(scores: DataFrame) -> DataFrame:
    """Compute agreement metrics per task type and judge pair over the answers both scored."""
    panels = group_without_partial_agg(
        _get_latest_valid_scores(scores), *TYPED_ANSWER_KEY
    ).agg(sort_array(collect_list(struct("judge_name", "points"))).alias("panel"))
    a = col("a.points")
    b = col("b.points")
    count = F.count("*")

    def scaled_covariance(x: Column, y: Column) -> Column:
        return comoment(count, F.sum(x * y), F.sum(x), F.sum(y)).cast("double")

    corr_denominator = sqrt(scaled_covariance(a, a) * scaled_covariance(b, b))
    return (
        generate_matchups(panels, "panel")
        .groupBy(
            "type",
            col("a.judge_name").alias("judge_a"),
            col("b.judge_name").alias("judge_b"),
        )
        .agg(
            count.alias("answers"),
            mean_score(F.sum(a), count).alias("mean_a"),
            mean_score(F.sum(b), count).alias("mean_b"),
            mean_score(F.sum(F.abs(a - b)), count).alias("mean_abs_gap"),
            (count_if(F.abs(a - b) <= CLOSE_GAP_HUNDREDTHS) / count).alias(
                "close_share"
            ),
            try_divide(scaled_covariance(a, b), corr_denominator).alias("correlation"),
        )
    )


def _with_peer_mean(scores: DataFrame) -> DataFrame:
    """Return the latest scores of multi-judge answers, with the peer mean as `peer_points`."""
    answer_window = Window.partitionBy(*TYPED_ANSWER_KEY)
    peer_total = F.sum("points").over(answer_window) - col("points")
    return (
        _get_latest_valid_scores(scores)
        .withColumn(
            "peer_points", try_divide(peer_total, F.count("*").over(answer_window) - 1)
        )
        .filter(col("peer_points").isNotNull())
    )


def compute_judge_drift(scores: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each judge's daily offset from the peer mean (`lead`) with a trailing baseline.

    Judges score the same answers, so a change in the offset reflects the judge, not the models.
    """
    judge_window = Window.partitionBy("judge_name").orderBy(unix_date("item_date"))
    baseline_window = judge_window.rangeBetween(-baseline_days, -1)
    return (
        _with_peer_mean(scores)
        .groupBy("judge_name", col("item_time").cast("date").alias("item_date"))
        .agg(
            F.count("*").alias("answers"),
            F.sum(col("points") - col("peer_points")).alias("total"),
        )
        .select(
            "judge_name",
            "item_date",
            "answers",
            mean_score(col("total"), col("answers")).alias("lead"),
            mean_score(
                F.sum("total").over(baseline_window),
                F.sum("answers").over(baseline_window),
            ).alias("usual_lead"),
        )
        .withColumn("drift", col("lead") - col("usual_lead"))
    )


def compute_family_bias(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare each judge's mean score with the other judges' mean, per model family."""
    points = col("points")
    model_totals = (
        _with_peer_mean(scores)
        .groupBy("judge_name", "model_name")
        .agg(
            F.count("*").alias("answers"),
            F.sum(points).alias("points"),
            F.sum("peer_points").alias("peer_points"),
        )
    )
    families = candidates.select("model_name", "family")
    judge_mean = mean_score(F.sum(points), F.sum("answers"))
    peer_mean = mean_score(F.sum("peer_points"), F.sum("answers"))
    return (
        model_totals.join(families, "model_name", "left")
        .join(families.toDF("judge_name", "judge_family"), "judge_name", "left")
        .groupBy(
            "judge_name", coalesce("family", lit(UNKNOWN_FAMILY)).alias("model_family")
        )
        .agg(
            null_as_false(bool_or(col("family") == col("judge_family"))).alias(
                "own_family"
            ),
            F.sum("answers").alias("answers"),
            judge_mean.alias("judge_mean"),
            peer_mean.alias("peer_mean"),
            (judge_mean - peer_mean).alias("bias"),
        )
    )


def compute_leave_one_judge_out_winners(scores: DataFrame) -> DataFrame:
    """Compute the winner of each challenge test set with and without each judge's scores.

    Scores are aggregated once into moments per model and judge, which are then merged for each
    excluded judge. A null `left_out` represents the full panel.
    """
    keys = [*SLOT_KEYS, "model_name", "judge_name"]
    judge_moments = (
        counted_scores(assign_test_sets(scores, CHALLENGE), *keys, "duration_sec")
        .groupBy(*keys)
        .agg(*moment_aggregates())
    )
    test_set_window = Window.partitionBy(*SLOT_KEYS)
    left_out = col("left_out")
    merged_moments = (
        repartition_for_sort(judge_moments, *SLOT_KEYS)
        .withColumn("judges", collect_set("judge_name").over(test_set_window))
        .withColumn(
            "left_out", explode(array_append("judges", lit(None).cast("string")))
        )
        .withColumn("counts", ~left_out.eqNullSafe(col("judge_name")))
        .groupBy(*SLOT_KEYS, "left_out", "model_name", "counts")
        .agg(*merged_moment_aggregates())
    )
    winners = (
        with_statistics(merged_moments)
        .groupBy(*SLOT_KEYS, "left_out")
        .agg(
            best_model(["model_name"], among=col("counts"))["model_name"].alias(
                "winner"
            )
        )
    )
    full_winner = F.max(when(left_out.isNull(), col("winner"))).over(test_set_window)
    return (
        winners.withColumn("full_winner", full_winner)
        .filter(left_out.isNotNull())
        .select(
            *SLOT_KEYS,
            "left_out",
            "full_winner",
            col("winner").alias("reduced_winner"),
            null_as_false(col("winner") != col("full_winner")).alias("changed"),
        )
    )
