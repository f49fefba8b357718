"""Item-level score analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from scorekeep.functions.numbers import (
    fraction_sort_key,
    from_hundredths,
    mean_score,
    widen_to_decimal,
)
from scorekeep.functions.text import lower_ascii
from scorekeep.model import CHALLENGE, LOW_SCORE_THRESHOLD
from scorekeep.operators.frames import group_without_partial_agg
from scorekeep.operators.matchups import generate_matchups
from scorekeep.operators.ranking import get_top_n_per_key
from scorekeep.operators.scores import counted_scores, sum_aggregates

PERCENTILES = (5, 25, 50, 75, 95)
UNKNOWN_SLICE = "unknown"


def compare_model_pairs(scores: DataFrame) -> DataFrame:
    """Compare each pair of challenge models on the items both answered, per task type.

    `t_value` is the paired t-statistic of the differences between their per-item means.
    """
    item_keys = ["item_id", "type"]
    challenge_scores = scores.filter(col("track") == CHALLENGE.name)
    model_totals = (
        counted_scores(challenge_scores, *item_keys, "model_name")
        .groupBy(*item_keys, "model_name")
        .agg(*sum_aggregates())
    )
    models_by_item = group_without_partial_agg(model_totals, *item_keys).agg(
        sort_array(collect_list(struct("model_name", "total", "scores"))).alias(
            "lineup"
        )
    )
    # Use a common denominator so equal differences give identical doubles and ties are exactly 0.
    a_count = widen_to_decimal(col("a.scores"))
    b_count = widen_to_decimal(col("b.scores"))
    diff_numerator = (
        widen_to_decimal(col("a.total")) * b_count
        - widen_to_decimal(col("b.total")) * a_count
    )
    paired_diffs = generate_matchups(models_by_item, "lineup").select(
        "type",
        col("a.model_name").alias("model_a"),
        col("b.model_name").alias("model_b"),
        mean_score(
            diff_numerator.cast("double"), (a_count * b_count).cast("double")
        ).alias("gap"),
    )
    diff, count = col("gap"), F.count("*")
    t_value = try_divide(avg(diff) * sqrt(count), stddev_samp(diff))
    return paired_diffs.groupBy("type", "model_a", "model_b").agg(
        count.alias("items"),
        count_if(diff > 0).alias("a_better"),
        count_if(diff == 0).alias("ties"),
        count_if(diff < 0).alias("b_better"),
        avg(diff).alias("mean_gap"),
        when(F.min(diff) < F.max(diff), t_value).alias("t_value"),
    )


def find_hardest_items(
    scores: DataFrame, items: DataFrame, limit: int = 10, min_models: int = 3
) -> DataFrame:
    """Return each suite's lowest-scoring items answered by at least `min_models` models.

    Prompts are joined last, so only the selected items take part in the join.
    """
    item_keys = ["suite_id", "item_id"]
    item_stats = (
        counted_scores(scores, *item_keys, "model_name")
        .groupBy(*item_keys)
        .agg(
            *sum_aggregates(),
            count_distinct("model_name").alias("models"),
            F.max("points").alias("best"),
        )
        .filter(col("models") >= min_models)
    )
    total, count = col("total"), col("scores")
    hardest_items = get_top_n_per_key(
        item_stats, ["suite_id"], [fraction_sort_key(total, count), "item_id"], limit
    )
    return hardest_items.join(
        items.select("item_id", "prompt"), "item_id", "left"
    ).select(
        "suite_id",
        "place",
        "item_id",
        "scores",
        "models",
        mean_score(total, count).alias("mean_score"),
        from_hundredths(col("best")).alias("best_score"),
        "prompt",
    )


def aggregate_scores_by_slice(scores: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate each model's scores by item language and channel. Null in either marks a subtotal.

    Each item belongs to exactly one slice, so item counts are additive and subtotals can be rolled
    up from the slice aggregates without a distinct count.
    """
    lang = lower_ascii(col("lang"))
    slice_totals = (
        counted_scores(scores, "item_id", "model_name")
        .groupBy("item_id", "model_name")
        .agg(
            *sum_aggregates(),
            count_if(col("points") < 100 * LOW_SCORE_THRESHOLD).alias("low"),
        )
        .join(items.select("item_id", lang.alias("lang"), "channel"), "item_id", "left")
        .fillna(UNKNOWN_SLICE, ["lang", "channel"])
        .groupBy("model_name", "lang", "channel")
        .agg(
            F.count("*").alias("items"),
            *[F.sum(name).alias(name) for name in ("scores", "total", "low")],
        )
    )
    grouping_sets = [["lang", "channel"], ["lang"], ["channel"], []]
    return slice_totals.groupingSets(
        [["model_name", *keys] for keys in grouping_sets],
        "model_name",
        "lang",
        "channel",
    ).agg(
        F.sum("scores").alias("scores"),
        F.sum("items").alias("items"),
        mean_score(F.sum("total"), F.sum("scores")).alias("mean_score"),
        (F.sum("low") / F.sum("scores")).alias("low_share"),
    )


def compute_score_percentiles(scores: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per suite and model.

    Scores have only 401 possible values, so each group uses a histogram of at most 401 rows.
    """
    group_keys = ["suite_id", "model_name"]
    histogram = (
        counted_scores(scores, *group_keys).groupBy(*group_keys, "points").count()
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("points")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(cumulative_window),
            "scores": F.sum("count").over(full_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("scores") * percent
        return from_hundredths(F.min(when(reaches_percentile, col("points")))).alias(
            f"p{percent:02}"
        )

    return cumulative_counts.groupBy(*group_keys, "scores").agg(
        *map(percentile, PERCENTILES)
    )
