"""Model comparisons based on stored challenge results.

Unless noted otherwise, functions rank the entries themselves and ignore the declared winner.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    posexplode,
    row_number,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from scorekeep.functions.logic import null_as_false, all_not_null
from scorekeep.functions.numbers import (
    fraction_sort_key,
    mean_score,
    to_hundredths,
    widen_to_decimal,
)
from scorekeep.model import SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.matchups import generate_matchups
from scorekeep.operators.ranking import get_latest_per_key
from scorekeep.operators.results import (
    unpack,
    get_valid_entries,
    with_model_ranking,
    with_ranking,
)
from scorekeep.operators.series import find_consecutive_runs

SIGNIFICANT_Z_SCORE = 1.96


def build_leaderboard(challenges: DataFrame) -> DataFrame:
    """Rank models by challenge win rate within each task type."""
    rank = col("index") + 1
    leaderboard_window = Window.partitionBy("type").orderBy(
        fraction_sort_key(col("wins"), col("contests")).desc(),
        desc("contests"),
        "model_name",
    )
    return (
        with_ranking(challenges.filter(all_not_null("type")))
        .select("type", posexplode("ranking").alias("index", "entry"))
        .groupBy("type", "entry.model_name")
        .agg(
            count("*").alias("contests"),
            count_if(rank == 1).alias("wins"),
            (count_if(rank == 1) / count("*")).alias("win_rate"),
            avg(rank).alias("mean_rank"),
            avg("entry.avg").alias("mean_avg"),
        )
        .withColumn("place", row_number().over(leaderboard_window))
    )


def head_to_head(challenges: DataFrame) -> DataFrame:
    """Compute head-to-head win counts and mean scores per task type and model pair."""
    rankings = with_model_ranking(challenges.filter(all_not_null("type"))).select(
        "type", "ranking"
    )
    a_sorts_first = col("a.model_name") < col("b.model_name")
    return (
        generate_matchups(rankings, "ranking")
        .groupBy(
            "type",
            least("a.model_name", "b.model_name").alias("model_a"),
            greatest("a.model_name", "b.model_name").alias("model_b"),
        )
        .agg(
            count("*").alias("meetings"),
            count_if(a_sorts_first).alias("a_wins"),
            count_if(~a_sorts_first).alias("b_wins"),
            avg(when(a_sorts_first, col("a.avg")).otherwise(col("b.avg"))).alias(
                "mean_avg_a"
            ),
            avg(when(a_sorts_first, col("b.avg")).otherwise(col("a.avg"))).alias(
                "mean_avg_b"
            ),
        )
    )


def compute_winner_margins(challenges: DataFrame) -> DataFrame:
    """Return the runner-up, winning margin, deciding criterion and z-score of each challenge."""
    winner = get("ranking", 0)
    runner_up = get("ranking", 1)
    decided_by = (
        when(winner["avg"] != runner_up["avg"], "avg")
        .when(~winner["std"].eqNullSafe(runner_up["std"]), "std")
        .when(
            ~winner["task_duration_sec"].eqNullSafe(runner_up["task_duration_sec"]),
            "duration",
        )
        .otherwise("position")
    )
    margin = winner["avg"] - runner_up["avg"]
    sample_size = when(col("test_set_size") > 0, col("test_set_size"))
    standard_error = sqrt(
        (winner["std"] * winner["std"] + runner_up["std"] * runner_up["std"])
        / sample_size
    )
    return (
        with_ranking(challenges)
        .filter(size("ranking") >= 2)
        .select(
            "id",
            runner_up["model_name"].alias("runner_up"),
            margin.alias("margin"),
            decided_by.alias("decided_by"),
            try_divide(margin, standard_error).alias("z_score"),
        )
        .withColumn("clear_win", null_as_false(col("z_score") > SIGNIFICANT_Z_SCORE))
    )


def winner_streaks(challenges: DataFrame, min_wins: int = 3) -> DataFrame:
    """Find streaks of at least `min_wins` declared wins across the challenges a model entered."""
    model_names = array_distinct(array_compact("entries.model_name"))
    parsed_challenges = unpack(
        challenges.filter(all_not_null(*SLOT_KEYS)), ["model_name"]
    ).select("id", *SLOT_KEYS, "win_model", model_names.alias("lineup"))
    outcomes = (
        get_latest_per_key(parsed_challenges, SLOT_KEYS, "id")
        .withColumn("model_name", explode("lineup"))
        .withColumn("won", col("model_name").eqNullSafe(col("win_model")))
    )
    return (
        find_consecutive_runs(
            outcomes, [*SERIES_KEYS, "model_name"], "test_set_from", "won"
        )
        .filter(col("won") & (col("length") >= min_wins))
        .select(
            *SERIES_KEYS,
            "model_name",
            col("first_time").alias("first_from"),
            col("last_time").alias("last_from"),
            col("length").alias("wins"),
            col("next_time").isNull().alias("ongoing"),
        )
    )


def quality_speed_frontier(challenges: DataFrame) -> DataFrame:
    """Return the models on the Pareto frontier of mean score and mean duration for each series.

    With models sorted by descending score, a model is on the frontier if no earlier model is
    faster and no equally fast model scores higher. This needs only one window pass over the means.
    """
    entries = get_valid_entries(
        challenges.filter(all_not_null("type")), ["task_duration_sec"], "bigint"
    )
    entry_count = col("entries")
    model_stats = (
        entries.filter(all_not_null("task_duration_sec"))
        .groupBy(*SERIES_KEYS, "model_name")
        .agg(
            count("*").alias("entries"),
            F.sum(to_hundredths(col("avg"))).alias("points"),
            F.sum(widen_to_decimal(col("task_duration_sec"))).alias("seconds"),
        )
        .withColumns(
            {
                "weakness": fraction_sort_key(-col("points"), entry_count),
                "slowness": fraction_sort_key(col("seconds"), entry_count),
            }
        )
    )
    sort_key = struct("slowness", "weakness")
    running_min = F.min(sort_key).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("weakness", "slowness")
    )
    return (
        model_stats.withColumn("unbeaten", sort_key == running_min)
        .filter("unbeaten")
        .select(
            *SERIES_KEYS,
            "model_name",
            "entries",
            mean_score(col("points"), entry_count).alias("mean_avg"),
            (col("seconds").cast("double") / entry_count).alias("mean_duration_sec"),
        )
    )
