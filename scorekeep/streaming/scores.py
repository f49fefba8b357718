"""Streaming jobs that process raw judge scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    col,
    count,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from scorekeep.functions.logic import null_as_false
from scorekeep.functions.numbers import from_hundredths, mean_score
from scorekeep.functions.times import creation_time, window_start
from scorekeep.model import ANSWER_KEYS, CHALLENGE, CURRENT, SLOT_KEYS, STATISTICS
from scorekeep.operators.frames import union_all
from scorekeep.operators.scores import (
    best_model,
    assign_test_sets,
    is_valid_score,
    merged_moment_aggregates,
    moment_aggregates,
    filter_valid_scores,
    with_points,
    with_statistics,
)
from scorekeep.sources.inputs import collect_judge_names
from scorekeep.sources.tables import UpsertTable, Table, held_with_extents
from scorekeep.streaming.deadlines import filter_by_deadline

PANEL_DEADLINE = timedelta(minutes=30)


class HourlyStatsJob:
    """Maintains hourly statistics for the serving models, accepting arbitrarily late scores.

    With unbounded lateness, a state store could never evict anything. The job therefore keeps its
    state in two tables: the processed scores and each hour's moments. A batch reads only its own
    time range from both, regardless of their size.
    """

    def __init__(self, spark: SparkSession, schema: str):
        columns = (
            "suite_id BIGINT, type STRING, test_set_from TIMESTAMP_NTZ, model_name STRING, "
            "scores BIGINT, avg DOUBLE, min DOUBLE, max DOUBLE, std DOUBLE, task_duration_sec INT, "
            "total BIGINT, squares BIGINT, lowest BIGINT, highest BIGINT"
        )
        self.table = UpsertTable(
            spark, schema, "hourly_stats", columns, [*SLOT_KEYS, "model_name"]
        )
        counted_columns = "score_id BIGINT, scored_at TIMESTAMP_NTZ, batch BIGINT"
        self.counted = Table(spark, schema, "counted_scores", counted_columns)
        self.table.create()
        self.counted.create()

    def writer(self, scores_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts statistics for the hours affected by each micro-batch."""
        valid_df = filter_valid_scores(assign_test_sets(scores_df, CURRENT)).select(
            "score_id", "scored_at", *self.table.keys, "points", "duration_sec"
        )
        return valid_df.writeStream.foreachBatch(self._count)

    def read(self) -> DataFrame:
        """Return the latest statistics for each hour and model."""
        metric_cols = ["scores", *STATISTICS, "task_duration_sec"]
        return self.table.read().select(*self.table.keys, *metric_cols)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and add its new scores to the statistics.

        Scores are checked only against earlier batches, so a retry finds the same new scores.
        """
        scores_df = batch_df.distinct()
        with held_with_extents(
            scores_df, "scored_at", "test_set_from"
        ) as range_filters:
            if range_filters:
                in_prior_batches = range_filters["scored_at"] & (
                    col("batch") < batch_id
                )
                new_scores_df = self.counted.missing(
                    scores_df, ["score_id"], in_prior_batches
                )
                self._add(new_scores_df, range_filters["test_set_from"], batch_id)
                self.counted.insert(scores_df.withColumn("batch", lit(batch_id)))

    def _add(self, scores_df: DataFrame, hour_filter: Column, batch_id: int) -> None:
        """Merge `scores_df` into the stored moments, skipping keys this batch already updated."""
        new_moments_df = scores_df.groupBy(*self.table.keys).agg(*moment_aggregates())
        needs_update = bool_or(col("version").isNull()) & ~null_as_false(
            F.max("version") == batch_id
        )
        merged_df = (
            union_all([new_moments_df, self.table.read().filter(hour_filter)])
            .groupBy(*self.table.keys)
            .agg(*merged_moment_aggregates(), needs_update.alias("is_due"))
        )
        self.table.upsert_batch(with_statistics(merged_df.filter("is_due")), batch_id)


class ChallengeWinnersJob:
    """Publishes each challenge's winner exactly once, based on the scores given by its deadline.

    The feed must be ordered by `scored_at`, with `disorder` as the allowed lateness.
    """

    def __init__(
        self, spark: SparkSession, schema: str, disorder: timedelta = timedelta(0)
    ):
        columns = (
            "suite_id BIGINT, type STRING, test_set_from TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, "
            "scores BIGINT, models BIGINT, win_model STRING, win_avg DOUBLE, win_std DOUBLE"
        )
        self.disorder = disorder
        self.table = Table(spark, schema, "challenge_winners", columns)
        self.table.create()

    def writer(self, scores_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a winner when a test set closes.

        State holds the per-model moments of open test sets, and recent score ids for deduplication.
        """
        test_set_start = window_start(col("item_time"), CHALLENGE.window)
        is_eligible = (col("track") == CHALLENGE.name) & is_valid_score()
        deadline = when(is_eligible, creation_time(test_set_start, CHALLENGE.window))
        on_time_df = filter_by_deadline(
            scores_df, "scored_at", deadline, self.disorder, unique_by="score_id"
        )
        points_df = with_points(on_time_df).withColumn("test_set_from", test_set_start)
        moments_df = points_df.groupBy(*SLOT_KEYS, "model_name", "closes_at").agg(
            *moment_aggregates()
        )
        return moments_df.writeStream.outputMode("append").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        """Return the winners published so far."""
        return self.table.read()

    def _publish(self, moments_df: DataFrame, batch_id: int) -> None:
        # All models in a test set share a deadline, so they are emitted in the same micro-batch.
        winner = best_model(["model_name", "avg", "std"])
        winners_df = (
            with_statistics(moments_df)
            .groupBy(*SLOT_KEYS)
            .agg(
                F.sum("scores").alias("scores"),
                count("*").alias("models"),
                winner["model_name"].alias("win_model"),
                winner["avg"].alias("win_avg"),
                winner["std"].alias("win_std"),
            )
            .withColumn(
                "created_at", creation_time(col("test_set_from"), CHALLENGE.window)
            )
        )
        self.table.insert_once(winners_df, SLOT_KEYS, time="test_set_from")


class CompletePanelsJob:
    """Appends an answer's panel score in the batch where the last panel judge's score arrives.

    The feed must be ordered by `scored_at`, then `score_id`.
    """

    def __init__(
        self, candidates: DataFrame, schema: str, deadline: timedelta = PANEL_DEADLINE
    ):
        columns = (
            "track STRING, item_id BIGINT, item_time TIMESTAMP_NTZ, model_name STRING, "
            "panel_score DOUBLE, spread DOUBLE, completed_at TIMESTAMP_NTZ"
        )
        self.panel = collect_judge_names(candidates)
        self.deadline = deadline
        self.table = Table(candidates.sparkSession, schema, "panel_scores", columns)
        self.table.create()

    def writer(self, scores_df: DataFrame) -> DataStreamWriter:
        """Return a writer that keeps each judge's first score per open answer in state.

        No deduplication is needed, because duplicates cannot change a minimum.
        """
        judge = col("judge_name")
        is_eligible = judge.isin(self.panel) & is_valid_score()
        deadline = when(is_eligible, col("item_time") + lit(self.deadline))
        score_struct = struct("scored_at", "score_id", "points")
        first_scores = [
            F.min(when(judge == name, score_struct)) for name in self.panel or [None]
        ]
        points = col("verdicts.points")
        total = aggregate(points, lit(0).cast("bigint"), lambda acc, x: acc + x)
        completed_df = (
            with_points(
                filter_by_deadline(scores_df, "scored_at", deadline, timedelta(0))
            )
            .groupBy(*ANSWER_KEYS, "closes_at")
            .agg(array_compact(array(*first_scores)).alias("verdicts"))
            .filter(size("verdicts") == len(self.panel))
            .select(
                *ANSWER_KEYS,
                mean_score(total, size(points)).alias("panel_score"),
                from_hundredths(array_max(points) - array_min(points)).alias("spread"),
                array_max("verdicts.scored_at").alias("completed_at"),
            )
        )
        return completed_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        """Return the panel scores published so far."""
        return self.table.read()

    def _publish(self, answers_df: DataFrame, batch_id: int) -> None:
        # Repartition, because Spark cannot cache a batch that retains its aggregation's sort order.
        self.table.insert_once(
            answers_df.repartition("item_id"), ANSWER_KEYS, time="completed_at"
        )
