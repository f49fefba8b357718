"""Test streaming jobs one micro-batch at a time: timing, state, duplicates and batch replay."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, udf, xxhash64

from scorekeep.plans import load_query_sql, streams
from scorekeep.sources.inputs import SCHEMAS, InputTables
from scorekeep.sources.tables import Table
from scorekeep.streaming import feeds
from scorekeep.streaming.deliveries import DeliveryIngestJob, LatestWinnersJob
from scorekeep.streaming.feeds import FileFeed, make_heartbeat
from scorekeep.streaming.scores import (
    ChallengeWinnersJob,
    CompletePanelsJob,
    HourlyStatsJob,
)
from tests.support import (
    HOUR,
    MINUTE,
    START,
    assert_same_rows,
    make_candidate,
    make_dataframe,
    collect_rows,
    run_sql,
    score,
)

DUE_TIME = START + 6 * HOUR + 30 * MINUTE
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that publishes rows, restarts the job and reports its state row count."""

    def publish_and_process(job, rows, table_name="judge_scores"):
        feed = FileFeed(spark, str(tmp_path / "feed"), SCHEMAS[table_name])
        feed.publish(
            make_dataframe(spark, table_name, rows) if isinstance(rows, list) else rows
        )
        progress = feed.catch_up(job.writer, str(tmp_path / "progress")).lastProgress
        return sum(operator.numRowsTotal for operator in progress.stateOperators)

    return publish_and_process


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a function that sends rows and fails the job between write and checkpoint commit."""
    original_insert = Table.insert

    def insert_then_fail(table, df):
        original_insert(table, df)
        raise InterruptedError

    def send_and_crash(send, *args):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "insert", insert_then_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                send(*args)

    return send_and_crash


def test_winner_is_emitted_once_and_only_after_deadline(spark, schema, send):
    job = ChallengeWinnersJob(spark, schema)
    first_score = score(1, 3, model_name="early", scored_at=DUE_TIME)
    future_window_score = score(2, 4, item_time=START + 48 * HOUR, scored_at=DUE_TIME)
    send(job, [first_score, future_window_score])
    send(job, [first_score, score(3, 4, model_name="just-in-time", scored_at=DUE_TIME)])
    assert job.read().isEmpty()

    late_scores = [
        score(4, 5, scored_at=DUE_TIME + MICROSECOND),
        score(5, 5, scored_at=DUE_TIME + HOUR),
    ]
    assert send(job, late_scores) == 1
    (winner,) = job.read().collect()
    assert (winner.win_model, winner.scores, winner.models) == ("just-in-time", 2, 2)

    assert send(job, make_heartbeat(spark, "scored_at", START + 60 * HOUR)) == 0
    assert job.read().count() == 2


def test_out_of_order_tolerance_keeps_window_open_longer(spark, schema, send):
    job = ChallengeWinnersJob(spark, schema, disorder=HOUR)
    send(
        job,
        [score(1, 3), score(2, 3, track="current", scored_at=DUE_TIME + 30 * MINUTE)],
    )
    delayed_score = score(3, 4, model_name="delayed", scored_at=DUE_TIME - 30 * MINUTE)
    send(job, [delayed_score, score(4, None, scored_at=DUE_TIME + 2 * HOUR)])
    assert [row.win_model for row in job.read().collect()] == ["delayed"]


def test_open_window_state_does_not_grow_with_score_count(spark, schema, send):
    job = ChallengeWinnersJob(spark, schema)
    scores = [score(n, 3, scored_at=START + n * MINUTE) for n in range(300)]
    assert send(job, scores[:10]) == send(job, scores[5:]) == 2
    send(job, make_heartbeat(spark, "scored_at", DUE_TIME + HOUR))
    assert [row.scores for row in job.read().collect()] == [300]


def test_replay_scans_source_twice_regardless_of_batch_count(
    spark, awkward_dir, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    batches = []

    @udf("timestamp_ntz")
    def count_reads(timestamp):
        rows_read.add(1)
        return timestamp

    def build_writer(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(sorted(batch_df.collect()))
        )

    timestamps_df = (
        InputTables(spark, awkward_dir).table("judge_scores").select("scored_at")
    )
    monkeypatch.setattr(feeds, "MIN_STRETCHES", 7)
    feeds.replay(
        timestamps_df.withColumn("scored_at", count_reads("scored_at")),
        "scored_at",
        build_writer,
    )
    assert len(batches) == 7 and sum(batches, []) == sorted(timestamps_df.collect())
    assert rows_read.value == 2 * timestamps_df.count()


def test_panel_is_emitted_as_soon_as_it_is_complete(
    spark, schema, send, crash_after_writing
):
    candidates = [
        make_candidate("j0", is_judge=True),
        make_candidate("j1", is_judge=True),
        make_candidate("guest"),
    ]
    job = CompletePanelsJob(
        make_dataframe(spark, "candidate_models", candidates), schema
    )
    initial_scores = [
        score(1, 2),
        score(2, 5),
        score(3, 1, judge_name="guest"),
        score(4, 3, item_id=2),
    ]
    assert send(job, initial_scores) == 2
    assert job.read().isEmpty()

    deadline = START + 30 * MINUTE
    crash_after_writing(send, job, [score(5, 3, judge_name="j1", scored_at=deadline)])
    expected = [(2.5, 1.0, deadline)]
    assert [row[-3:] for row in job.read().collect()] == expected

    late_score = score(
        7, 3, item_id=2, judge_name="j1", scored_at=deadline + MICROSECOND
    )
    send(job, [score(6, 1, judge_name="j1", scored_at=deadline), late_score])
    assert send(job, make_heartbeat(spark, "scored_at", START + HOUR)) == 0
    assert [row[-3:] for row in job.read().collect()] == expected


@pytest.mark.parametrize(
    "job_class, table, key, query",
    [
        (HourlyStatsJob, "judge_scores", "score_id", streams.stream_hourly_stats),
        (
            DeliveryIngestJob,
            "incoming_evals",
            "delivery_id",
            streams.stream_append_evals,
        ),
        (
            LatestWinnersJob,
            "incoming_evals",
            "delivery_id",
            streams.stream_latest_winner,
        ),
    ],
)
def test_result_is_unaffected_by_arrival_order_duplicates_or_crash(
    spark, schema, awkward_dir, send, crash_after_writing, job_class, table, key, query
):
    input_df = InputTables(spark, awkward_dir).table(table)
    job = job_class(spark, schema)
    bucket = pmod(xxhash64(key), lit(3))
    send(job, input_df.filter(bucket != 0), table)
    crash_after_writing(send, job, input_df.filter(bucket != 1), table)
    send(job, input_df.filter(bucket == 1), table)
    assert_same_rows(
        collect_rows(job.read()), run_sql(awkward_dir, load_query_sql(query))
    )
