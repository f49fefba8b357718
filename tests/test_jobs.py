"""Tests for batch job output, including reruns and recovery from interruptions."""

import json
from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql.functions import col, parse_json, variant_get, when

from scorekeep.analysis.coverage import find_missing_slots
from scorekeep.jobs import deliveries, loading, maintenance
from scorekeep.jobs.assemble import assemble
from scorekeep.jobs.intake import DeliveryBatch, BatchLoader, DeliveryIngest
from scorekeep.jobs.rollup import WINDOW_KEY, WindowStatistics, filter_due_scores
from scorekeep.model import CHALLENGE, CURRENT, SLOT_KEYS
from scorekeep.operators.results import result_text
from scorekeep.session import session_settings
from scorekeep.sources.files import FileSystemClient
from scorekeep.sources.inputs import InputTables, with_track
from scorekeep.sources.store import LAST_ID_PROPERTY, EvalStore, EvalTable
from scorekeep.sources.tables import create_scratch_schema
from tests.awkward import CANDIDATES, BASE_TIME
from tests.support import (
    HOUR,
    START,
    assert_same_rows,
    make_candidate,
    delivery,
    entry,
    evaluation,
    make_dataframe,
    make_result_json,
    collect_rows,
    score,
)


def repair_names(table, others=0):
    names = [*CANDIDATES, *(f"other-{i}" for i in range(others))]
    candidates_df = make_dataframe(
        table.spark, "candidate_models", [make_candidate(name) for name in names]
    )
    return maintenance.repair_model_names(table, candidates_df)


ARCHIVE_JOB = partial(maintenance.archive, before=BASE_TIME + 100 * HOUR)
CORRECTION_JOBS = [maintenance.repair_winners, maintenance.migrate_scale, repair_names]
REPAIR_JOBS = [
    maintenance.remove_repeats,
    maintenance.quarantine_faulty,
    *CORRECTION_JOBS,
]
MAINTENANCE_JOBS = [*REPAIR_JOBS, ARCHIVE_JOB]


def collect_evaluations(df):
    return collect_rows(df.withColumn("eval_json", result_text(df)))


def create_challenge_table(spark, schema, df, as_text):
    store = EvalStore(spark, schema, results_as_text=as_text)
    store.copy_from(with_track(df, CHALLENGE))
    return store[CHALLENGE]


def stop(*_):
    raise InterruptedError


@pytest.fixture
def awkward(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def test_loading_twice_duplicates_rows_and_fails_checks(spark, schema):
    results = [
        {
            "result_id": result_id,
            "suite_id": 1,
            "track": "current",
            "type": task_type,
            "test_set_from": START,
            "pos": 1,
            "test_set_size": 6000,
            "model_name": "m",
            **dict.fromkeys(["avg_score", "min_score", "max_score", "std_score"], 3.0),
            "task_duration_sec": 10,
            "reported_at": START,
        }
        for result_id, task_type in enumerate(
            ["EXTRACT", "MATCH", "COMPARE", "SUMMARY"]
        )
    ]
    suites = make_dataframe(
        spark, "eval_suites", [{"suite_id": 1, "start_time": START, "num_periods": 1}]
    )
    source = partial(assemble, make_dataframe(spark, "model_results", results))
    for row_count, should_pass in [(4, True), (8, False)]:
        report = loading.load_and_check(schema, source, suites)
        (checks,) = report.checks.collect()
        assert report.rows_loaded == {CURRENT: 4, CHALLENGE: 0}
        assert checks.row_count == row_count and checks.periods_ok
        assert checks.row_count_ok == checks.types_ok == should_pass


def test_backfill_fills_one_gap_per_row_and_is_idempotent(spark, schema, awkward):
    store = EvalStore(spark, schema)
    suites = awkward.table("eval_suites")
    store.copy_from(awkward.evaluations())
    gap_count = find_missing_slots(store.read(), suites).count()
    added_count = loading.backfill(
        store, awkward.table("model_results"), suites
    ).count()
    assert (
        0 < added_count == gap_count - find_missing_slots(store.read(), suites).count()
    )
    assert loading.backfill(store, awkward.table("model_results"), suites).isEmpty()


def test_append_reports_rejected_count(spark, schema):
    incoming = [
        delivery(1),
        delivery(1),
        delivery(2, CHALLENGE),
        delivery(3) | {"track": "shadow"},
        delivery(4, type=None),
        delivery(5, eval_json="pending"),
    ]
    store = EvalStore(spark, schema)
    report = deliveries.append_deliveries(
        store, make_dataframe(spark, "incoming_evals", incoming)
    )
    assert [result.rows for result in report.appended.values()] == [2, 1]
    assert report.rejected == 3


def test_reload_is_independent_of_existing_rows(spark, schema, awkward):
    store, snapshots = EvalStore(spark, schema), []
    for _ in range(2):
        deliveries.reload_from_deliveries(store, awkward.table("incoming_evals"))
        snapshots.append(collect_evaluations(store.read().drop("id")))
    assert_same_rows(*snapshots)


def test_upsert_is_idempotent(spark, schema, awkward):
    store = EvalStore(spark, schema)
    snapshots = []
    files = []
    store.copy_from(awkward.evaluations())
    for _ in range(2):
        merged = deliveries.upsert_deliveries(store, awkward.table("incoming_evals"))
        snapshots.append(collect_evaluations(store.read()))
        files.append(sorted(store.read().inputFiles()))
    assert_same_rows(*snapshots)
    assert files[0] == files[1]
    assert merged.filter("action = 'inserted'").isEmpty()


@pytest.mark.parametrize("as_text", [True, False])
@pytest.mark.parametrize("job", MAINTENANCE_JOBS)
def test_maintenance_rerun_is_noop(spark, schema, awkward, job, as_text):
    table = create_challenge_table(
        spark, schema, awkward.table(CHALLENGE.table), as_text
    )
    assert not job(table).isEmpty()
    files = table.read().inputFiles()
    assert job(table).isEmpty()
    assert sorted(table.read().inputFiles()) == sorted(files)


@pytest.mark.parametrize("job", MAINTENANCE_JOBS)
def test_duplicate_and_null_ids_do_not_affect_retained_rows(spark, awkward, job):
    df = awkward.table(CHALLENGE.table).repartition(3, "id")
    snapshots = []
    for id_expr in (col("id"), col("id") % 3):
        renumbered = df.withColumn("id", when(col("id") % 5 != 0, id_expr))
        table = create_challenge_table(
            spark, create_scratch_schema(spark), renumbered, as_text=False
        )
        job(table)
        retained_rows = collect_evaluations(table.read().drop("id"))
        snapshots.append(
            collect_rows(table.read().select(*SLOT_KEYS))
            if job is REPAIR_JOBS[0]
            else retained_rows
        )
    assert_same_rows(*snapshots)


def upsert_one(table):
    incoming = make_dataframe(
        table.spark, "incoming_evals", [delivery(1, CHALLENGE, test_set_size=1)]
    )
    deliveries.upsert_deliveries(EvalStore(table.spark, table.schema), incoming)


@pytest.mark.parametrize(
    "job", [*REPAIR_JOBS, partial(maintenance.archive, before=START + HOUR), upsert_one]
)
def test_jobs_rewrite_only_affected_files(spark, schema, job):
    valid_rows = [evaluation(CHALLENGE, period, id=period) for period in range(1, 30)]
    df = make_dataframe(spark, CHALLENGE.table, valid_rows).repartition(5, "id")
    table = create_challenge_table(spark, schema, df, as_text=True)
    unaffected_files = set(table.read().inputFiles())
    invalid_result = make_result_json(
        [entry("AVA.1", 0.5, min=0.4, max=0.6)], winner="nobody"
    )
    duplicates = [
        evaluation(CHALLENGE, id=row_id, eval_json=invalid_result)
        for row_id in (50, 51)
    ]
    table.insert(make_dataframe(spark, CHALLENGE.table, duplicates).coalesce(1))
    files_before = set(table.read().inputFiles())
    job(table)
    assert files_before & set(table.read().inputFiles()) == unaffected_files
    assert (
        table.read().filter("id < 50").count() == len(valid_rows)
        and table.backups() == []
    )


@pytest.mark.parametrize("job", CORRECTION_JOBS)
def test_corrections_update_only_reported_results(spark, schema, awkward, job):
    table = create_challenge_table(
        spark, schema, awkward.table(CHALLENGE.table), as_text=True
    )
    before = {row["id"]: row for row in collect_evaluations(table.read())}
    reported_ids = {row.id for row in job(table).collect()}
    after = {row["id"]: row for row in collect_evaluations(table.read())}
    assert after.keys() == before.keys()
    for row_id, row in before.items():
        changed_columns = {name for name in row if row[name] != after[row_id][name]}
        assert changed_columns == ({"eval_json"} if row_id in reported_ids else set())


@pytest.mark.parametrize("as_text", [True, False])
def test_corrections_preserve_unrelated_json_content(spark, schema, as_text):
    legacy_entry = {
        "model_name": "a",
        "avg": 0.57,
        "min": 0,
        "max": "n/a",
        "std": 0.05,
        "x": [{"avg": 0}],
    }
    payload = make_result_json(
        [legacy_entry, None, 7], winner="nobody", note={"text": "é", "n": 2**70}
    )
    df = make_dataframe(
        spark, CHALLENGE.table, [evaluation(CHALLENGE, id=1, eval_json=payload)]
    )
    table = create_challenge_table(spark, schema, df, as_text)
    maintenance.repair_winners(table)
    maintenance.migrate_scale(table)
    (stored,) = collect_evaluations(table.read())
    assert json.loads(stored["eval_json"]) == {
        "win_model": "a",
        "eval": [legacy_entry | {"avg": 3.28, "min": 1, "std": 0.2}, None, 7],
        "note": {"text": "é", "n": 2**70},
    }


def test_name_repair_normalizes_only_names_matching_a_candidate(spark, schema):
    def make_results(ava_name, bo_name):
        entries = [
            entry(ava_name, note="AVA-1"),
            None,
            "bo_2",
            entry("Stranger.1"),
            entry(bo_name),
        ]
        return [
            {"win_model": bo_name, "eval": entries},
            {"win_model": ava_name, "eval": "n/a"},
        ]

    payloads = map(json.dumps, make_results("AVA.1", " bo_2"))
    rows = [
        evaluation(CHALLENGE, id=n, eval_json=payload)
        for n, payload in enumerate(payloads)
    ]
    table = create_challenge_table(
        spark, schema, make_dataframe(spark, CHALLENGE.table, rows), as_text=False
    )
    assert repair_names(table, others=1001).count() == 3
    stored = [
        json.loads(row["eval_json"])
        for row in collect_evaluations(table.read().orderBy("id"))
    ]
    assert stored == make_results("ava-1", "bo-2")


@pytest.mark.parametrize(
    "job, target_of",
    [
        (maintenance.quarantine_faulty, maintenance.quarantine_of),
        (ARCHIVE_JOB, maintenance.archive_of),
    ],
)
def test_interrupted_move_resumes_without_duplicates(
    spark, schema, awkward, monkeypatch, job, target_of
):
    table = create_challenge_table(
        spark, schema, awkward.table(CHALLENGE.table), as_text=True
    )
    original = collect_evaluations(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EvalTable, "exchange", stop)
        job(table)
    assert_same_rows(collect_evaluations(table.read()), original)

    job(table)
    moved = target_of(table).read().select(*table.column_names)
    assert_same_rows(
        collect_evaluations(table.read()) + collect_evaluations(moved), original
    )


@pytest.mark.parametrize(
    "ids, noted, last_id",
    [([None, 9, 9], 0, 9), ([None], 0, 0), ([3], 20, 20), ([], 0, 0)],
)
def test_quarantined_ids_are_not_reused(spark, schema, ids, noted, last_id):
    invalid_rows = [evaluation(CHALLENGE, id=row_id, eval_json=None) for row_id in ids]
    table = create_challenge_table(
        spark,
        schema,
        make_dataframe(spark, CHALLENGE.table, invalid_rows),
        as_text=True,
    )
    table.note({LAST_ID_PROPERTY: noted})
    assert Counter(
        row.id for row in maintenance.quarantine_faulty(table).collect()
    ) == Counter(ids)
    assert table.read().isEmpty() and table.last_id() == last_id


def test_compaction_preserves_rows_and_writes_non_overlapping_files(
    spark, schema, awkward
):
    df = awkward.table(CHALLENGE.table).repartition(12, "id")
    table = create_challenge_table(spark, schema, df, as_text=False)
    original = collect_evaluations(table.read())
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report = {row.type: row for row in maintenance.compact(table).collect()}
    assert_same_rows(collect_evaluations(table.read()), original)
    assert {task_type: row.rows for task_type, row in report.items()} == Counter(
        r["type"] for r in original
    )
    assert report["SUMMARY"].files_before == 12 and report["SUMMARY"].files_after <= 2

    sorted_df = (
        table.read()
        .orderBy("type", "test_set_from", "id")
        .select("_metadata.file_path")
    )
    file_runs = [path for path, _ in groupby(sorted_df.collect())]
    assert len(file_runs) == len(set(file_runs)) > 1


def test_batch_load_resumes_from_last_checkpoint(spark, schema):
    rows = [
        delivery(n, period=12 * n, type="MATCH" if n % 3 else None) for n in range(8)
    ]
    incoming = make_dataframe(spark, "incoming_evals", rows * 2)
    days = [date(2025, 12, 15) + timedelta(days=n) for n in range(4)]

    def interrupt_second_batch(batch):
        if batch.first_day == days[1]:
            stop()

    with pytest.raises(InterruptedError):
        BatchLoader(spark, schema).run(incoming, before_noting=interrupt_second_batch)
    loader = BatchLoader(spark, schema)
    assert loader.intake.read().count() == 4
    assert loader.run(incoming, days_per_batch=2) == [
        DeliveryBatch(*days[1:3]),
        DeliveryBatch(days[3], days[3]),
    ]
    assert loader.run(incoming) == []

    ingested_rows = loader.intake.read().select("delivery_id", "id").collect()
    assert sorted(row.delivery_id for row in ingested_rows) == list(range(8))
    assert len({row.id for row in ingested_rows} - {None}) == 5


@pytest.mark.parametrize("stop_at", [f"{CHALLENGE.table}/", "_receipts/"])
def test_ingest_recovers_partially_committed_batch(spark, schema, monkeypatch, stop_at):
    original_move = FileSystemClient.move

    def move_or_interrupt(fs, source, target):
        return stop() if stop_at in target else original_move(fs, source, target)

    rows = [delivery(1), delivery(2, CHALLENGE), delivery(3, type=None)]
    incoming = make_dataframe(spark, "incoming_evals", rows)
    ingest = DeliveryIngest(spark, schema)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "move", move_or_interrupt)
        ingest.take(incoming)
    ingest.take(incoming)
    assert Counter(row.delivery_id for row in ingest.read().collect()) == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert ingest.store.read().count() == 2


@pytest.mark.parametrize(
    "track, since, until, hours",
    [
        (CURRENT, 1.5, 2.5, [0]),
        (CURRENT, 1.6, 3.6, [1, 2]),
        (CHALLENGE, 1, 6.5, []),
        (CHALLENGE, 6.5, 7, [0, 1, 2, 3, 4, 5]),
    ],
)
def test_filter_due_scores_returns_complete_windows(spark, track, since, until, hours):
    rows = [score(hour, 3, item_time=START + hour * HOUR) for hour in range(-1, 8)]
    scores = make_dataframe(spark, "judge_scores", rows)
    due_scores = filter_due_scores(
        scores, track, START + since * HOUR, START + until * HOUR
    )
    assert sorted(row.score_id for row in due_scores.collect()) == hours


def test_late_score_merge_is_idempotent(spark, schema):
    deadline = START + 6.5 * HOUR
    rows = [
        score(1, 4, scored_at=deadline),
        score(2, 3, model_name="punctual"),
        score(3, 2, scored_at=deadline + timedelta(microseconds=1)),
        score(4, 5, model_name="newcomer", scored_at=deadline + HOUR),
    ]
    extended_rows = [*rows, score(5, 1, scored_at=deadline + 2 * HOUR)]
    statistics = WindowStatistics(spark, schema)

    def merge(rows):
        changes = statistics.merge_late(
            make_dataframe(spark, "judge_scores", rows)
        ).collect()
        return {row.model_name: (row.old_count, row.new_count) for row in changes}

    statistics.store_on_time(make_dataframe(spark, "judge_scores", rows))
    assert merge(rows) == {"m0": (1, 2), "newcomer": (0, 1)}
    assert merge(rows) == {}
    assert merge(extended_rows) == {"m0": (2, 3)}
    stored = statistics.table.read().select(WINDOW_KEY[-1], "overall").collect()
    assert {name: tuple(summary) for name, summary in stored} == {
        "m0": (3, 700, 100, 400),
        "punctual": (1, 300, 300, 300),
        "newcomer": (1, 500, 500, 500),
    }


def test_upsert_updates_all_matching_rows_with_latest_valid_delivery(spark, schema):
    def make_payload(winner):
        return make_result_json([entry(winner)])

    stored = [evaluation(id=3), evaluation(id=4), evaluation(id=5, type=None)]
    incoming = [
        delivery(1, eval_json=make_payload("older")),
        delivery(2, eval_json=make_payload("newer")),
        delivery(3, eval_json="pending"),
        delivery(4, period=1, eval_json=make_payload("fresh")),
    ]
    store = EvalStore(spark, schema)
    store.copy_from(with_track(make_dataframe(spark, CURRENT.table, stored), CURRENT))
    merged = deliveries.upsert_deliveries(
        store, make_dataframe(spark, "incoming_evals", incoming)
    )
    winner = variant_get("eval_json", "$.win_model", "string")
    assert [
        tuple(row) for row in merged.orderBy("id").select("action", winner).collect()
    ] == [
        ("updated", "newer"),
        ("updated", "newer"),
        ("kept", "m0"),
        ("inserted", "fresh"),
    ]


def test_upsert_labels_rows_with_null_and_duplicate_ids_across_files(spark, schema):
    store = EvalStore(spark, schema)
    for stored in (
        [evaluation(id=row_id) for row_id in (None, 1, 1, 2)],
        [evaluation(id=row_id, test_set_size=7) for row_id in (2, 3)],
        [
            evaluation(period=1, id=1),
            evaluation(period=1, id=None),
            evaluation(id=9, type=None),
        ],
    ):
        store.copy_from(
            with_track(
                make_dataframe(spark, CURRENT.table, stored).coalesce(1), CURRENT
            )
        )

    def upsert(*incoming):
        merged = deliveries.upsert_deliveries(
            store, make_dataframe(spark, "incoming_evals", list(incoming))
        )
        rows = merged.select("id", "action", "test_set_size").collect()
        return Counter(
            ("new" if (row_id or 0) > 9 else row_id, *rest) for row_id, *rest in rows
        )

    incoming = [delivery(1, test_set_size=7), delivery(2, period=2)]
    updated = [(row_id, "updated", 7) for row_id in (None, 1, 1, 2, 2, 3)]
    unchanged = [(row_id, "kept", 6000) for row_id in (1, None, 9)]
    assert upsert(*incoming) == Counter(
        [*updated, *unchanged, ("new", "inserted", 6000)]
    )
    assert upsert(*incoming) == Counter(
        [*updated, *unchanged, ("new", "updated", 6000)]
    )
    assert [action for _, action, _ in upsert().elements()] == ["kept"] * 10


@pytest.mark.parametrize("as_text", [True, False])
@pytest.mark.parametrize("size", [6000, 7])
def test_upsert_persists_result_only_changes(spark, schema, as_text, size):
    store = EvalStore(spark, schema, results_as_text=as_text)
    for periods in ([0, 1], [2], [3]):
        stored = make_dataframe(
            spark, CURRENT.table, [evaluation(period=n, id=n) for n in periods]
        )
        parsed = stored.withColumn("eval_json", parse_json("eval_json"))
        store.copy_from(with_track(parsed.coalesce(1), CURRENT))
    table = store[CURRENT]
    corrected_json = make_result_json([entry("other")])
    files_before = dict(table.located().select("id", "_file").collect())
    incoming = [
        delivery(0, period=0, test_set_size=size),
        *(delivery(n, period=n, eval_json=corrected_json) for n in (1, 2)),
        delivery(3, period=3),
    ]
    merged = deliveries.upsert_deliveries(
        store, make_dataframe(spark, "incoming_evals", incoming)
    )
    results = [
        json.loads(row["eval_json"])
        for row in collect_evaluations(merged.orderBy("id"))
    ]
    assert [result["win_model"] for result in results] == ["m0", "other", "other", "m0"]
    files_after = dict(table.located().select("id", "_file").collect())
    assert [
        row_id for row_id in files_before if files_before[row_id] == files_after[row_id]
    ] == [3]
