"""Check the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from scorekeep.jobs import deliveries, maintenance
from scorekeep.jobs.rollup import filter_due_scores, roll_up
from scorekeep.model import CHALLENGE, TRACKS
from scorekeep.operators.results import unpack
from scorekeep.plans import (
    checks,
    judging,
    loads,
    get_public_functions,
    rankings,
    reports,
)
from scorekeep.session import session_settings
from scorekeep.sources.inputs import InputTables, with_track
from scorekeep.sources.store import (
    LAST_ID_PROPERTY,
    EvalStore,
    EvalTable,
    create_scratch_store,
)
from tests.support import (
    HOUR,
    MINUTE,
    START,
    delivery,
    evaluation,
    make_dataframe,
    write_tables,
)

READ_ONLY_QUERIES = {
    name: query
    for module in (checks, judging, rankings, reports)
    for name, query in get_public_functions(module).items()
}


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's plan with automatic broadcasts disabled."""

    def get_formatted_plan(df):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_forced_broadcast_cross_join_single_partition_or_udf(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(READ_ONLY_QUERIES[name](spark, awkward_dir))
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|EvalPython|InPandas", plan
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (reports.count_by_type, {"type"}),
        (reports.count_by_date, {"test_set_from"}),
        (reports.size_by_type, {"type", "test_set_size"}),
        (checks.judge_panel_usage, {"eval_model"}),
        (judging.score_percentiles, {"score_id", "suite_id", "model_name", "score"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, plan_of, query, columns):
    assert get_scanned_columns(plan_of(query(spark, awkward_dir))) == columns


@pytest.mark.parametrize(
    "query, pushed",
    [
        (reports.period_lookup, "EqualTo(test_set_from,"),
        (rankings.model_leaderboard, "IsNotNull(type)"),
        (judging.winner_without_judge, "EqualTo(track,challenge)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_dir, plan_of, query, pushed):
    assert pushed in plan_of(query(spark, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        reports.first_period_types,
        reports.time_field_differences,
        judging.judge_agreement,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [checks.validate_result_rules, rankings.head_to_head, rankings.pooled_daily_stats],
)
def test_each_result_is_parsed_once(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert (
        0 < plan.count("from_json(") <= len(re.findall("ReadSchema: .*eval_json", plan))
    )


def test_reading_stored_winners_prunes_other_variant_fields(
    spark, schema, awkward_dir, plan_of
):
    store = EvalStore(spark, schema)
    store.copy_from(InputTables(spark, awkward_dir).evaluations())
    plan = plan_of(unpack(store[CHALLENGE].read()).select("win_model"))
    assert "ReadSchema: struct<eval_json:struct<0:binary>>" in plan


def test_scheduled_rollup_pushes_down_time_range(spark, awkward_dir, plan_of):
    scores_df = InputTables(spark, awkward_dir).table("judge_scores")
    plan = plan_of(filter_due_scores(scores_df, CHALLENGE, START, START + HOUR))
    assert "GreaterThanOrEqual(item_time," in plan and "LessThan(item_time," in plan


@pytest.mark.parametrize("track", TRACKS)
def test_rollup_scans_scores_once(spark, awkward_dir, plan_of, track):
    plan = plan_of(
        roll_up(InputTables(spark, awkward_dir).table("judge_scores"), track)
    )
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "job", [maintenance.quarantine_faulty, maintenance.repair_winners]
)
def test_repairs_rewrite_files_without_a_shuffle(
    spark, awkward_dir, plan_of, monkeypatch, job
):
    table = create_scratch_store(InputTables(spark, awkward_dir).evaluations())[
        CHALLENGE
    ]
    plans = []
    monkeypatch.setattr(table, "exchange", lambda files, df: plans.append(plan_of(df)))
    job(table)
    (plan,) = plans
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query, rows",
    [
        (checks.overlapping_windows, 2 * 600 * 200),
        (rankings.current_vs_challenger, 800),
        (rankings.latest_known_winner, 800),
    ],
)
def test_skewed_slot_is_spread_across_partitions_without_aqe(
    spark, tmp_path, query, rows
):
    def make_skewed_rows(track):
        starts = [START] * 600 + [START + MINUTE] * 200
        return [
            evaluation(track, id=n, test_set_from=start)
            for n, start in enumerate(starts)
        ]

    input_dir = write_tables(
        tmp_path, **{track.table: make_skewed_rows(track) for track in TRACKS}
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        partition_ids = (
            query(spark, input_dir)
            .withColumn("task", spark_partition_id())
            .toPandas()
            .task
        )
    assert (
        len(partition_ids) == rows and partition_ids.value_counts().max() < 0.3 * rows
    )


def test_upsert_does_not_broadcast_based_on_size_estimates(
    spark, awkward_dir, capsys, monkeypatch
):
    original_measure = deliveries.materialize_and_measure
    original_exchange = EvalTable.exchange
    monkeypatch.setattr(
        deliveries,
        "materialize_and_measure",
        lambda df, by: df.explain() or original_measure(df, by),
    )
    monkeypatch.setattr(
        EvalTable,
        "exchange",
        lambda table, files, df: df.explain() or original_exchange(table, files, df),
    )
    inputs = InputTables(spark, awkward_dir)
    store = create_scratch_store(inputs.evaluations())
    deliveries.upsert_deliveries(store, inputs.table("incoming_evals")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


@pytest.fixture
def id_floors(monkeypatch):
    """Record, for each last_id() call, the ID up to which file statistics let the scan skip rows."""
    lower_bounds = []
    original_last_id = EvalTable.last_id

    def spy_last_id(table):
        lower_bounds.append(int(table.noted(LAST_ID_PROPERTY) or 0))
        return original_last_id(table)

    monkeypatch.setattr(EvalTable, "last_id", spy_last_id)
    return lower_bounds


def test_upsert_avoids_extra_scans_for_ids_or_salts(spark, plan_of, id_floors):
    stored_rows = [evaluation(CHALLENGE, period, id=period) for period in range(10)]
    store = create_scratch_store(
        with_track(make_dataframe(spark, CHALLENGE.table, stored_rows), CHALLENGE)
    )
    incoming_df = make_dataframe(
        spark, "incoming_evals", [delivery(1, CHALLENGE, 8, test_set_size=1)]
    )
    plan = plan_of(
        deliveries.upsert_deliveries(store, incoming_df).where("track = 'challenge'")
    )
    assert id_floors == [8, 9]
    assert len(re.findall(r"ReadSchema: struct<id:", plan)) == 1


def test_upsert_matches_slots_without_reading_stored_results(
    spark, capsys, monkeypatch
):
    original_measure = deliveries.materialize_and_measure
    monkeypatch.setattr(
        deliveries,
        "materialize_and_measure",
        lambda df, by: df.explain("formatted") or original_measure(df, by),
    )
    stored_df = make_dataframe(spark, CHALLENGE.table, [evaluation(CHALLENGE, id=1)])
    incoming_df = make_dataframe(
        spark, "incoming_evals", [delivery(1, CHALLENGE, test_set_size=1)]
    )
    deliveries.upsert_deliveries(
        create_scratch_store(with_track(stored_df, CHALLENGE)), incoming_df
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<id:.*", capsys.readouterr().out)
    assert "created_at" in read_schema and "eval_json" not in read_schema


def test_upsert_report_shuffles_winner_instead_of_full_result(
    spark, awkward_dir, capsys
):
    loads.upsert_corrected_evals(spark, awkward_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert any("win_model" in columns for columns in shuffle_inputs)
    assert not any("eval_json" in columns for columns in shuffle_inputs)


def test_quarantine_avoids_extra_scan_for_ids(spark, id_floors):
    stored_rows = [evaluation(CHALLENGE, id=1, type=None), evaluation(CHALLENGE, id=9)]
    store = create_scratch_store(
        with_track(make_dataframe(spark, CHALLENGE.table, stored_rows), CHALLENGE)
    )
    assert maintenance.quarantine_faulty(store[CHALLENGE]).count() == 1
    assert id_floors == [9]
