"""Test queries and commands on catalog tables, which store results as VARIANT rather than text."""

import json

import pytest
from pyspark.sql.functions import col, when

from scorekeep import operations
from scorekeep.cli import main
from scorekeep.jobs.intake import DeliveryIngest
from scorekeep.model import CHALLENGE, CURRENT, TRACKS
from scorekeep.operators.results import with_parsed_result
from scorekeep.plans import discover_queries, checks, load_query_sql, streams
from scorekeep.session import session_settings
from scorekeep.sources.inputs import SCHEMAS, InputTables
from scorekeep.sources.lines import write_lines
from scorekeep.sources.store import EvalStore
from scorekeep.sources.tables import create_scratch_schema
from tests import awkward
from tests.samples import load_samples
from tests.support import (
    HOUR,
    START,
    assert_same_rows,
    make_candidate,
    delivery,
    make_dataframe,
    collect_rows,
    run_sql,
    score,
    normalize_json_columns,
    write_tables,
)

QUERIES_READING_RESULTS = [
    "validate_row_rules",
    "validate_result_rules",
    "unknown_model_names",
    "result_shape_profile",
    "table_summary",
    "preview_rows",
    "period_lookup",
    "model_leaderboard",
    "head_to_head",
    "winner_streaks",
    "quality_speed_frontier",
    "pooled_daily_stats",
    "score_drop_alerts",
    "current_vs_challenger",
    "latest_known_winner",
    "export_flat_entries",
]


@pytest.fixture(scope="module")
def twins(spark, awkward_dir, tmp_path_factory):
    """Return a directory and a schema holding the same tables, with unparseable JSON set to null."""
    inputs = InputTables(spark, awkward_dir)
    schema = create_scratch_schema(spark)
    evals_df = with_parsed_result(inputs.evaluations())
    evals_df = evals_df.withColumn(
        "eval_json", when(col("result").isNotNull(), col("eval_json"))
    )
    EvalStore(spark, schema).copy_from(evals_df.drop("result"))
    inputs.table("candidate_models").write.saveAsTable(f"{schema}.candidate_models")
    rows_by_table = {
        track.table: collect_rows(
            evals_df.filter(col("track") == track.name).drop("result")
        )
        for track in TRACKS
    }
    return (
        write_tables(
            tmp_path_factory.mktemp("twin"), **awkward.tables(seed=1) | rows_by_table
        ),
        schema,
    )


@pytest.mark.parametrize("name", QUERIES_READING_RESULTS)
def test_variant_and_json_text_inputs_return_same_rows(spark, twins, name):
    (input_dir, schema), query = twins, discover_queries()[name]
    actual = collect_rows(query(spark, f"catalog:{schema}"))
    expected = run_sql(input_dir, load_query_sql(query))
    assert expected
    assert_same_rows(normalize_json_columns(actual), normalize_json_columns(expected))


def test_sample_tables_pass_validation_until_loaded_twice(spark, schema):
    def load_and_validate():
        report = load_samples(spark, schema).collect()
        return {
            (row.row_count, row.unique_times, row.row_count_ok, row.types_ok)
            for row in report
        }

    assert load_and_validate() == {(500, 125, True, True)}
    assert (
        checks.validate_row_rules(spark, f"catalog:{schema}")
        .filter("violations > 0")
        .isEmpty()
    )
    assert operations.quarantine(spark, schema).isEmpty()
    assert operations.repair_winners(spark, schema).isEmpty()
    assert operations.migrate_scale(spark, schema).isEmpty()

    assert load_and_validate() == {(1000, 125, False, False)}
    assert operations.deduplicate_slots(spark, schema).count() == 1000
    assert {
        row.total_rows for row in operations.summarize(spark, schema).collect()
    } == {500}


def test_cli_table_lifecycle(spark, schema, tmp_path, capsys):
    def count_rows(table_name):
        return spark.table(f"{schema}.{table_name}").count()

    input_dir = write_tables(
        tmp_path, incoming_evals=[delivery(1), delivery(2, period=9)]
    )
    main(["tables", "create", schema])
    load_samples(spark, schema, periods=3)
    main(["tables", "upsert", schema, input_dir])
    main(["tables", "append", schema, input_dir])
    main(["tables", "archive", schema, (START + HOUR).isoformat()])
    main(["tables", "compact", schema])
    main(["tables", "export", schema, str(tmp_path / "export")])
    assert (count_rows(CURRENT.table), count_rows(f"{CURRENT.table}_archive")) == (
        10,
        5,
    )
    assert (count_rows(CHALLENGE.table), count_rows("flat_entries")) == (8, 10 + 8 * 5)

    capsys.readouterr()
    main(["count_by_type", f"catalog:{schema}"])
    assert "|current  |MATCH  |4  |" in capsys.readouterr().out
    EvalStore(spark, schema).drop()
    assert not spark.catalog.tableExists(f"{schema}.{CURRENT.table}")


def test_drop_is_noop_for_missing_schema(spark):
    EvalStore(spark, "never_created").drop()
    assert not spark.catalog.databaseExists("never_created")


@pytest.mark.parametrize("operation", [operations.load, operations.roll_up])
def test_loads_report_stored_row_counts(spark, schema, awkward_dir, operation):
    reported_count = sum(
        row.row_count for row in operation(spark, schema, awkward_dir).collect()
    )
    assert reported_count == EvalStore(spark, schema).read().count() > 0


def test_model_names_can_be_repaired_after_backfill(spark, schema, awkward_dir):
    report = operations.backfill(spark, schema, awkward_dir).collect()
    assert (
        0
        < sum(row["count"] for row in report)
        == EvalStore(spark, schema).read().count()
    )
    assert not operations.repair_names(spark, schema, awkward_dir).isEmpty()
    assert operations.repair_names(spark, schema, awkward_dir).isEmpty()


def test_catch_up_defers_incomplete_days(spark, schema, tmp_path):
    incoming_rows = [delivery(1), delivery(2, received_at=START.replace(year=2999))]
    operations.catch_up(
        spark, schema, write_tables(tmp_path, incoming_evals=incoming_rows)
    )
    assert [
        row.delivery_id for row in DeliveryIngest(spark, schema).read().collect()
    ] == [1]
    assert spark.table(f"{schema}.{CURRENT.table}").count() == 1


def test_all_loaders_share_eval_tables_before_and_after_drop(
    spark, schema, tmp_path_factory
):
    store = EvalStore(spark, schema)

    def write_inputs(**tables):
        return write_tables(tmp_path_factory.mktemp("inputs"), **tables)

    def get_loaded_hours():
        rows = store[CURRENT].read().drop("eval_json").collect()
        assert (
            len({row.id for row in rows}) == len(rows)
            and len(store[CURRENT].column_names) == 9
        )
        return sorted(
            (row.test_set_from - START) // HOUR for row in rows if row.type == "MATCH"
        )

    operations.create(spark, schema)
    load_samples(spark, schema, periods=1)
    incoming_rows = [
        delivery(1, period=1),
        delivery(2, period=30),
        delivery(3, type=None),
    ]
    operations.catch_up(
        spark, schema, write_inputs(incoming_evals=incoming_rows), days_per_batch=2
    )
    incoming_rows.append(delivery(4, period=2))
    operations.catch_up(spark, schema, write_inputs(incoming_evals=incoming_rows))
    assert get_loaded_hours() == [0, 1, 2, 30]

    feed_dir, checkpoint_dir = (
        str(tmp_path_factory.mktemp(name) / name) for name in ("feed", "progress")
    )
    make_dataframe(
        spark, "incoming_evals", [*incoming_rows, delivery(5, period=3)]
    ).write.parquet(feed_dir)
    operations.stream_deliveries(spark, schema, feed_dir, checkpoint_dir)
    corrections = [delivery(6, period=1, test_set_size=7000), delivery(7, period=4)]
    operations.upsert(spark, schema, write_inputs(incoming_evals=corrections))
    scores = [score(1, 4, track="current", item_time=START + 5 * HOUR)]
    operations.roll_up(spark, schema, write_inputs(judge_scores=scores), panel="['j0']")
    assert get_loaded_hours() == [0, 1, 2, 3, 4, 5, 30]
    assert store.read().filter(col("eval_model") == "['j0']").count() == 1

    store.drop()
    operations.catch_up(
        spark, schema, write_inputs(incoming_evals=incoming_rows), days_per_batch=2
    )
    assert get_loaded_hours() == [1, 2, 30]
    assert sorted(
        row.delivery_id for row in DeliveryIngest(spark, schema).read().collect()
    ) == [1, 2, 3, 4]


def test_ltz_tables_without_suite_id_pass_checks_in_any_time_zone(spark, schema):
    source_schema = create_scratch_schema(spark)
    load_samples(spark, source_schema)
    timestamp_columns = ["test_set_from", "test_set_to", "created_at"]
    for table in EvalStore(spark, source_schema).tables:
        ltz_df = table.read().withColumns(
            {name: col(name).cast("timestamp") for name in timestamp_columns}
        )
        ltz_df.drop("suite_id").write.saveAsTable(f"{schema}.{table.short_name}")
    candidates_df = make_dataframe(
        spark, "candidate_models", [make_candidate(f"m{n}") for n in range(22)]
    )
    candidates_df.write.saveAsTable(f"{schema}.candidate_models")
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        for query in (checks.validate_grid_rules, checks.validate_row_rules):
            assert {
                row.violations for row in query(spark, f"catalog:{schema}").collect()
            } == {0}
        report_df = checks.validate_result_rules(spark, f"catalog:{schema}")
        assert report_df.filter("violations > 0").isEmpty()
        assert checks.missing_slots(spark, f"catalog:{schema}").isEmpty()


def test_ingest_loads_valid_json_lines_and_quarantines_invalid_ones(
    spark, schema, tmp_path
):
    timestamps = dict.fromkeys(
        ["test_set_from", "test_set_to", "created_at"], "2025-12-15T00:00:00Z"
    )
    record = {
        "suite_id": 1,
        "type": "MATCH",
        "eval_model": "[]",
        "test_set_size": 9,
        **timestamps,
    }
    json_lines = [json.dumps(record | {"eval_json": {}}), json.dumps(record)]
    lines_df = make_dataframe(
        spark,
        "eval_lines",
        [{"track": "current", "line_text": line} for line in json_lines],
    )
    write_lines(lines_df, str(tmp_path / "lines"))
    operations.ingest(spark, schema, str(tmp_path / "lines"))
    assert spark.table(f"{schema}.{CURRENT.table}").count() == 1
    assert [
        row.bad_line for row in spark.table(f"{schema}.bad_lines").collect()
    ] == json_lines[1:]


def test_stream_deliveries_writes_latest_winners(spark, schema, awkward_dir, tmp_path):
    feed_dir = str(tmp_path / "feed")
    checkpoint_dir = str(tmp_path / "progress")
    InputTables(spark, awkward_dir).table("incoming_evals").write.parquet(feed_dir)
    operations.stream_deliveries(spark, schema, feed_dir, checkpoint_dir)
    winners_df = spark.table(f"{schema}.latest_winners").drop("version")
    assert_same_rows(
        collect_rows(winners_df),
        run_sql(awkward_dir, load_query_sql(streams.stream_latest_winner)),
    )


def test_stream_scores_writes_all_output_tables(spark, schema, tmp_path):
    next_day = START + 24 * HOUR
    rows = [
        score(1, 4),
        score(2, 3, track="current", item_time=next_day, scored_at=next_day),
    ]
    feed_dir = str(tmp_path / "feed")
    checkpoint_dir = str(tmp_path / "progress")
    make_dataframe(spark, "judge_scores", rows).write.parquet(feed_dir)
    input_dir = write_tables(
        tmp_path, candidate_models=[make_candidate("j0", is_judge=True)]
    )
    operations.stream_scores(spark, schema, feed_dir, checkpoint_dir, input_dir)
    output_tables = ["hourly_stats", "challenge_winners", "panel_scores"]
    assert [spark.table(f"{schema}.{name}").count() for name in output_tables] == [
        1,
        1,
        2,
    ]


def test_catalog_inputs_return_only_declared_columns(spark, schema):
    EvalStore(spark, schema, extra_columns="note STRING").create()
    columns = InputTables(spark, f"catalog:{schema}").table(CURRENT.table).columns
    assert columns == [
        column.split()[0] for column in SCHEMAS[CURRENT.table].split(", ")
    ]
