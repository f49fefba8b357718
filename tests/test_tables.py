"""Test catalog tables: IDs, clustering, replacement, upserts, exports and the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, parse_json, raise_error, udf, when

from scorekeep import operations
from scorekeep.model import CHALLENGE, CURRENT, TASK_TYPES
from scorekeep.session import (
    CHECKPOINT_DIR_KEY,
    make_scratch_path,
    get_shared_dir,
    make_unique_name,
)
from scorekeep.sources.exports import publish_export
from scorekeep.sources.files import FileSystemClient
from scorekeep.sources.inputs import MAX_LISTED_MODELS, collect_model_names, with_track
from scorekeep.sources.store import EvalStore
from scorekeep.sources.tables import UpsertTable, Table, create_schema, affected_files
from tests.support import evaluation, make_dataframe


def create_evals_df(spark, count, **overrides):
    rows = [
        evaluation(period=n, id=n, type=TASK_TYPES[n % 4]) | overrides
        for n in range(count)
    ]
    return make_dataframe(spark, CURRENT.table, rows).withColumn(
        "eval_json", parse_json("eval_json")
    )


def ids(table):
    return sorted(row.id for row in table.read().select("id").collect())


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.fixture
def table(spark, schema):
    table = EvalStore(spark, schema)[CURRENT]
    table.create()
    return table


def test_tables_store_variants_and_are_clustered_by_type(spark, table):
    table.append(create_evals_df(spark, 40).coalesce(1))
    table.replace(table.read())
    columns = {column.name: column for column in spark.catalog.listColumns(table.name)}
    assert columns["eval_json"].dataType == "variant"
    assert [name for name, column in columns.items() if column.isCluster] == ["type"]
    types = [row.type for row in table.read().select("type").collect()]
    assert types == sorted(types)


def test_repeated_append_duplicates_rows_with_higher_ids(spark, table):
    first_append = table.append(create_evals_df(spark, 30).repartition(4))
    initial_ids = ids(table)
    table.create()
    second_append = table.append(create_evals_df(spark, 30).repartition(3))
    assert (first_append.rows, second_append.rows) == (30, 30)
    assert len(set(ids(table))) == 60 and ids(table)[:30] == initial_ids
    assert second_append.after_id == first_append.last_id == initial_ids[-1]


def test_empty_append_preserves_last_id(spark, table):
    last_id = table.append(create_evals_df(spark, 3)).last_id
    empty_append = table.append(create_evals_df(spark, 3).filter("id < 0"))
    assert (empty_append.rows, empty_append.last_id) == (0, last_id)


def test_new_ids_exceed_existing_ids_when_high_water_mark_is_stale(spark, table):
    table.append(create_evals_df(spark, 2).coalesce(1))
    table.insert(create_evals_df(spark, 1, id=500))
    table.append(create_evals_df(spark, 1).coalesce(1))
    assert ids(table) == [1, 2, 500, 501]


def test_ids_of_deleted_rows_are_not_reused(spark, table):
    table.insert(create_evals_df(spark, 10))
    table.replace(table.read().filter("id < 2"))
    table.append(create_evals_df(spark, 1).coalesce(1))
    assert ids(table) == [0, 1, 10]


def test_append_rejects_nulls_and_writes_nothing(spark, table):
    with pytest.raises(PySparkException, match="test_set_size"):
        table.append(
            create_evals_df(spark, 3).union(
                create_evals_df(spark, 1, test_set_size=None)
            )
        )
    assert ids(table) == []


def test_task_retries_do_not_lose_or_duplicate_rows_or_ids(spark, table):
    @udf("int")
    def fail_once(size):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return size

    df = create_evals_df(spark, 40).repartition(4, "id")
    append_result = table.append(
        df.withColumn("test_set_size", fail_once("test_set_size"))
    )
    assert append_result.rows == len(set(ids(table))) == table.read().count() == 40
    assert append_result.last_id == ids(table)[-1]


def test_replace_preserves_undeclared_columns(spark, schema):
    store = EvalStore(spark, schema, extra_columns="note STRING")
    store.create()
    store[CURRENT].insert(create_evals_df(spark, 3).withColumn("note", lit("keep me")))
    table = EvalStore(spark, schema)[CURRENT]
    table.replace(table.read().filter("id > 0"))
    assert [row.note for row in table.read().collect()] == ["keep me"] * 2


@pytest.mark.parametrize("moves, rows_left", [(0, 10), (1, 10), (2, 4)])
def test_backup_can_be_dropped_after_interrupted_replace(
    spark, table, monkeypatch, moves, rows_left
):
    table.insert(create_evals_df(spark, 10))
    allowed_calls = iter(range(moves))
    original_point_to = Table._point_to

    def set_location_or_fail(target, location):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_point_to(target, location)

    monkeypatch.setattr(Table, "_point_to", set_location_or_fail)
    with pytest.raises(InterruptedError):
        table.replace(table.read().filter("id < 4"))
    (backup,) = table.backups()
    spark.sql(f"DROP TABLE {backup}")
    assert ids(table) == list(range(rows_left))


@pytest.mark.parametrize(
    "step, calls, takes_effect",
    [
        ("data_files", 0, False),
        ("write_text", 0, False),
        *(("move", n, True) for n in range(3)),
    ],
)
def test_interrupted_file_swap_is_atomic_and_loses_no_rows(
    spark, table, monkeypatch, step, calls, takes_effect
):
    table.insert(create_evals_df(spark, 10).repartition(2, "id"))
    allowed_calls = iter(range(calls))
    original_method = getattr(FileSystemClient, step)

    def call_or_fail(*args):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        return original_method(*args)

    files = [path.name for path in get_input_files(table.read())]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, step, call_or_fail)
        table.exchange(files, table.located(files).filter("id < 4").coalesce(1))
    spark.catalog.refreshTable(table.name)
    assert {row.id for row in spark.table(table.name).select("id").collect()} >= {
        0,
        1,
        2,
        3,
    }
    assert ids(table) == list(range(4 if takes_effect else 10)) and table.last_id() == 9


def test_file_swap_can_be_undone_once_without_losing_later_appends(spark, table):
    table.insert(create_evals_df(spark, 10).coalesce(1))
    files = [path.name for path in get_input_files(table.read())]
    table.exchange(files, table.located(files).filter("id < 4"))
    table.append(create_evals_df(spark, 1).coalesce(1))
    operations.undo(spark, table.schema, CURRENT.name)
    assert ids(table) == list(range(11))
    with pytest.raises(ValueError, match="no change"):
        table.undo()


def test_file_swap_handles_paths_that_need_escaping(spark, tmp_path):
    schema = create_schema(
        spark, make_unique_name("spaced"), str(tmp_path / "two words")
    )
    table = EvalStore(spark, schema)[CURRENT]
    table.create()
    table.insert(create_evals_df(spark, 10).coalesce(1))
    (files,) = table.located().agg(affected_files()).first()
    table.exchange(files, table.located(files).filter("id < 4"))
    assert ids(table) == [0, 1, 2, 3]


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.insert(create_evals_df(spark, 10))
    failing_expr = when(col("id") < 5, col("type")).otherwise(raise_error("disk full"))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(table.read().withColumn("type", failing_expr))
    assert ids(table) == list(range(10))
    assert table.backups() == []


def test_replace_keeps_a_backup_until_the_table_is_dropped(spark, table):
    table.insert(create_evals_df(spark, 10))
    files = get_input_files(table.read())
    table.replace(table.read().filter("id < 4"))
    files += get_input_files(table.read())
    (backup,) = table.backups()
    assert (table.read().count(), spark.table(backup).count()) == (4, 10)

    for _ in range(2):
        table.drop()
    assert spark.catalog.listTables(table.schema) == []
    assert not any(path.exists() for path in files)


def test_copy_preserves_ids_and_malformed_json(spark, schema):
    # The JSON is deliberately malformed.
    rows = [evaluation(id=7, eval_json='{"cut'), evaluation(id=9, eval_json=None)]
    store = EvalStore(spark, schema)
    store.copy_from(with_track(make_dataframe(spark, CURRENT.table, rows), CURRENT))
    copied_df = store[CURRENT].read().select("id", col("eval_json").cast("string"))
    assert dict(copied_df.collect()) == {7: '{"cut', 9: None}
    assert store[CHALLENGE].read().isEmpty()


def test_upsert_table_returns_latest_version_per_key(spark, schema):
    table = UpsertTable(spark, schema, "prices", "key INT, price INT", ["key"])
    table.create()
    for version, rows in [
        (0, [(1, 10), (2, 20)]),
        (1, [(2, 21), (3, 30)]),
        (1, [(2, 21)]),
    ]:
        table.upsert(spark.createDataFrame(rows, "key INT, price INT"), version)
    assert dict(table.read().drop("version").collect()) == {1: 10, 2: 21, 3: 30}
    table.compact()
    assert table.versions.read().count() == 3
    assert dict(spark.table(table.name).drop("version").collect()) == {
        1: 10,
        2: 21,
        3: 30,
    }


def test_export_replaces_previous_export_and_preserves_unrelated_files(
    spark, schema, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    table_name = f"{schema}.export"
    for rows in ([("A", 1), ("B", 2)], [("B", 3), ("C", 4)]):
        exported_df = publish_export(
            spark.createDataFrame(rows, "type STRING, n INT"),
            table_name,
            str(tmp_path),
            "type",
        )
        assert sorted(map(tuple, exported_df.collect())) == rows
    assert {path.parent.name for path in get_input_files(spark.table(table_name))} == {
        "type=B",
        "type=C",
    }
    assert unrelated_file.exists()


def test_interrupted_export_leaves_previous_export_readable(
    spark, schema, tmp_path, monkeypatch
):
    df = spark.createDataFrame([("A", 1)], "type STRING, n INT")
    table_name = f"{schema}.export"
    publish_export(df, table_name, str(tmp_path), "type")
    failing_recover = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", failing_recover)
    with pytest.raises(InterruptedError):
        publish_export(df.withColumn("n", lit(2)), table_name, str(tmp_path), "type")
    assert spark.table(table_name).collect() == [("A", 1)]


def test_export_does_not_overwrite_managed_table(spark, table, tmp_path):
    with pytest.raises(ValueError, match="not an export"):
        publish_export(create_evals_df(spark, 1), table.name, str(tmp_path), "type")


def test_oversized_model_list_is_rejected_instead_of_truncated(spark):
    candidates_df = spark.range(MAX_LISTED_MODELS + 1).selectExpr(
        "string(id) AS model_name"
    )
    with pytest.raises(ValueError, match="at most"):
        collect_model_names(candidates_df)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_shared_dir(spark)
    assert (
        shared_dir
        in make_scratch_path(spark, "test")
        != make_scratch_path(spark, "test")
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
