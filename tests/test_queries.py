"""Test each built-in query against its reference SQL and on empty input."""

from collections import Counter

import pytest

from scorekeep.plans import discover_queries, loads, reports, load_query_sql
from tests.support import (
    assert_same_rows,
    evaluation,
    collect_rows,
    run_sql,
    normalize_json_columns,
    write_tables,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]

# These queries generate IDs, one per slot or per row, that the reference SQL cannot reproduce.
QUERIES_WITH_NEW_ID_PER_SLOT = {"load_challenge_evals", "rollup_challenge_scores"}
QUERIES_WITH_NEW_ID_PER_ROW = {
    "load_current_evals",
    "rollup_current_scores",
    "append_incoming_evals",
    "upsert_corrected_evals",
}


def drop_generated_ids(query_name, rows):
    if query_name in QUERIES_WITH_NEW_ID_PER_ROW:
        id_pairs = [(row.get("track"), row.pop("id")) for row in rows]
        assert all(row_id is not None for _, row_id in id_pairs)
        assert len(set(id_pairs)) == len(rows)
    elif query_name in QUERIES_WITH_NEW_ID_PER_SLOT:
        id_pairs = {
            (r.pop("id"), (r["suite_id"], r["type"], r["test_set_from"])) for r in rows
        }
        for values in zip(*id_pairs):
            assert None not in values and max(Counter(values).values()) == 1
    return rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = drop_generated_ids(name, collect_rows(QUERIES[name](spark, data_dir)))
    expected = run_sql(data_dir, load_query_sql(QUERIES[name]))
    assert expected
    assert_same_rows(normalize_json_columns(actual), normalize_json_columns(expected))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query", [reports.count_by_type, reports.size_by_type, reports.period_lookup]
)
def test_rows_are_sorted_by_type_nulls_first(spark, sample_dir, query):
    sort_keys = [
        (row.get("track"), row["type"] is not None, row["type"] or "")
        for row in collect_rows(query(spark, sample_dir))
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("query", [reports.preview_rows, reports.period_lookup])
def test_reports_preserve_extreme_json_numbers(spark, tmp_path, query):
    raw_json = f'{{"huge": 1e400, "long": {"7" * 45}}}'
    input_dir = write_tables(
        tmp_path, current_model_eval=[evaluation(id=1, eval_json=raw_json)]
    )
    assert [row.eval_json for row in query(spark, input_dir).collect()] == [raw_json]


def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path):
    lines = [
        {"line_id": n, "track": "current", "line_text": "\ufeff{}"} for n in range(2)
    ]
    actual = loads.ingest_eval_files(
        spark, write_tables(tmp_path, eval_lines=lines)
    ).collect()
    assert [(row.status, row.bad_line) for row in actual] == [
        ("quarantined", "\ufeff{}")
    ] * 2
