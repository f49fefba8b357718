"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scorekeep.model import CREATION_DELAY, CURRENT, JUDGE_PANEL_TEXT
from scorekeep.sources.inputs import SCHEMAS

START = datetime(2025, 12, 15)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(4,2)": pa.decimal128(4, 2),
}


def make_arrow_table(name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, ARROW_TYPES[dtype]) for n, dtype in columns])
    )


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_dataframe(spark, name, rows):
    """Create a DataFrame from a list of dicts using the schema of input table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def normalize_json_columns(rows):
    for row in rows:
        if row.get("eval_json"):
            value = json.loads(row["eval_json"], parse_int=float)
            row["eval_json"] = json.dumps(value, sort_keys=True)
    return rows


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        round(value, 5) for value in values if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match in any order, comparing floats within `tolerance`."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                is_equal = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = actual_row[name] == value
            assert is_equal, f"{name} differs:\n{actual_row}\n{expected_row}"


def entry(name, avg=4.0, std=0.5, duration=100, **overrides):
    min_score, max_score = (
        (round(avg - 0.5, 2), round(avg + 0.25, 2)) if avg else (1.0, 5.0)
    )
    fields = {
        "model_name": name,
        "avg": avg,
        "min": min_score,
        "max": max_score,
        "std": std,
    }
    return fields | {"task_duration_sec": duration} | overrides


def make_result_json(entries, winner=None, **overrides):
    return json.dumps(
        {"win_model": winner or entries[0]["model_name"], "eval": entries, **overrides}
    )


def evaluation(track=CURRENT, period=0, **overrides):
    """Build a valid evaluation record with `overrides` applied."""
    start = START + period * track.window
    return {
        "suite_id": 1,
        "type": "MATCH",
        "eval_model": JUDGE_PANEL_TEXT,
        "test_set_from": start,
        "test_set_to": start + track.window,
        "test_set_size": 6000,
        "eval_json": make_result_json(
            [entry(f"m{position}") for position in range(track.lineup_size)]
        ),
        "created_at": start + track.window + CREATION_DELAY,
    } | overrides


def delivery(delivery_id, track=CURRENT, period=0, **overrides):
    payload = evaluation(track, period)
    envelope = {"delivery_id": delivery_id, "track": track.name}
    return payload | envelope | {"received_at": payload["created_at"]} | overrides


def score(score_id, value, **overrides):
    return {
        "score_id": score_id,
        "suite_id": 1,
        "track": "challenge",
        "type": "MATCH",
        "item_id": 1,
        "item_time": START,
        "model_name": "m0",
        "judge_name": "j0",
        "score": None if value is None else Decimal(str(value)),
        "duration_sec": 20,
        "scored_at": START + MINUTE,
    } | overrides


def make_candidate(name, is_judge=False):
    return {"model_name": name, "family": name[0], "is_judge": is_judge}
