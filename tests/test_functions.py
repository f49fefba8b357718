"""Tests for column expressions using hand-written cases and exact arithmetic."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from math import isqrt

import pytest
from pyspark.sql.functions import col, desc, lit, struct, to_json

from scorekeep.functions import json_values, numbers, results, times
from scorekeep.functions.draws import draw_integer
from scorekeep.model import ENTRY_FIELDS
from scorekeep.operators.results import unpack, with_strict_json
from scorekeep.operators.sampling import with_distinct_samples
from scorekeep.session import session_settings
from tests.support import entry, make_result_json


def evaluate_on_json(spark, texts, expression):
    df = spark.createDataFrame(list(enumerate(texts)), "n INT, text STRING")
    parsed_df = with_strict_json(df, "text", "value").orderBy("n")
    return [row[0] for row in parsed_df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize(
    "entries, expected",
    [
        ([("a", 4.1, 0.3, 50), ("b", 4.2, 0.7, 300)], "b"),
        ([("a", 4.2, 0.5, 10), ("b", 4.2, 0.4, 300)], "b"),
        ([("a", 4.2, 0.4, 30), ("b", 4.2, 0.4, 20)], "b"),
        ([("b", 4.2, 0.4, 20), ("a", 4.2, 0.4, 20)], "b"),
        ([("a", 3.0, 0.2, 10)], "a"),
        ([("a", None, 0.1, 1), ("b", 3.0, 0.8, 300)], "b"),
        ([("a", None, 0.1, 1)], None),
        ([("a", 4.2, None, 10), ("b", 4.2, 0.8, 300)], "b"),
        ([("a", 4.2, 0.4, None), ("b", 4.2, 0.4, 300)], "b"),
        ([("a", 0.9, 0.05, 35), ("b", 0.9, 0.04, 125), ("c", 0.89, 0.05, 300)], "b"),
    ],
)
def test_winner_rule(spark, entries, expected):
    text = make_result_json([entry(*fields) for fields in entries])
    df = unpack(
        spark.createDataFrame([(text,)], "eval_json STRING"), results.RANKING_FIELDS
    )
    assert df.select(results.winner(col("entries"))).first()[0] == expected


def test_strict_json_accepts_only_one_complete_value(spark):
    valid = ["{}", " [1] ", "null", '"x"', '{"a": {"a": 1}}\n']
    # Deliberately malformed test input.
    invalid = [
        None,
        "",
        "{} x",
        "{}}",
        "1,2",
        "1]",
        "[1,]",
        "NaN",
        "{'a': 1}",
        '{"a": 1, "a": 2}',
    ]
    outcomes = evaluate_on_json(spark, valid + invalid, lambda value: value.isNotNull())
    assert outcomes == [True] * len(valid) + [False] * len(invalid)


def test_near_standard_json_unpacks_identically_as_string_and_variant(spark):
    standard = make_result_json([entry("a", 4.25), entry("b", 3.0, std=0)])
    # Deliberately corrupted test input: delete, duplicate or insert a character at every position.
    texts = {standard[:i] + standard[i + 1 :] for i in range(len(standard))}
    texts |= {standard[:i] + standard[i - 1 :] for i in range(1, len(standard) + 1)}
    for char in '"\\017.-e,]} é\n':
        texts |= {standard[:i] + char + standard[i:] for i in range(len(standard) + 1)}
    texts |= {
        standard.replace('"min"', '"avg"'),
        standard.replace('"a"', "7"),
        standard.replace(" ", ""),
    }
    df = spark.createDataFrame(
        [(text, text) for text in texts], "text STRING, eval_json STRING"
    )
    assert (
        100
        < df.filter(results.has_standard_layout(col("text"))).count()
        < len(texts) / 2
    )

    def collect_unpacked(evals):
        unpacked_df = unpack(evals, ENTRY_FIELDS, duration_type="int")
        return {row.text: row for row in unpacked_df.drop("eval_json").collect()}

    assert collect_unpacked(df) == collect_unpacked(
        with_strict_json(df, "text", "eval_json")
    )


def test_json_getters_do_not_coerce_types(spark):
    cases = {
        '"3.5"': ("string", "3.5", None, None),
        '"NaN"': ("string", "NaN", None, None),
        "3.5": ("number", None, 3.5, None),
        "35": ("number", None, 35.0, 35),
        "35.0": ("number", None, 35.0, None),
        "1e2": ("number", None, 100.0, None),
        "2147483648": ("number", None, 2147483648.0, None),
        "true": ("boolean", None, None, None),
        "null": ("null", None, None, None),
        "[1]": ("array", None, None, None),
        "{}": ("object", None, None, None),
    }

    def apply_getters(value):
        return struct(
            json_values.kind_of(value),
            json_values.string_at(value, "$"),
            json_values.number_at(value, "$"),
            json_values.integer_at(value, "$", "int"),
        )

    assert [
        tuple(row) for row in evaluate_on_json(spark, list(cases), apply_getters)
    ] == list(cases.values())


def test_with_member_preserves_other_members(spark):
    other_members = {
        "big": 12345678901234567890,
        "deep": {"list": [1.25, None, "é"]},
        "none": None,
    }
    texts = [json.dumps(other_members), json.dumps(other_members | {"key": 1})]
    new_value = lit("new").cast("variant")
    updated = evaluate_on_json(
        spark, texts, lambda v: to_json(json_values.with_member(v, "key", new_value))
    )
    assert [json.loads(text) for text in updated] == [
        other_members | {"key": "new"}
    ] * 2


def test_rounded_statistics_are_exact_for_trillions_of_scores(spark):
    rng = random.Random(0)
    groups = [[100, 101], [100, 103], [500], [100, 500]]
    groups += [rng.choices(range(100, 501), k=rng.randint(1, 6)) for _ in range(300)]
    moments = [
        (
            len(group) * copies,
            sum(group) * copies,
            sum(value**2 for value in group) * copies,
        )
        for group in groups
        for copies in (1, numbers.SMALL_COUNT // len(group), 10**12)
    ]
    n, total, sum_squares = map(col, ["n", "total", "squares"])
    df = spark.createDataFrame(
        moments, "n BIGINT, total BIGINT, squares BIGINT"
    ).select(
        "*",
        numbers.rounded_mean(total, n),
        numbers.rounded_deviation(total, sum_squares, n),
    )
    for n, total, sum_squares, mean, stddev in df.collect():
        assert mean == int(Fraction(total, n) + Fraction(1, 2))
        assert stddev == (isqrt(4 * (n * sum_squares - total**2)) + n) // (2 * n)


def test_to_hundredths_rounds_half_up(spark):
    thousandths = spark.range(1000, 5001)
    rows = thousandths.select("id", numbers.to_hundredths(col("id") / 1000)).collect()
    assert all(hundredths == (number + 5) // 10 for number, hundredths in rows)


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    scale = 10**11
    pairs = [
        (3 * scale + 1, scale),
        (3 * scale + 4, scale + 1),
        (1, 3),
        (2, 6),
        (-1, 2),
        (-3, 2),
        (-6, 5),
    ]
    assert pairs[0][0] / pairs[0][1] == pairs[1][0] / pairs[1][1]
    df = spark.createDataFrame(pairs, "top BIGINT, bottom BIGINT")
    sorted_df = df.orderBy(
        numbers.fraction_sort_key(col("top"), col("bottom")), desc("top")
    )
    expected = sorted(pairs, key=lambda pair: (Fraction(*pair), -pair[0]))
    assert [tuple(row) for row in sorted_df.collect()] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        new_york_dst_gap = times.utc_literal(datetime(2026, 3, 8, 2, 30))
        df = spark.range(1).select(
            times.window_start(new_york_dst_gap, times.HOUR),
            times.window_start(
                times.utc_literal(datetime(1969, 12, 31, 23)), 6 * times.HOUR
            ),
            times.in_units(
                new_york_dst_gap - times.utc_literal(datetime(2026, 3, 8)), times.HOUR
            ),
            times.utc_literal(
                datetime(2026, 1, 1, 9, tzinfo=timezone(timedelta(hours=9)))
            ),
        )
        assert tuple(df.first()) == (
            datetime(2026, 3, 8, 2),
            datetime(1969, 12, 31, 18),
            2.5,
            datetime(2026, 1, 1),
        )


def test_draw_integer_bounds_are_inclusive(spark):
    values_df = (
        spark.range(1000).select(draw_integer(col("id"), "test", 10, 13)).distinct()
    )
    assert sorted(value for (value,) in values_df.collect()) == [10, 11, 12, 13]


def test_distinct_samples_are_uniform_over_permutations(spark):
    samples = with_distinct_samples(
        spark.range(24_000), "picks", col("id"), 3, 4
    ).collect()
    counts = Counter(tuple(row.picks) for row in samples)
    assert len(counts) == 24 and all(set(sample) < {0, 1, 2, 3} for sample in counts)
    assert all(len(set(sample)) == 3 and 850 < n < 1150 for sample, n in counts.items())
