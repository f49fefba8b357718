"""Tests for secret detection and redaction. All credentials are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from scorekeep.llm import queries
from scorekeep.llm.secrets import BASE_KINDS, find_spans, redact_secrets, scan_secrets
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

ASSIGN_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    (ASSIGN_PATTERN, 2, 6),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    spans = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        f"{BASE_KINDS[rule_index]}:{start}:{end}" for start, rule_index, end in spans
    ]


def get_non_base_findings(text):
    spans = find_spans(text)
    return [
        (kind, text[start:end])
        for kind, start, end, _ in spans
        if kind not in BASE_KINDS
    ]


def test_base_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd",
        "AKIA",
        "0123456789AB",
        "0123456789ab",
        "x",
    ]
    fragments += [*"=:\"' \n😀", "token="]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(2000))]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for text, row in zip(texts, actual, strict=True):
        spans = find_reference_spans(text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        kinds = [span.partition(":")[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, BASE_KINDS))
        assert [
            span for span in row.spans.split(",") if span.startswith(BASE_KINDS)
        ] == spans


def test_assignment_span_starts_at_keyword_and_precedes_nested_findings():
    text = f"😀 db_Token = '{'ab12' * 6}' secret=short"
    assert find_spans(text) == [("assign", 5, 38, 1.0), ("hex", 14, 38, 1.0)]


@pytest.mark.parametrize(
    "text",
    [
        'dbPass = "k9!Zq#71xw"',
        "export DB_PWD=k9!Zq#71xw",
        '{"user": "me", "client-credential": "k9!Zq#71xw"}',
        "signing_key: k9!Zq#71xw",
        "passphrase := `k9!Zq#71xw`",
        "'pwd' => 'k9!Zq#71xw',",
        'private_key: str = "k9!Zq#71xw"',
        'os.environ["ACCESS_KEY"] = "k9!Zq#71xw"',
        '#define ADMIN_PASS "k9!Zq#71xw"',
        "<password>k9!Zq#71xw</password>",
        'link = connect(host="h", pwd="k9!Zq#71xw")',
    ],
)
def test_detects_literals_in_each_syntax(text):
    assert get_non_base_findings(text) == [("literal", "k9!Zq#71xw")]


def test_constants_propagate_through_variables_concatenation_and_interpolation():
    source = """
        a = "overwritten-1"
        a = "first-half-77"
        b = 'other-half-88'
        unused = "never-flows-99"
        joined = a + b
        password = joined
        SEED=shell-value-55
        AUTHORIZATION="Basic ${SEED}"
    """
    propagated = [
        value for kind, value in get_non_base_findings(source) if kind == "propagated"
    ]
    assert propagated == ["first-half-77", "other-half-88", "shell-value-55"]


@pytest.mark.parametrize(
    "text",
    [
        'title = "k9!Zq#71xw"',
        'if pwd == "k9!Zq#71xw":',
        'pwd = read_file("/run/k9Zq71xw")',
        'pwd_file = "/run/k9Zq71xw"',
        'pwd = "${FROM_THE_ENVIRONMENT}"',
        'pwd = "<your password>"',
        'pwd = "********"',
        "The secret ingredient: patience.",
        'compass = "north-by-77"',
    ],
)
def test_benign_assignments_produce_no_extra_findings(text):
    assert get_non_base_findings(text) == []


@pytest.mark.parametrize(
    "piece", ["=", "a:", 'pwd="', "a = a + a\n", "<a>", "x", "\\", " ", "pwd=$"]
)
def test_scans_long_repetitive_text_in_linear_time(piece):
    text = 'v = "' + piece * 100_000 + '\npwd = "k9!Zq#71xw"'
    assert get_non_base_findings(text)[-1] == ("literal", "k9!Zq#71xw")


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [(1, None), (None, ""), *[(2, f"😀 token = '{'ab12' * 8}xyz' end")] * 2]
    df = with_conflicting_columns(
        documents(spark, [*rows, (3, f"{long_text} AKIA{'Q' * 16}")])
    )
    actual = redact_secrets(df).collect()
    masked = ["😀 token = '[SECRET]' end"] * 2
    assert [row.text for row in actual] == [None, "", *masked, f"{long_text} [SECRET]"]
    assert preserves_conflicting_columns(actual)
    rescanned_df = scan_secrets(redact_secrets(df).withColumn("secrets", lit(1)))
    assert [row.secrets for row in rescanned_df.collect()] == [[]] * 5


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
