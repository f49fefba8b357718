"""Credential detection and redaction for documents.

Three regex patterns produce the base findings. In addition, assignments in the text are parsed,
constants are propagated between variables, and each literal is scored by the most sensitive name it
reaches. This also detects values assigned to an innocuous variable and later used as a password.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from scorekeep.llm.assignments import INTERPOLATION_PATTERN, Operand, parse_assignments
from scorekeep.llm.corpus import sanitize_text
from scorekeep.llm.tasks import make_row_udf

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "propagated")
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"
MIN_SCORE = 0.5
MIN_SECRET_LENGTH = 6

# Each base pattern captures the secret in group 1.
BASE_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}

# Confidence that a variable holds a credential, matched against its name's space-separated words.
SENSITIVE_NAME_SCORES = {
    re.compile(
        r"pass(word|wd|phrase)|secret|credential|\b(api|access|private) ?key\b"
    ): 1.0,
    re.compile(
        r"\b(token|pwd|pass|authorization|(auth|signing|encryption|master) key)\b"
    ): 0.9,
    re.compile(r"\b(key|auth|salt|bearer|cookie|dsn)\b"): 0.6,
}
# Name suffixes that indicate metadata about a credential rather than the credential itself.
METADATA_SUFFIX_PATTERN = re.compile(
    r"\b(file|path|dir|url|name|type|length|count|label|prompt|hint|field|env)$"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER_PATTERN = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\{.*\}|(your|example|dummy|change_?me|placeholder|redacted|undefined).*",
    re.IGNORECASE,
)
IDENTIFIER_PATTERN = re.compile(r"[^\W\d]+([.-][^\W\d]+)*[.:!?]?")

Span = tuple[str, int, int, float]


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a value assigned to `name` is a credential."""
    normalized_name = " ".join(NAME_WORD_PATTERN.findall(name)).lower()
    if METADATA_SUFFIX_PATTERN.search(normalized_name):
        return 0.0
    return max(
        (
            score
            for pattern, score in SENSITIVE_NAME_SCORES.items()
            if pattern.search(normalized_name)
        ),
        default=0.0,
    )


def score_literal_plausibility(operand: Operand) -> float:
    """Score how much a literal resembles a credential, from 0 to 1. Higher entropy scores higher."""
    value = INTERPOLATION_PATTERN.sub("", operand.value)
    is_identifier = not operand.quoted and IDENTIFIER_PATTERN.fullmatch(value)
    if (
        len(value) < MIN_SECRET_LENGTH
        or is_identifier
        or PLACEHOLDER_PATTERN.fullmatch(value)
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    prose_factor = 0.4 if value.count(" ") > 3 else 1.0
    return prose_factor * min(1.0, 0.55 + entropy_bits / 200)


def _find_base_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern in BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= MIN_SECRET_LENGTH:
                yield kind, match


def _find_assigned_literal_spans(text: str) -> Iterator[Span]:
    """Yield spans of assigned literals, each scored by the most sensitive name it flows into."""
    last_assignment: dict[str, int] = {}
    statements = []
    for name, operands in parse_assignments(text):
        dependencies = [
            last_assignment[ref]
            for operand in operands
            for ref in operand.references()
            if ref in last_assignment
        ]
        literals = [
            operand
            for operand in operands
            if operand.quoted or operand.value not in last_assignment
        ]
        last_assignment[name] = len(statements)
        statements.append((score_name_sensitivity(name), literals, dependencies))

    # Values only flow forward, so a single backward pass propagates sensitivity through any chain.
    sensitivity = [name_score for name_score, _, _ in statements]
    for index, (name_score, literals, dependencies) in reversed(
        list(enumerate(statements))
    ):
        for dependency in dependencies:
            sensitivity[dependency] = max(sensitivity[dependency], sensitivity[index])
        kind = "literal" if name_score == sensitivity[index] else "propagated"
        for literal in literals if sensitivity[index] else ():
            score = sensitivity[index] * score_literal_plausibility(literal)
            yield kind, literal.start, literal.start + len(literal.value), score


def find_spans(
    text: str, min_score: float = MIN_SCORE, values_only: bool = False
) -> list[Span]:
    """Return (kind, start, end, score) for each finding, sorted by start and then `KINDS` order.

    A base finding covers the full regex match, so an `assign` span starts at its keyword. With
    `values_only`, it starts at the assigned value.
    """
    matches = list(_find_base_matches(text))
    spans = [
        (kind, *match.span(1 if values_only else 0), 1.0) for kind, match in matches
    ]
    base_value_spans = {match.span(1) for _, match in matches}
    spans += [
        (kind, start, end, score)
        for kind, start, end, score in _find_assigned_literal_spans(text)
        if score >= min_score and (start, end) not in base_value_spans
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace a `secrets` column containing each document's findings.

    Offsets are zero-based code points, end exclusive; findings of different kinds may overlap.
    Each row is scanned independently and in full, without a shuffle, so duplicate rows are
    preserved and empty input produces an empty result. Null or empty text has no findings.
    """
    scan_udf = make_row_udf(lambda text: find_spans(text, min_score), SPANS_SCHEMA)
    return documents.withColumn("secrets", scan_udf(sanitize_text()))


def redact_secrets(
    documents: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each finding in `text` with `mask`, using a single mask for overlapping findings.

    For assignments, only the value is redacted. All rows are preserved, null text stays null and
    other columns are unchanged.
    """

    def redact(text: str | None) -> str | None:
        if text is None:
            return None
        parts, cursor = [], 0
        for _, start, end, _ in find_spans(text, min_score, values_only=True):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return documents.withColumn(
        "text", make_row_udf(redact, "string")(make_valid_utf8("text"))
    )
