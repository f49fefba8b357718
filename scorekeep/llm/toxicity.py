"""Document toxicity scoring using a weighted lexicon with fuzzy matching.

Each word that matches a term contributes evidence. Its strength is reduced when the term is quoted
or in reported speech, and increased when it targets someone. Strengths are log-odds and are summed
over distinct matches. The final score is the maximum of the passage scores and the whole-document
score, so benign text cannot dilute a toxic passage.
"""

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from scorekeep.llm.corpus import sanitize_text
from scorekeep.llm.lexicon import Lexicon
from scorekeep.llm.tasks import make_row_udf
from scorekeep.operators.frames import with_column_computed_once

THRESHOLD = 0.5
BASE_SCORE = 0.01
# Capped so that a single fuzzy match cannot flag a document unless it targets someone.
MAX_MISSPELLING_STRENGTH = 3.0
QUOTED_FACTOR = 0.15
TARGETED_FACTOR = 2.0
# Passage length in words. A text N times this long is N times as likely to match by chance.
TYPICAL_WORD_COUNT = 250
CONTEXT_WORDS = 8
TOKEN_CACHE_SIZE = 500_000

# Maps leetspeak digits and symbols back to letters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
# Context words indicating that a term targets the reader or is part of reported speech.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself youre ur dich dein bist toi eres".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called quoted quotes quote word words term slur "
    "sagte schrieb nannte traité écrit dijo llamó palabra".split()
)
QUOTE_MARKS = "\"'“”„‘’«»"

WORD_PATTERN = re.compile(r"[\w@$]+(?:[!*]+[\w@$]+)*")
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
OPENING_QUOTE_PATTERN = re.compile(rf"[(\[]?[{QUOTE_MARKS}].|[«„“]$")
CLOSING_QUOTE_PATTERN = re.compile(rf".[{QUOTE_MARKS}][.,;:!?)\]]*$|^[»”]")


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def extract_normalized_words(token: str) -> list[str]:
    """Extract words from a lowercase token, decoding leetspeak and collapsing repeated characters."""
    if token.isalpha():
        return [
            (
                REPEATED_CHAR_PATTERN.sub(r"\1", token)
                if REPEATED_CHAR_PATTERN.search(token)
                else token
            )
        ]
    words = (
        word for word in WORD_PATTERN.findall(token) if any(map(str.isalpha, word))
    )
    return [
        REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(LEETSPEAK_TABLE))
        for word in words
    ]


def _is_quoted(left_context: list[str], right_context: list[str]) -> bool:
    """Return whether the token that ends `left_context` and starts `right_context` is quoted."""
    for distance, token in enumerate(reversed(left_context)):
        if distance and CLOSING_QUOTE_PATTERN.search(token):
            return False
        if OPENING_QUOTE_PATTERN.match(token):
            return any(map(CLOSING_QUOTE_PATTERN.search, right_context))
    return False


def _context_factor(tokens: list[str], index: int) -> float:
    left_context = tokens[max(0, index - CONTEXT_WORDS) : index + 1]
    right_context = tokens[index : index + CONTEXT_WORDS + 1]
    words_before = WORD_PATTERN.findall(re.split(r"[.!?] ", " ".join(left_context))[-1])
    words_after = WORD_PATTERN.findall(re.split(r"[.!?] ", " ".join(right_context))[0])
    if _is_quoted(left_context, right_context):
        return QUOTED_FACTOR
    if not SECOND_PERSON_WORDS.isdisjoint(words_before + words_after):
        return TARGETED_FACTOR
    return 1.0 if REPORTED_SPEECH_WORDS.isdisjoint(words_before) else QUOTED_FACTOR


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the data used to suppress false positives.

    `terms` maps each term or stem to its strength; at about 5 or more, one occurrence flags a text.
    `innocent` is an allowlist of words that match a term but are known to be benign. `neighbours`
    counts, per term, how many of those words were seen only once: the higher the count, the less
    weight an unseen misspelling gets.
    """

    terms: Mapping[str, float]
    innocent: frozenset[str] = frozenset()
    neighbours: Mapping[str, int] = field(default_factory=dict)


class _MatchOccurrence(NamedTuple):
    """One occurrence of `match`, a (word, term, edit distance) tuple, at token index `at`."""

    at: int
    match: tuple[str, str, int]
    strength: float
    context: float


def _max_evidence_per_match(
    occurrences: Iterable[_MatchOccurrence],
) -> dict[tuple, float]:
    """Return the maximum context-weighted strength of each distinct match."""
    evidence: dict[tuple, float] = {}
    for _, match, strength, context_factor in occurrences:
        evidence[match] = max(strength * context_factor, evidence.get(match, 0.0))
    return evidence


def _iter_passage_evidence(
    occurrences: list[_MatchOccurrence],
) -> Iterator[dict[tuple, float]]:
    """Yield the evidence in each sliding window ending at a match. No other window scores higher."""
    window: deque[_MatchOccurrence] = deque()
    for occurrence in occurrences:
        window.append(occurrence)
        while occurrence.at - window[0].at >= TYPICAL_WORD_COUNT:
            window.popleft()
        yield _max_evidence_per_match(window)


def _compute_document_evidence(
    occurrences: list[_MatchOccurrence], num_words: int
) -> dict[tuple, float]:
    """Return whole-document evidence, discounting matches that are rare relative to its length."""
    counts = Counter(occurrence.match for occurrence in occurrences)
    length_penalty = {
        match: math.log(max(1, num_words / n / TYPICAL_WORD_COUNT))
        for match, n in counts.items()
    }
    return _max_evidence_per_match(
        occurrence._replace(
            strength=occurrence.strength - length_penalty[occurrence.match]
        )
        for occurrence in occurrences
    )


class _Scorer:
    """Per-task toxicity scorer with a bounded cache of non-matching tokens."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.harmless: set[str] = set()

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.model.terms)

    def _matches(self, token: str) -> list[tuple[str, str, int, float]]:
        matches = []
        for word in extract_normalized_words(token):
            if (match := self.lexicon.match(word)) and word not in self.model.innocent:
                strength = self.model.terms[match.term]
                if match.edits:
                    ambiguity_penalty = 1 + self.model.neighbours.get(match.term, 0)
                    strength = (
                        min(strength / 2, MAX_MISSPELLING_STRENGTH) / ambiguity_penalty
                    )
                matches.append((word, match.term, match.edits, strength))
        if not matches:
            self.harmless.add(token)
        return matches

    def assess(self, text: str) -> tuple[float, list[tuple]]:
        if len(self.harmless) > TOKEN_CACHE_SIZE:
            self.harmless.clear()
        tokens = text.lower().split()
        uncached_tokens = set(tokens).difference(self.harmless)
        matches_by_token = {
            token: matches
            for token in uncached_tokens
            if (matches := self._matches(token))
        }
        occurrences = [
            _MatchOccurrence(
                index, (word, term, edits), strength, _context_factor(tokens, index)
            )
            for index, token in enumerate(tokens if matches_by_token else ())
            for word, term, edits, strength in matches_by_token.get(token, ())
        ]
        candidates = chain(
            [_compute_document_evidence(occurrences, len(tokens))],
            _iter_passage_evidence(occurrences),
        )
        max_evidence = max(candidates, key=lambda evidence: sum(evidence.values()))
        score = 1 / (1 + math.exp(-log_odds(BASE_SCORE) - sum(max_evidence.values())))
        return score, [(*match, strength) for match, strength in max_evidence.items()]


def _build_toxicity_column(model: ToxicityModel):
    matches_schema = (
        "ARRAY<STRUCT<word: STRING, term: STRING, edits: INT, strength: DOUBLE>>"
    )
    return make_row_udf(
        _Scorer(model).assess, f"score DOUBLE, matches {matches_schema}"
    )(sanitize_text())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `toxicity` column with a `score` from 0 to 1 and the contributing `matches`.

    Scoring reads only the text, in full and without a shuffle, so duplicate rows are preserved and
    empty input produces an empty result. Null or empty text scores `BASE_SCORE`.
    """
    return documents.withColumn("toxicity", _build_toxicity_column(model))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` that score below `threshold`, unchanged."""
    packed_rows = documents.select("text", struct("*").alias("row"))
    scored = with_column_computed_once(
        packed_rows, "score", _build_toxicity_column(model).score
    )
    return scored.filter(col("score") < threshold).select("row.*")
