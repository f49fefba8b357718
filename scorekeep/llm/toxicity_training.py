"""Train a toxicity lexicon from labelled documents.

A word becomes a term if it occurs mostly in toxic documents, and more often than expected by chance
for a vocabulary of that size. Words too rare to be significant individually may qualify through a
shared stem. A term's strength is the increase in the log-odds that a document is toxic.
"""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    left,
    lit,
    log,
    when,
    xxhash64,
)

from scorekeep.llm.corpus import sanitize_text
from scorekeep.llm.lexicon import STEM_MARKER, Lexicon
from scorekeep.llm.minhash import hash_shingles
from scorekeep.llm.tasks import make_batch_udf, make_row_udf, save
from scorekeep.llm.toxicity import ToxicityModel, log_odds, extract_normalized_words
from scorekeep.operators.frames import spread, union_all, with_column_computed_once
from scorekeep.operators.hot_keys import with_group_summary

MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
MAX_ALLOWLIST_WORDS = 200_000

MAX_TERM_LENGTH = 40
STEM_LENGTHS = range(3, 9)
MIN_WORDS_PER_STEM = 3
MIN_PRECISION = 0.6
MIN_STRENGTH = 1.0
UNSEEN_VARIANT_FACTOR = 0.7
SKETCH_SIZE = 16

QUOTATION_PATTERN = re.compile(r'"[^"\n]{1,80}"|“[^”\n]{1,80}”|«[^»\n]{1,80}»')


def _extract_unquoted_words(text: str) -> list[str]:
    """Return the distinct words in `text`, ignoring short quotations."""
    tokens = set(QUOTATION_PATTERN.sub(" ", text).lower().split())
    return list(
        {
            word
            for token in tokens
            for word in extract_normalized_words(token)
            if len(word) <= MAX_TERM_LENGTH
        }
    )


def _compute_shingle_sketch(text: str) -> list[int]:
    return hash_shingles(text.encode(), words_per_shingle=5)[:SKETCH_SIZE].tolist()


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts deterministically, dropping near-duplicates that would skew counts."""
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sanitized = labelled.withColumn("text", sanitize_text())
    sketch_udf = make_row_udf(_compute_shingle_sketch, "ARRAY<BIGINT>")
    sample = save(sanitized.withColumn("sketch", sketch_udf("text")))

    shingles = sample.select("doc_id", "toxic", explode("sketch").alias("shingle"))
    owner_aggs = [F.min("doc_id").alias("owner")]
    shingle_owners = with_group_summary(
        shingles, ["shingle", "toxic"], owner_aggs, spread_by=["doc_id"]
    )
    ownership_shares = shingle_owners.groupBy("doc_id").agg(
        expr("avg(int(owner = doc_id))").alias("share")
    )
    return sample.join(ownership_shares.filter("share >= 0.5"), "doc_id", "semi")


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Count the documents (`uses`) and toxic documents (`toxic`) that contain each `word`.

    `first` and `last` are the minimum and maximum id hashes of those toxic documents.
    """
    word_array = make_row_udf(_extract_unquoted_words, "ARRAY<STRING>")("text")
    words = spread(examples, "doc_id").select(
        "doc_id", "toxic", explode(word_array).alias("word")
    )
    toxic_doc_hash = when(col("toxic"), xxhash64("doc_id"))
    return words.groupBy("word").agg(
        count("*").alias("uses"),
        count_if("toxic").alias("toxic"),
        F.min(toxic_doc_hash).alias("first"),
        F.max(toxic_doc_hash).alias("last"),
    )


def _confidence_score(toxic_base_rate: float, vocabulary_size: int) -> Column:
    """Return the confidence (0 to 1) that a candidate's `toxic` / `uses` is not due to chance."""
    uses, toxic_uses = col("uses"), col("toxic")

    def log_likelihood_ratio_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (uses * expected_rate))
        ).otherwise(0.0)

    p_value_bound = exp(
        -log_likelihood_ratio_term(toxic_uses, toxic_base_rate)
        - log_likelihood_ratio_term(uses - toxic_uses, 1 - toxic_base_rate)
    )
    # By Zipf's law, about 1 / n^2 of the words in the vocabulary occur n times.
    expected_false_positives = p_value_bound * vocabulary_size / uses**2
    return when(
        toxic_uses >= max(MIN_PRECISION, toxic_base_rate) * uses,
        1 / (1 + expected_false_positives),
    ).otherwise(0.0)


def _extract_stems(vocabulary: DataFrame, confidence: Column) -> DataFrame:
    """Return the prefixes shared by several words across multiple toxic documents.

    A stem covers words that are not terms themselves, so only those count towards its precision.
    """
    word = col("word")
    is_non_term = col("credibility") < 0.5
    prefixes = [when(F.length(word) >= n, left(word, lit(n))) for n in STEM_LENGTHS]
    words = vocabulary.withColumn("credibility", confidence)
    stem = explode(array_compact(array(*prefixes)))
    stem_groups = words.withColumn("word", stem).groupBy("word")

    def sum_non_terms(count_col: str) -> Column:
        return F.sum(when(is_non_term, col(count_col)).otherwise(0))

    return stem_groups.agg(
        *(F.sum(name).alias(name) for name in ("uses", "toxic")),
        ((count("*") >= MIN_WORDS_PER_STEM) & (F.min("first") < F.max("last"))).alias(
            "shared"
        ),
        (
            (sum_non_terms("toxic") + UNSEEN_VARIANT_FACTOR)
            / (sum_non_terms("uses") + 1)
        ).alias("precision"),
    ).filter("shared")


def _build_model_with_allowlist(
    terms: dict[str, float], vocabulary: DataFrame
) -> ToxicityModel:
    """Build the model, allowlisting inexact matches that occur mostly in non-toxic documents."""

    def match_terms(words: list[str]) -> list[str | None]:
        matches = map(Lexicon(terms).match, words)
        return [match and match.term for match in matches]

    non_toxic_words = vocabulary.filter("2 * toxic < uses")
    matched = with_column_computed_once(
        non_toxic_words, "term", make_batch_udf(match_terms, "STRING")("word")
    )
    false_positives = matched.filter("term <> word").orderBy(desc("uses"), "word")
    allowlist_rows = false_positives.limit(MAX_ALLOWLIST_WORDS).collect()
    singleton_counts = Counter(row.term for row in allowlist_rows if row.uses == 1)
    return ToxicityModel(
        terms, frozenset(row.word for row in allowlist_rows), singleton_counts
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn up to `max_terms` terms from up to `max_examples` rows of `labels` (doc_id, toxic).

    Label rows with nulls are ignored, and a document with several labels is toxic if any label is.
    Unless both classes are present, the lexicon is empty and rejects nothing. Terms covered by a
    stronger stem are omitted.
    """
    vocabulary = save(
        _build_vocabulary(_sample_examples(documents, labels, max_examples))
    )
    vocabulary_size, total_uses, toxic_uses = vocabulary.agg(
        count("*"), F.sum("uses"), F.sum("toxic")
    ).first()
    if not vocabulary_size or toxic_uses in (0, total_uses):
        return ToxicityModel({})
    confidence = _confidence_score(toxic_uses / total_uses, vocabulary_size)
    smoothed_precision = (col("toxic") + toxic_uses / total_uses) / (col("uses") + 1)
    stems = _extract_stems(vocabulary, confidence).withColumn(
        "word", concat("word", lit(STEM_MARKER))
    )
    candidates = union_all(
        [vocabulary.withColumn("precision", smoothed_precision), stems]
    )
    log_odds_ratio = expr("ln(precision / (1 - precision))") - log_odds(
        toxic_uses / total_uses
    )
    scored = candidates.select("word", (confidence * log_odds_ratio).alias("strength"))
    ranked = scored.filter(col("strength") >= MIN_STRENGTH).orderBy(
        desc("strength"), "word"
    )
    terms: dict[str, float] = {}
    for term, strength in ranked.limit(max_terms).collect():
        if not any(term[:length] + STEM_MARKER in terms for length in STEM_LENGTHS):
            terms[term] = strength
    return _build_model_with_allowlist(terms, vocabulary)
