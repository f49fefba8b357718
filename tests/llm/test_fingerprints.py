"""Tests for edit-distance embeddings, LSH banding and candidate verification."""

import math
import random
from statistics import mean

import numpy as np
from pyspark.sql.functions import col

from scorekeep.llm import fingerprints
from scorekeep.llm.fingerprints import EditEmbedding, find_edit_duplicates, within_edits
from tests.llm.support import (
    documents,
    edit_distance,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)

EMBEDDING = EditEmbedding()


def add_typos(text, seed, num_edits):
    """Apply random character insertions, deletions and substitutions to the text."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, deleted = rng.choice([("x", 0), ("", 1), ("y", 1)])
        text = text[:position] + inserted + text[position + deleted :]
    return text


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "one STRING, other STRING").coalesce(1)
    fingerprint_df = df.withColumns(
        {name: EMBEDDING.fingerprint(col(name)) for name in df.columns}
    )
    similarity_df = fingerprint_df.select(
        EMBEDDING.likeness(fingerprint_df.one, fingerprint_df.other)
    )
    return [similarity for (similarity,) in similarity_df.collect()]


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(3000):
        source, target = (
            "".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(2)
        )
        limit = rng.randrange(6)
        assert within_edits(source, target, limit) == (
            edit_distance(source, target) <= limit
        )


def test_bounded_edit_distance_is_exact_for_many_edits():
    for seed in range(12):
        source = generate_text(seed, 100, vocabulary=20)
        target = add_typos(source, seed, 10 * seed)[seed % 2 * 30 :] + "z"
        distance = edit_distance(source, target)
        for pair in ((source, target), (target, source)):
            assert within_edits(*pair, distance) and not within_edits(
                *pair, distance - 1
            )


def test_bit_parallel_edit_distance_is_exact():
    for seed in range(8):
        source = generate_text(seed, 8 * seed + 4, vocabulary=20) + "😀"
        targets = [
            add_typos(source, n, n * seed)[n % 3 * 5 :] + "z" * (n % 2 * 9)
            for n in range(8)
        ]
        distances = np.array([edit_distance(source, target) for target in targets])
        length_diffs = [abs(len(source) - len(target)) for target in targets]
        for limits in (distances, distances - 1, distances // np.tile([1, 3], 4)):
            limits = np.maximum(limits, length_diffs)
            within_limit = fingerprints._within_by_bits(source, targets, limits)
            assert within_limit.tolist() == (distances <= limits).tolist()


def test_texts_with_common_suffix_are_verified_in_one_batch(monkeypatch):
    calls = []
    original_fn = fingerprints._within_by_bits
    monkeypatch.setattr(
        fingerprints,
        "_within_by_bits",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    prefixes = [generate_text(n, 30)[: 100 + 2 * n] for n in range(30)]
    suffix = generate_text(99, 200)[:850]
    contents = [{"text": prefix + suffix, "bands": [0]} for prefix in prefixes]
    comparison = fingerprints._EditComparison(math.inf, 0.1, contents)
    actual = [
        n for n in comparison.shortlist(0, np.arange(1, 30)) if comparison.confirm(0, n)
    ]
    expected = [
        n
        for n in range(1, 30)
        if 10 * edit_distance(prefixes[0], prefixes[n]) <= 950 + 2 * n
    ]
    assert actual == expected and 0 < len(expected) < 29 and len(calls) == 1


def test_substring_band_keys_are_independent_of_batching():
    texts = [
        "",
        "short",
        generate_text(1, 20_000),
        *(generate_text(n, 40 * n) for n in range(30)),
    ]
    batch_keys = fingerprints._compute_band_keys(texts)
    assert batch_keys == [fingerprints._compute_band_keys([text])[0] for text in texts]


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_text(seed, 200) for seed in range(60)]
    pairs = [
        (text, add_typos(text, n, e))
        for e in (0, 1, 8, 400)
        for n, text in enumerate(texts)
    ]
    similarities = compute_similarities(spark, pairs)
    no_edits, one_edit, few_edits, many_edits = (
        mean(similarities[i : i + 60]) for i in range(0, 240, 60)
    )
    assert (
        no_edits == 1
        and one_edit > 0.9
        and one_edit > few_edits > 0.5
        and many_edits < 0.2
    )


def test_long_text_suffix_affects_similarity(spark):
    prefix = generate_text(1, 15_000)
    (similarity,) = compute_similarities(
        spark, [(prefix + generate_text(2, 15_000), prefix + generate_text(3, 15_000))]
    )
    assert 0.35 < similarity < 0.7


def test_fingerprints_are_independent_of_partitioning(spark):
    df = documents(spark, [(n, generate_text(n, 3 * n)) for n in range(50)])
    column = EMBEDDING.fingerprint(col("text"))
    single_partition, multi_partition = (
        dict(df.repartition(n).select("doc_id", column).collect()) for n in (1, 7)
    )
    assert single_partition == multi_partition and single_partition[0] == bytes(
        EMBEDDING.size
    )


def test_finds_duplicates_with_typos_without_false_positives(spark):
    originals = {10 * n: generate_text(n, 100 + 5 * n) for n in range(100)}
    rows = list(originals.items())
    rows += [
        (doc_id + 1, add_typos(text, doc_id, 1 + doc_id // 10 % 5))
        for doc_id, text in originals.items()
    ]
    rows += [
        (doc_id + 2, text + " " + generate_text(doc_id + 1000, 10))
        for doc_id, text in originals.items()
    ]
    rows += [(3, originals[0]), (3, originals[0]), (None, originals[0])]
    rows += [(4, None), (5, ""), (6, "ab"), (7, "ac")]
    results = find_edit_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows)
    dropped = {row.doc_id: row.component_id for row in results if not row.kept}
    texts = dict(rows)
    for doc_id, text in originals.items():
        extended_text = texts[doc_id + 2]
        within_threshold = len(extended_text) - len(text) <= len(extended_text) // 10
        assert dropped.pop(doc_id + 2, None) == (doc_id if within_threshold else None)
    assert dropped.pop(3) == 0 and len(dropped) >= 97
    assert all(
        doc_id == label + 1 and label in originals for doc_id, label in dropped.items()
    )


def test_edit_threshold_scales_with_text_length(spark):
    rows = []
    for num_words in (300, 2000, 10_000):
        text = generate_text(num_words, num_words)
        duplicates = [
            text,
            add_typos(text, 1, len(text) // 50),
            perturb_words(text, 2, num_words // 20),
        ]
        rows += enumerate([*duplicates, add_typos(text, 3, len(text) // 5)], num_words)
    results = find_edit_duplicates(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.doc_id - row.component_id for row in results] == [0, 1, 2, 0] * 3


def test_empty_input_returns_no_rows(spark):
    assert find_edit_duplicates(documents(spark, [])).isEmpty()
