"""Tests comparing bottom-k MinHash near-duplicate detection with an all-pairs reference."""

import re
import string

import pytest

from scorekeep.llm import queries
from scorekeep.llm.corpus import WORD_PATTERN
from scorekeep.llm.minhash import (
    JaccardCriterion,
    near_duplicates,
    without_near_duplicates,
)
from tests.llm.support import (
    components,
    documents,
    preserves_conflicting_columns,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)
from tests.support import read_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(WORD_PATTERN, (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(rows, percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    labels = components(shingle_sets, is_similar)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def make_edge_case_texts():
    """Generate groups straddling the threshold, a near-duplicate chain and shared boilerplate."""
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    long_text = generate_text(3, 60_000)
    chain = [generate_text(4, 400)]
    for step in range(25):
        chain.append(perturb_words(chain[-1], step, 5))
    return [
        *(perturb_words(base, seed, seed % 6) for seed in range(120)),
        *chain[::2],
        *chain[1::2],
        *(
            f"{boilerplate}\n{generate_text(seed, seed % 40 + 1)}"
            for seed in range(100, 180)
        ),
        long_text,
        perturb_words(long_text, 0, 300),
        long_text[: len(long_text) // 2],
        *[
            None,
            "",
            " \t\n",
            None,
            "Two Words",
            "two\x0bwords ",
            "two\xa0words",
            "É",
            "é",
        ],
        # Pairs with Jaccard similarity exactly at the tested thresholds: 17/20 and 16/20.
        *(" ".join(f"w{n}" for n in range(num_words)) for num_words in (24, 21)),
        *(" ".join(f"v{n}" for n in range(num_words)) for num_words in (24, 20)),
    ]


@pytest.mark.parametrize("percent, tile_documents", [(85, 8), (80, 256)])
def test_components_match_brute_force(spark, percent, tile_documents):
    rows = [
        (index * 7919 % 1009 - 500, text)
        for index, text in enumerate(make_edge_case_texts())
    ]
    result_df = near_duplicates(
        documents(spark, rows), JaccardCriterion(percent), tile_documents
    )
    assert sorted(result_df.collect()) == brute_force_deduplicate(rows, percent)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert sorted(result_df.collect()) == brute_force_deduplicate(rows, 85)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (3, perturb_words(text_a, 1, 1)),
        (8, text_b),
        (8, text_b),
        (None, text_a),
    ]
    input_df = with_conflicting_columns(documents(spark, [*rows, (1, None), (2, "")]))
    deduplicated_df = without_near_duplicates(input_df)
    results = deduplicated_df.collect()
    assert (
        deduplicated_df.columns == input_df.columns
        and preserves_conflicting_columns(results)
    )
    assert sorted(str(row.doc_id) for row in results) == ["1", "2", "3", "8", "None"]


def test_rows_with_same_id_share_component(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (1, text_a),
        (1, None),
        (2, text_b),
        (2, ""),
        (3, f"{text_a} more"),
        (3, f"{text_b} more"),
    ]
    result_df = near_duplicates(documents(spark, [*rows, (3, None), (4, None)]))
    assert sorted(row.component_id for row in result_df.collect()) == [1] * 7 + [4]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
