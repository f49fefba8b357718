"""Tests comparing LSH collision counting with all-pairs cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from scorekeep.llm import queries
from scorekeep.llm.embeddings import CosineLSH, find_near_duplicate_vectors
from tests.llm.support import components, with_conflicting_columns
from tests.support import read_rows

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def search(spark, matrix, *settings):
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), EMBEDDING_SCHEMA)
    return sorted(find_near_duplicate_vectors(df, *settings).collect())


def brute_force_deduplicate(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = components(range(len(matrix)), lambda left, right: adjacency[left, right])
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in labels.items()
    ]


@pytest.mark.parametrize("cell_size", [2048, 40])
def test_links_and_components_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=24) + rng.normal(size=(200, 24)) * rng.uniform(
        0, 0.3, (200, 1)
    )
    isolated = rng.normal(size=(150, 24))
    matrix = rng.permutation(
        np.vstack(
            [cluster, isolated, cluster[:20], 3 * isolated[:10], [isolated[50]] * 30]
        )
    )
    settings = CosineLSH(recall=0.9999999, cell_size=cell_size, routes_per_pass=10)
    assert search(spark, matrix, settings) == brute_force_deduplicate(matrix)


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.normal(size=(1200, 64, 2))).Q
    cosines = np.repeat([[0.9501], [0.9499]], 600, axis=0)
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    settings = CosineLSH(recall=0.95, cell_size=200)
    results = search(spark, np.vstack([planes[..., 0], rotated]), settings)
    assert sum(row.n_links for row in results[:600]) >= 0.93 * 600
    assert sum(row.n_links for row in results[600:1200]) == 0


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (23, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23, None]
    ]
    linked = [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows]
    assert Counter(result_df.collect()) == Counter(singletons + linked)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_deduplicate(np.array([row["embedding"] for row in rows]))
    assert (
        sorted(queries.near_duplicate_embeddings(spark, sample_dir).collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert search(spark, np.empty((0, 3))) == []
