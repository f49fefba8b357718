"""Tests for source targets, Sainte-Laguë quotas and block selection."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scorekeep.llm import queries
from scorekeep.llm.corpus import WORD_PATTERN, word_count
from scorekeep.llm.mixing import (
    apportion,
    mix_sources,
    assign_cyclic_weights,
    with_offset,
)
from scorekeep.session import session_settings
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    capture_plan,
    with_conflicting_columns,
)
from tests.support import read_rows

SKEWED_ROWS = [
    *((n, "word " * (50 + n % 400), "hot") for n in range(900)),
    *((n, "word " * 300, "Zed") for n in range(1000, 1020)),
    *((n, "word " * 200, "émigré") for n in range(2000, 2300)),
    *((n, "word " * 100, None) for n in range(3000, 3600)),
    *[(4000, "tiny source", "a"), (4001, None, "empty"), (4002, "", "hot")],
    (4003, "word " * 100_000, "hot"),
]


def run_mix_sources(df, **options):
    weights = assign_cyclic_weights(df, (5, 2, 1))
    return mix_sources(df, word_count(col("text")), weights, **options)


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(usage, rows):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    targets = compute_redistributed_targets(sizes)
    assert len(usage) == len(rows)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.005)


def test_offsets_accumulate_across_buckets(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 3 AS key", "id div 7 AS stretch", "id AS size"
    )
    totals = df.groupBy("key", "stretch").agg(F.sum("size").alias("total"))
    actual = with_offset(df, totals, ["key"], ["id"]).collect()
    expected = {n: sum(range(n % 3, n, 3)) for n in range(100)}
    assert {row.id: row.offset for row in actual} == expected


def test_apportion_assigns_positions_by_highest_quotient(spark):
    votes = {"a": 53.0, "b": 24.4, "c": 22.3, "d": 0.3, "e": 53.0}
    seats = Counter()
    expected = []
    for position in range(153):
        winner = max(votes, key=lambda source: votes[source] / (2 * seats[source] + 1))
        expected.append((winner, seats[winner], position))
        seats[winner] += 1
    df = spark.createDataFrame(list(votes.items()), "origin STRING, votes DOUBLE")
    assert apportion(df, 153).orderBy("place").collect() == expected


def test_skewed_corpus_meets_targets_regardless_of_partitioning(spark):
    df = documents(spark, SKEWED_ROWS)
    usage = sorted(run_mix_sources(df).usage().collect())
    assert_meets_targets(usage, SKEWED_ROWS)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(run_mix_sources(df.repartition(5)).usage().collect()) == usage
    assert sorted(run_mix_sources(df, seed=1).usage().collect()) != usage


def test_pieces_fill_every_shard_quota(spark):
    mix = run_mix_sources(documents(spark, SKEWED_ROWS), blocks_per_shard=500)
    sources = {doc_id: source for doc_id, _, source in SKEWED_ROWS}
    sampled_tokens = Counter()
    blocks = defaultdict(Counter)
    for piece in mix.pieces().collect():
        sampled_tokens[piece.doc_id] += piece.end - piece.start
        blocks[piece.shard, sources[piece.doc_id]][piece.place] += (
            piece.end - piece.start
        )
    assert sampled_tokens == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas().collect()}
    assert {key: len(sizes) for key, sizes in blocks.items()} == quotas
    size_counts = Counter(size for sizes in blocks.values() for size in sizes.values())
    assert size_counts.total() - size_counts[mix.block_tokens] <= 3
    hot_quotas = [
        quotas[shard, "hot"] for shard in range(max(shard for shard, _ in quotas))
    ]
    assert max(hot_quotas) - min(hot_quotas) <= 2


def test_upsampling_edge_case_rows_preserves_all_columns(spark, capsys):
    rows = [
        (None, "x y", "a"),
        (None, "x y", "a"),
        *[(1, "x y", None)] * 12,
        (2, None, None),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    mixed_df = run_mix_sources(df).documents()
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        capture_plan(mixed_df, capsys),
    )
    actual = mixed_df.collect()
    assert mixed_df.columns == df.columns and preserves_conflicting_columns(actual)
    assert Counter(row.source for row in actual) == {"a": 6, None: 8}


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    df = documents(spark, [(n, "x y", "abc"[n % 3]) for n in range(6)])
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0)], "source STRING, weight DOUBLE"
    )
    usage = mix_sources(df, lit(2), weights, share=0.5).usage()
    assert dict(usage.groupBy("source").sum("taken").collect()) == {
        "a": 6,
        "b": 0,
        "c": 0,
    }


def test_empty_input_returns_empty_mix(spark):
    assert run_mix_sources(documents(spark, [])).usage().collect() == []


def test_source_mix_query_meets_targets_on_sample_data(spark, sample_dir):
    sample = read_rows(sample_dir, "documents")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in sample]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
