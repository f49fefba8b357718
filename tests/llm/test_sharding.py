"""Tests for the shard lookup table, shard assignment and shard writes."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from scorekeep.llm import queries
from scorekeep.llm.sharding import (
    DEFAULT_NUM_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import (
    documents,
    capture_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(range(100)))
    assert len(slot_counts) == 100 and set(slot_counts.values()) == {
        DEFAULT_NUM_SLOTS // 100,
        DEFAULT_NUM_SLOTS // 100 + 1,
    }


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after))
        < 0.01 * DEFAULT_NUM_SLOTS
    )


@pytest.mark.parametrize(
    "shards, slots", [(3, 100), (0, 7), (8, 7), (1, 1), (2, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark, capsys):
    plan = capture_plan(
        assign_shards(documents(spark, [(1, "a")]), range(4), slots=101), capsys
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 100_000)),
        (4, "twice"),
        (4, "twice"),
        (None, None),
    ]
    rows += [(None, f"text {n}") for n in range(40)]
    df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(df.withColumn("shard", lit("old")), range(4), slots=101)
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(collect_rows(stored_df.select(*df.columns)), collect_rows(df))
    assert stored_df.filter("doc_id = 4").select("shard").distinct().count() == 1
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), range(4), slots=101)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_query_shards_every_document_according_to_lookup_table(spark, sample_dir):
    stored_rows = collect_rows(queries.sharded_documents(spark, sample_dir, 8))
    shard_by_slot = build_lookup_table(range(8))
    assert (
        max(Counter(row["shard"] for row in stored_rows).values())
        < 1.3 * len(stored_rows) / 8
    )
    assert all(
        row.pop("shard") == shard_by_slot[row.pop("slot")] for row in stored_rows
    )
    assert_same_rows(stored_rows, read_rows(sample_dir, "documents"))
