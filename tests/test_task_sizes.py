"""Check that the partition count for chained sorts scales with input table size."""

from scorekeep.operators import frames
from scorekeep.plans import judging, rankings
from scorekeep.session import estimate_size_bytes, estimate_scanned_bytes
from scorekeep.sources.inputs import InputTables


def assert_partitions_scale_with_table(
    spark, input_dir, monkeypatch, query, table_name
):
    expected = sorted(query(spark, input_dir).collect(), key=repr)
    size_bytes = estimate_size_bytes(InputTables(spark, input_dir).table(table_name))
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(frames, "SORTING_TASK_BYTES", size_bytes // min_partitions)
    result_df = query(spark, input_dir)
    assert sorted(result_df.collect(), key=repr) == expected
    assert result_df.rdd.getNumPartitions() >= min_partitions


def test_scanned_bytes_sums_table_sizes_and_skips_sources_of_unknown_size(
    spark, awkward_dir
):
    scores_df, items_df = map(
        InputTables(spark, awkward_dir).table, ("judge_scores", "test_items")
    )
    joined_df = scores_df.join(items_df, "item_id").crossJoin(
        spark.createDataFrame([(1,)], "n INT")
    )
    assert estimate_scanned_bytes(joined_df) == estimate_size_bytes(
        scores_df
    ) + estimate_size_bytes(items_df)


def test_leave_one_judge_out_partitions_scale_with_scores_table(
    spark, awkward_dir, monkeypatch
):
    query = judging.winner_without_judge
    assert_partitions_scale_with_table(
        spark, awkward_dir, monkeypatch, query, "judge_scores"
    )


def test_winner_streaks_partitions_scale_with_challenge_table(
    spark, awkward_dir, monkeypatch
):
    query = rankings.winner_streaks
    assert_partitions_scale_with_table(
        spark, awkward_dir, monkeypatch, query, "challenge_model_eval"
    )
