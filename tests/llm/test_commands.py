"""Tests for the corpus query CLI."""

from scorekeep.llm.__main__ import main


def test_query_accepts_options_and_writes_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["sharded_documents", sample_dir, "--shards", "3", "--output", output])
    assert {
        row.shard for row in spark.read.parquet(output).select("shard").collect()
    } == {0, 1, 2}
