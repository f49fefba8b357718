"""Tests for the command-line interface."""

import pytest

from scorekeep.cli import main
from scorekeep.plans import discover_queries, reports


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_queries())


def test_prints_result_using_given_options(spark, sample_dir, capsys):
    main(
        [
            "period_lookup",
            sample_dir,
            "--period",
            "2025-12-15T12:00:00+09:00",
            "--rows",
            "1",
        ]
    )
    assert "2025-12-15 03:00:00" in capsys.readouterr().out


def test_output_option_writes_all_rows(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "counts")
    main(["count_by_period", sample_dir, "--output", output_path])
    assert (
        spark.read.parquet(output_path).count()
        == reports.count_by_period(spark, sample_dir).count()
    )


def test_create_load_and_check_loads_into_given_schema(
    spark, data_root, schema, caplog
):
    main(["create_load_and_check", f"{data_root}/sf0.001", "--schema", schema])
    row_count = spark.table(f"{schema}.challenge_model_eval").count()
    assert (
        row_count > 0
        and f"loaded {row_count} rows into {schema}.challenge_model_eval" in caplog.text
    )
