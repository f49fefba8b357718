"""JSON Lines exports of evaluations, partitioned into `track=<name>` directories."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
)

from scorekeep.functions.json_values import integer_at, members, string_at, value_at
from scorekeep.functions.logic import all_not_null
from scorekeep.functions.times import utc_literal
from scorekeep.model import CONTENT_COLUMNS
from scorekeep.operators.frames import with_column_computed_once
from scorekeep.operators.results import with_strict_json

# ISO 8601 local time with second precision, followed by Z or a UTC offset.
TIME_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write `line_text` as text files to the new directory `path`, partitioned by `track`.

    Readers strip a byte order mark (BOM) at the start of a file, so a blank line is inserted before
    any line that starts with one.
    """
    text = regexp_replace("line_text", "^\ufeff", "\n\ufeff")
    lines_df.select("track", text.alias("line")).write.partitionBy("track").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `track` and `line` from `path`, skipping lines that are empty or contain only spaces."""
    raw_df = spark.read.schema("value STRING, track STRING").text(path)
    if not raw_df.inputFiles():
        raw_df = raw_df.limit(0)
    return raw_df.filter(trim("value") != "").select(
        coalesce("track", lit("")).alias("track"), col("value").alias("line")
    )


def _parse_timestamp_field(record: Column, key: str) -> Column:
    text = string_at(record, f"$.{key}")
    local_ts = regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")
    utc_offset = replace(regexp_extract(text, TIME_PATTERN, 2), lit("Z"), lit("+00:00"))
    utc_ts = local_ts - utc_offset.try_cast("interval hour to minute")
    return when(
        utc_ts.between(utc_literal(datetime.min), utc_literal(datetime.max)), utc_ts
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into evaluation columns and add `is_good`, which is true if all are valid.

    There is no type inference or coercion: mistyped or out-of-range values become null.
    """
    record = col("record")
    eval_json = value_at(record, "$.eval_json")
    eval_struct = struct(
        integer_at(record, "$.suite_id", "bigint").alias("suite_id"),
        string_at(record, "$.type").alias("type"),
        string_at(record, "$.eval_model").alias("eval_model"),
        _parse_timestamp_field(record, "test_set_from").alias("test_set_from"),
        _parse_timestamp_field(record, "test_set_to").alias("test_set_to"),
        integer_at(record, "$.test_set_size", "int").alias("test_set_size"),
        when(members(eval_json).isNotNull(), eval_json).alias("eval_json"),
        _parse_timestamp_field(record, "created_at").alias("created_at"),
    )
    parsed_df = with_column_computed_once(
        with_strict_json(lines_df, "line", "record"), "declared", eval_struct
    )
    return parsed_df.select(*lines_df.columns, "declared.*").withColumn(
        "is_good", all_not_null(*CONTENT_COLUMNS)
    )
