"""Streaming state expiration based on per-row deadlines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from scorekeep.functions.times import MICROSECOND, as_instant

# Watermarks have millisecond precision, and a row exactly at the watermark is considered late.
WATERMARK_TICK = timedelta(milliseconds=1)


def filter_by_deadline(
    stream_df: DataFrame,
    time_col: str,
    deadline: Column,
    allowed_lateness: timedelta,
    unique_by: str | None = None,
) -> DataFrame:
    """Keep rows whose `time_col` is at or before their `deadline`, which is added as `closes_at`.

    The watermark is derived from `time_col`, but `closes_at` becomes the event-time column. Spark
    therefore finalizes and evicts state keyed by it once `time_col` is `allowed_lateness` past the
    deadline, however early a row arrived. Rows with a null deadline are dropped, but still advance
    the watermark.

    If `unique_by` is set, rows are deduplicated on that column. Duplicates share a timestamp, so an
    id stays in state only until `time_col` is `allowed_lateness` past that timestamp. Rows that
    arrive later than that are also dropped.
    """
    delay = f"{(allowed_lateness + WATERMARK_TICK) // MICROSECOND} microseconds"
    watermarked_df = stream_df.withColumn(
        "_now", as_instant(col(time_col))
    ).withWatermark("_now", delay)
    closes_at = as_instant(deadline)
    # Use a single opaque predicate so that no part of it can be pushed down below the watermark.
    on_time_df = watermarked_df.filter(
        greatest(closes_at, "_now").eqNullSafe(closes_at)
    )
    if unique_by:
        on_time_df = on_time_df.dropDuplicates([unique_by, "_now"])
    event_time = closes_at.alias(
        "closes_at", metadata=watermarked_df.schema["_now"].metadata
    )
    return on_time_df.select(*stream_df.columns, event_time)
