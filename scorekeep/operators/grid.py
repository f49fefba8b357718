"""Generate the grid of planned periods for each suite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from scorekeep.functions.times import track_window
from scorekeep.model import TRACKS
from scorekeep.operators.frames import spread

PERIODS_PER_CHUNK = 1024


def expand_by_track(suites: DataFrame) -> DataFrame:
    """Return one row per suite and track."""
    return suites.withColumn("track", explode(lit([track.name for track in TRACKS])))


def generate_planned_periods(suites: DataFrame) -> DataFrame:
    """Return `track`, `suite_id` and `test_set_from` for every planned period.

    The plans are tiny compared with the output, so they are split into chunks and repartitioned
    before being exploded. This distributes a very long plan across many tasks.
    """
    last_period = col("num_periods").cast("bigint") - 1
    chunk_starts = sequence(lit(0), last_period, lit(PERIODS_PER_CHUNK))
    chunks = expand_by_track(suites.filter(col("num_periods") > 0)).withColumn(
        "chunk", explode(chunk_starts)
    )
    periods = sequence(
        "chunk", least(col("chunk") + PERIODS_PER_CHUNK - 1, last_period)
    )
    period_start = col("start_time") + track_window() * col("period")
    return (
        spread(chunks, "track", "suite_id", "chunk")
        .withColumn("period", explode(periods))
        .select("track", "suite_id", period_start.alias("test_set_from"))
    )
