"""File-based streaming sources and replay of static tables through streaming jobs."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorekeep.functions.times import MAX_TIMESTAMP, utc_literal
from scorekeep.operators.frames import union_all
from scorekeep.session import estimate_size_bytes, make_scratch_path, session_settings
from scorekeep.sources.files import FileSystemClient

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Input size that justifies another state store, and target input size per store and micro-batch.
MIN_BYTES_PER_STORE = 1024 * 1024
BYTES_PER_STORE_AND_BATCH = 64 * 1024 * 1024
MIN_STRETCHES = 3
MAX_TIME_RANGES = 500

StreamingJob = Callable[[DataFrame], DataStreamWriter]


class FileFeed:
    """A directory that rows are published to as Parquet files and read from as a stream."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def publish(self, rows: DataFrame) -> None:
        """Append `rows` to the feed."""
        rows.write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame with the declared schema."""
        return self.spark.readStream.schema(self.schema).parquet(self.folder)

    def catch_up(
        self,
        job: StreamingJob,
        checkpoint_dir: str,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Run `job` on all data published since its last checkpoint, then stop.

        State is stored in RocksDB, so it can exceed executor memory. `settings` apply only to this
        query.
        """
        writer = job(self.stream()).option("checkpointLocation", checkpoint_dir)
        with session_settings(self.spark, {**STATE_STORE_CONFIG, **(settings or {})}):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


def make_heartbeat(spark: SparkSession, clock: str, time: datetime) -> DataFrame:
    """Create a timestamp-only row signaling that an idle feed is complete up to `time`."""
    return spark.range(1, numPartitions=1).select(utc_literal(time).alias(clock))


def _compute_time_boundaries(
    rows: DataFrame, clock: str, num_ranges: int
) -> list[datetime]:
    """Return `clock` values that split `rows` into up to `num_ranges` ranges of similar size."""
    percentiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    (quantiles,) = rows.agg(
        percentile_approx(clock, percentiles, 30 * num_ranges)
    ).first()
    return sorted(set((quantiles or [])[:-1]))


def _count_boundaries_before(time: Column, boundaries: list[datetime]) -> Column:
    """Count the sorted `boundaries` that precede `time`, using binary search."""
    if not boundaries:
        return lit(0)
    mid = len(boundaries) // 2
    count_if_after = mid + 1 + _count_boundaries_before(time, boundaries[mid + 1 :])
    return when(time > utc_literal(boundaries[mid]), count_if_after).otherwise(
        _count_boundaries_before(time, boundaries[:mid])
    )


def _estimate_replay_size(rows: DataFrame) -> tuple[int, int]:
    """Estimate how many state stores and time ranges keep each store's input per batch small.

    The number of state stores is fixed when a query first starts; AQE cannot adjust it.
    """
    size_bytes = estimate_size_bytes(rows)
    num_stores = min(
        size_bytes // MIN_BYTES_PER_STORE + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    num_ranges = size_bytes // (num_stores * BYTES_PER_STORE_AND_BATCH) + 1
    return num_stores, min(max(num_ranges, MIN_STRETCHES), MAX_TIME_RANGES)


def replay(rows: DataFrame, clock: str, job: StreamingJob, close: bool = False) -> None:
    """Backfill `job` from a static table, in consecutive ranges of the timestamp column `clock`.

    The table is scanned twice regardless of the number of ranges: once to compute the boundaries
    from `clock`, and once to write the rows partitioned by range. The job stops after each range
    and resumes from its checkpoint, as it would on a schedule. If `close` is set, a final heartbeat
    flushes the windows that are still open.
    """
    spark = rows.sparkSession
    folder = make_scratch_path(spark, "replay")
    fs = FileSystemClient(spark)
    feed = FileFeed(spark, f"{folder}/feed", rows.schema)
    num_stores, num_ranges = _estimate_replay_size(rows)
    boundaries = _compute_time_boundaries(rows, clock, num_ranges)
    feed.publish(rows.limit(0))
    if close:
        rows = union_all([rows, make_heartbeat(spark, clock, MAX_TIMESTAMP)])
    binned_df = rows.withColumn(
        "stretch", _count_boundaries_before(col(clock), boundaries)
    )
    binned_df.write.partitionBy("stretch").parquet(f"{folder}/waiting")
    for range_id in range(len(boundaries) + 1):
        staging_dir = f"{folder}/waiting/stretch={range_id}"
        for name in fs.data_files(staging_dir):
            fs.move(f"{staging_dir}/{name}", f"{feed.folder}/{range_id}-{name}")
        # Windows closed by a range are emitted with the next; only the last needs a no-data batch.
        settings = {
            "spark.sql.shuffle.partitions": str(num_stores),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                range_id == len(boundaries)
            ),
        }
        feed.catch_up(job, f"{folder}/progress", settings)
