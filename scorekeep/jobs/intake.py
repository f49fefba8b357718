"""Ingest each delivery exactly once, in batches that can resume after a failure at any point."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from scorekeep.functions.times import utc_literal
from scorekeep.jobs.deliveries import ACCEPTED, filter_accepted, validate_deliveries
from scorekeep.model import TRACKS
from scorekeep.operators.frames import union_all
from scorekeep.session import run_concurrently, materialize_and_measure
from scorekeep.sources.inputs import SCHEMAS, with_track
from scorekeep.sources.store import EvalStore, EvalTable
from scorekeep.sources.tables import Table, held_with_extents

log = logging.getLogger(__name__)


class DeliveryIngest:
    """Ingests deliveries into the regular evaluation tables and quarantines rejected ones.

    Each table has a receipts table mapping deliveries to their assigned ids. Rows and receipts are
    committed together. Receipts record the table's generation (`life`), so dropping the table
    invalidates them.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.store = EvalStore(spark, schema)
        receipt_ddl = (
            "delivery_id BIGINT, received_at TIMESTAMP_NTZ, id BIGINT, life STRING"
        )
        self.receipts = {
            t: Table(spark, schema, f"{t.table}_receipts", receipt_ddl) for t in TRACKS
        }
        self.quarantine = Table(
            spark,
            schema,
            "refused_deliveries",
            f"{SCHEMAS['incoming_evals']}, status STRING",
        )
        for target in (self.store, self.quarantine, *self.receipts.values()):
            target.create()
        self.lives = {table.track: table.life() for table in self.store.tables}

    def take(self, deliveries: DataFrame) -> None:
        """Store or quarantine the `deliveries` that have not already been ingested.

        Duplicates of a delivery share its `received_at`, so deduplication scans only the batch's
        time range. The cost scales with batch size rather than table size.
        """
        batch_df = validate_deliveries(deliveries.dropDuplicates(["delivery_id"]))
        writes = [
            *(partial(self._store, table) for table in self.store.tables),
            self._refuse,
        ]
        with held_with_extents(batch_df, "received_at") as range_filters:
            if range_filters:
                run_concurrently(
                    self.spark,
                    lambda write: write(batch_df, range_filters["received_at"]),
                    writes,
                )

    def _store(self, table: EvalTable, batch_df: DataFrame, in_range: Column) -> None:
        receipts = self.receipts[table.track]
        generation = lit(self.lives[table.track])
        # Reading the table first completes any interrupted commit, including its receipts.
        last_id = table.note_last_id()
        receipt_filter = in_range & (col("life") == generation)
        new_df = receipts.missing(
            filter_accepted(batch_df, table.track), ["delivery_id"], receipt_filter
        )
        inserts_df, row_count = materialize_and_measure(
            table.numbered(new_df, last_id), count("*")
        )
        if row_count:
            table.commit(
                table.stage(inserts_df),
                receipts.stage(inserts_df.withColumn("life", generation)),
            )

    def _refuse(self, batch_df: DataFrame, in_range: Column) -> None:
        rejected_df = batch_df.filter(col("status") != ACCEPTED)
        self.quarantine.insert(
            self.quarantine.missing(rejected_df, ["delivery_id"], in_range)
        )

    def read(self) -> DataFrame:
        """Return every ingested delivery with its `status`. `eval_json` is null for rejected ones.

        If a delivery's row has since been removed from its table, only its receipt data remains.
        """
        ingested_dfs = [self.quarantine.read().drop("eval_json")]
        for track, generation in self.lives.items():
            evals_df = self.store[track].read()
            receipts_df = (
                self.receipts[track]
                .read()
                .filter(col("life") == generation)
                .drop("life")
            )
            stored_df = with_track(receipts_df.join(evals_df, "id", "left"), track)
            ingested_dfs.append(stored_df.withColumn("status", lit(ACCEPTED)))
        return union_all(ingested_dfs)

    def daily_totals(self) -> DataFrame:
        """Count stored and quarantined deliveries, and stored items, per track and received date."""
        is_stored = col("status") == ACCEPTED
        return (
            self.read()
            .groupBy("track", col("received_at").cast("date").alias("received_date"))
            .agg(
                count_if(is_stored).alias("stored_rows"),
                count_if(~is_stored).alias("quarantined_rows"),
                F.sum(when(is_stored, col("test_set_size")).otherwise(0)).alias(
                    "total_size"
                ),
            )
        )


@dataclass(frozen=True)
class DeliveryBatch:
    """The deliveries received from `first_day` to `last_day`, inclusive."""

    first_day: date
    last_day: date

    def condition(self) -> Column:
        """Return a predicate on `received_at` that can be pushed down to a Parquet scan."""
        return col("received_at").between(
            utc_literal(datetime.combine(self.first_day, time.min)),
            utc_literal(datetime.combine(self.last_day, time.max)),
        )


class BatchLoader:
    """Loads complete days of deliveries, oldest first, and checkpoints each day's row count.

    A day is reprocessed if it was written but not checkpointed, if its count has since changed, or
    if a table was dropped. Reprocessing inserts only the missing rows.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.intake = DeliveryIngest(spark, schema)
        self.lives = " ".join(self.intake.lives.values())
        self.ledger = Table(
            spark, schema, "loaded_days", "day DATE, count BIGINT, lives STRING"
        )
        self.ledger.create()

    def pending(self, deliveries: DataFrame) -> list[tuple[date, int]]:
        """Return sorted (day, count) pairs for days not checkpointed with their current count."""
        checkpoints_df = (
            self.ledger.read().filter(col("lives") == self.lives).select("day", "count")
        )
        return sorted(
            set(count_deliveries_per_day(deliveries).items())
            - set(checkpoints_df.collect())
        )

    def run(
        self,
        deliveries: DataFrame,
        days_per_batch: int = 1,
        before_noting: Callable[[DeliveryBatch], None] | None = None,
    ) -> list[DeliveryBatch]:
        """Load the pending days, `days_per_batch` at a time, and return the batches.

        `before_noting` is called between each batch's write and checkpoint, and may raise to abort.
        """
        pending, batches = self.pending(deliveries), []
        for offset in range(0, len(pending), days_per_batch):
            days, counts = zip(*pending[offset : offset + days_per_batch])
            batch = DeliveryBatch(days[0], days[-1])
            self.intake.take(deliveries.filter(batch.condition()))
            if before_noting:
                before_noting(batch)
            checkpoints_df = self.spark.createDataFrame(
                pa.table({"day": days, "count": counts})
            )
            self.ledger.insert(
                checkpoints_df.withColumn("lives", lit(self.lives)).coalesce(1)
            )
            log.info(
                "loaded the deliveries of %s to %s", batch.first_day, batch.last_day
            )
            batches.append(batch)
        return batches


def count_deliveries_per_day(deliveries: DataFrame) -> dict[date, int]:
    """Return the row count for each calendar day on which deliveries were received."""
    return dict(deliveries.groupBy(col("received_at").cast("date")).count().collect())
