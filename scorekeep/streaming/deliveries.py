"""Streaming jobs that process evaluation deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from scorekeep.functions.logic import all_not_null
from scorekeep.functions.results import entry_count, extract_raw_entries
from scorekeep.jobs.deliveries import ACCEPTED
from scorekeep.jobs.intake import DeliveryIngest
from scorekeep.model import SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.results import unpack
from scorekeep.sources.tables import UpsertTable


class DeliveryIngestJob:
    """Ingests each delivery exactly once and quarantines those that fail schema validation.

    Deliveries are deduplicated against the target tables, so the job is stateless and duplicates
    may arrive at any time.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.intake = DeliveryIngest(spark, schema)

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        """Return a writer that passes each micro-batch to `DeliveryIngest`."""
        return deliveries_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.intake.take(batch_df)
        )

    def read(self) -> DataFrame:
        """Return the status of each delivery, with an entry count for accepted deliveries."""
        num_entries = when(
            col("status") == ACCEPTED,
            entry_count(extract_raw_entries(col("eval_json"))),
        )
        return self.intake.read().select(
            "delivery_id",
            "status",
            "track",
            *SLOT_KEYS,
            num_entries.alias("entry_count")
        )


class LatestWinnersJob:
    """Maintains the declared winner of the latest period for each track and series.

    A correction for that period replaces the winner; a late delivery for an older period does not.
    """

    def __init__(self, spark: SparkSession, schema: str):
        columns = (
            "track STRING, suite_id BIGINT, type STRING, delivery_id BIGINT, "
            "test_set_from TIMESTAMP_NTZ, test_set_size INT, win_model STRING"
        )
        self.table = UpsertTable(
            spark, schema, "latest_winners", columns, [*SERIES_KEYS, "track"]
        )
        self.table.create()

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        """Return a writer that keeps one delivery per key in state and upserts the updated keys."""
        latest_delivery = F.max(
            struct(
                "test_set_from",
                "received_at",
                "delivery_id",
                "test_set_size",
                "win_model",
            )
        )
        latest_df = (
            unpack(deliveries_df.filter(all_not_null(*deliveries_df.columns)))
            .filter(all_not_null("win_model"))
            .groupBy(*self.table.keys)
            .agg(latest_delivery.alias("newest"))
            .select(*self.table.keys, "newest.*")
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert_batch
        )

    def read(self) -> DataFrame:
        """Return the latest winner for each track and series."""
        return self.table.read().drop("version")
