"""Ingest JSON Lines exports into the evaluation tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scorekeep.model import TRACK_NAMES
from scorekeep.operators.frames import union_all
from scorekeep.session import run_concurrently, materialize
from scorekeep.sources.inputs import evaluation_schema
from scorekeep.sources.lines import parse_lines, read_lines
from scorekeep.sources.store import EvalStore
from scorekeep.sources.tables import Table


class LineIngest:
    """Routes each line of an export to exactly one table.

    Valid lines go to their track's table and invalid lines go to `quarantine` unchanged. Valid
    lines from a folder that matches no known track are stored in `unrouted`, without an id.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.store = EvalStore(spark, schema)
        self.quarantine = Table(
            spark, schema, "bad_lines", "track STRING, bad_line STRING"
        )
        self.unrouted = Table(
            spark,
            schema,
            "unrouted_evals",
            f"track STRING, {evaluation_schema('VARIANT')}",
        )
        for target in (self.store, self.quarantine, self.unrouted):
            target.create()

    def run(self, folder: str) -> None:
        """Ingest the export in `folder`. Each line is parsed once."""
        parsed_df = materialize(
            parse_lines(read_lines(self.spark, folder))
            .withColumn("bad_line", when(~col("is_good"), col("line")))
            .drop("line")
        )
        valid_df = parsed_df.filter("is_good").withColumn(
            "id", lit(None).cast("bigint")
        )
        track = col("track")
        writes = [
            *[
                (table.append, valid_df.filter(track == table.track.name))
                for table in self.store.tables
            ],
            (self.unrouted.insert, valid_df.filter(~track.isin(*TRACK_NAMES))),
            (self.quarantine.insert, parsed_df.filter(~col("is_good"))),
        ]
        run_concurrently(self.spark, lambda write: write[0](write[1]), writes)

    def read(self) -> DataFrame:
        """Return all ingested rows, with a `status` of stored or quarantined."""
        stored_df = union_all([self.store.read(), self.unrouted.read()])
        return union_all(
            [
                stored_df.withColumn("status", lit("stored")),
                self.quarantine.read().withColumn("status", lit("quarantined")),
            ]
        )
