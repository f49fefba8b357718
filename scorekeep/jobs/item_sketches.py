"""Estimate the number of distinct items each model was tested on, using daily sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from scorekeep.operators.scores import is_valid_score
from scorekeep.sources.tables import Table

# 2**14 registers: 16 kB per sketch at most, for a standard error of 0.8%.
LOG2_REGISTERS = 14


class ItemSketches:
    """A table of HyperLogLog sketches of item ids, per model and day.

    Sketches are mergeable, so late or duplicate scores can be added any time without double counting.
    """

    def __init__(self, spark: SparkSession, schema: str):
        columns = "model_name STRING, item_date DATE, sketch BINARY"
        self.table = Table(spark, schema, "item_sketches", columns)
        self.table.create()

    def add(self, scores: DataFrame) -> None:
        """Store one sketch for each model and day that has a valid score in `scores`."""
        self.table.insert(
            scores.filter(is_valid_score())
            .groupBy("model_name", col("item_time").cast("date").alias("item_date"))
            .agg(hll_sketch_agg("item_id", LOG2_REGISTERS).alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Return approximate daily and cumulative distinct item counts per model and day."""
        cumulative_window = Window.partitionBy("model_name").orderBy("item_date")
        return (
            self.table.read()
            .groupBy("model_name", "item_date")
            .agg(hll_union_agg("sketch").alias("sketch"))
            .select(
                "model_name",
                "item_date",
                hll_sketch_estimate("sketch").alias("items_that_day"),
                hll_sketch_estimate(
                    hll_union_agg("sketch").over(cumulative_window)
                ).alias("items_so_far"),
            )
        )
