"""Tests for salted joins and aggregations on skewed keys."""

from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from scorekeep.operators.hot_keys import (
    aggregate_with_salts,
    salted_join,
    with_group_summary,
)
from scorekeep.session import session_settings

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_salting_spreads_hot_key_across_partitions_without_aqe(spark):
    df = spark.range(8000).withColumn("key", greatest(col("id") - 7989, lit(0)))
    counts = df.groupBy("key").agg(count("*").alias("n"))
    salted_counts = aggregate_with_salts(df, ["key"], [count("*").alias("n")], ["id"])
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        for joined in (
            with_group_summary(df, ["key"], [count("*").alias("n")], ["id"]),
            salted_join(df, counts, ["key"], ["id"]),
            salted_join(df, salted_counts, ["key"], ["id"]),
        ):
            partition_counts = (
                joined.groupBy(spark_partition_id(), "n").count().collect()
            )
            assert (
                sum(row["count"] for row in partition_counts if row.n == 7990) == 7990
            )
            assert sum(row["count"] for row in partition_counts if row.n == 1) == 10
            assert max(row["count"] for row in partition_counts) < 2500
