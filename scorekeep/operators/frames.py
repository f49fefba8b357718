"""Helpers that control the query plan without changing the data."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, explode

from scorekeep.session import estimate_size_bytes, estimate_scanned_bytes

ROW_GROUP_BYTES = 128 * 1024 * 1024

# Target bytes of source table data per task, for tasks that sort their rows several times.
SORTING_TASK_BYTES = 8 * 1024 * 1024
MAX_SORT_PARTITIONS = 100_000


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive `value` only once per row.

    The optimizer inlines a projected expression into every downstream filter that uses it. A
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def group_without_partial_agg(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` without map-side partial aggregation.

    Use this when the input is already reduced to a few rows per group, such as one per model.
    Partial aggregation then has nothing to combine and costs more than the shuffle.
    """
    return rows.repartition(*keys).groupBy(*keys)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` across the cluster before work that is expensive for their size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def repartition_for_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the partition count with the source tables' size.

    A chain of windows and aggregates on `keys` buffers its rows once per step, but adaptive query
    execution sizes partitions only by compressed shuffle size. This shuffle replaces the one the
    chain would add. If the source tables are small, `rows` is returned unchanged.
    """
    num_partitions = min(
        estimate_scanned_bytes(rows) // SORTING_TASK_BYTES, MAX_SORT_PARTITIONS
    )
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *keys)
    return rows


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by `key` if it has too few row groups to use every core.

    A large table is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < num_cores * ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, key)
    return df
