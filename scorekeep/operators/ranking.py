"""Select the top N rows per group.

Spark applies a `row_number` limit to every partition before the shuffle, so each input task
shuffles at most N rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in column `place`."""
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(place) <= limit)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by`."""
    return get_top_n_per_key(df, keys, order_by, 1, place="_place").drop("_place")


def get_latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest values of the `order_by` columns for each key."""
    return get_first_per_key(df, keys, [desc(name) for name in order_by])
