"""Generate pairwise matchups from a lineup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size


def generate_matchups(
    df: DataFrame, lineup_col: str, with_self: bool = False
) -> DataFrame:
    """Return one row per pair of elements in `lineup_col`: the earlier as `a`, the later as `b`.

    `with_self` also pairs each element with itself. A lineup lists each model or judge once, so its
    length depends on the number of distinct names, not the row count. Pairs are generated within
    each row, so they can be partially aggregated before any shuffle.
    """
    members = col(lineup_col)
    remaining_members = F.slice(
        members, col("_place") + (1 if with_self else 2), size(members)
    )
    return (
        df.select("*", posexplode(members).alias("_place", "a"))
        .withColumn("b", explode(remaining_members))
        .drop("_place", lineup_col)
    )
