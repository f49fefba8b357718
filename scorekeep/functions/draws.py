"""Deterministic pseudo-random values derived from a key.

`rand()` depends on a row's position in its partition, so its output can change with repartitioning
or task retries. A hash of the row's key is stable in both cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def draw_integer(key: Column, salt: str, low: int, high: int) -> Column:
    """Draw a uniform integer from `low` to `high` inclusive, independently for each `salt`."""
    return (low + pmod(xxhash64(key, lit(salt)), lit(high - low + 1))).cast("int")
