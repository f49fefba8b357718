"""Salted joins for skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, explode, expr, lit, pmod, sequence, xxhash64

NUM_SALTS = 64


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each group's row only for the salts it uses, limiting fan-out for small groups."""
    all_salts = sequence(lit(0), lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("_salts", salt) == 1)
    return groups.withColumn("_salt", explode(used_salts)).drop("_salts")


def aggregate_with_salts(
    rows: DataFrame,
    keys: Sequence[str],
    summary: Sequence[Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Return each group's `summary` aggregates and `_salts` bitmask, salting on `spread_by`."""
    return _with_salt(rows, spread_by).groupBy(*keys).agg(*summary, _salt_bitmask())


def with_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    summary: Sequence[Column],
    spread_by: Sequence[str],
    having: Column | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add each group's `summary` aggregates to its rows, dropping groups that fail `having`.

    Unlike a window, this does not shuffle a whole group to one task: aggregates are combined
    map-side and joined back to rows salted on `spread_by`. Rows with a null key are dropped. `keep`
    can materialize the aggregates so that their shuffle data is freed before `rows` is shuffled.
    """
    salted = _with_salt(rows, spread_by)
    groups = salted.groupBy(*keys).agg(*summary, _salt_bitmask())
    if having is not None:
        groups = groups.filter(having)
    if keep is not None:
        groups = keep(groups).hint("merge")
    return salted.join(_replicate_per_salt(groups), [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, salted on `spread_by`, to a `lookup` table with few rows per key.

    Reads `rows` twice, unless `lookup` already has `_salts` from `aggregate_with_salts` on `rows`.
    """
    if "_salts" not in lookup.columns:
        lookup = aggregate_with_salts(rows, keys, [], spread_by).join(
            lookup, list(keys)
        )
    salted = _with_salt(rows, spread_by)
    return salted.join(_replicate_per_salt(lookup), [*keys, "_salt"], how).drop("_salt")
