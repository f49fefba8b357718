"""Bootstrap estimates of each model's probability of winning a challenge on resampled test items.

A test set is split into blocks of items, usually just one. Each resample first allocates its draws
to the blocks using a multinomial sample that every block computes identically. Each block then
samples its allocation from its own items. This is exactly equivalent to sampling with replacement
from the whole test set, with a sample size equal to the test set size.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scorekeep.functions.numbers import mean_score
from scorekeep.model import CHALLENGE, SLOT_KEYS
from scorekeep.operators.frames import spread
from scorekeep.operators.hot_keys import with_group_summary
from scorekeep.operators.scores import counted_scores, assign_test_sets, sum_aggregates
from scorekeep.session import materialize

RESAMPLES = 1000
ITEMS_PER_BLOCK = 2000
TIE_TOLERANCE = 1e-11

_OUTCOMES_TYPE = (
    "ARRAY<STRUCT<model_name: STRING, win_chance: DOUBLE, "
    "total: ARRAY<DOUBLE>, weight: ARRAY<DOUBLE>>>"
)


def _iter_score_matrices(cells: pa.ListArray) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield the model names and items x models score matrix of each cell list (0 if missing)."""
    flat_cells = cells.flatten()
    encoded_names = flat_cells.field("model_name").dictionary_encode()
    model_names = encoded_names.dictionary.to_numpy(zero_copy_only=False)
    columns = (
        flat_cells.field("item_id"),
        encoded_names.indices,
        flat_cells.field("item_score"),
    )
    offsets = np.cumsum(cells.value_lengths().to_numpy())[:-1]
    for items, models, scores in zip(
        *[np.split(column.to_numpy(), offsets) for column in columns]
    ):
        item_ids, row_indices = np.unique(items, return_inverse=True)
        model_codes, col_indices = np.unique(models, return_inverse=True)
        matrix = np.zeros((len(item_ids), len(model_codes)))
        matrix[row_indices, col_indices] = scores
        yield model_names[model_codes].tolist(), matrix


def draw_resample_counts(
    sizes: Sequence[int], block_index: int, resamples: int, seed: int
) -> np.ndarray:
    """Return the items x resamples matrix of draw counts for one block, given all block `sizes`."""
    num_items = sum(sizes)
    shared_rng = np.random.default_rng([seed % 2**64, num_items, 0])
    sample_sizes = shared_rng.multinomial(
        num_items, np.divide(sizes, num_items), resamples
    )[:, block_index]
    block_rng = np.random.default_rng([seed % 2**64, num_items, 1 + block_index])
    sampled_items = block_rng.integers(sizes[block_index], size=sample_sizes.sum())
    flat_indices = sampled_items * resamples + np.repeat(
        np.arange(resamples), sample_sizes
    )
    return np.bincount(flat_indices, minlength=sizes[block_index] * resamples).reshape(
        -1, resamples
    )


def _compute_win_shares(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    means = totals / np.maximum(weights, 1)
    is_winner = means >= means.max(axis=0) - TIE_TOLERANCE
    return (is_winner / is_winner.sum(axis=0)).mean(axis=1)


def _split_into_blocks(cells: DataFrame, items_per_block: int) -> DataFrame:
    """Return one row per block: its `cells`, its test set's block `sizes` and its index (`place`)."""
    num_blocks = ceil(count("*") / items_per_block).alias("blocks")
    item_cells = collect_list(struct("item_id", "model_name", "item_score"))
    items = materialize(
        cells.groupBy(*SLOT_KEYS, "item_id").agg(item_cells.alias("cells"))
    )
    blocks = materialize(
        with_group_summary(items, SLOT_KEYS, [num_blocks], spread_by=["item_id"])
        .groupBy(*SLOT_KEYS, pmod(xxhash64("item_id"), "blocks").alias("block"))
        .agg(flatten(collect_list("cells")).alias("cells"), count("*").alias("size"))
    )
    block_sizes = sort_array(collect_list(struct("block", "size"))).alias("listing")
    return with_group_summary(
        blocks, SLOT_KEYS, [block_sizes], spread_by=["block"]
    ).select(
        *SLOT_KEYS,
        "cells",
        col("listing.size").alias("sizes"),
        (array_position("listing.block", col("block")) - 1).alias("place"),
    )


def _resample_blocks(blocks: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the score `total` and `weight` of each resample, per block and model.

    A block that covers an entire test set needs no further aggregation, so it returns `win_chance`
    instead.
    """
    outcome_type = to_arrow_type(DataType.fromDDL(_OUTCOMES_TYPE))

    @arrow_udf(_OUTCOMES_TYPE)
    def resample(cells: pa.Array, sizes: pa.Array, block_indices: pa.Array) -> pa.Array:
        matrices = list(_iter_score_matrices(cells))
        layouts = list(zip(sizes.to_pylist(), block_indices.to_pylist()))
        outcomes = [None] * len(cells)
        # Sampling dominates the cost, so reuse draws across blocks with the same sizes and index.
        sorted_rows = sorted(range(len(cells)), key=layouts.__getitem__)
        for (block_sizes, block_index), rows in groupby(
            sorted_rows, key=layouts.__getitem__
        ):
            counts = draw_resample_counts(
                block_sizes, block_index, resamples, seed
            ).astype(float)
            for row in rows:
                models, matrix = matrices[row]
                sums = (matrix.T @ counts, np.sign(matrix.T) @ counts)
                nulls = [None] * len(models)
                is_single_block = len(block_sizes) == 1
                fields = (
                    (_compute_win_shares(*sums), nulls, nulls)
                    if is_single_block
                    else (nulls, *sums)
                )
                outcomes[row] = list(zip(models, *fields))
        return pa.array(outcomes, outcome_type)

    num_items = aggregate("sizes", lit(0).cast("bigint"), lambda acc, size: acc + size)
    return spread(blocks, *SLOT_KEYS, "place").select(
        *SLOT_KEYS,
        num_items.alias("items"),
        inline(resample("cells", "sizes", "place")),
    )


def estimate_win_probabilities(
    scores: DataFrame,
    resamples: int = RESAMPLES,
    seed: int = 0,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Estimate each model's win probability per challenge test set, splitting ties equally."""
    cell_keys = ["item_id", *SLOT_KEYS, "model_name"]
    model_keys = [*SLOT_KEYS, "model_name", "items"]
    cells = (
        counted_scores(assign_test_sets(scores, CHALLENGE), *cell_keys)
        .groupBy(*cell_keys)
        .agg(*sum_aggregates())
        .select(*cell_keys, mean_score(col("total"), col("scores")).alias("item_score"))
    )
    outcomes = materialize(
        _resample_blocks(_split_into_blocks(cells, items_per_block), resamples, seed)
    )
    resample_window = Window.partitionBy(*SLOT_KEYS, "resample")
    is_winner = col("mean") >= F.max("mean").over(resample_window) - TIE_TOLERANCE
    multi_block_results = (
        outcomes.select(*model_keys, posexplode(arrays_zip("total", "weight")))
        .groupBy(*model_keys, col("pos").alias("resample"))
        .agg(
            (F.sum("col.total") / greatest(F.sum("col.weight"), lit(1.0))).alias("mean")
        )
        .withColumn("leads", is_winner.cast("int"))
        .withColumn("share", col("leads") / F.sum("leads").over(resample_window))
        .groupBy(*model_keys)
        .agg(avg("share").alias("win_chance"))
    )
    return (
        outcomes.where("total IS NULL")
        .select(*model_keys, "win_chance")
        .union(multi_block_results)
    )
