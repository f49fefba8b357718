"""Running Elo ratings per series, which give more weight to recent challenges.

Each update depends on the previous ratings, but a series may be too long for one task. Challenges
are therefore sorted and split into blocks, which are replayed in parallel from estimated starting
ratings. Newton's method refines the estimates until each block's starting ratings match the
previous block's final ratings. A single-block series converges in one pass. Each pass makes at
least one more block exact, and a few passes are usually enough.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from scorekeep.functions.logic import all_not_null
from scorekeep.model import SERIES_KEYS, SLOT_KEYS
from scorekeep.operators.frames import spread, union_all
from scorekeep.operators.results import with_model_ranking
from scorekeep.session import materialize, materialize_and_measure

INITIAL_RATING = 1000.0
K_FACTOR = 32
RATING_SCALE = 400

ROWS_PER_BLOCK = 20_000

# Maximum residual at block boundaries, in rating points. A final correction removes the remainder.
TOLERANCE = 1e-6

# Track derivatives only for a block's most active models. Bounds memory; at worst adds passes.
TRACKED_MODELS = 64

BLOCK_KEY = (*SERIES_KEYS, "block")
_BLOCK_SCHEMA = "suite_id BIGINT, type STRING, block BIGINT"
_MODELS_SCHEMA = f"{_BLOCK_SCHEMA}, models ARRAY<STRING>, contests ARRAY<BIGINT>"
_REPLAY_SCHEMA = (
    f"{_MODELS_SCHEMA}, start ARRAY<DOUBLE>, end ARRAY<DOUBLE>, slopes ARRAY<DOUBLE>"
)
_ESTIMATES_SCHEMA = (
    f"{_MODELS_SCHEMA}, start ARRAY<DOUBLE>, end ARRAY<DOUBLE>, miss DOUBLE"
)


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based positions within consecutive runs of the given `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def _update_ratings(
    state: np.ndarray, ranked_rows: np.ndarray, sizes: np.ndarray, rounds: np.ndarray
) -> None:
    """Apply Elo updates in place for challenges of the given `sizes`, vectorized per round.

    `ranked_rows` indexes `state`, best model first. Each row holds a rating, then its derivatives.
    """
    num_opponents = np.repeat(sizes, sizes) - 1
    num_wins = num_opponents - _positions_within_runs(sizes)
    winners = np.repeat(np.arange(len(ranked_rows)), num_wins)
    losers = winners + 1 + _positions_within_runs(num_wins)
    matchup_rounds = np.repeat(rounds, sizes)[winners]
    round_order = np.argsort(matchup_rounds, kind="stable")
    for matchups in np.split(round_order, np.bincount(matchup_rounds).cumsum()[:-1]):
        winner_rows = ranked_rows[winners[matchups]]
        loser_rows = ranked_rows[losers[matchups]]
        delta = state[loser_rows] - state[winner_rows]
        loss_prob = 1 / (1 + 10 ** (-delta[:, 0] / RATING_SCALE))
        gain = K_FACTOR / num_opponents[winners[matchups]] * loss_prob
        delta *= (gain * (1 - loss_prob) * (math.log(10) / RATING_SCALE))[:, None]
        delta[:, 0] = gain
        np.add.at(state, winner_rows, delta)
        np.subtract.at(state, loser_rows, delta)


def _replay_blocks(blocks: pa.RecordBatch, tracked: int) -> pa.RecordBatch:
    """Replay blocks from their estimated `start` ratings, computing `end` and its Jacobian."""
    rankings = blocks["lineups"].flatten()
    block_lengths = blocks["lineups"].value_lengths().to_numpy()
    encoded_names = rankings.flatten().dictionary_encode()
    sizes = rankings.value_lengths().to_numpy()
    block_indices = np.repeat(np.repeat(np.arange(len(blocks)), block_lengths), sizes)
    block_model_keys = (
        block_indices * len(encoded_names.dictionary) + encoded_names.indices.to_numpy()
    )
    _, first_indices, inverse_indices, challenge_counts = np.unique_all(
        block_model_keys
    )
    activity_order = np.lexsort(
        (first_indices, -challenge_counts, block_indices[first_indices])
    )
    model_counts = np.bincount(block_indices[first_indices])

    estimates = blocks["start"].flatten().to_numpy()
    start = estimates if len(estimates) else np.full(len(first_indices), INITIAL_RATING)
    num_tracked = min(tracked, model_counts.max())
    state = np.column_stack(
        [start, _positions_within_runs(model_counts)[:, None] == np.arange(num_tracked)]
    )
    _update_ratings(
        state,
        np.argsort(activity_order)[inverse_indices],
        sizes,
        _positions_within_runs(block_lengths),
    )

    def group_by_block(values, values_per_model: int = 1) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, model_counts.cumsum() * values_per_model), values
        )

    return pa.record_batch(
        {
            **{name: blocks[name] for name in BLOCK_KEY},
            "models": group_by_block(
                rankings.flatten().take(first_indices[activity_order])
            ),
            "contests": group_by_block(challenge_counts[activity_order]),
            "start": group_by_block(start),
            "end": group_by_block(state[:, 0]),
            "slopes": group_by_block(
                state[:, 1:].ravel(), values_per_model=num_tracked
            ),
        }
    )


def _propagate_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate ratings through the blocks of each series to refine their starting estimates."""
    series_key, ratings = None, {}
    for batch in batches:
        blocks = batch.to_pylist()
        for block in blocks:
            if series_key != (series_key := [block[name] for name in SERIES_KEYS]):
                ratings = {}
            start = np.array(
                [ratings.get(name, INITIAL_RATING) for name in block["models"]]
            )
            residual = start - block["start"]
            jacobian = np.reshape(block.pop("slopes"), (len(start), -1))[
                :, : len(start)
            ]
            num_tracked = jacobian.shape[1]
            end = block["end"] + jacobian @ residual[:num_tracked]
            ratings.update(zip(block["models"], end))
            block.update(start=start, end=end, miss=np.abs(residual).max())
        yield pa.RecordBatch.from_pylist(blocks)


def _refine_estimates(blocks: DataFrame, tracked: int) -> DataFrame:
    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_replay_blocks(batch, tracked) for batch in batches)

    replayed = spread(blocks, *BLOCK_KEY).mapInArrow(replay_batches, _REPLAY_SCHEMA)
    return (
        spread(replayed, *SERIES_KEYS)
        .sortWithinPartitions(*BLOCK_KEY)
        .mapInArrow(_propagate_ratings, _ESTIMATES_SCHEMA)
    )


def _split_into_blocks(rankings: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per block, with its model rankings (`lineups`) in chronological order."""
    sorted_challenges = sort_array(
        collect_list(struct("test_set_from", "id", "finishers"))
    )
    block_id = spark_partition_id().cast("bigint")
    partitioned = rankings.repartitionByRange(
        num_partitions, *SLOT_KEYS, "id"
    ).withColumn("block", block_id)
    return partitioned.groupBy(*BLOCK_KEY).agg(
        sorted_challenges["finishers"].alias("lineups")
    )


def compute_elo_ratings(
    challenges: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute each model's final Elo rating per series, applying challenges chronologically."""
    ranked = with_model_ranking(challenges.filter(all_not_null(*SLOT_KEYS))).filter(
        size("ranking") >= 2
    )
    rankings, num_rows = materialize_and_measure(
        ranked.select(*SLOT_KEYS, "id", col("ranking.model_name").alias("finishers")),
        count("*"),
    )
    num_partitions = num_rows // rows_per_block + 1
    blocks = materialize(_split_into_blocks(rankings, num_partitions))
    pending = blocks.withColumn("start", lit(None).cast("array<double>"))
    converged = []
    for iteration in range(num_partitions):
        # Skip derivatives on the first pass: estimates are too far off, and most series need only one.
        refined = _refine_estimates(pending, tracked=TRACKED_MODELS if iteration else 0)
        estimates, max_residual = materialize_and_measure(refined, F.max("miss"))
        if (max_residual or 0) <= TOLERANCE:
            return _get_final_ratings(union_all([*converged, estimates]))
        unconverged_keys = (
            estimates.filter(col("miss") > TOLERANCE).select(*SERIES_KEYS).distinct()
        )
        converged.append(
            estimates.join(unconverged_keys, list(SERIES_KEYS), "left_anti")
        )
        start_ratings = estimates.join(unconverged_keys, list(SERIES_KEYS)).select(
            *BLOCK_KEY, "start"
        )
        pending = blocks.join(start_ratings, list(BLOCK_KEY))
    raise RuntimeError(
        f"the blocks of a series still miss each other after {num_partitions} passes"
    )


def _get_final_ratings(estimates: DataFrame) -> DataFrame:
    per_model = estimates.select(
        *BLOCK_KEY, inline(arrays_zip("models", "contests", "end"))
    )
    return per_model.groupBy(*SERIES_KEYS, col("models").alias("model_name")).agg(
        F.sum("contests").alias("contests"), max_by("end", "block").alias("rating")
    )
