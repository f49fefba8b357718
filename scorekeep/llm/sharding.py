"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards claim their
next free slot in round-robin order, so slot counts differ by at most one, and adding or removing
a shard reassigns few other slots.
"""

import math
from collections.abc import Iterable
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_intdigest

DEFAULT_NUM_SLOTS = 65_537

# Limits the size of the broadcast lookup table, which takes tens of bytes per slot.
MAX_SLOTS = 2_000_000


def build_lookup_table(
    shards: Iterable[int], slots: int = DEFAULT_NUM_SLOTS, seed: int = 0
) -> list[int]:
    """Return the shard assigned to each slot. The result is independent of the order of `shards`."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"need 1 <= shards <= slots <= {MAX_SLOTS}, not {len(shards)} and {slots}"
        )
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be prime, not {slots}")

    # A prime slot count guarantees that any step size visits every slot.
    next_slot, step = {}, {}
    for shard in shards:
        quotient, next_slot[shard] = divmod(
            xxh3_128_intdigest(f"{seed}/{shard}".encode()), slots
        )
        step[shard] = quotient % (slots - 1) + 1
    shard_by_slot = [None] * slots
    for shard in islice(cycle(shards), slots):
        while shard_by_slot[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + step[shard]) % slots
        shard_by_slot[next_slot[shard]] = shard
    return shard_by_slot


def assign_shards(
    documents: DataFrame,
    shards: Iterable[int],
    slots: int = DEFAULT_NUM_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns of `documents`.

    No shuffle is required. Assignment depends only on `doc_id`, so large sources and duplicate
    texts do not cause skew, and rows with the same ID share a shard. Rows with a null ID are hashed
    by text. All rows are preserved, and empty input produces an empty result.
    """
    shard_by_slot = pa.array(build_lookup_table(shards, slots, seed), pa.int32())
    lookup_table = pa.table(
        {"slot": pa.array(range(slots), pa.int32()), "shard": shard_by_slot}
    )
    shard_key = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    unassigned = documents.drop("slot", "shard")
    with_slots = unassigned.select(
        struct("*").alias("row"), pmod(shard_key, lit(slots)).cast("int").alias("slot")
    )
    sharded = with_slots.join(
        broadcast(documents.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return sharded.select("row.*", "slot", "shard")


def write_shards(sharded: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Write the result of `assign_shards` to `output_dir`, which must not exist, and read it back.

    Each shard is a `shard=N` partition directory of Parquet files, with rows in seeded random order.
    A shard too large for one task is split across several.
    """
    rebalanced = sharded.hint("rebalance", "shard")
    randomized = rebalanced.sortWithinPartitions("shard", xxhash64("doc_id", lit(seed)))
    randomized.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
