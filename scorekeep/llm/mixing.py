"""Mix sources to target weights by Sainte-Laguë apportionment, using only Spark built-ins.

The mix is a sequence of fixed-size token blocks. A source's successive blocks have the quotients
`votes / 1`, `votes / 3`, `votes / 5`, ..., and positions are assigned in descending quotient order.
Every contiguous range therefore approximates the target weights, and splitting the sequence into
shards gives each shard an integer quota of blocks per source.

A seed determines which text fills the quotas: each source's documents are concatenated in seeded
random order and split into blocks, which are consumed in order. An exhausted source starts a new
epoch, so no text is repeated until its entire source has been used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from scorekeep.llm.tasks import save
from scorekeep.operators.frames import spread, with_column_computed_once

# Reduce the block size until the average source has this many blocks, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 1000
QUOTIENTS_PER_TASK = 10_000
BUCKETS_PER_TASK = 8


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _num_buckets(df: DataFrame) -> int:
    return BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_offset(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `offset`, the cumulative sum of `size` over the preceding rows with the same key.

    Rows are ordered by bucket (`stretch`), then by `order_by`. `totals` has the `total` size per
    key and bucket; its extra columns are joined onto `df`. Only the totals go through a single task.
    """

    def exclusive_cumsum(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - col(column)

    bucket_keys = [*keys, "stretch"]
    bucket_offsets = totals.withColumn(
        "offset", exclusive_cumsum("total", keys, ["stretch"])
    ).drop("total")
    offset = col("offset") + exclusive_cumsum("size", bucket_keys, order_by)
    # The window needs the rows sorted by bucket anyway, so a broadcast join would save nothing.
    return df.join(bucket_offsets.hint("merge"), bucket_keys).withColumn(
        "offset", offset
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """`source` and `weight`: `pattern`, again and again, over the sources in order, null last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in pattern])[source_idx % len(pattern)]
    return documents.select("source").distinct().withColumn("weight", weight)


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return `source_size`, `cap` and `target`, in tokens, for each `origin` in `totals`.

    Uses water-filling: `share` of all tokens is allocated by weight, and any excess over a cap is
    redistributed. All uncapped sources end up at the same level of tokens per unit weight: the
    maximum over k of the level obtained by capping the first k sources, ordered by cap / weight.
    """
    sizes = totals.groupBy("origin").agg(F.sum("total").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    cap, weight = col("cap"), col("weight")
    sources = sizes.join(positive_weights, "origin", "left")
    sources = sources.withColumn(
        "cap", when(weight > 0, max_epochs * col("source_size"))
    )

    cap_window = Window.orderBy(cap / weight, "origin")
    preceding = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = share * F.sum("source_size").over(all_sources)
    tokens_left = budget - zeroifnull(F.sum(cap).over(preceding))
    weight_left = F.sum(weight).over(all_sources) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    levels = sources.withColumn("level", try_divide(tokens_left, weight_left))
    target = zeroifnull(least(cap, weight * F.max("level").over(all_sources))).cast(
        "double"
    )
    return levels.select("origin", "source_size", "cap", target.alias("target"))


def apportion(votes: DataFrame, n_blocks: int) -> DataFrame:
    """Return `origin`, `block` and `place` for the top `n_blocks` quotients of `votes`.

    `votes` has columns (origin, votes). No source exceeds `ceil(votes)` blocks. Ties are broken by
    source order.
    """
    last_block = ceil("votes") - 1
    batches = votes.filter("votes > 0").withColumn(
        "first", explode(sequence(lit(0), last_block, lit(QUOTIENTS_PER_TASK)))
    )
    blocks = sequence("first", least(col("first") + QUOTIENTS_PER_TASK - 1, last_block))
    quotients = spread(batches, "origin", "first").withColumn("block", explode(blocks))
    quotients = quotients.withColumn("quotient", col("votes") / (2 * col("block") + 1))
    # A quotient's reciprocal grows linearly with its rank, so it gives evenly sized buckets.
    quotients = quotients.withColumn(
        "stretch", floor(_num_buckets(votes) / 2 / col("quotient"))
    )
    totals = quotients.groupBy("stretch").agg(count("*").alias("total"))
    quotients = quotients.withColumn("size", lit(1))
    ranked = with_offset(quotients, totals, [], [desc("quotient"), "origin"])
    selected = ranked.filter(col("offset") < n_blocks)
    return selected.select("origin", "block", col("offset").alias("place"))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, with views by shard, document and token span."""

    block_tokens: int
    _blocks: DataFrame
    _quotas: DataFrame
    _laid_out: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self._quotas.select("shard", "origin.source", "blocks")

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per document.

        `taken` is the number of tokens the document contributes to the mix, including repeats.
        """
        return self._laid_out.select(
            "row.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled.

        At most one document per source is partially sampled; it is rounded to whole copies.
        """
        copies = F.round(try_divide("taken", "size")).cast("int")
        repeated = self._laid_out.select("row", explode(array_repeat(lit(0), copies)))
        return repeated.select("row.*")

    def pieces(self) -> DataFrame:
        """Return each block's token spans: `shard`, `place`, `doc_id`, `start`, exclusive `end`."""
        size = col("size")
        block_size = self.block_tokens
        epoch = explode(sequence(lit(0), expr("(taken - 1) div size")))
        doc_epochs = self._laid_out.filter("taken > 0").withColumn("epoch", epoch)
        doc_epochs = doc_epochs.withColumns(
            {
                "at": col("epoch") * col("source_size") + col("offset"),
                "used": least(size, col("taken") - col("epoch") * size),
            }
        )
        block_range = sequence(
            expr(f"at div {block_size}"), expr(f"(at + used - 1) div {block_size}")
        )
        spans = doc_epochs.withColumn("block", explode(block_range)).join(
            self._blocks, ["origin", "block"]
        )
        block_start = col("block") * block_size - col("at")
        start = greatest(block_start, lit(0))
        end = least(block_start + block_size, "used")
        return spans.select(
            "shard", "place", "row.doc_id", start.alias("start"), end.alias("end")
        )


def _with_random_sort_key(df: DataFrame, seed: int) -> DataFrame:
    """Add a seeded random sort key (`lot`) and its range bucket (`stretch`)."""
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "size"), 1)
    bucket = floor(col("lot") / 2.0**63 * _num_buckets(df))
    return with_column_computed_once(df, "lot", sort_key).withColumn("stretch", bucket)


def _plan_document_epochs(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Order each source by `lot` and compute tokens `taken` from full `epochs` plus the `rest`."""
    with_offsets = with_offset(df, totals, ["origin"], ["lot", "row.doc_id", "size"])
    partial_epoch_tokens = greatest(lit(0), least("size", col("rest") - col("offset")))
    return with_offsets.withColumn(
        "taken", col("epochs") * col("size") + partial_epoch_tokens
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that samples `share` of all tokens according to `weights` (source, weight).

    `size` is each row's token count. No token is sampled more than `max_epochs` times. Only
    per-source rows and per-bucket totals are ever processed in a single task.

    A null size is treated as 0, and such documents are never sampled. Null is a valid source, and
    sources without a positive weight get no tokens. Duplicate rows and null ids get no special
    handling. Extra columns are preserved whatever their names, and empty input gives an empty mix.
    """
    token_count = greatest(size.cast("long"), lit(0)).alias("size")
    keyed_docs = _with_random_sort_key(
        documents.select(
            _null_safe_source_key(), token_count, struct("*").alias("row")
        ),
        seed,
    )
    totals = save(
        keyed_docs.groupBy("origin", "stretch").agg(F.sum("size").alias("total"))
    )
    sources = save(_compute_source_targets(totals, weights, share, max_epochs))
    total_tokens, n_sources = sources.selectExpr(
        "zeroifnull(sum(target))", "count_if(target > 0)"
    ).first()
    block_size = max(
        1,
        min(
            block_tokens,
            round(total_tokens) // (MIN_BLOCKS_PER_SOURCE * max(n_sources, 1)),
        ),
    )

    # Round up for capped sources so that their final partial block can also be allocated.
    target_blocks = col("target") / block_size
    vote_count = when(col("target") >= col("cap"), ceil(target_blocks)).otherwise(
        target_blocks
    )
    votes = sources.select("origin", vote_count.alias("votes"))
    n_blocks = math.floor(votes.agg(zeroifnull(F.sum("votes"))).first()[0] + 0.5)
    blocks = apportion(votes, n_blocks).withColumn(
        "shard", expr(f"place div {blocks_per_shard}")
    )
    quotas = save(blocks.groupBy("shard", "origin").agg(count("*").alias("blocks")))

    allocations = quotas.groupBy("origin").agg(
        (F.sum("blocks") * block_size).alias("granted")
    )
    source_epochs = sources.join(allocations, "origin", "left").withColumns(
        {
            "drawn": least(zeroifnull("granted"), "cap"),
            "lap": greatest("source_size", lit(1)),
        }
    )
    source_epochs = source_epochs.selectExpr(
        "origin",
        "source_size",
        "target",
        "drawn div lap AS epochs",
        "drawn % lap AS rest",
    )
    return MixPlan(
        block_size,
        blocks,
        quotas,
        _plan_document_epochs(keyed_docs, totals.join(source_epochs, "origin")),
    )
