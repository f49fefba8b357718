"""Link similar documents that share a posting list, without materializing all candidate pairs.

Each document is first compared with its pivot (`home`): the best-ranked document in any of its
posting lists. This resolves a near-duplicate group of any size in linear time. Documents with the
same pivot and match result form a `cell`. The remaining comparisons are between cells that share a
posting list, and within cells that did not match their pivot. They run in tiles of bounded size,
each of which skips already connected pairs and returns a spanning forest.

The connected components equal those from an all-pairs comparison within each posting list, or are
larger where a tile happens to confirm a pair that shares no list.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorekeep.llm.components import LINKS_SCHEMA
from scorekeep.llm.tasks import make_row_udf, save
from scorekeep.operators.hot_keys import salted_join, with_group_summary

# Target number of documents per side of a tile. A long document counts once per DOCUMENT_BYTES.
TILE_DOCUMENTS = 128
DOCUMENT_BYTES = 32 * 1024

# Maximum size of the broadcast Bloom filter, in 64-bit words.
PREFILTER_WORDS = 2**20


class Comparison(Protocol):
    """A similarity test over a small batch of documents, referenced by index."""

    def shortlist(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that need an exact comparison with document `idx`."""

    def confirm(self, idx: int, other_idx: int) -> bool:
        """Return whether the two documents match."""


def prefilter_by_id(texts: DataFrame, required_ids: DataFrame) -> DataFrame:
    """Drop most rows not in `required_ids` with a Bloom filter, to avoid shuffling them."""
    word = pmod(xxhash64("doc_id"), lit(PREFILTER_WORDS))
    bit = expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bloom_filter = required_ids.groupBy(word.alias("word")).agg(
        bit_or(bit).alias("bits")
    )
    might_contain = (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
    return texts.join(broadcast(bloom_filter), might_contain, "semi")


def _assign_cells(
    members: DataFrame, make_comparison: Callable[[list], Comparison]
) -> DataFrame:
    """Assign each member a `cell`: its pivot (`home`) and whether it failed to match (`apart`)."""

    def differs_from_pivot(content: dict, pivot_content: dict) -> bool:
        comparison = make_comparison([content, pivot_content])
        return not (
            len(comparison.shortlist(0, np.array([1]))) and comparison.confirm(0, 1)
        )

    pivots = members.select(
        col("doc_id").alias("home_id"), col("content").alias("home_content")
    )
    non_pivots = members.withColumn("home_id", col("home.doc_id")).filter(
        "doc_id <> home_id"
    )
    compared = salted_join(
        non_pivots, pivots, ["home_id"], spread_by=["doc_id"]
    ).withColumn(
        "apart", make_row_udf(differs_from_pivot, "boolean")("content", "home_content")
    )
    self_pivots = members.filter("doc_id = home.doc_id").withColumn("apart", lit(False))
    load = greatest(octet_length("content.text") / DOCUMENT_BYTES, lit(1.0))
    output_cols = ["doc_id", struct("home", "apart").alias("cell"), load.alias("load")]
    return compared.select(*output_cols).unionByName(self_pivots.select(*output_cols))


def _plan_comparisons(postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the remaining comparisons as `cell`, its `host` cell and a probe-side flag, `guest`.

    Most documents in a posting list share the best-ranked pivots, so even long lists have few cells.
    """
    key_cells = postings.join(cells, "doc_id").select("key", "cell").distinct()
    cross_pairs = key_cells.join(key_cells.toDF("key", "host"), "key").filter(
        "host < cell"
    )
    self_pairs = cells.filter("cell.apart").select("cell", col("cell").alias("host"))
    probe_side = struct("cell", "host", lit(True).alias("guest"))
    host_side = struct(col("host").alias("cell"), "host", lit(False).alias("guest"))
    cell_pairs = cross_pairs.select("cell", "host").unionByName(self_pairs)
    return cell_pairs.select(inline(array(probe_side, host_side))).distinct()


def _assign_tiles(
    cells: DataFrame, comparisons: DataFrame, tile_documents: int
) -> DataFrame:
    """Hash-partition each host cell and its probe rows into blocks, with a tile per block pair."""
    is_probe = col("guest")

    def count_blocks(side):
        return ceil(F.sum(when(side, col("load"))) / tile_documents)

    block_counts = [
        count_blocks(~is_probe).alias("host_blocks"),
        count_blocks(is_probe).alias("guest_blocks"),
    ]
    assignments = salted_join(cells, comparisons, ["cell"], spread_by=["doc_id"])
    assignments = with_group_summary(
        assignments, ["host"], block_counts, spread_by=["doc_id"]
    )
    n_blocks = when(is_probe, col("guest_blocks")).otherwise(col("host_blocks"))
    n_other_blocks = col("host_blocks") + col("guest_blocks") - n_blocks
    block = pmod(xxhash64("doc_id"), n_blocks)
    other_block = col("facing")
    return assignments.withColumn(
        "facing", explode(sequence(lit(0), n_other_blocks - 1))
    ).select(
        "doc_id",
        "guest",
        (col("cell") == col("host")).alias("resident"),
        when(~col("cell.apart"), col("cell.home.doc_id"))
        .otherwise(col("doc_id"))
        .alias("label"),
        col("host.home.doc_id").alias("host_id"),
        col("host.apart").alias("host_apart"),
        when(is_probe, other_block).otherwise(block).alias("host_block"),
        when(is_probe, block).otherwise(other_block).alias("guest_block"),
    )


def _link_tile(
    tile: pa.Table, make_comparison: Callable[[list], Comparison]
) -> pa.Table:
    """Return a spanning forest of the matches between the tile's probe and host documents."""
    ids, is_probe, in_host_cell = (
        tile[name].to_numpy() for name in ("doc_id", "guest", "resident")
    )
    labels = tile["label"].to_numpy().copy()
    comparison = make_comparison(tile["content"].to_pylist())
    links = []
    for idx in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (labels != labels[idx])
        if in_host_cell[idx]:
            is_candidate &= ids < ids[idx]
        for other_idx in comparison.shortlist(idx, np.flatnonzero(is_candidate)):
            if labels[other_idx] != labels[idx] and comparison.confirm(idx, other_idx):
                links.append((ids[idx], labels[other_idx]))
                labels[labels == labels[idx]] = labels[other_idx]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def link_within_lists(
    postings: DataFrame,
    texts: DataFrame,
    make_comparison: Callable[[list], Comparison],
    tile_documents: int = TILE_DOCUMENTS,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return links (one, other) connecting all similar documents that share a posting list.

    `postings` has `doc_id`, the list's `key`, and a `rank` that is lowest for the documents most
    representative of their group. `make_comparison` receives one dict per document, with its `text`
    from `texts` and any additional columns from `details`, joined on `doc_id`.
    """
    key_aggs = [
        F.min(struct("rank", "doc_id")).alias("lead"),
        count("*").alias("length"),
    ]
    shared = with_group_summary(
        postings, ["key"], key_aggs, ["doc_id"], col("length") > 1
    )
    shared_postings = save(shared.select("doc_id", "key", "lead"))
    pivots = shared_postings.groupBy("doc_id").agg(F.min("lead").alias("home"))
    contents = prefilter_by_id(texts, shared_postings)
    if details is not None:
        contents = contents.join(details, "doc_id")
    content = struct(*contents.drop("doc_id").columns).alias("content")
    members = save(contents.join(pivots, "doc_id").select("doc_id", content, "home"))
    cells = save(_assign_cells(members, make_comparison))
    assignments = _assign_tiles(
        cells, save(_plan_comparisons(shared_postings, cells)), tile_documents
    )
    tiles = assignments.join(members.select("doc_id", "content"), "doc_id").groupBy(
        "host_id", "host_apart", "host_block", "guest_block"
    )
    pivot_links = cells.filter("NOT cell.apart").select("doc_id", "cell.home.doc_id")
    return save(
        tiles.applyInArrow(lambda tile: _link_tile(tile, make_comparison), LINKS_SCHEMA)
    ).union(pivot_links)
