"""Near-duplicate vector detection by collision counting on sorted projections (Huang et al., 2015).

Unit vectors are projected onto random directions. Two vectors collide on a projection if one lies
in a window centred on the other. Pairs that reach a collision threshold, derived from the target
recall, are verified by exact cosine similarity.

A window holds a fixed fraction of all vectors, so counting over a whole table would be quadratic.
The signs of additional projections therefore partition the table into cells (LSH buckets) of
roughly constant size, and collisions are counted per cell. This is repeated over enough independent
hash tables, called *routes*, to meet the target recall.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from scorekeep.llm.components import with_components
from scorekeep.llm.tasks import make_batch_udf, save
from scorekeep.operators.frames import union_all
from scorekeep.operators.hot_keys import salted_join, with_group_summary

# Window half-width, in standard deviations of the projected difference of a pair at `min_cosine`.
WINDOW_DEVIATIONS = 2.0
QUERIES_PER_BATCH = 128
MATCHES_SCHEMA = "digest STRING, one BIGINT, other BIGINT, n_links BIGINT"


@dataclass(frozen=True)
class CosineLSH:
    """LSH search that finds pairs at `min_cosine` with probability `recall`, higher if more similar.

    A cell holds `cell_size` vectors on average. Cells over twice that size are split into blocks,
    which are compared pairwise. Each route (hash table) shuffles the vectors once, and routes are
    processed in batches of `routes_per_pass`.
    """

    min_cosine: float = 0.95
    recall: float = 0.9999
    projections: int = 32
    cell_size: int = 2048
    routes_per_pass: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")
        if not 0 < self.projections < 256:
            raise ValueError(
                "collisions are counted in a byte, so use 1 to 255 projections"
            )

    @property
    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @cached_property
    def quorum(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        n = self.projections
        p = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= (1 - self.recall) / 2 for miss_prob in accumulate(binomial_pmf)
        )

    def cuts_and_routes(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash bits needed for `cell_size` and the number of routes.

        The route count is chosen to stay within the other half of the false-negative budget.
        """
        if n_vectors <= self.cell_size:
            return 0, 1
        n_bits = math.ceil(math.log2(n_vectors / self.cell_size))
        same_cell_prob = (1 - math.acos(self.min_cosine) / math.pi) ** n_bits
        return n_bits, math.ceil(
            math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob)
        )

    def _lines(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.RandomState([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def cells(
        self, vectors: list[list[float]], n_bits: int, n_routes: int
    ) -> list[np.ndarray]:
        """Hash each vector to one cell per route. Vectors of different dimensions never share a cell."""
        dims = np.array([len(vector) for vector in vectors])
        cells = np.empty((len(vectors), n_routes), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            unit_vectors = _l2_normalize(np.array([vectors[row] for row in rows]))
            projected = unit_vectors @ self._lines(0, dim, n_routes * n_bits)
            sign_bits = (projected > 0).reshape(len(rows), n_routes, n_bits)
            cells[rows] = sign_bits @ (1 << np.arange(n_bits)) | dim << n_bits
        return list(cells)

    def _windows(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sort rank, window start rank and window width per projection and vector."""
        projected = (
            unit_vectors @ self._lines(1, unit_vectors.shape[1], self.projections)
        ).T
        windows = np.empty(
            (3, *projected.shape), np.min_scalar_type(2 * len(unit_vectors))
        )
        for projection, order in enumerate(np.argsort(projected)):
            values = projected[projection, order]
            start = values.searchsorted(values - self.half_window)
            width = values.searchsorted(values + self.half_window, side="right") - start
            windows[:, projection, order] = np.arange(len(unit_vectors)), start, width
        return windows[0], windows[1], windows[2]

    def close_pairs(self, unit_vectors: np.ndarray, n_queries: int, first_target: int):
        """Yield batches of verified index pairs matching the first `n_queries` rows to later rows."""
        ranks, starts, widths = self._windows(unit_vectors)
        for offset in range(0, n_queries, QUERIES_PER_BATCH):
            batch = slice(offset, min(offset + QUERIES_PER_BATCH, n_queries))
            target_offset = max(offset, first_target)
            collisions = np.zeros(
                (batch.stop - offset, len(unit_vectors) - target_offset), np.uint8
            )
            for rank, start, width in zip(
                ranks[:, target_offset:], starts[:, batch], widths[:, batch]
            ):
                # Unsigned subtraction wraps ranks before the window around to large values.
                collisions += (rank - start[:, None] < width[:, None]).view(np.uint8)
            is_candidate = collisions >= self.quorum
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            cosines = (
                unit_vectors[offset + rows] @ unit_vectors[target_offset + columns].T
            )
            row, column = np.nonzero(
                is_candidate[np.ix_(rows, columns)] & (cosines >= self.min_cosine)
            )
            queries = offset + rows[row]
            targets = target_offset + columns[column]
            yield queries[queries < targets], targets[queries < targets]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in float64, rescaling first so squaring cannot overflow or underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _search_tile(tile: pa.Table, lsh: CosineLSH) -> pa.Table:
    """Return each matched vector's link count and smallest reachable id within this tile."""
    tile = tile.sort_by([("block", "ascending"), ("vec_id", "ascending")])
    ids, weights, blocks = (
        tile[name].to_numpy() for name in ("vec_id", "weight", "block")
    )
    earlier_cells = _to_matrix(tile["cells"])[:, : tile["route"][0].as_py()].T
    n_queries = np.count_nonzero(blocks == blocks[0])
    n_links = np.zeros(len(tile), np.int64)
    labels = ids.copy()
    unit_vectors = _l2_normalize(_to_matrix(tile["embedding"]))
    for queries, targets in lsh.close_pairs(
        unit_vectors, n_queries, first_target=n_queries % len(tile)
    ):
        # To avoid double counting, keep a pair only on the first route where it shares a cell.
        for cells in earlier_cells:
            in_different_cells = cells[queries] != cells[targets]
            queries = queries[in_different_cells]
            targets = targets[in_different_cells]
        np.add.at(n_links, queries, weights[targets])
        np.add.at(n_links, targets, weights[queries])
        unique_queries, starts = np.unique(queries, return_index=True)
        for query, neighbours in zip(unique_queries, np.split(targets, starts[1:])):
            merged_labels = np.union1d(labels[neighbours], labels[query])
            labels[np.isin(labels, merged_labels)] = merged_labels[0]
    matches = pa.table(
        {"digest": tile["digest"], "one": ids, "other": labels, "n_links": n_links}
    )
    return matches.filter(n_links > 0)


def _search_routes(vectors: DataFrame, routes: range, lsh: CosineLSH) -> DataFrame:
    cell_members = vectors.select("digest", posexplode("cells").alias("route", "cell"))
    cell_members = cell_members.filter(col("route").isin(*routes))
    aggregates = [ceil(F.count("*") / (2 * lsh.cell_size)).alias("blocks")]
    tile_members = with_group_summary(
        cell_members, ["route", "cell"], aggregates, spread_by=["digest"]
    ).select(
        "digest",
        "route",
        "cell",
        pmod(xxhash64("digest"), "blocks").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("facing"),
    )
    block_pair = {"low": least("block", "facing"), "high": greatest("block", "facing")}
    tiles = (
        tile_members.withColumns(block_pair)
        .join(vectors, "digest")
        .groupBy("route", "cell", *block_pair)
    )
    return tiles.applyInArrow(lambda tile: _search_tile(tile, lsh), MATCHES_SCHEMA)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    vectors: DataFrame, lsh: CosineLSH = CosineLSH()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` per row of `vectors` (vec_id, embedding).

    `n_links` counts the other rows matched directly. `component_id` is the smallest id in the
    component, and that id is marked as kept. Identical vectors are deduplicated before the search,
    and matching pairs are aggregated within each task instead of being shuffled.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, nor
    do rows with a null id. Vectors of different dimensions don't match each other. Rows with a
    duplicate id are all returned and share a component. Other columns are ignored, and empty input
    gives empty output.
    """
    embedding = col("embedding")
    hashes = (F.hex(xxhash64(lit(salt), embedding)) for salt in (0, 1))
    digest = when(
        isnotnull("vec_id") & _is_finite_nonzero(embedding), concat_ws("-", *hashes)
    )
    hashed = vectors.select(
        col("vec_id").cast("long"), embedding, digest.alias("digest")
    )
    valid = hashed.filter("digest IS NOT NULL")

    n_bits, n_routes = lsh.cuts_and_routes(vectors.count())
    assign_cells = make_batch_udf(
        lambda batch: lsh.cells(batch, n_bits, n_routes), "ARRAY<BIGINT>"
    )
    grouped = valid.groupBy("digest", "embedding")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")
    )
    deduplicated = save(deduplicated.withColumn("cells", assign_cells(embedding)))
    matches = union_all(
        save(
            _search_routes(deduplicated, range(start, start + lsh.routes_per_pass), lsh)
        )
        for start in range(0, n_routes, lsh.routes_per_pass)
    )

    duplicate_counts = deduplicated.selectExpr(
        "digest", "vec_id AS one", "weight - 1 AS n_links"
    )
    totals = (
        union_all([matches, duplicate_counts]).groupBy("digest", "one").sum("n_links")
    )
    link_counts = salted_join(
        valid.drop("embedding"),
        totals.toDF("digest", "first", "n_links"),
        ["digest"],
        ["vec_id"],
    )
    link_counts = save(
        union_all([link_counts, hashed.filter("digest IS NULL").select("vec_id")])
    )
    links = matches.select("one", "other").union(link_counts.select("vec_id", "first"))
    degrees = link_counts.select("vec_id", "n_links").fillna(0, "n_links")
    return with_components(degrees, "vec_id", links)
