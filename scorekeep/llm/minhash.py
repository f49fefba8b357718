"""Near-duplicate detection using bottom-k MinHash sketches of word shingles.

All shingles are hashed with one function, and a document's sketch is its k smallest hashes.
Candidate pairs with overlapping sketches are found through an inverted index, filtered by the
similarity estimated from the sketch of their union, and verified by exact Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, explode, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from scorekeep.llm.components import with_components
from scorekeep.llm.linkage import TILE_DOCUMENTS, link_within_lists
from scorekeep.llm.tasks import make_row_udf, save
from scorekeep.operators.hot_keys import with_group_summary

# Reject a pair only if its estimate is this many standard errors below the threshold. The false
# negative rate is under 1 in 100,000 for pairs exactly at the threshold, and far lower above it.
MARGIN_STANDARD_ERRORS = 5.0

SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, overlap INT, sketch ARRAY<BIGINT>"


def hash_shingles(text: bytes | None, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `words_per_shingle` words has one shingle, and a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    shifted = (words[offset:] for offset in range(min(words_per_shingle, len(words))))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(b" ".join, zip(*shifted))), np.uint64
    )
    hashes = np.sort(hashes.view(np.int64))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


@dataclass(frozen=True)
class JaccardCriterion:
    """Defines near duplicates as having a shingle Jaccard similarity of at least `percent`%."""

    percent: int = 80
    words_per_shingle: int = 5
    sketch_size: int = 128

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.words_per_shingle < 1
            or self.sketch_size < 1
        ):
            raise ValueError(f"not a usable measure of resemblance: {self}")

    def lowest_estimate(self, n_shingles: int) -> float:
        """Return the lowest plausible Jaccard estimate for a near duplicate of a set of this size.

        A sketch samples the union without replacement, so the estimate is exact if the union fits.
        """
        threshold = self.percent / 100
        unsampled_fraction = max(
            0.0, 1 - self.sketch_size * threshold / max(n_shingles, 1)
        )
        std_error = math.sqrt(
            threshold * (1 - threshold) * unsampled_fraction / self.sketch_size
        )
        return threshold - MARGIN_STANDARD_ERRORS * std_error - 1e-9

    def sketch(self, text: bytes | None) -> tuple:
        """Return (shingle count, set digest, minimum overlap for a near duplicate, sketch)."""
        shingles = hash_shingles(text, self.words_per_shingle)
        bottom_k = shingles[: self.sketch_size]
        min_overlap = math.ceil(self.lowest_estimate(len(shingles)) * len(bottom_k))
        return len(shingles), xxh3_128_digest(shingles), min_overlap, bottom_k


class _JaccardComparison:
    """Filters a tile's pairs by their union sketch estimate, then verifies exact Jaccard."""

    def __init__(self, criterion: JaccardCriterion, contents: list[dict]):
        self.resemblance = criterion
        self.sets = [
            hash_shingles(item["text"], criterion.words_per_shingle)
            for item in contents
        ]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.sketches = np.full(
            (len(contents), criterion.sketch_size), np.iinfo(np.int64).max
        )
        for sketch, shingles in zip(self.sketches, self.sets):
            sketch[: len(shingles)] = shingles[: len(sketch)]

    def shortlist(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        k = self.resemblance.sketch_size
        size = self.sizes[idx]
        sizes = self.sizes[candidates]
        smaller = np.minimum(sizes, size)
        larger = np.maximum(sizes, size)
        candidates = candidates[
            100 * smaller >= self.resemblance.percent * np.maximum(larger, 1)
        ]
        sketch = self.sets[idx][:k]
        candidate_sketches = self.sketches[candidates]
        ranks = sketch.searchsorted(candidate_sketches, side="right")
        shared = sketch[ranks - 1] == candidate_sketches
        in_union_sketch = ranks + np.cumsum(~shared, axis=1) <= k
        union_size = (
            len(sketch) + np.minimum(self.sizes[candidates], k) - shared.sum(axis=1)
        )
        estimates = (shared & in_union_sketch).sum(axis=1) / np.minimum(union_size, k)
        return candidates[estimates >= self.resemblance.lowest_estimate(size)]

    def confirm(self, idx: int, other_idx: int) -> bool:
        left, right = self.sets[idx], self.sets[other_idx]
        n_common = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * n_common >= self.resemblance.percent * (
            len(left) + len(right) - n_common
        )


def _build_prefix_postings(sketches: DataFrame) -> DataFrame:
    """Build prefix-filtered posting lists, indexing one document per distinct shingle set.

    Two sketches that share `overlap` values still share one after each drops its `overlap - 1` most
    frequent values. Boilerplate is therefore indexed only for documents that contain little else.
    """
    postings = sketches.select("doc_id", explode("sketch").alias("key"))
    key_aggs = [count("*").alias("frequency")]
    shared = with_group_summary(
        postings, ["key"], key_aggs, ["doc_id"], col("frequency") > 1
    )
    deduplicated = sketches.groupBy("digest", "overlap").agg(
        F.min("doc_id").alias("doc_id")
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_rank = dense_rank().over(doc_window.orderBy(desc("frequency"), "key"))
    ranked = shared.join(deduplicated.drop("digest"), "doc_id").withColumns(
        {"commonness": frequency_rank, "rank": -F.sum("frequency").over(doc_window)}
    )
    return ranked.filter("commonness >= overlap").select("doc_id", "key", "rank")


def near_duplicates(
    documents: DataFrame,
    criterion: JaccardCriterion = JaccardCriterion(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents`.

    A component's id is its smallest `doc_id`, and that document is kept. Texts are never truncated.
    Rows with a null id, a null text or no words are never linked. Rows with a duplicate id are all
    returned and share a component. Other columns are ignored, and empty input gives an empty
    result.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("binary"))
    sketched = texts.select(
        "doc_id", make_row_udf(criterion.sketch, SKETCH_SCHEMA)("text").alias("found")
    )
    sketches = save(sketched.select("doc_id", "found.*"))
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    digest_aggs = [F.min("doc_id").alias("first"), count("*").alias("copies")]
    duplicates = with_group_summary(
        linkable, ["digest"], digest_aggs, ["doc_id"], col("copies") > 1
    )
    links = link_within_lists(
        save(_build_prefix_postings(linkable)),
        texts,
        lambda contents: _JaccardComparison(criterion, contents),
        tile_documents,
    )
    links = links.union(duplicates.select("doc_id", "first"))
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", links)


def without_near_duplicates(
    documents: DataFrame, criterion: JaccardCriterion = JaccardCriterion()
) -> DataFrame:
    """Drop the documents that `near_duplicates` does not keep, preserving all columns.

    Kept rows with the same non-null id and the same text are deduplicated to one row.
    """
    dropped_ids = (
        near_duplicates(documents, criterion).filter("NOT kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "row.text").orderBy(tiebreaker)
    )
    retained = rows.filter("doc_id IS NOT NULL").join(dropped_ids, "doc_id", "anti")
    deduplicated = (
        retained.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))
