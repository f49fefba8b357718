"""Fingerprints that embed edit distance into Hamming distance (Chakraborty et al., 2016).

A random walk scans a text. At each step it emits the current character, and a random bit that
depends only on the step and that character decides whether it advances. All texts share the random
bits, so two walks misaligned by an edit soon resynchronize, and their outputs differ in few
positions. A fingerprint samples the outputs of several walks at shared random steps. Texts whose
fingerprints match on a band of samples are candidate pairs, which are verified by edit distance.

Walks stay misaligned for longer as the number of edits grows, regardless of text length. Texts are
therefore also candidates if they match on a MinHash band of their character n-grams, which depends
only on the fraction of the text that was edited.
"""

import hashlib
import heapq
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from scorekeep.llm.components import with_components
from scorekeep.llm.corpus import sanitize_text
from scorekeep.llm.linkage import link_within_lists
from scorekeep.llm.tasks import make_batch_udf, save, use_small_batches
from scorekeep.operators.hot_keys import with_group_summary

# Texts are fingerprinted in vectorized batches of about this many characters, at two bytes each.
CHARACTERS_PER_BATCH = 20_000_000
STEPS_PER_CHUNK = 256
END_OF_TEXT = 0

# MinHash LSH parameters: n-gram length, number of bands and hashes per band.
MINHASH_NGRAM_LENGTH = 12
MINHASH_BANDS = 24
MINHASHES_PER_BAND = 4
# N-gram length for the count filter, which gives a lower bound on the edit distance.
COUNT_FILTER_NGRAM_LENGTH = 6
# Hash about this many n-grams at a time so that they fit in the CPU cache.
NGRAMS_PER_BATCH = 65_536

# Distance matrices are computed this many columns at a time. The count must fit in a byte.
COLUMNS_PER_CHUNK = 128
# Up to this many edits, trying a smaller distance first saves no time.
NARROW_BAND_WIDTH = 2048
SENTINEL_CODE_POINT = 0x110000


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_code_points(text: str) -> np.ndarray:
    """Return an odd 16-bit hash per code point, plus an end marker that walks never pass."""
    symbols = np.full(len(text) + 1, END_OF_TEXT, np.uint16)
    symbols[:-1] = _code_points(text) * np.uint32(0x9E3779B1) >> 16 | 1
    return symbols


@dataclass(frozen=True)
class EditEmbedding:
    """Embeds texts as fingerprints of `walks * bands * band_samples` one-byte samples."""

    walks: int = 4
    bands: int = 4
    band_samples: int = 7
    seed: int = 0

    @property
    def size(self) -> int:
        return self.walks * self.bands * self.band_samples

    def _sampling_steps(self) -> Iterator[tuple[int, int, int]]:
        """Yield (step, index of the sample to replace, hash multiplier) in step order.

        This is reservoir sampling with shared randomness. Wherever a walk ends, each sample comes
        from a uniformly random step of it, and from the same step in walks of similar length.
        """
        rng = random.Random(self.seed)
        heap = [(0, sample_idx) for sample_idx in range(self.size)]
        while True:
            step, sample_idx = heap[0]
            yield step, sample_idx, int(rng.random() * 2**16) | 1
            heapq.heapreplace(heap, (int((step + 1) / (1 - rng.random())), sample_idx))

    def _coins(self, first_step: int) -> np.ndarray:
        """Return a multiplier per step and walk. Walks advance by the top bit of symbol * it."""
        hasher = hashlib.shake_128(f"{self.seed}/{first_step}".encode())
        multipliers = np.frombuffer(
            hasher.digest(2 * STEPS_PER_CHUNK * self.walks), "<u2"
        )
        return multipliers.reshape(STEPS_PER_CHUNK, self.walks, 1)

    def _walk(self, texts: list[np.ndarray]) -> pa.Array:
        lengths = np.array([len(text) for text in texts])
        symbols = np.concatenate(texts)
        positions = np.tile(lengths.cumsum() - lengths, (self.walks, 1))
        active = np.arange(len(texts))
        samples = np.zeros((self.size, len(texts)), np.uint8)
        schedule = self._sampling_steps()
        sample_step, sample_idx, hash_factor = next(schedule)
        for first_step in count(0, STEPS_PER_CHUNK):
            unfinished = (symbols.take(positions) != END_OF_TEXT).any(axis=0)
            positions = positions.compress(unfinished, axis=1)
            active = active[unfinished]
            if not len(active):
                return pa.array([column.tobytes() for column in samples.T], pa.binary())
            for step, multipliers in enumerate(self._coins(first_step), first_step):
                emitted = symbols.take(positions)
                while sample_step == step:
                    sampled = emitted[sample_idx * self.walks // self.size]
                    in_text = sampled != END_OF_TEXT
                    samples[sample_idx, active[in_text]] = (
                        sampled[in_text] * hash_factor >> 8
                    )
                    sample_step, sample_idx, hash_factor = next(schedule)
                emitted *= multipliers
                emitted >>= 15
                positions += emitted

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint the full `text`, which must not be null. Empty text gives all zeros."""

        def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffer, buffered_chars = [], 0
            for batch in batches:
                for text in batch.to_pylist():
                    buffer.append(_hash_code_points(text))
                    buffered_chars += len(text) + self.size
                if buffered_chars >= CHARACTERS_PER_BATCH:
                    yield self._walk(buffer)
                    buffer, buffered_chars = [], 0
            if buffer:
                yield self._walk(buffer)

        use_small_batches()
        return arrow_udf(fingerprint_batches, "binary")(text)

    def likeness(self, one: Column, other: Column) -> Column:
        """Return the fraction of matching fingerprint samples, near 0 for unrelated prose."""
        matching = F.filter(
            lit(list(range(1, self.size + 1))),
            lambda at: substring(one, at, 1) == substring(other, at, 1),
        )
        return F.size(matching) / self.size

    def band_keys(self, fingerprint: Column) -> Column:
        """Return an array with one hash per band of samples. Each band comes from a single walk."""
        starts = range(1, self.size, self.band_samples)
        return array(
            *(
                xxhash64(lit(pos), fingerprint.substr(pos, self.band_samples))
                for pos in starts
            )
        )


def _hash_ngrams(text: str, length: int) -> np.ndarray:
    """Return a 32-bit hash per n-gram, or a single hash if `text` is shorter than `length`."""
    symbols = _hash_code_points(text)[:-1]
    hashes = np.zeros(max(1, len(text) - length + 1), np.uint32)
    for offset in range(min(length, len(text))):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes ^ hashes >> 15


@cache
def _permutations() -> np.ndarray:
    random_bytes = hashlib.shake_128(b"grams").digest(
        4 * MINHASH_BANDS * MINHASHES_PER_BAND
    )
    return np.frombuffer(random_bytes, "<u4") | 1


def _compute_minhashes(texts: list[str]) -> np.ndarray:
    """Return the minimum hash over `MINHASH_NGRAM_LENGTH`-grams for each permutation and text."""
    text_hashes = [_hash_ngrams(text, MINHASH_NGRAM_LENGTH) for text in texts]
    starts = np.cumsum([0, *map(len, text_hashes[:-1])])
    ngram_hashes = np.concatenate(text_hashes)
    buffer = np.empty_like(ngram_hashes)
    permuted = (
        np.multiply(ngram_hashes, factor, out=buffer) for factor in _permutations()
    )
    return np.array([np.minimum.reduceat(hashes, starts) for hashes in permuted])


def _compute_band_keys(texts: list[str]) -> list[list[int]]:
    """Return a 64-bit key for each MinHash band of each text."""
    batch_ids = np.cumsum([len(text) for text in texts]) // NGRAMS_PER_BATCH
    keys = np.tile(np.arange(MINHASH_BANDS, dtype=np.uint64), (len(texts), 1))
    for start, end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(texts)]
    ):
        for hashes in _compute_minhashes(texts[start:end]).reshape(
            MINHASHES_PER_BAND, MINHASH_BANDS, -1
        ):
            keys[start:end] = keys[start:end] * np.uint64(0x9E3779B97F4A7C15) + hashes.T
    return keys.view(np.int64).tolist()


def _edit_distance_lower_bound(one: str, other: str) -> int:
    """Return a lower bound, given that an edit alters at most `COUNT_FILTER_NGRAM_LENGTH` n-grams."""
    hashes = np.sort(_hash_ngrams(one, COUNT_FILTER_NGRAM_LENGTH))
    other_hashes = np.sort(_hash_ngrams(other, COUNT_FILTER_NGRAM_LENGTH))
    n_missing = np.count_nonzero(
        other_hashes.take(other_hashes.searchsorted(hashes), mode="clip") != hashes
    )
    return max(
        math.ceil(n_missing / COUNT_FILTER_NGRAM_LENGTH), abs(len(one) - len(other))
    )


def _find_match_end(one: str, at: int, other: str, shift: int) -> int:
    """Return the end index in `one` of the common prefix of `one[at:]` and `other[at + shift:]`."""
    stride = 1
    while stride:
        if at + stride <= len(one) and other.startswith(
            one[at : at + stride], at + shift
        ):
            at, stride = at + stride, stride * 2
        else:
            stride //= 2
    return at


def _within_edits_greedy(one: str, other: str, limit: int) -> bool:
    """Check for an alignment within `limit` edits by greedily skipping to the next shared n-gram.

    This confirms most near duplicates in linear time. If it fails, a better alignment may exist.
    """
    pos = shift = 0
    while limit >= 0:
        pos = _find_match_end(one, pos, other, shift)
        if max(len(one), len(other) - shift) - pos <= limit:
            return True
        for skipped in range(min(limit, len(one) - pos - MINHASH_NGRAM_LENGTH) + 1):
            ngram = one[pos + skipped : pos + skipped + MINHASH_NGRAM_LENGTH]
            match_pos = other.find(
                ngram, pos + shift, pos + shift + 4 * (skipped + MINHASH_NGRAM_LENGTH)
            )
            if match_pos >= 0:
                break
        else:
            return False
        limit -= max(skipped, match_pos - pos - shift)
        pos, shift = pos + skipped, match_pos - pos - skipped
    return False


def _within_edits_diagonal(one: str, other: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most `limit`, using diagonal transitions."""
    target_shift = len(other) - len(one)
    starts = {0: 0}
    for edits_left in range(limit, -1, -1):
        furthest = {
            shift: _find_match_end(one, pos, other, shift)
            for shift, pos in starts.items()
        }
        if furthest.get(target_shift) == len(one):
            return True
        starts = {}
        for shift, pos in furthest.items():
            for next_shift, start in (
                (shift, pos + 1),
                (shift - 1, pos + 1),
                (shift + 1, pos),
            ):
                if abs(next_shift - target_shift) < edits_left and start <= min(
                    len(one), len(other) - next_shift
                ):
                    starts[next_shift] = max(start, starts.get(next_shift, 0))
    return False


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _unpacked(packed: int, lanes: int, width: int) -> np.ndarray:
    packed_bytes = np.frombuffer(
        packed.to_bytes(lanes * width // 8, "little"), np.uint8
    )
    return np.unpackbits(packed_bytes, bitorder="little").reshape(lanes, width)


def _within_by_bits(one: str, others: list[str], limits: np.ndarray) -> np.ndarray:
    """Return a mask of the `others` whose Levenshtein distance to `one` is within their `limits`.

    Each length must already be within its limit of `len(one)`. A distance matrix column is stored
    as bit vectors (Myers, 1999) over the diagonals reachable within the limit (Hyyrö, 2003).
    Pairs are packed into lanes of the same integers, each with a trailing padding byte, so one
    operation advances them all. The distance never decreases along the diagonal that ends in the
    last cell, so a pair is pruned as soon as it exceeds its limit there.
    """
    length_diffs = np.array([len(other) - len(one) for other in others])
    offsets = (limits - length_diffs) // 2
    edits_left = limits - np.abs(length_diffs)
    width = int(limits.max()) // 8 * 8 + 16
    rows = np.full((len(others), len(one) + width), SENTINEL_CODE_POINT, np.uint32)
    for row, other, pos in zip(rows, others, offsets):
        row[pos : pos + len(other)] = _code_points(other)

    columns, bit, active = _code_points(one), np.arange(width), np.arange(len(others))
    in_band = np.tile(bit < width - 8, (len(others), 1))
    on_target = bit == (offsets + length_diffs)[:, None]
    band_mask, target_mask, vn = (
        _pack_bits(in_band),
        _pack_bits(on_target),
        _pack_bits(bit < offsets[:, None]),
    )
    vp = band_mask ^ vn
    for start in range(0, len(one), COLUMNS_PER_CHUNK):
        chunk = columns[start : start + COLUMNS_PER_CHUNK]
        chunk_rows = rows[active, start : start + len(chunk) + width - 1]
        windows = sliding_window_view(chunk_rows, width, axis=1)
        matches = np.packbits(windows == chunk[:, None], bitorder="little")
        matches = (
            matches.reshape(len(active), len(chunk), -1).swapaxes(0, 1).copy().tobytes()
        )
        stride, zero_counts = len(matches) // len(chunk), 0
        for pos in range(0, len(matches), stride):
            eq = int.from_bytes(matches[pos : pos + stride], "little")
            d0 = (((eq & vp) + vp) ^ vp | eq | vn) & band_mask
            zero_counts += d0 & target_mask
            hp = vn | band_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & band_mask
            vp, vn = vp & d0 | band_mask ^ (d0_shifted | hp), d0_shifted & hp
        target_bits = np.arange(len(active)) * width + (offsets + length_diffs)[active]
        edits_left[active] -= [
            len(chunk) - (zero_counts >> shift & 255) for shift in target_bits.tolist()
        ]
        if not (within_limit := edits_left[active] >= 0).any():
            break
        if not within_limit.all():
            band_mask, target_mask, vp, vn = (
                _pack_bits(_unpacked(bits, len(active), width)[within_limit])
                for bits in (band_mask, target_mask, vp, vn)
            )
            active = active[within_limit]
    return edits_left >= 0


def _within_edits_exact(one: str, other: str, limit: int) -> bool:
    threshold = _edit_distance_lower_bound(one, other)
    if threshold > limit:
        return False
    while True:
        threshold = min(limit, 2 * threshold + 8)
        if threshold**2 <= len(one):
            is_match = _within_edits_diagonal(one, other, threshold)
        else:
            threshold = min(limit, max(threshold, NARROW_BAND_WIDTH))
            is_match = _within_by_bits(one, [other], np.array([threshold])).item()
        if is_match or threshold == limit:
            return is_match


def within_edits(one: str, other: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most `limit`, trying small distances first."""
    return _within_edits_greedy(one, other, limit) or _within_edits_exact(
        one, other, limit
    )


class _EditComparison:
    """Filters a tile's pairs by band, length and character counts, then verifies edit distance.

    Once a pair needs a distance matrix, the remaining candidates are verified in the same pass.
    """

    def __init__(self, max_edits: float, max_edit_ratio: float, contents: list[dict]):
        self.texts = [item["text"] for item in contents]
        self.lengths = np.array([len(text) for text in self.texts])
        self.limits = np.minimum(max_edits, max_edit_ratio * self.lengths).astype(
            np.int64
        )
        self.counts = np.array(
            [np.bincount(_hash_code_points(t) >> 8, minlength=256) for t in self.texts]
        )
        self.bands = np.array([item["bands"] for item in contents], np.int64)
        self.waiting: dict[int, set[int]] = {}
        self.settled: dict[tuple[int, int], bool] = {}

    def shortlist(self, one: int, others: np.ndarray) -> np.ndarray:
        others = others[(self.bands[others] == self.bands[one]).any(axis=1)]
        count_diffs = np.abs(self.counts[others] - self.counts[one]).sum(axis=1)
        count_diffs += np.abs(self.lengths[others] - self.lengths[one])
        others = others[
            count_diffs <= 2 * np.maximum(self.limits[others], self.limits[one])
        ]
        self.waiting, self.settled = {one: set(others.tolist())}, {}
        return others

    def confirm(self, one: int, other: int) -> bool:
        if (one, other) in self.settled:
            return self.settled[one, other]
        text = self.texts[one]
        limit = int(max(self.limits[one], self.limits[other]))
        pending = self.waiting.get(one, set())
        pending.discard(other)
        if not pending or limit > NARROW_BAND_WIDTH:
            return within_edits(text, self.texts[other], limit)
        if _within_edits_greedy(text, self.texts[other], limit):
            return True
        others = [other, *pending]
        limits = np.maximum(self.limits[others], self.limits[one])
        matches = _within_by_bits(text, [self.texts[idx] for idx in others], limits)
        self.settled = {
            (one, idx): is_match for idx, is_match in zip(others, matches.tolist())
        }
        return self.settled[one, other]


def find_edit_duplicates(
    documents: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    max_edits: float = math.inf,
    max_edit_ratio: float = 0.1,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for each row of `documents`.

    Texts are linked if they share a band and their edit distance is at most `max_edit_ratio` of the
    longer length, and at most `max_edits` if given. There are no false positives, and identical
    texts are always linked. The false negative rate grows with the fraction edited, and is highest
    when single edits are spread evenly. A component's id is its smallest `doc_id`, which is kept.

    Texts are never truncated. A null text is treated as empty; empty texts and rows with a null id
    are never linked. Rows with a duplicate id are all returned and share a component. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    text = col("text")
    digest = when(text != "", substring(unhex(sha2(text, 256)), 1, 16)).alias("digest")
    fingerprint = embedding.fingerprint(text).alias("fingerprint")
    minhash_keys = make_batch_udf(_compute_band_keys, "ARRAY<BIGINT>")(text).alias(
        "grams"
    )
    signatures = save(texts.select("doc_id", digest, fingerprint, minhash_keys))
    linkable = signatures.dropna(subset=["doc_id", "digest"])

    digest_aggs = [F.min("doc_id").alias("first"), F.count("*").alias("copies")]
    duplicates = with_group_summary(
        linkable, ["digest"], digest_aggs, ["doc_id"], col("copies") > 1
    )
    bands = concat(embedding.band_keys(col("fingerprint")), "grams").alias("bands")
    by_signature = linkable.groupBy("digest", "fingerprint", "grams")
    deduplicated = by_signature.agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", bands
    )
    links = link_within_lists(
        deduplicated.select(
            "doc_id", explode("bands").alias("key"), lit(0).alias("rank")
        ),
        texts.filter(text != ""),
        lambda contents: _EditComparison(max_edits, max_edit_ratio, contents),
        details=deduplicated,
    )
    links = links.union(duplicates.select("doc_id", "first"))
    return with_components(signatures.select("doc_id", "fingerprint"), "doc_id", links)
