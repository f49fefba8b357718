"""Corpus-wide deduplication of lines and paragraphs.

Texts are split into units, each unit is normalized and hashed, and the digests are grouped across
the corpus. The first occurrence of each unit is kept and the rest are removed.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from scorekeep.llm.corpus import sanitize_text
from scorekeep.llm.linkage import prefilter_by_id
from scorekeep.llm.tasks import make_row_udf, save
from scorekeep.operators.frames import (
    group_without_partial_agg,
    union_all,
    with_column_computed_once,
)
from scorekeep.operators.hot_keys import salted_join, with_group_summary

# Unit separators. When a whole paragraph is on one line, a duplicate passage may start mid-line,
# and only sentence-level splitting detects it.
PARAGRAPH_SEPARATOR = re.compile(r"\n[^\S\n]*\n\s*")
LINE_SEPARATOR = re.compile(r"\n\s*")
LINE_OR_SENTENCE_SEPARATOR = re.compile(r"[\n.!?](?:(?<=\n)|\s)\s*")

# Minimum matching words needed to extend a duplicate sentence. Fewer often match by chance.
EDGE_WORDS = 3
WORD_PATTERN = re.compile(r"\S+\s*")

# Sentence matches are extended within excerpts padded by this many characters on each side.
# If a match reaches an excerpt boundary, the margin is multiplied until the match fits.
EXCERPT_MARGIN = 256
MARGIN_GROWTH_FACTOR = 32

# Number of hash buckets used to detect hot digests. Regardless of corpus size, a digest with
# roughly `MAX_RARE_OCCURRENCES` or more occurrences is treated as hot.
BUCKETS = 2**16
MAX_RARE_OCCURRENCES = 20_000

DOCUMENT_KEY_SCHEMA = "STRUCT<doc_id: BIGINT, content: BIGINT>"
UNIT_FIELDS = "digest: BIGINT, start: INT, end: INT, words: INT"
UNITS_SCHEMA = f"ARRAY<STRUCT<{UNIT_FIELDS}>>"
PASSAGE_UNITS_SCHEMA = (
    f"ARRAY<STRUCT<{UNIT_FIELDS}, whole: BOOLEAN, before: SMALLINT, after: SMALLINT>>"
)
FRAGMENTS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, words: INT, whole: BOOLEAN>>"
SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, first_doc_id: BIGINT>>"


def _normalize_words(text: str) -> list[str]:
    return unicodedata.normalize("NFKC", text).casefold().split()


def _split_units(text: str, separator: re.Pattern) -> list[tuple[int, int, int, int]]:
    """Split `text` into non-blank units, each including its trailing whitespace."""
    units = []
    for start, end in pairwise(
        [0, *(match.end() for match in separator.finditer(text)), len(text)]
    ):
        if words := _normalize_words(text[start:end]):
            digest = xxh3_64_intdigest(" ".join(words).encode()) - 2**63
            units.append((digest, start, end, len(words)))
    return units


def _split_passage_units(text: str) -> list[tuple]:
    """Split `text` into lines and paragraphs (flagged `whole`) and sentences with context hashes."""
    ends = [match.end() for match in LINE_OR_SENTENCE_SEPARATOR.finditer(text)]
    words, sentences = [], []
    for start, end in pairwise([0, *ends, len(text)]):
        if sentence_words := _normalize_words(text[start:end]):
            sentences.append((start, end, len(words), len(words) + len(sentence_words)))
            words += sentence_words

    def hash_words(word_start: int, word_end: int) -> int:
        return xxh3_64_intdigest(" ".join(words[word_start:word_end]).encode()) - 2**63

    units = []
    line_start = None
    paragraph_start = None
    for start, end, word_start, word_end in sentences:
        before_hash = (
            hash_words(word_start - EDGE_WORDS, word_start) >> 48
            if word_start >= EDGE_WORDS
            else None
        )
        after_hash = (
            hash_words(word_end, word_end + EDGE_WORDS) >> 48
            if word_end + EDGE_WORDS <= len(words)
            else None
        )
        # Invert the digest so that a sentence never matches a line.
        units.append(
            (
                ~hash_words(word_start, word_end),
                start,
                end,
                word_end - word_start,
                False,
                before_hash,
                after_hash,
            )
        )
        line_start = line_start or (start, word_start)
        paragraph_start = paragraph_start or (start, word_start)
        if line_breaks := 2 if word_end == len(words) else text.count("\n", start, end):
            for offset, word_index in (
                {line_start, paragraph_start} if line_breaks > 1 else {line_start}
            ):
                units.append(
                    (
                        hash_words(word_index, word_end),
                        offset,
                        end,
                        word_end - word_index,
                        True,
                        None,
                        None,
                    )
                )
            line_start = None
            paragraph_start = None if line_breaks > 1 else paragraph_start
    return units


def _split_words_with_offsets(excerpt: dict) -> tuple[list[str], list[int]]:
    """Return the words, including trailing whitespace, and their start offsets plus the end offset."""
    text = excerpt["text"]
    words = WORD_PATTERN.findall(text)
    first_offset = excerpt["offset"] + len(text) - len(text.lstrip())
    return words, list(accumulate(map(len, words), initial=first_offset))


def _is_at_excerpt_boundary(
    excerpt: dict, words: list[str], start: int, end: int
) -> bool:
    """Return whether `excerpt` may omit or truncate a word adjacent to `words[start:end]`."""
    return (
        excerpt["offset"] > 0
        and start <= 1
        or excerpt["cut_short"]
        and end >= len(words) - 1
    )


def _extend_matches(
    excerpt: dict, earlier: dict | None, anchors: list[dict]
) -> list[tuple] | None:
    """Extend each anchor sentence in both directions while `excerpt` matches `earlier`.

    If `earlier` is None, match the excerpt against itself. Return None if an excerpt is too short.
    """
    words, offsets = _split_words_with_offsets(excerpt)
    source_words, source_offsets = (
        _split_words_with_offsets(earlier) if earlier else (words, offsets)
    )

    def count_matching_words(indices: range, shift: int) -> int:
        for length, index in enumerate(indices):
            word = words[index]
            source_word = source_words[index - shift]
            if word != source_word and _normalize_words(word) != _normalize_words(
                source_word
            ):
                return length
        return len(indices)

    fragments, covered_end = [], 0
    for anchor in anchors:
        start = bisect_left(offsets, anchor["start"])
        end = bisect_left(offsets, anchor["end"])
        if end > covered_end:
            shift = start - bisect_left(source_offsets, anchor["first_start"])
            min_start = max(
                0, shift, covered_end - EDGE_WORDS, 0 if earlier else end - shift
            )
            n_before = count_matching_words(range(start - 1, min_start - 1, -1), shift)
            n_after = count_matching_words(
                range(end, min(len(words), len(source_words) + shift)), shift
            )
            if _is_at_excerpt_boundary(excerpt, words, start - n_before, end + n_after):
                return None
            if _is_at_excerpt_boundary(
                earlier or excerpt,
                source_words,
                start - n_before - shift,
                end + n_after - shift,
            ):
                return None
            start -= n_before if n_before >= EDGE_WORDS else 0
            covered_end = end + (n_after if n_after >= EDGE_WORDS else 0)
            fragments.append(
                (offsets[start], offsets[covered_end], covered_end - start, False)
            )
    return fragments


def _merge_spans(fragments: Iterable[dict]) -> list[dict]:
    """Merge overlapping or adjacent fragments, keeping the source of each span's longest fragment."""
    spans = []
    for fragment in sorted(fragments, key=lambda fragment: fragment["start"]):
        if not spans or fragment["start"] > spans[-1]["end"]:
            spans.append(dict(fragment))
        span = spans[-1]
        span["end"] = max(span["end"], fragment["end"])
        if fragment["words"] >= span["words"]:
            span.update(words=fragment["words"], first_doc_id=fragment["first_doc_id"])
    return spans


def _remove_spans(
    text: str | None, spans: list[dict] | None
) -> tuple[str, list[dict]] | None:
    """Remove `spans` from `text`, preserving the trailing line break if a span starts mid-line."""
    if spans is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        line_break = text.find("\n", start + len(text[start:end].rstrip()), end)
        if start and text[start - 1] != "\n" and line_break >= 0:
            span["end"] = line_break
        parts.append(text[cursor:start])
        cursor = span["end"]
    return "".join([*parts, text[cursor:]]), spans


def _remove_passage_spans(
    text: str | None, fragments: list[dict] | None, min_words: int
) -> tuple | None:
    """Remove fragments flagged `whole` and merged spans of at least `min_words` words from `text`."""
    if fragments is None:
        return None
    spans = _merge_spans(fragments)
    long_spans = [
        span
        for span in spans
        if len(text[span["start"] : span["end"]].split()) >= min_words
    ]
    return _remove_spans(
        text,
        _merge_spans(
            long_spans + [fragment for fragment in fragments if fragment["whole"]]
        )
        or None,
    )


def _document_key() -> Column:
    """Build the document join key, with nullable fields to match its materialized schema.

    Otherwise a join would cast the key and reshuffle rows that are already partitioned by it.
    """
    return (
        struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_SCHEMA).alias("document")
    )


def _digest_bucket() -> Column:
    return pmod("digest", lit(BUCKETS))


def _find_skewed_buckets(digests: DataFrame) -> DataFrame:
    """Return each `bucket` that may contain a hot digest.

    Rare digests are distributed evenly, so a bucket with a hot digest is far larger than the smallest.
    """
    bucket_counts = save(digests.groupBy(_digest_bucket().alias("bucket")).count())
    min_count = when(count("*") == BUCKETS, F.min("count")).otherwise(0)
    (threshold,) = bucket_counts.agg(
        min_count + least(2 * avg("count"), lit(MAX_RARE_OCCURRENCES))
    ).first()
    return bucket_counts.filter(col("count") > threshold).select("bucket")


def _find_duplicate_units(
    documents: DataFrame, units_col: Column, rank: Column | None, *extra_fields: str
) -> DataFrame:
    """Return duplicate units, with the first occurrence's position and `extra_fields` in `first`.

    All occurrences of a rare digest go to one task, which needs a single shuffle. To avoid skew,
    occurrences of a hot digest are spread across tasks and joined to their first occurrence.
    """
    rank_col = (lit(0) if rank is None else rank).alias("rank")
    document_units = save(
        documents.select(_document_key(), rank_col, units_col.alias("units"))
    )
    order_cols = ["rank", "document", "start", *extra_fields]
    units = document_units.select("document", "rank", inline("units"))
    units = units.withColumn("occurrence", struct(*order_cols)).drop(*order_cols)

    digests = document_units.select(explode("units.digest").alias("digest"))
    skewed_buckets = broadcast(_find_skewed_buckets(digests))
    rare_units = units.join(skewed_buckets, _digest_bucket() == col("bucket"), "anti")
    hot_units = units.join(skewed_buckets, _digest_bucket() == col("bucket"), "semi")

    rare_units = rare_units.withColumn(
        "first", F.min("occurrence").over(Window.partitionBy("digest"))
    )
    aggregates = [F.min("occurrence").alias("first"), count("*").alias("occurrences")]
    hot_units = with_group_summary(
        hot_units,
        ["digest"],
        aggregates,
        ["occurrence"],
        col("occurrences") > 1,
        keep=save,
    )
    duplicates = union_all([rare_units, hot_units.drop("occurrences")]).filter(
        "occurrence <> first"
    )
    return duplicates.select("*", "occurrence.*").drop("occurrence")


def _find_duplicate_spans(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's adjacent duplicate units into `spans` of at least `min_words` words."""
    window = Window.partitionBy("document").orderBy("start")
    keyed_units = duplicates.withColumn(
        "kept_before", col("end") - F.sum(col("end") - col("start")).over(window)
    )
    span = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        max_by("first.document.doc_id", struct("words", "start")).alias("first_doc_id"),
    )
    spans = keyed_units.groupBy("document", "kept_before").agg(
        span.alias("span"), F.sum("words").alias("words")
    )
    long_spans = spans.filter(col("words") >= min_words).groupBy("document")
    return long_spans.agg(sort_array(collect_list("span")).alias("spans"))


def _lookup_texts(documents: DataFrame, lookup_keys: DataFrame, name: str) -> DataFrame:
    """Look up `text` for the keys in column `name` of `lookup_keys`. May return extra documents."""
    candidates = documents.select(col("doc_id").cast("long"), "text")
    candidates = prefilter_by_id(candidates, lookup_keys.select(f"{name}.doc_id"))
    texts = candidates.select(
        _document_key().alias(name), sanitize_text().alias("text")
    )
    return texts.dropDuplicates([name]).hint("merge")


def _excerpt_bounds(margin: int, *start_fields: str) -> Column:
    """Return the offset and length covering all `anchors` at `start_fields`, padded by `margin`."""

    def max_anchor_end(start: str) -> Column:
        return array_max(
            transform(
                "anchors", lambda anchor: anchor[start] + (anchor.end - anchor.start)
            )
        )

    min_start = array_min(concat(*(f"anchors.{start}" for start in start_fields)))
    max_end = array_max(array(*map(max_anchor_end, start_fields)))
    offset = greatest(min_start.cast("long") - margin, lit(0))
    length = least(max_end.cast("long") + margin, lit(2**31 - 2)) - offset
    return struct(
        offset.cast("int").alias("offset"), length.cast("int").alias("length")
    )


def _extract_excerpt(bounds: Column) -> Column:
    excerpt_text = substring("text", bounds["offset"] + 1, bounds["length"])
    maybe_truncated = (F.length(excerpt_text) == bounds["length"]).alias("cut_short")
    return struct(
        excerpt_text.alias("text"), bounds["offset"].alias("offset"), maybe_truncated
    )


def _with_excerpts(documents: DataFrame, pairs: DataFrame, margin: int) -> DataFrame:
    """Add each pair's document `excerpt` and, for cross-document pairs, an `earlier` source excerpt."""
    is_self_pair = expr("document = source")
    cross_doc_pairs = pairs.filter(~is_self_pair).withColumn(
        "stretch", _excerpt_bounds(margin, "first_start")
    )
    join_keys = ["source", "stretch"]
    source_texts = (
        cross_doc_pairs.select(*join_keys)
        .distinct()
        .join(_lookup_texts(documents, cross_doc_pairs, "source"), "source")
    )
    source_excerpts = source_texts.select(
        *join_keys, _extract_excerpt(col("stretch")).alias("earlier")
    )
    cross_doc_pairs = salted_join(
        cross_doc_pairs, source_excerpts, join_keys, spread_by=["document"]
    )
    pairs_with_bounds = [
        cross_doc_pairs.withColumn("stretch", _excerpt_bounds(margin, "start")),
        pairs.filter(is_self_pair).withColumn(
            "stretch", _excerpt_bounds(margin, "start", "first_start")
        ),
    ]
    joined = union_all(pairs_with_bounds).join(
        _lookup_texts(documents, pairs, "document"), "document"
    )
    return with_column_computed_once(
        joined, "excerpt", _extract_excerpt(col("stretch"))
    ).drop("text", "stretch")


def _find_extended_passages(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Extend duplicate sentences into passages where the surrounding words also match.

    Each full text is shuffled once for all of its pairs. Only excerpts are shuffled per pair.
    """
    anchors = sort_array(collect_set(struct("start", "end", "first_start"))).alias(
        "anchors"
    )
    pairs = save(
        duplicates.filter("goes_on").groupBy("document", "source").agg(anchors)
    )
    extended_matches = make_row_udf(_extend_matches, FRAGMENTS_SCHEMA)(
        "excerpt", "earlier", "anchors"
    )
    retry_anchors = when(isnull("pieces"), col("anchors")).alias("anchors")
    results, margin = [], EXCERPT_MARGIN
    while True:
        attempt = _with_excerpts(documents, pairs, margin).withColumn(
            "pieces", extended_matches
        )
        attempt = save(attempt.select("document", "source", "pieces", retry_anchors))
        results.append(attempt.select("document", "source", inline("pieces")))
        pairs = attempt.filter("anchors IS NOT NULL").drop("pieces")
        if pairs.isEmpty():
            return union_all(results)
        margin *= MARGIN_GROWTH_FACTOR


def _apply_span_removal(
    documents: DataFrame, document_spans: DataFrame, remove_func: Callable
) -> DataFrame:
    """Apply `remove_func` to each document and its `spans`, updating `text` and adding `removed`."""
    keyed_documents = documents.select(_document_key(), struct("*").alias("row"))
    affected_text = when(isnotnull("spans"), sanitize_text("row.text"))
    removal_result = make_row_udf(remove_func, f"text STRING, spans {SPANS_SCHEMA}")(
        affected_text, "spans"
    )
    joined = keyed_documents.join(document_spans, "document", "left").withColumn(
        "cut", removal_result
    )
    cleaned = col("row").withField("text", coalesce("cut.text", "row.text"))
    cleaned = cleaned.withField(
        "removed", coalesce("cut.spans", array().cast(SPANS_SCHEMA))
    )
    return joined.select(cleaned.alias("row")).select("row.*")


def remove_duplicate_spans(
    documents: DataFrame,
    separator: re.Pattern = LINE_SEPARATOR,
    min_words: int = 1,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate spans from `text` and record their positions in `removed`.

    Units are compared ignoring case, spacing and Unicode compatibility forms. The occurrence with
    the lowest `rank`, then `doc_id`, then offset is kept; nulls sort first. Adjacent duplicates
    are merged into one span, which is removed if it has at least `min_words` words. Increase
    `min_words` to preserve greetings and headings. Each span records offsets into the original
    text (zero-based code points, end exclusive) and the document where its longest unit first occurs.

    All rows and other columns are preserved, except that an existing `removed` column is replaced.
    Texts of any length are processed in full, null text stays null, and blank lines are not units.
    Rows with the same ID and text count as one document and get the same result. Empty input
    produces an empty result.
    """
    units_col = make_row_udf(lambda text: _split_units(text, separator), UNITS_SCHEMA)(
        sanitize_text()
    )
    document_spans = save(
        _find_duplicate_spans(
            _find_duplicate_units(documents, units_col, rank), min_words
        )
    )
    return _apply_span_removal(documents, document_spans, _remove_spans)


def remove_duplicate_passages(
    documents: DataFrame, min_words: int = 20, rank: Column | None = None
) -> DataFrame:
    """Like `remove_duplicate_spans`, but deduplicate lines, paragraphs and passages within them.

    Duplicate lines and paragraphs are removed regardless of length. A duplicate sentence is
    extended word by word against its first occurrence, on each side where at least `EDGE_WORDS`
    words match, and is removed if the resulting passage has at least `min_words` words. An
    otherwise unique line therefore keeps a short duplicate such as "Yes." Passages that contain
    no complete sentence are not detected.
    """
    units_col = make_row_udf(_split_passage_units, PASSAGE_UNITS_SCHEMA)(
        sanitize_text()
    )
    units = _find_duplicate_units(documents, units_col, rank, "before", "after")
    fragment_cols = ["start", "end", "words", "whole"]
    duplicates = save(
        units.select(
            "document",
            *fragment_cols,
            col("first.document").alias("source"),
            col("first.start").alias("first_start"),
            expr("before = first.before OR after = first.after").alias("goes_on"),
        )
    )
    fragments = duplicates.select("document", "source", *fragment_cols).union(
        _find_extended_passages(documents, duplicates)
    )
    fragment = struct(*fragment_cols, col("source.doc_id").alias("first_doc_id"))
    by_document = group_without_partial_agg(
        fragments.select("document", fragment.alias("piece")), "document"
    )
    document_spans = by_document.agg(
        sort_array(collect_list("piece")).alias("spans")
    ).hint("merge")
    return _apply_span_removal(
        documents,
        document_spans,
        lambda text, spans: _remove_passage_spans(text, spans, min_words),
    )
