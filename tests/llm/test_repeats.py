"""Tests for line, paragraph and passage deduplication."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from scorekeep.llm import queries, repeats
from scorekeep.llm.repeats import (
    LINE_OR_SENTENCE_SEPARATOR,
    PARAGRAPH_SEPARATOR,
    remove_duplicate_spans,
)
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows


def collect_cleaned_texts(spark, rows, *args, **kwargs):
    result_df = remove_duplicate_spans(documents(spark, rows), *args, **kwargs)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(1)
    pool = [generate_text(n, 1 + n % 7) + "\n" for n in range(300)]
    texts = ["".join(rng.choices(pool + pool[:1] * 150, k=8)) for _ in range(100)]
    seen, expected = set(), []
    for text in texts:
        unseen_lines = [
            line for line in dict.fromkeys(text.splitlines(True)) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append("".join(unseen_lines))
    actual = (
        remove_duplicate_spans(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected
    assert [
        remove_spans(text, row.removed) for text, row in zip(texts, actual)
    ] == expected


def test_paragraph_matching_normalizes_case_whitespace_and_ligatures(spark):
    rows = [
        (1, "😀\n\nThe  ﬁrst\nparagraph\n \nend"),
        (2, "the first PARAGRAPH\n\nThe first"),
    ]
    assert collect_cleaned_texts(spark, rows, PARAGRAPH_SEPARATOR) == [
        rows[0][1],
        "The first",
    ]
    assert collect_cleaned_texts(
        spark, rows, PARAGRAPH_SEPARATOR, rank=-col("doc_id")
    ) == ["😀\n\nend", rows[1][1]]


def test_removes_inline_passage_and_keeps_duplicates_below_min_words(spark):
    passage = generate_text(1, 60)
    rows = [(n, f"Dear all.\nOwn {n}. {passage}\nEnd {n}.") for n in range(2)]
    actual = collect_cleaned_texts(
        spark, rows, LINE_OR_SENTENCE_SEPARATOR, min_words=20
    )
    assert actual == [rows[0][1], "Dear all.\nOwn 1. \nEnd 1."]


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, "a\nb"),
        (4, "a\nb"),
        (None, "b"),
        (6, "a"),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (5, "again and again\n" * 50_000)])
    )
    actual = (
        remove_duplicate_spans(df.withColumn("removed", lit(0)))
        .orderBy("doc_id")
        .collect()
    )
    assert preserves_conflicting_columns(actual)
    expected = ["b", None, "", " \n\n", "a\n", "a\n", "again and again\n", ""]
    assert [row.text for row in actual] == expected
    assert [row.removed for row in actual[-2:]] == [[(16, 800_000, 5)], [(0, 1, 4)]]


def test_empty_input_returns_no_rows(spark):
    assert collect_cleaned_texts(spark, []) == []


def test_query_empties_later_duplicates_and_reports_all_removed_spans(
    spark, sample_dir
):
    originals = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    actual = queries.repeated_passages(spark, sample_dir).orderBy("doc_id").collect()
    seen = set()
    assert len(actual) == len(originals)
    for row in actual:
        text = originals[row.doc_id]
        assert row.text == remove_spans(text, row.removed)
        assert row.removed_chars == len(text) - len(row.text)
        assert not (text in seen and len(text.split()) >= 20 and row.text.strip())
        seen.add(text)


def collect_query_texts(spark, folder, texts):
    documents(spark, enumerate(texts)).write.parquet(str(folder / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(folder))
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def test_query_deduplicates_short_lines_and_passages_spanning_short_sentences(
    spark, tmp_path
):
    head, tail, other = (generate_text(n, 30).replace(".", "") for n in (1, 2, 3))
    passage = f"{head}. Quite so. {tail}"
    inline_repeat = f"{other}. Once more. and on and on"
    texts, expected = zip(
        (f"Read more\nOne {passage} ends. Yes. Fine.\n\nwrapped in\ntwo ways",) * 2,
        ("Own line\nread  MORE\nLast line", "Own line\nLast line"),
        (f"Another {passage} stops.", "Another stops."),
        ("Is it new? Yes. It is new.",) * 2,
        ("Heading\n\nwrapped\nin two ways", "Heading\n\n"),
        (
            f"First {inline_repeat} then {inline_repeat} done",
            f"First {inline_repeat} then done",
        ),
    )
    assert collect_query_texts(spark, tmp_path, texts) == list(expected)


def test_long_source_is_not_replicated_per_quoting_document(
    spark, tmp_path, monkeypatch
):
    excerpt_sizes = []
    with_excerpts = repeats._with_excerpts

    def record_excerpt_size(*args):
        pairs = with_excerpts(*args)
        excerpt_sizes.append(pairs.agg(F.sum(length("earlier.text"))).first()[0])
        return pairs

    monkeypatch.setattr(repeats, "_with_excerpts", record_excerpt_size)
    source = generate_text(1, 30_000)
    quotes = [" ".join(source.split()[700 * n + 5 : 700 * n + 35]) for n in range(40)]
    texts = [source, *(f"In{n} {quote} out{n}" for n, quote in enumerate(quotes))]
    assert collect_query_texts(spark, tmp_path, texts) == [
        source,
        *(f"In{n} out{n}" for n in range(40)),
    ]
    assert sum(excerpt_sizes) < len(source)


def test_passage_match_extends_beyond_source_excerpt(spark, tmp_path):
    head, tail = (generate_text(n, 400).replace(".", "") for n in (1, 2))
    head_suffix = " ".join(head.split()[-5:])
    tail_prefix = " ".join(tail.split()[:5])
    texts = [
        f"One 😀 {head}. Quite so. {tail} ends",
        f"Two {head}. Quite so. {tail_prefix} stops",
        f"Three {head_suffix}. Quite so. {tail} halts",
    ]
    assert collect_query_texts(spark, tmp_path, texts) == [
        texts[0],
        "Two stops",
        "Three halts",
    ]


def test_join_does_not_reshuffle_rows_grouped_by_document(spark, monkeypatch, capsys):
    save = repeats.save
    monkeypatch.setattr(repeats, "save", lambda df: df.explain() or save(df))
    rows = [(n, f"Own{n} {generate_text(1, 60)}") for n in range(2)]
    result_df = repeats.remove_duplicate_passages(documents(spark, rows))
    assert "hashpartitioning(cast(" not in capsys.readouterr().out
    result_df.explain()
    plan = capsys.readouterr().out
    assert "collect_list" in plan and plan.count("Exchange") == 2


def test_passage_deduplication_handles_null_and_duplicate_ids(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"One {passage}"),
        *[(2, f"Two {passage}")] * 2,
        (2, f"Other {passage}"),
    ]
    rows += [(None, "a\nb"), (None, None), (3, None), (4, ""), (5, "b\nc")]
    actual = (
        repeats.remove_duplicate_passages(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [rows[0], (2, "Two "), (2, "Two "), (2, "Other "), *rows[4:8], (5, "c")]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert repeats.remove_duplicate_passages(documents(spark, [])).isEmpty()


@pytest.fixture
def summarized(monkeypatch):
    """Record, per call, how many text units are shuffled twice to find their first occurrence."""
    counts = []
    with_group_summary = repeats.with_group_summary

    def record_unit_count(units, *args, **kwargs):
        counts.append(units.count())
        return with_group_summary(units, *args, **kwargs)

    monkeypatch.setattr(repeats, "with_group_summary", record_unit_count)
    return counts


@pytest.mark.parametrize("buckets", [16, repeats.BUCKETS])
def test_only_frequent_lines_are_shuffled_twice(
    spark, monkeypatch, summarized, buckets
):
    monkeypatch.setattr(repeats, "BUCKETS", buckets)
    texts = [f"Home\nPair {n // 2}\nOwn {n}" for n in range(300)]
    expected = [
        f"Own {n}" if n % 2 else f"Pair {n // 2}\nOwn {n}" for n in range(1, 300)
    ]
    assert collect_cleaned_texts(spark, enumerate(texts)) == [texts[0], *expected]
    assert 300 <= sum(summarized) < 400


def test_line_comprising_entire_corpus_is_treated_as_frequent(spark, summarized):
    copies = repeats.MAX_RARE_OCCURRENCES + 1
    assert collect_cleaned_texts(spark, [(1, "again\n" * copies)]) == ["again\n"]
    assert summarized == [copies]
