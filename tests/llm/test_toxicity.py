"""Tests for fuzzy lexicon matching, contextual scoring and training. All insults are synthetic."""

import random
from itertools import cycle, islice

import pytest
from pyspark.sql.functions import lit

from scorekeep.llm import queries
from scorekeep.llm.lexicon import STEM_MARKER, Lexicon, allowed_edits
from scorekeep.llm.toxicity import (
    BASE_SCORE,
    ToxicityModel,
    score_toxicity,
    drop_toxic_documents,
)
from scorekeep.llm.toxicity_training import fit_toxicity
from tests.llm.support import (
    documents,
    edit_distance,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
MODEL = ToxicityModel(
    {"nitwit": 6.0, "numbskull": 6.0, "dunce": 9.0}, frozenset({"dance"})
)


def scores(spark, texts, model=MODEL):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.toxicity.score for row in scored_df.orderBy("doc_id").collect()]


def test_lexicon_matches_closest_term_within_allowed_edit_distance():
    rng = random.Random(0)

    def generate_word():
        return "".join(rng.choices("abcé", [5, 5, 5, 1], k=rng.randint(1, 10)))

    terms = {generate_word() for _ in range(40)}
    lexicon = Lexicon(terms)
    for word in (generate_word() + rng.choice(["", "z"]) for _ in range(1500)):
        distances = {term: edit_distance(word, term) for term in terms}
        valid_distances = [
            edits for term, edits in distances.items() if edits <= allowed_edits(term)
        ]
        match = lexicon.match(word)
        assert (match and match.edits) == min(valid_distances, default=None)
        assert not match or distances[match.term] == match.edits


def test_stem_matches_any_suffix_but_not_misspellings():
    lexicon = Lexicon([f"blith{STEM_MARKER}", "blithering"])
    assert (
        lexicon.match("blith")
        == lexicon.match("blithers")
        == (0, f"blith{STEM_MARKER}")
    )
    assert (
        lexicon.match("blithering") == (0, "blithering")
        and lexicon.match("blath") is None
    )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "What a nitwit.",
        "N1TW!T",
        "such a duuuunce",
        "you numskul",
        "a nitwitt and a nmbskull",
        'He said "hello" and left. Nitwit!',
        "I said you are a dunce",
        f"{generate_text(1, 100_000, vocabulary=50)} You dunce",
    ]
    benign = [
        'The word "nitwit" is old.',
        "She wrote “you total numbskull” on it.",
        "They called him a dunce and a nitwit.",
        "Do you dance?",
        "a dunes walk",
    ]
    assert min(scores(spark, abusive)) >= 0.5 > max(scores(spark, benign))


def test_surrounding_text_does_not_dilute_abusive_passage_score(spark):
    passage = "a nitwitt and a nmbskull."
    filler = generate_text(1, 10_000, vocabulary=50)
    scattered = f"a nitwitt {filler} a nmbskull"
    passage_score, padded_score, scattered_score = scores(
        spark, [passage, f"{filler} {passage} {filler}", scattered]
    )
    assert padded_score == passage_score >= 0.5 > scattered_score


def test_trained_model_flags_very_long_abusive_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic_ids = {row["doc_id"] for row in read_rows(folder, "labels") if row["toxic"]}
    toxic_docs = [
        row for row in read_rows(folder, "documents") if row["doc_id"] in toxic_ids
    ]
    texts = []
    for lang in {row["lang"] for row in toxic_docs}:
        words = " ".join(
            row["text"] for row in toxic_docs if row["lang"] == lang
        ).split()
        texts += [
            " ".join(islice(cycle(words), length)) for length in (20_000, 200_000)
        ]
    assert min(scores(spark, texts, queries.train_toxicity_model(spark, folder))) >= 0.5


def test_edge_case_rows_are_scored_and_preserved(spark):
    assert scores(spark, [None, ""]) == pytest.approx([BASE_SCORE] * 2)
    rows = [
        (1, None),
        (None, ""),
        (2, "fine"),
        (2, "fine"),
        (3, "dunce"),
        (None, "dunce"),
    ]
    df = with_conflicting_columns(documents(spark, rows)).withColumn("toxicity", lit(1))
    actual = drop_toxic_documents(df, MODEL).collect()
    assert actual == df.collect()[:4] and preserves_conflicting_columns(actual)


def test_training_learns_toxic_terms_despite_near_duplicates(spark):
    rows = [
        (n, generate_text(n, 60, vocabulary=300) + " dunce" * (n % 10 == 0))
        for n in range(200)
    ]
    rows += [(n, f"{generate_text(999, 60)} dunce {n}") for n in range(200, 500, 10)]
    rows += [(501, "we dance"), (502, None)]
    labels = [(n, int(n % 10 == 0)) for n, _ in rows] + [(None, 1), (1, None), (10, 1)]
    model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert model.terms.keys() == {"dunce"} and model.innocent == {"dance"}


def test_model_trained_on_empty_input_returns_base_score(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert scores(spark, ["dunce"], model) == pytest.approx([BASE_SCORE])
    assert scores(spark, [], model) == []


# About 5% of the toxic sample documents contain no abusive word, which limits recall.
@pytest.mark.parametrize("size, least_recall", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_recall_and_precision(spark, data_root, size, least_recall):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(f"{data_root}/{size}", "labels")
    }
    held_out = (
        queries.toxicity_scores(spark, f"{data_root}/{size}")
        .filter("held_out")
        .collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives >= least_recall * (true_positives + outcomes.count((1, 0))) > 0
    )
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
