"""End-to-end corpus pipeline tests. The insults and the credential are synthetic test data."""

import hashlib

import pytest

import corpus_pipeline
from scorekeep.session import materialize
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)

CLEAN_TEXTS = {n: generate_text(n, 80, vocabulary=400) for n in range(150)}
TOXIC_TEXTS = {
    n: generate_text(n, 80, vocabulary=400) + " nitwit" for n in range(150, 175)
}
EDGE_CASE_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: perturb_words(CLEAN_TEXTS[2], 0, 1),
    202: None,
    203: "",
    204: "token=abc123xyz",
}


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in texts if doc_id < 170]
    labels_df = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, CLEAN_TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()

    def get_doc_ids(name):
        return sorted(row.doc_id for row in results[name])

    assert get_doc_ids("toxicity") == sorted(CLEAN_TEXTS | EDGE_CASE_TEXTS)
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secrets")
        == [*CLEAN_TEXTS, 202, 203, 204]
    )
    assert ("token=[SECRET]", 14) in [
        (row.text, row.n_chars) for row in results["secrets"]
    ]
    assert preserves_conflicting_columns(results["mixing"])
    for source, weight in [("a", 5), ("b", 2), (None, 1)]:
        num_words = sum(
            len(row.text.split()) for row in results["mixing"] if row.source == source
        )
        assert num_words == pytest.approx(150 * 80 * weight / 8, abs=50)
    expected_digests = [
        hashlib.sha256(row.text.encode()).hexdigest() for row in results["mixing"]
    ]
    assert sorted(row.decoded_sha256 for row in results["byte_bpe"]) == sorted(
        expected_digests
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
