"""Predefined corpus queries, each taking a SparkSession and the corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from scorekeep.llm import (
    byte_bpe,
    minhash,
    mixing,
    repeats,
    secrets,
    sharding,
    toxicity,
)
from scorekeep.llm.corpus import read_documents, read_table, sanitize_text, word_count
from scorekeep.llm.embeddings import find_near_duplicate_vectors
from scorekeep.llm.tasks import save
from scorekeep.llm.toxicity_training import fit_toxicity
from scorekeep.session import make_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out 20% for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def compute_token_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and decoded text."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = byte_bpe.ByteBpe.from_rank_file(os.path.join(resolved_dir, RANK_FILE))
    tokenized = documents.select(
        "doc_id", tokenizer.round_trip(sanitize_text()).alias("coded")
    )
    return tokenized.select(
        "doc_id",
        expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        col("coded.ids").alias("token_ids"),
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return compute_token_digests(read_documents(spark, sf_dir), tokenizer_dir).drop(
        "token_ids"
    )


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 64) -> DataFrame:
    """Write the documents to balanced shards and read them back."""
    sharded = sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), range(shards)
    )
    return sharding.write_shards(sharded, make_scratch_path(spark, "shards"))


def near_duplicate_documents(
    spark: SparkSession, sf_dir: str, percent: int = 85
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles and keep one per cluster."""
    return minhash.near_duplicates(
        read_documents(spark, sf_dir), minhash.JaccardCriterion(percent)
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List and count the credentials in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secrets.scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.95 and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def repeated_passages(
    spark: SparkSession, sf_dir: str, min_words: int = 20
) -> DataFrame:
    """Remove duplicate passages from each document and report their original offsets."""
    documents = read_documents(spark, sf_dir)
    cleaned = repeats.remove_duplicate_passages(documents, min_words)
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        size("removed").cast("long").alias("n_removed"),
        removed_chars.cast("long").alias("removed_chars"),
        "removed",
        "text",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity using a lexicon trained on the labels."""
    scored = toxicity.score_toxicity(
        read_documents(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    )
    predicted = (col("toxicity.score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words used per document in a mix with cyclic source weights 5, 2, 1."""
    num_words = word_count(col("text")).alias("words")
    word_counts = save(
        read_documents(spark, sf_dir).select("doc_id", "source", num_words)
    )
    weights = mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    return mixing.mix_sources(word_counts, col("words"), weights).usage()
