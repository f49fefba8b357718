"""Preprocessing pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its
output is written to shared storage and read back, so it is computed once and survives executor
loss. Every stage except the last preserves its input columns, including any extra ones, and
every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from scorekeep.llm import minhash, mixing, queries, secrets, toxicity
from scorekeep.llm.corpus import read_documents, word_count
from scorekeep.llm.tasks import save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on corpus labels. Keep null and empty texts."""
    return toxicity.drop_toxic_documents(
        docs, queries.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles).

    Documents with no words or no id are kept. Exact duplicate rows are kept once.
    """
    return minhash.without_near_duplicates(
        docs, minhash.JaccardCriterion(80, words_per_shingle=5)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. No rows are dropped, and null text stays null."""
    length = coalesce(F.length("text").cast("long"), "n_chars")
    return secrets.redact_secrets(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents (up to 3x) to match source weights that cycle through 5, 2 and 1.

    The total word count is roughly preserved. Documents with no words are dropped, and a null
    source is ordered last.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, word_count(col("text")), weights).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's token ids and a digest of the decoded text. Null text has no tokens."""
    return queries.compute_token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
