"""Readers and text helpers for corpus tables, each stored as `<name>.parquet` in one directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic
embeddings     vec_id, embedding, label
conversations  conv_id, turn, role, text
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

from scorekeep.operators.frames import repartition_small_scan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the corpus table `name`, including any extra columns."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read all documents, repartitioning small scans for parallel text processing."""
    return repartition_small_scan(read_table(spark, corpus_dir, "documents"), "doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name)), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")
