"""Tests comparing the serialised SentencePiece model with tiktoken."""

import base64
import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from scorekeep.llm import queries
from scorekeep.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, serialise_model, tokenize
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def packed_ids(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_and_pack(text):
        ids = encoding.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode_and_pack


def make_edge_case_texts():
    rng = random.Random(5)
    fragments = [
        *" \t\n\r\x00\x1c\x85\xa0▁﻿'",
        "  ",
        "'ll",
        "12",
        "é",
        "é",
        "日本",
        "😀",
    ]
    fragments += ["<|endoftext|>", "<unk>", "<s>", "aaa", "The", "ﬁ"]
    characters = [
        chr(n) for n in range(sys.maxunicode // 4) if not 0xD800 <= n <= 0xDFFF
    ]
    return [
        *[
            None,
            "",
            " ",
            "same",
            "same",
            generate_text(1, 100_000),
            "a" * 20_001,
            " " * 5000 + "x",
        ],
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
        # The suffix is split differently after letters, digits, whitespace and other characters.
        *("'s ".join(characters[i : i + 500]) for i in range(0, len(characters), 500)),
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file, packed_ids):
    texts = make_edge_case_texts()
    tokenizer = ByteBpe.from_rank_file(str(rank_file))
    input_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    input_df = input_df.withColumn("n_tokens", lit(""))
    encoded_df = tokenize(input_df, tokenizer)
    rows = encoded_df.withColumn(
        "decoded", tokenizer.decode(col("token_ids"))
    ).collect()
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert [row.doc_id for row in rows if row.token_ids != packed_ids(row.text)] == []
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert all(4 * row.n_tokens == len(row.token_ids) for row in rows)


def test_query_digests_match_tiktoken(spark, sample_dir, packed_ids):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = packed_ids(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_token_digests(documents(spark, [])).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        serialise_model([b"a", b"b", b"ab"])
