"""Byte-level BPE using a sentencepiece model built directly from a ranked vocabulary.

sentencepiece merges characters in descending score order. Mapping each byte to a unique character,
scoring each piece by its negative rank and disabling normalisation makes it reproduce the merges of
the ranked vocabulary exactly. No training is required.
"""

import base64
import re
import struct
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from scorekeep.llm.corpus import sanitize_text
from scorekeep.llm.tasks import make_row_udf
from scorekeep.operators.frames import with_column_computed_once

# Pre-tokenization pattern used by the rank files. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. None of these characters is whitespace or special to sentencepiece.
BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Field numbers and enum values of sentencepiece's ModelProto and its nested messages.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
UNKNOWN = 2
MODEL_TYPE, VOCAB_SIZE, BPE = 3, 4, 2
RULE_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5

# Scores are float32, which is exact for integers up to this limit. It also caps the broadcast size.
MAX_PIECES = 2**24
PRE_TOKEN_CACHE_SIZE = 400_000
SYMBOL = "\ufffd"


def _encode_varint(number: int) -> bytes:
    if number < 0x80:
        return bytes([number])
    return bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)


def _encode_message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    parts = []
    for number, value in fields:
        if isinstance(value, bytes):
            parts += [
                _encode_varint(number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(number << 3), _encode_varint(value)]
    return b"".join(parts)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece model in which each token's id is its index in `tokens`."""
    if len(tokens) > MAX_PIECES or sum(len(token) == 1 for token in set(tokens)) != 256:
        raise ValueError(
            f"a vocabulary needs all 256 single bytes and at most {MAX_PIECES} tokens"
        )
    pieces = [
        _encode_message(
            (PIECE_TEXT, _token_to_piece(token).encode()), (PIECE_SCORE, -float(rank))
        )
        for rank, token in enumerate(tokens)
    ]
    # The format requires an unknown piece. It is never emitted, since every byte has its own piece.
    pieces.append(_encode_message((PIECE_TEXT, b"<unk>"), (PIECE_TYPE, UNKNOWN)))
    normalizer_spec = _encode_message(
        (RULE_NAME, b"identity"),
        (ADD_DUMMY_PREFIX, False),
        (REMOVE_EXTRA_WHITESPACES, False),
        (ESCAPE_WHITESPACES, False),
    )
    return _encode_message(
        *((PIECES, piece) for piece in pieces),
        (TRAINER_SPEC, _encode_message((MODEL_TYPE, BPE), (VOCAB_SIZE, len(pieces)))),
        (NORMALIZER_SPEC, normalizer_spec),
    )


@cache
def _newer_unicode_pattern() -> re.Pattern:
    """Build a pattern matching the letters and digits recognised by `regex` but not `tiktoken`.

    The libraries use different Unicode versions. To split alike, these must be treated as symbols.
    """
    characters = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    pattern = r"[\p{L}\p{N}]"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    supported = probe.decode(probe.encode_ordinary(characters))
    unsupported = sorted(
        map(
            ord, set(regex.findall(pattern, characters)).difference(supported) or SYMBOL
        )
    )
    runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # The leading range is a cheap prefilter that lets the search skip most text.
    return re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")


class _Codec:
    """Per-task encoder and decoder with a bounded cache of encoded pre-tokens."""

    def __init__(
        self, model: Broadcast, pattern: str, newer_unicode_pattern: re.Pattern
    ):
        self.model = model
        self.splitter = regex.compile(pattern)
        self.too_new = newer_unicode_pattern
        self.known: dict[str, bytes] = {}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.value)

    @cached_property
    def tokens(self) -> np.ndarray:
        pieces = self.processor.id_to_piece(list(range(self.processor.unk_id())))
        token_bytes = [
            piece.translate(CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces
        ]
        return np.array(token_bytes, object)

    def split(self, text: str) -> list[str]:
        masked_text, n_replaced = self.too_new.subn(SYMBOL, text)
        if n_replaced:
            return [
                text[match.start() : match.end()]
                for match in self.splitter.finditer(masked_text)
            ]
        return self.splitter.findall(text, concurrent=False)

    def encode(self, text: str) -> bytes:
        if len(self.known) > PRE_TOKEN_CACHE_SIZE:
            self.known.clear()
        pre_tokens = self.split(text)
        for pre_token in set(pre_tokens).difference(self.known):
            ids = self.processor.encode(_token_to_piece(pre_token.encode()))
            self.known[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.known.__getitem__, pre_tokens))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids or b"", "<u4")].tolist())

    def round_trip(self, text: str) -> tuple[bytes, bytes]:
        ids = self.encode(text)
        return ids, self.decode(ids)


@dataclass(frozen=True)
class ByteBpe:
    """Tokenizer defined by a serialised sentencepiece `model` and a pre-tokenization `pattern`.

    Token ids are packed as little-endian unsigned 32-bit integers, the format trainers read.
    """

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"the ranks in {path} must count up from 0 without gaps")
        return cls(serialise_model([token for _, token in ranked]), pattern)

    def _codec(self) -> _Codec:
        model = SparkSession.active().sparkContext.broadcast(self.model)
        return _Codec(model, self.pattern, _newer_unicode_pattern())

    def encode(self, text: Column) -> Column:
        """Encode non-null `text` as packed token ids. Special tokens are treated as plain text."""
        return make_row_udf(self._codec().encode, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """Decode packed `ids` to bytes. Null gives empty bytes; an unknown id raises an error."""
        return make_row_udf(self._codec().decode, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode `text` into an (`ids`, `decoded`) struct in one Python worker per task."""
        return make_row_udf(self._codec().round_trip, "ids BINARY, decoded BINARY")(
            text
        )


def tokenize(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `token_ids` and `n_tokens` to `documents`, replacing any columns with those names.

    Rows are encoded independently, without truncation or a shuffle, so duplicates are preserved and
    empty input gives empty output. Null and empty texts both produce zero tokens.
    """
    encoded = with_column_computed_once(
        documents, "token_ids", tokenizer.encode(sanitize_text())
    )
    return encoded.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))
