"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings in the order in which they were merged.  Every
byte is mapped to one letter, so each byte string becomes a piece of text, and
a sentencepiece BPE model is written directly from those pieces: the score of
a piece is its negative rank and the normalizer leaves text alone.  The model
then merges the best-ranked pair first, as the rank file asks for.  Texts are
cut into pre-tokens by a split pattern, and each pre-token is encoded alone.

Null texts encode like empty ones, to no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm.tables import read_documents

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the letter U+0100 + b.
_LETTER_OF_BYTE = {byte: 0x100 + byte for byte in range(256)}

# Distinct pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED_PRETOKENS = 150_000

# Texts whose pre-tokens a task holds in memory at the same time.
TEXTS_AT_ONCE = 100


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, at their ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def as_letters(token: bytes) -> str:
    """A byte string as text, one letter per byte."""
    return token.decode("latin-1").translate(_LETTER_OF_BYTE)


def as_bytes(piece: str) -> bytes:
    """The byte string that ``as_letters`` wrote as ``piece``."""
    return bytes(ord(letter) - 0x100 for letter in piece)


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; one unknown piece follows them."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _block(1, _block(1, as_letters(token).encode("utf-8")) + b"\x15" + struct.pack("<f", -rank) + _number(3, normal))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_block(1, _block(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, unknown)))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


class ByteTokenizer:
    """Encodes and decodes single texts with a serialized model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.token_bytes = [as_bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size() - 1)]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text; special tokens written in them are ordinary text.

        Pre-tokens not met before are encoded in one call for all ``texts``.
        """
        pretokens = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PRETOKENS:
            self.known.clear()
        new = list(set(chain.from_iterable(pretokens)).difference(self.known))
        letters = [as_letters(pretoken.encode("utf-8")) for pretoken in new]
        ids = self.model.encode(letters, num_threads=1) if new else []
        self.known.update(zip(new, (np.array(x, np.int32).tobytes() for x in ids), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32) for found in pretokens]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


class ByteTokens:
    """Column functions for one rank file.

    ``encode(text)`` gives ids, ``decode(ids)`` gives bytes, and
    ``round_trip(text)`` gives the ids and what they decode to, by one pass
    through Python.

    The file is read where the session runs; its model (about 1 MB) is
    broadcast, and each task builds one tokenizer from it.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        model = spark.sparkContext.broadcast(serialize_model(read_ranks(rank_file)))

        def slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    yield batch.iloc[start:start + TEXTS_AT_ONCE]

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizer = ByteTokenizer(model.value)
            for texts in slices(batches):
                yield pd.Series(tokenizer.encode(texts.fillna("")), dtype=object)

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizer = ByteTokenizer(model.value)
            for lists in slices(batches):
                yield pd.Series([b"" if ids is None else tokenizer.decode(ids) for ids in lists], dtype=object)

        @F.pandas_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            tokenizer = ByteTokenizer(model.value)
            for texts in slices(batches):
                ids = tokenizer.encode(texts.fillna(""))
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(tokenizer.decode, ids), dtype=object)})

        self.encode: Callable[[Column], Column] = encode
        self.decode: Callable[[Column], Column] = decode
        self.round_trip: Callable[[Column], Column] = round_trip


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with a column ``token_ids`` (array of int) for the whole text; one of that name is replaced."""
    return docs.withColumn("token_ids", ByteTokens(docs.sparkSession, rank_file).encode(F.col("text")))


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    ``rank_file`` defaults to the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokens = ByteTokens(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = read_documents(spark, data_dir).select("doc_id", tokens.round_trip("text").alias("t"))
    return encoded.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
