"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded by halves.  Two encoded neighbours are joined by encoding
anew a window around their seam that grows until it ends, on both sides, at a
cut that no token can cross: after an ASCII letter, digit or other
non-space character that is followed by ASCII white space, or after an ASCII
letter followed by another kind of ASCII character.  The split pattern never
lets a piece run over such a cut, and a scan that starts there does not look
back, so the tokens outside the window are those of the whole text.  If no
such cut exists the window grows to both whole halves.

Decoding concatenates the bytes of the two halves of the ids up the same tree.

Defined results: a null text counts as empty and has no tokens; every row of
the input gives one row of output, repeated rows included; an empty table gives
an empty table.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.tables import read_table, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 512
FIRST_WINDOW = 64

_CUT = regex.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-z])(?=[!-@\[-`{-~])")


@lru_cache(maxsize=4)
def _codec(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _join(codec, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
    """Tokens of ``text[start:end]`` from those of its parts before and after ``seam``."""
    window = FIRST_WINDOW
    while True:
        low, high = max(start, seam - window), min(end, seam + window)
        # A cut is judged with the characters on both of its sides in view.
        before = next((m.start() for m in _CUT.finditer(text, low, seam) if low < m.start() < seam), None)
        after = next((m.start() for m in _CUT.finditer(text, seam, high) if seam < m.start() < high), None)
        before = start if low == start and before is None else before
        after = end if high == end and after is None else after
        if before is not None and after is not None:
            break
        window *= 4
    dropped = len(codec.encode_ordinary(text[before:seam]))
    skipped = len(codec.encode_ordinary(text[seam:after]))
    return left[: len(left) - dropped] + codec.encode_ordinary(text[before:after]) + right[skipped:]


def encode_text(codec, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, encoded by halves and joined at their seams."""

    def encode(start: int, end: int) -> list[int]:
        if end - start <= leaf:
            return codec.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        return _join(codec, text, start, seam, end, encode(start, seam), encode(seam, end))

    return encode(0, len(text))


def decode_ids(codec, ids: list[int], leaf: int = LEAF_CHARS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= leaf:
        return codec.decode_bytes(ids)
    middle = len(ids) // 2
    return decode_ids(codec, ids[:middle], leaf) + decode_ids(codec, ids[middle:], leaf)


def read_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file (under 1 MB for 50,000 tokens), read on the driver."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def with_tokens(docs: DataFrame, ranks, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col`` (replaced if it exists)."""
    docs = docs.drop(ids_col)
    schema = docs.select("*", F.array().cast("array<int>").alias(ids_col)).schema

    def encode(batches):
        codec = _codec(ranks.value)
        for batch in slices(batches):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            ids = pa.array([np.array(encode_text(codec, text or ""), np.int32) for text in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, ids_col])

    return docs.mapInArrow(encode, schema)


def with_decoded(docs: DataFrame, ranks, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids_col`` decodes to in ``bytes_col``."""
    docs = docs.drop(bytes_col)
    schema = docs.select("*", F.lit(b"").alias(bytes_col)).schema

    def decode(batches):
        codec = _codec(ranks.value)
        for batch in slices(batches):
            ids = batch.column(batch.schema.get_field_index(ids_col)).to_pylist()
            texts = pa.array([decode_ids(codec, row or []) for row in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, bytes_col])

    return docs.mapInArrow(decode, schema)


def round_trips(docs: DataFrame, ranks) -> DataFrame:
    """Per document: token count, digest of the ids, digest of what they decode to.

    Both directions run in one pass, so the ids never leave the task.
    """

    def digest(batches):
        codec = _codec(ranks.value)
        for batch in slices(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1).to_pylist():
                ids = encode_text(codec, text or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(decode_ids(codec, ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document of the corpus with the multilingual ranks."""
    ranks = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return round_trips(read_table(spark, folder, "documents"), ranks)
