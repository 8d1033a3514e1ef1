"""Byte-level BPE encoding and decoding as a tree reduction.

Encoding a text is a monoid: the ids of two neighbouring parts join into the
ids of the whole. A text is halved down to short leaves; two neighbours are
joined by encoding a window around their boundary again. The window grows
until it starts and ends at a place where white space follows another
character. The split pattern can't match across such a place, whatever
stands on either side, so all ids outside the window are final. Decoding
turns leaves of ids into bytes and concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import read_table, text_function

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_IDS = 4096
FIRST_WINDOW = 32
_STABLE = re.compile(r"(?<=\S)[ \n]")


class TreeCodec:
    """Encodes and decodes texts with the merge ranks of a ``.tiktoken`` file's content."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.leaf_chars = leaf_chars
        self._codec = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self.leaf_chars:
            return self._codec.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = self._encode(text, low, middle), self._encode(text, middle, high)
        return self._join(text, low, middle, high, left, right)

    def _join(self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]) -> list[int]:
        start = end = None
        size = FIRST_WINDOW
        while start is None or end is None:
            if start is None:
                # One character of context before the window tells whether its first place is stable.
                found = [m.start() for m in _STABLE.finditer(text, max(low, middle - size), middle)]
                start = found[-1] if found else (low if middle - size <= low else None)
            if end is None:
                found = _STABLE.search(text, middle + 1, min(high, middle + size))
                end = found.start() if found else (high if middle + size >= high else None)
            size *= 2
        again = self._codec.encode_ordinary
        kept_left = len(left) - len(again(text[start:middle]))
        dropped_right = len(again(text[middle:end]))
        return left[:kept_left] + again(text[start:end]) + right[dropped_right:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return self._codec.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_CODECS: dict[bytes, TreeCodec] = {}


def _codec(ranks: bytes) -> TreeCodec:
    """One codec per worker process and vocabulary."""
    if ranks not in _CODECS:
        _CODECS[ranks] = TreeCodec(ranks)
    return _CODECS[ranks]


def read_ranks(path: str | None = None) -> bytes:
    """The content of a ranks file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids (zero bytes). An existing column named
    ``ids`` is replaced; all others pass through. Repeated rows are encoded alike.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary file, about 1 MB

    def batch(column: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([np.asarray(codec.encode(t or ""), "<u4").tobytes() for t in column.to_pylist()], pa.binary())

    return df.withColumn(ids, text_function(spark, batch, "binary")(F.col(text).cast("string")))


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give zero bytes."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def batch(column: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([codec.decode(np.frombuffer(b or b"", "<u4").tolist()) for b in column.to_pylist()], pa.binary())

    return df.withColumn(decoded, text_function(spark, batch, "binary")(F.col(ids)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks = read_ranks()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
