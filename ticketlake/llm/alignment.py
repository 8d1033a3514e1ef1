"""Alignment of two tokenizers: which of their ids cover the same bytes, and how often.

A text is encoded by a byte-level vocabulary (A) and a piece vocabulary (B).
Places where tokens of both end cut it into groups. Most groups are one token
of each with the same bytes; a table made once from the vocabularies maps such
an A id to its B id, so counting them takes one vector of the vocabulary's
length in each task. Only the links of other groups are counted as pairs.

The work runs in blocks of documents. A block keeps its links as short numbers
into its own list of distinct pairs, and gets the corpus-wide counts of just
these pairs back. Memory for a text is about 50 times its size.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ticketlake.llm.texts import read_table, slices
from ticketlake.llm.words import text_bytes
from ticketlake.session import new_run_id, saved, ship_package, table_path

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2 << 20


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1 as it is, the rest from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """The bytes of every id of a vocabulary, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = self.length.cumsum() - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of ids."""
        length = self.length[ids]
        at = np.repeat(self.start[ids] - (length.cumsum() - length), length)
        return self.data[at + np.arange(len(at))]


class TokenizerPair:
    """Both tokenizers, from the contents of a byte-level ``.json`` file and of a piece ``.model`` file."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(byte_level)
        letters, special = _byte_letters(), {t["content"] for t in described["added_tokens"]}
        # Without its special tokens the vocabulary is a list of ranks, which encodes several times faster.
        ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self._a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens_a[i] = token
        self.b_ids = self._b.vocab_size()
        is_byte = [self._b.is_byte(i) for i in range(self.b_ids)]
        names = [self._b.id_to_piece(i) for i in range(self.b_ids)]
        tokens_b = [bytes([int(n[3:5], 16)]) if byte else n.replace("▁", " ").encode() for n, byte in zip(names, is_byte)]
        self.a, self.b = TokenBytes(tokens_a), TokenBytes(tokens_b)
        whole = {t: i for i, t in enumerate(tokens_b) if not (is_byte[i] or self._b.is_control(i) or self._b.is_unknown(i))}
        self.same = np.array([whole.get(t, -1) for t in tokens_a], np.int64)  # B id with the same bytes, or -1

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text in A, and of the text in B, which adds the space itself."""
        a = self._a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        return a, np.array(self._b.encode(text), np.int64)


_PAIRS: dict[tuple[bytes, bytes], TokenizerPair] = {}


def tokenizer_pair(files: tuple[bytes, bytes]) -> TokenizerPair:
    """One pair per worker process and vocabularies."""
    if files not in _PAIRS:
        _PAIRS[files] = TokenizerPair(*files)
    return _PAIRS[files]


def read_vocabularies(byte_level: str | None = None, pieces: str | None = None) -> tuple[bytes, bytes]:
    """The contents of both vocabulary files; by default from the folder TOKENIZER_DIR."""
    paths = (
        byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )
    contents = []
    for path in paths:
        with open(path, "rb") as f:
            contents.append(f.read())
    return contents[0], contents[1]


@dataclass
class Alignment:
    """Tokens, groups and links of a batch of texts; ``*_first`` are n + 1 offsets of the texts."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    group_first: np.ndarray
    link_first: np.ndarray
    link_a: np.ndarray  # ids of the linked tokens
    link_b: np.ndarray
    exact: np.ndarray  # whether a link is a group of one token each, which the identity map knows
    groups_sha256: list[str]


def _digits(size: int) -> np.ndarray:
    """Decimal digits of 0 .. size - 1 as rows of characters, zeros in front."""
    width = len(str(size - 1))
    return (np.arange(size)[:, None] // 10 ** np.arange(width)[::-1] % 10 + ord("0")).astype(np.uint8)


def _described(a, b, a_end, b_end, shared, first) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
    a_before = np.searchsorted(a_group, np.arange(len(shared) + 1))  # A tokens in earlier groups
    b_before = np.searchsorted(b_group, np.arange(len(shared) + 1))
    ids = np.empty(len(a) + len(b), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    ids[np.arange(len(a)) + b_before[a_group]] = a
    ids[np.arange(len(b)) + a_before[b_group + 1]] = b
    marks[a_before[1:] + b_before[:-1] - 1] = ord("|")
    marks[a_before[1:] + b_before[1:] - 1] = ord(";")
    digits = _digits(int(ids.max(initial=1)) + 1)
    width = digits.shape[1]
    length = 1 + (ids[:, None] >= 10 ** np.arange(1, width)).sum(1)
    letters = np.concatenate([digits[ids], marks[:, None]], 1)
    text = letters[np.arange(width + 1) >= width - length[:, None]]
    ends = np.concatenate([[0], (length + 1).cumsum()])[first]
    whole = text.tobytes()
    return [hashlib.sha256(whole[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:])]


def align(texts: pa.Array, pair: TokenizerPair) -> Alignment:
    """Align all texts of a batch. Null and empty texts, and those that a vocabulary can't restore, have no tokens."""
    none = np.zeros(0, np.int64)
    coded = [pair.encode(t) if t else (none, none) for t in texts.to_pylist()]
    data, offsets = text_bytes(texts)
    space = np.full(1, ord(" "), np.uint8)
    for i, (a, b) in enumerate(coded):
        if len(a):
            want = np.concatenate([space, data[offsets[i] : offsets[i + 1]]])
            if not (np.array_equal(pair.a.joined(a), want) and np.array_equal(pair.b.joined(b), want)):
                coded[i] = none, none
    a_first = np.concatenate([[0], np.cumsum([len(a) for a, _ in coded])]).astype(np.int64)
    b_first = np.concatenate([[0], np.cumsum([len(b) for _, b in coded])]).astype(np.int64)
    a, b = (np.concatenate([none, *side]) for side in zip(*coded)) if coded else (none, none)
    # Both sides have the same bytes, so offsets in the whole batch agree.
    a_end, b_end = pair.a.length[a].cumsum(), pair.b.length[b].cumsum()
    text_end = np.concatenate([[0], a_end])[a_first]
    shared = np.intersect1d(a_end, b_end, assume_unique=True)
    # Two tokens overlap in one stretch, which ends where the first of them ends.
    link_end = np.union1d(a_end, b_end)
    link_a, link_b = np.searchsorted(a_end, link_end), np.searchsorted(b_end, link_end)
    alone = np.diff(np.searchsorted(link_end, shared), prepend=-1) == 1  # groups with a single link
    exact = np.zeros(len(link_end), bool)
    exact[np.searchsorted(link_end, shared)[alone]] = True
    link_a, link_b = a[link_a], b[link_b]
    exact &= pair.same[link_a] == link_b
    return Alignment(
        a, b, a_first, b_first, np.searchsorted(shared, text_end, "right"), np.searchsorted(link_end, text_end, "right"),
        link_a, link_b, exact, _described(a, b, a_end, b_end, shared, a_first + b_first),
    )


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype("<u2" if values.max(initial=0) < 1 << 16 else "<u4")


def _wide(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4").astype(np.int64)


BLOCK_SCHEMA = (
    "block long, texts array<struct<n_a:long, n_b:long, n_groups:long, n_links:long, n_exact:long, groups_sha256:string>>, "
    "exact binary, others binary, pairs array<long>, counts array<long>"
)


def aligned_blocks(docs: DataFrame, files: tuple[bytes, bytes], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align (doc_id, text) in blocks, as a table in the shared work folder that is bucketed by block.

    ``exact`` holds the A ids of exact groups in text order, ``others`` the other
    links as places in ``pairs``. A last row for each task has no texts: its
    pairs are the exact groups of all its blocks, from the counting vector.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(files)  # two vocabulary files, a few MB

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(shared.value)
        vector = np.zeros(len(pair.same), np.int64)
        block = TaskContext.get().partitionId() << 32

        def row(ids, texts, exact, others, pairs, counts):
            columns = [[block], [texts], [exact.tobytes()], [others.tobytes()], [pairs], [counts]]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(id_type)), *arrays], names=names)

        for batch in batches:
            at = 0
            for texts in slices(batch["text"], block_bytes):
                found = align(texts, pair)
                vector += np.bincount(found.link_a[found.exact], minlength=len(vector))
                links = ~found.exact
                pairs, place, counts = np.unique(
                    found.link_a[links] * pair.b_ids + found.link_b[links], return_inverse=True, return_counts=True
                )
                n_exact = np.diff(np.concatenate([[0], found.exact.cumsum()])[found.link_first])
                columns = [np.diff(f) for f in (found.a_first, found.b_first, found.group_first, found.link_first)]
                described = pa.StructArray.from_arrays(
                    [*map(pa.array, [*columns, n_exact]), pa.array(found.groups_sha256, pa.string())], names=text_names
                )
                yield row(
                    batch["doc_id"].slice(at, len(texts)), described, _narrow(found.link_a[found.exact]), _narrow(place), pairs, counts
                )
                at += len(texts)
                block += 1
        used = np.flatnonzero(vector)
        nothing = np.zeros(0, "<u2")
        yield row([], [], nothing, nothing, used * pair.b_ids + pair.same[used], vector[used])

    schema = T.StructType([T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)), *T.StructType.fromDDL(BLOCK_SCHEMA)])
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    types = [to_arrow_type(field.dataType) for field in schema][1:]
    names, text_names = schema.names, schema["texts"].dataType.elementType.names
    run = new_run_id()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(blocks, schema)
        .write.bucketBy(buckets, "block").option("compression", "zstd")
        .option("path", table_path(spark, "aligned_blocks", run)).saveAsTable(f"aligned_blocks_{run}")
    )
    return spark.table(f"aligned_blocks_{run}")


def pair_counts(blocks: DataFrame, b_ids: int) -> DataFrame:
    """(a, b, pair, n): how many links of all documents hold each pair of ids."""
    entry = F.explode(F.arrays_zip("pairs", "counts"))
    counts = blocks.select(entry.alias("e")).groupBy(F.col("e.pairs").alias("pair")).agg(F.sum("e.counts").alias("n"))
    return counts.select((F.col("pair") / b_ids).cast("long").alias("a"), (F.col("pair") % b_ids).alias("b"), "pair", "n")


def align_documents(docs: DataFrame, files: tuple[bytes, bytes], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: numbers of tokens, groups and links, and how its links fare in the whole corpus.

    ``n_best`` counts links to the A id that the B id is linked with most often,
    ties included; ``count_sum`` adds up the corpus-wide counts of all links.
    Repeated rows count each. Only vectors of a vocabulary's length reach the driver.
    """
    spark = docs.sparkSession
    pair = tokenizer_pair(files)
    blocks = aligned_blocks(docs, files, block_bytes)
    counts = saved(pair_counts(blocks, pair.b_ids), "pair_counts")
    best = np.zeros(pair.b_ids, np.int64)
    for row in counts.groupBy("b").agg(F.max("n").alias("n")).collect():  # a row per B id at most
        best[row.b] = row.n
    known = np.flatnonzero(pair.same >= 0)
    same = spark.createDataFrame(pa.table({"pair": known * pair.b_ids + pair.same[known]}))  # a row per A id at most
    exact = np.zeros(len(pair.same), np.int64)
    for row in counts.join(F.broadcast(same), "pair").select("a", "n").collect():
        exact[row.a] = row.n
    shared = spark.sparkContext.broadcast((pair.same, pair.b_ids, exact, best))

    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).filter(F.size("doc_ids") > 0)
    own = places.join(counts.select("pair", "n"), "pair").groupBy("block").agg(F.collect_list(F.struct("place", "n")).alias("own"))
    texts = blocks.filter(F.size("doc_ids") > 0).drop("counts")

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, b_ids, exact_counts, best = shared.value
        good = (exact_counts == best[same]) & (same >= 0)
        for batch in batches:
            for i in range(len(batch)):
                ids, texts = batch["doc_ids"][i].values, batch["texts"][i].values
                column = {name: texts.field(name).to_numpy(zero_copy_only=False) for name in ("n_links", "n_exact")}
                n_others = column["n_links"] - column["n_exact"]
                a = _wide(batch["exact"][i].as_py(), int(column["n_exact"].sum()))
                places = _wide(batch["others"][i].as_py(), int(n_others.sum()))
                totals = np.zeros(len(batch["pairs"][i]), np.int64)
                if batch["own"][i].is_valid:
                    own = batch["own"][i].values
                    totals[own.field("place").to_numpy()] = own.field("n").to_numpy()
                top = totals == best[batch["pairs"][i].values.to_numpy() % b_ids] if len(totals) else np.zeros(0, bool)

                def per_text(values, sizes):
                    ends = np.concatenate([[0], sizes.cumsum()])
                    return np.diff(np.concatenate([[0], values.cumsum()])[ends])

                n_best = per_text(good[a].astype(np.int64), column["n_exact"]) + per_text(top[places].astype(np.int64), n_others)
                total = per_text(exact_counts[a], column["n_exact"]) + per_text(totals[places], n_others)
                kept = [texts.field(name) for name in ("n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays(
                    [ids, *kept, pa.array(n_best), pa.array(total), texts.field("groups_sha256")], names=names
                )

    schema = T.StructType([
        docs.schema["doc_id"],
        *T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"),
    ])
    names = schema.names
    return texts.join(own, "block", "left").mapInArrow(results, schema)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document between the byte-level and the piece vocabulary of TOKENIZER_DIR."""
    return align_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_vocabularies())
