"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a seed, a run of five words, are
compared. The longest run of words that both still have unmarked is found by
running Karp-Rabin hashes and marked on both sides, again and again, until no
run of five is left. The marked runs are tiles; they may lie in any order, so
a reordered passage is found as well. A document leaks an item if its tiles
cover enough of the item's words.

Benchmarks repeat their instructions in every item. A seed that many items hold
does not bring a document and an item together, unless such seeds alone could
cover enough of the item: otherwise a leak must share a rarer seed too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import read_table, slices
from ticketlake.llm.words import powers, shingles, words
from ticketlake.session import saved, ship_package

SEED_WORDS = 5
MIN_COVERAGE = 0.6
COMMON_ITEMS = 16  # a seed of more different items than this is a common one
BLOCK_BYTES = 16 << 20
LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"
_TILES = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))
_LEAK_TYPE = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", _TILES)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Side:
    """Word hashes of one text, their running hash, and which words are marked."""

    def __init__(self, hashes: np.ndarray):
        self.words = hashes
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, len(hashes)), dtype=np.uint64)])
        self.marked = np.zeros(len(hashes), bool)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all unmarked runs of ``size`` words."""
        taken = np.concatenate([[0], np.cumsum(self.marked)])
        at = np.flatnonzero(taken[size:] == taken[: len(taken) - size])
        return at, (self.sums[at + size] - self.sums[at]) * powers(_INVERSE, len(self.sums))[at]


def tile(document: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (document word, item word, words), longest first and, among equals, by item and document place."""
    doc, test = _Side(document), _Side(item)
    tiles = []
    longest = min(len(document), len(item))
    while longest >= least:
        # If a run of n words is shared, so is one of n - 1: halve the range of lengths.
        low, high = least - 1, longest
        size = high  # whole items are common, so the full length is tried first
        while low < high:
            if np.isin(test.runs(size)[1], doc.runs(size)[1]).any():
                low = size
            else:
                high = size - 1
            size = (low + high + 1) // 2
        longest = low
        if longest < least:
            break
        at, hashes = doc.runs(longest)
        order = np.argsort(hashes, kind="stable")
        for j, wanted in zip(*test.runs(longest)):
            k = np.searchsorted(hashes, wanted, sorter=order)
            while k < len(order) and hashes[order[k]] == wanted:
                i = at[order[k]]
                spots = slice(i, i + longest), slice(j, j + longest)
                free = not doc.marked[spots[0]].any() and not test.marked[spots[1]].any()
                if free and np.array_equal(document[spots[0]], item[spots[1]]):
                    doc.marked[spots[0]] = test.marked[spots[1]] = True
                    tiles.append((int(i), int(j), longest))
                    break
                k += 1
    return tiles


def _covered(owner: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Words that each seed adds to those of its forerunner in the same item; seeds come sorted by item and place."""
    gain = np.full(len(owner), SEED_WORDS)
    same = owner[1:] == owner[:-1]
    gain[1:][same] = np.minimum(np.diff(place)[same], SEED_WORDS)
    return gain


@dataclass
class BenchmarkBlock:
    """Some benchmark items, equal texts as one, and an index of the seeds that lead to them."""

    ids: list[list[int | None]]
    words: list[np.ndarray]
    all_seeds: list[np.ndarray]
    common: np.ndarray  # words of each item that seeds outside the index may cover
    seeds: np.ndarray  # sorted
    owner: np.ndarray  # item of each seed
    place: np.ndarray  # its first word there

    @classmethod
    def build(cls, table: pa.Table) -> BenchmarkBlock:
        same: dict[str, list[int | None]] = {}
        for item_id, text in zip(table["item_id"].to_pylist(), table["text"].to_pylist()):
            same.setdefault(text, []).append(item_id)
        found = words(pa.array(list(same), pa.string()))
        seeds, first = shingles(found, SEED_WORDS)
        long = np.diff(found.first) >= SEED_WORDS
        owner = np.repeat(np.arange(len(long)), np.diff(first))
        place = np.arange(len(seeds)) - np.repeat(first[:-1], np.diff(first))

        distinct, code = np.unique(seeds, return_inverse=True)
        holders = np.bincount(np.unique(np.stack([code, owner], 1), axis=0)[:, 0], minlength=len(distinct))
        often = holders[code] > COMMON_ITEMS
        common = np.bincount(owner[often], _covered(owner[often], place[often]), len(long)).astype(np.int64)
        common[common >= MIN_COVERAGE * np.diff(found.first)] = 0  # common seeds may be enough, so they stay in the index
        indexed = np.flatnonzero(long[owner] & ~(often & (common[owner] > 0)))
        order = indexed[np.argsort(seeds[indexed], kind="stable")]
        return cls(
            list(same.values()),
            [found.hash[a:b] for a, b in zip(found.first[:-1], found.first[1:])],
            [seeds[a:b] for a, b in zip(first[:-1], first[1:])],
            common, seeds[order], owner[order], place[order],
        )

    def candidates(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, item, words of the text) for items whose shared seeds could cover enough of them."""
        if not len(self.seeds):
            return
        found = words(column)
        seeds, first = shingles(found, SEED_WORDS)
        likely = np.zeros(1 << 22, bool)
        likely[self.seeds >> np.uint64(42)] = True
        at = np.flatnonzero(likely[seeds >> np.uint64(42)])
        start = np.searchsorted(self.seeds, seeds[at])
        count = np.searchsorted(self.seeds, seeds[at], "right") - start
        text = np.searchsorted(first, at, "right") - 1
        hit = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
        # Words of an item in any shared seed bound what tiles can cover.
        triple = np.stack([np.repeat(text, count), self.owner[hit], self.place[hit]], 1)
        triple = np.unique(triple, axis=0)
        if not len(triple):
            return
        pair = np.concatenate([[0], np.cumsum(np.any(triple[1:, :2] != triple[:-1, :2], axis=1))])
        most = np.bincount(pair, _covered(pair, triple[:, 2]))
        heads = np.searchsorted(pair, np.arange(len(most)))
        for (i, item, _), bound in zip(triple[heads].tolist(), most + self.common[triple[heads, 1]]):
            least = MIN_COVERAGE * len(self.words[item])
            if bound >= least and self.common[item]:
                shared = np.flatnonzero(np.isin(self.all_seeds[item], seeds[first[i] : first[i + 1]]))
                bound = _covered(np.zeros(len(shared)), shared).sum()
            if bound >= least:
                yield i, item, found.hash[found.first[i] : found.first[i + 1]]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it leaks, with coverage and tiles, as ``LEAKS``.

    The benchmark is searched for in blocks of about ``BLOCK_BYTES``, each
    sent to all tasks in turn, so it may have any size. Items with fewer than
    five words have no seed and are never found; null and empty texts match
    nothing. Repeated rows on either side give repeated pairs. Null ids stay null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(block: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(BenchmarkBlock.build(part.toArrow()))

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                ids, at, rows = batch["doc_id"].to_pylist(), 0, []
                for column in slices(batch["text"]):
                    for i, item, hashes in known.candidates(column):
                        tiles = tile(hashes, known.words[item])
                        coverage = sum(n for _, _, n in tiles) / len(known.words[item])
                        if coverage >= MIN_COVERAGE:
                            named = [{"doc_word": a, "item_word": b, "words": n} for a, b, n in tiles]
                            rows += [
                                {"doc_id": ids[at + i], "item_id": item_id, "coverage": coverage, "tiles": named}
                                for item_id in known.ids[item]
                            ]
                    at += len(column)
                yield pa.RecordBatch.from_pylist(rows, _LEAK_TYPE)

        return texts.mapInArrow(leaks, LEAKS)

    return reduce(DataFrame.unionAll, [search(block) for block in range(blocks)])


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with their own columns; rows without a doc_id stay."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    whole = docs.select(F.struct("*").alias("document"), "doc_id")
    leaking = saved(leaking, "leaking_documents")
    return whole.join(leaking, F.col("doc_id") == F.col("leaking_id"), "left_anti").select("document.*")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents leak, one row a pair."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
