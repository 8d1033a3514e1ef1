"""Near duplicates: an LSH forest proposes groups, and full shingle sets decide.

1. A document is its set of distinct five-word shingles, described by 64
   minhash values. Documents with equal sets become one.
2. The forest keeps the sets in several sorted orders of their signatures. Sets
   with the longest common prefix stand side by side, so where many signatures
   start alike, neighbours agree to a greater depth. Neighbours whose signatures
   agree in half of their places are tied into regions. Runs of sets that start
   alike and are too long for this are dealt in blocks, and every two blocks
   that may hold sets of different regions meet.
3. Inside a region the full sets are compared, and documents are linked if they
   share at least three quarters of their union. Linked documents form a group.

Two sets with a similarity of 0.75 start alike in none of the 16 orders with a
chance of about 2 in a million, and agree in less than half of their places with
one of about 1 in 100,000. All others are compared, however many sets start
alike or fall into one region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import read_table, text_function
from ticketlake.llm.words import mix, shingles, words
from ticketlake.operators.components import connected_components
from ticketlake.session import saved, ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
ORDERS = 16
DEPTH = 2  # values that neighbours must share at least
VALUES = 64
AGREEING = 32  # of 64 places, for sets to belong to one region
REACH = 512  # following neighbours that a set meets in an order at first
RUN_BLOCK = 2048  # sets in a block of a longer run; every two blocks meet
BLOCK_SETS = 512
_FACTORS = np.random.default_rng(41).integers(1, 2**62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE = "struct<n_shingles:long,set_a:long,set_b:long,keys:array<long>,signature:binary>"


def distinct_shingles(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text with one to four words has one shingle."""
    found, first = shingles(words(column), SHINGLE_WORDS)
    return [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]


def signatures(column: pa.Array) -> pa.Array:
    """Size, fingerprint, order keys and one-byte minhash values of every text's set, as ``SIGNATURE``."""
    sets = distinct_shingles(column)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    values = np.zeros((len(sets), VALUES), np.uint64)
    prints = np.zeros((2, len(sets)), np.uint64)
    if len(full):
        every = np.concatenate([sets[i] for i in full])
        first = np.cumsum(sizes[full]) - sizes[full]
        for k, factor in enumerate(_FACTORS):
            values[full, k] = np.minimum.reduceat(every * factor, first)
        prints[0, full] = np.add.reduceat(mix(every), first)
        prints[1, full] = np.add.reduceat(mix(every ^ _FACTORS[0]), first)
    starts = np.arange(ORDERS) * (VALUES // ORDERS)
    keys = mix(values[:, starts] + starts.astype(np.uint64))
    for d in range(1, DEPTH):
        keys = mix(keys + values[:, starts + d])
    short = (mix(values) >> np.uint64(56)).astype(np.uint8)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
            pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * ORDERS, keys.view(np.int64).ravel()),
            pa.array([row.tobytes() for row in short], pa.binary()),
        ],
        ["n_shingles", "set_a", "set_b", "keys", "signature"],
    )


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of a[i] and b[i]; every node then points at its root, the smallest place."""
    while len(a):
        low = np.minimum(parent[a], parent[b])
        np.minimum.at(parent, parent[a], low)
        np.minimum.at(parent, parent[b], low)
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up
        open_ = parent[a] != parent[b]
        a, b = a[open_], b[open_]
    return parent


def _labels(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _tie(parent: np.ndarray, key: np.ndarray, label: np.ndarray, known: int, reach: int) -> np.ndarray:
    """Join the trees of agreeing rows of one key up to ``reach`` places apart; the first ``known`` rows have met."""
    for step in range(1, min(reach, len(key) - 1) + 1):
        same = np.flatnonzero(key[:-step] == key[step:])
        same = same[same + step >= known]
        if not len(same):
            break  # keys are sorted, so no longer run is left either
        same = same[parent[same] != parent[same + step]]
        near = same[(label[same] == label[same + step]).sum(1) >= AGREEING]
        parent = _merge(parent, near, near + step)
    return parent


def _link_neighbours(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Ties between sets that stand close in an order and agree; rows come sorted by key and label.

    Also names, as ``unfinished``, the keys whose sets may not all have met: runs
    longer than ``reach``, and the first and last run of a partition.
    """

    def rows(src: np.ndarray, dst: np.ndarray, unfinished: np.ndarray) -> pa.RecordBatch:
        ties, keys = pa.nulls(len(src), pa.int64()), pa.nulls(len(unfinished), pa.int64())
        columns = [(pa.array(src), keys), (pa.array(dst), keys), (ties, pa.array(unfinished))]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], ["src", "dst", "unfinished"])

    key, ids, label = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        known = len(key)
        edge = key[:0] if known else batch["key"].to_numpy()[:1]
        key = np.concatenate([key, batch["key"].to_numpy()])
        ids = np.concatenate([ids, batch["id"].to_numpy()])
        label = np.concatenate([label, _labels(batch["label"])])
        parent = _tie(np.arange(len(key)), key, label, known, reach)
        tied = np.flatnonzero(parent != np.arange(len(key)))
        long = key[reach:][key[:-reach] == key[reach:]]
        yield rows(ids[tied], ids[parent[tied]], np.unique(np.concatenate([edge, long])))
        rest = np.flatnonzero(key == key[-1])[-reach:]  # the last run may go on
        key, ids, label = key[rest], ids[rest], label[rest]
    yield rows(ids[:0], ids[:0], key[-1:])


def _link_blocks(table: pa.Table) -> pa.Table:
    """Ties between agreeing sets of different regions in two blocks of a run."""
    ids = table["id"].to_numpy()
    _, first, region = np.unique(table["region"].to_numpy(), return_index=True, return_inverse=True)
    before = first[region]
    parent = _tie(before.copy(), np.zeros(len(ids), np.int64), _labels(table["label"]), 0, len(ids))
    tied = np.flatnonzero(parent != before)
    return pa.table({"src": ids[tied], "dst": ids[parent[tied]]})


def _finish_runs(forest: DataFrame, keys: DataFrame, regions: DataFrame) -> DataFrame:
    """Ties (src, dst) between all sets that share one of ``keys``, agree and are not in one region yet.

    A run is dealt in blocks, and every two blocks meet in a task of their own.
    Sets of the run's largest region are tied already and only meet the others,
    so a run of near copies costs nothing more.
    """
    region = F.coalesce("component", "id").alias("region")
    runs = forest.join(keys, "key").join(regions, F.col("id") == F.col("node"), "left").select("key", "label", "id", region)
    runs = saved(runs, "unfinished_runs")
    largest = (
        runs.groupBy("key", "region").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "region")).alias("top"), F.sum("n").alias("n"))
        .filter("n > top.n")
        .select(
            "key", F.col("top.region").alias("main"), F.ceil(F.col("top.n") / RUN_BLOCK).cast("int").alias("main_blocks"),
            F.ceil((F.col("n") - F.col("top.n")) / RUN_BLOCK).cast("int").alias("blocks"),
        )
    )
    in_main, spot = F.col("region") == F.col("main"), F.xxhash64("id")
    block = F.when(in_main, F.col("blocks") + F.pmod(spot, "main_blocks")).otherwise(F.pmod(spot, "blocks")).cast("int")
    last = F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks"))
    dealt = runs.join(largest, "key").select(
        "key", "label", "id", "region", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")
    )
    return dealt.groupBy("key", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(
        _link_blocks, "src long, dst long"
    )


def _link_sets(table: pa.Table) -> pa.Table:
    """Groups among the sets of one region block: (src, dst) ties every set to the smallest id that it reaches."""
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    ids = table["id"].to_numpy()[order]
    packed = table["shingles"].to_pylist()
    sets = [np.frombuffer(packed[i], np.uint64) for i in order]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    by_code = np.argsort(code, kind="stable")
    holders = owner[by_code]
    ends = np.cumsum(np.bincount(code))
    first = np.cumsum(sizes) - sizes
    group = np.full(len(sets), -1)
    for root in range(len(sets)):
        if group[root] >= 0:
            continue
        group[root] = root
        queue = [root]
        while queue and (group < 0).any():
            i = queue.pop()
            own = code[first[i] : first[i] + sizes[i]]
            start = np.where(own > 0, ends[own - 1], 0)
            count = ends[own] - start
            spots = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
            both = np.bincount(holders[spots], minlength=len(sets))
            linked = np.flatnonzero((100 * both >= SIMILAR_PERCENT * (sizes[i] + sizes - both)) & (group < 0))
            group[linked] = root
            queue.extend(linked.tolist())
    tied = np.flatnonzero(group != np.arange(len(sets)))
    return pa.table({"src": ids[tied], "dst": ids[group[tied]]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    tells whether it is the row's own. Null and empty texts have no shingles
    and are linked with nothing. Rows without a doc_id are linked with nothing
    either: their component is null and they are kept. Rows that repeat a
    doc_id share its fate. Extra columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.col("text").cast("string")
    described = docs.select("doc_id", text_function(spark, signatures, SIGNATURE)(text).alias("s")).select("doc_id", "s.*")
    described = saved(described, "signatures")

    sets = (
        described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("signature").alias("signature"))
    )
    sets = saved(sets, "distinct_sets")
    turn = F.col("order") * (VALUES // ORDERS)
    label = F.concat(F.expr(f"substring(signature, order * {VALUES // ORDERS} + 1)"), F.substring("signature", F.lit(1), turn))
    forest = sets.select("id", "signature", F.posexplode("keys").alias("order", "key")).select("key", label.alias("label"), "id")
    reach = REACH
    ties = (
        forest.repartitionByRange("key", "label")
        .sortWithinPartitions("key", "label", "id")
        .mapInArrow(lambda batches: _link_neighbours(batches, reach), "src long, dst long, unfinished long")
    )
    ties = saved(ties, "neighbour_ties")
    regions = connected_components(ties.filter("src IS NOT NULL"))
    unfinished = ties.filter("unfinished IS NOT NULL").select(F.col("unfinished").alias("key")).distinct()
    unfinished = saved(unfinished, "unfinished_keys")  # its true size lets Spark filter the forest without a shuffle
    regions = connected_components(
        regions.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(
            _finish_runs(forest, unfinished, regions)
        )
    )

    # Regions in blocks: every two blocks of a region meet in one task, and most regions are one block.
    members = regions.unionByName(regions.select(F.col("component").alias("node"), "component").distinct())
    sized = regions.groupBy(F.col("component").alias("region")).agg(
        F.ceil((F.count("*") + 1) / BLOCK_SETS).cast("int").alias("blocks")
    )
    placed = members.join(sized, F.col("component") == F.col("region")).select(
        F.col("node").alias("id"), "region", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    placed = saved(placed, "region_members")

    def packed(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in distinct_shingles(column)], pa.binary())

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    full = (
        docs.select("doc_id", text.alias("text"))
        .join(placed.hint("merge"), F.col("doc_id") == F.col("id"))  # the same way at every size
        .select("id", "region", "block", "blocks", text_function(spark, packed, "binary")(F.col("text")).alias("shingles"))
        .filter(F.length("shingles") > 0)
        .select("id", "region", "shingles", "block", other.alias("other"))
    )
    links = full.groupBy("region", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(
        _link_sets, "src long, dst long"
    )
    groups = connected_components(links)

    classes = sets.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.col("n_shingles").alias("n"),
        F.coalesce("component", "id").alias("class_id"),
    )
    classes = saved(classes, "set_classes")
    same = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") == F.col("n"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return described.join(classes, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents whose near-duplicate group is named after them, with their own columns."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    whole = docs.select(F.struct("*").alias("document"), "doc_id")
    return whole.join(saved(dropped, "near_copies"), F.col("doc_id") == F.col("dropped_id"), "left_anti").select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
