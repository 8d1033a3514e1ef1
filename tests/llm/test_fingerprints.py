"""Winnowing against a plain search, and edited texts against plain slicing."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import fingerprints as fp

TEXTS = [None, "", " \n", "one", "two words", "a b c", "a a a a a a a a a a a a a a a", "漢字 と かな mixed 字", "x" * 5000]


def chosen_runs(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    chosen = fp.winnow(F.col("text"))
    rows = df.select("i", fp.hashes(chosen).alias("h"), fp.positions(chosen).alias("p")).collect()
    return {r.i: list(zip(r.p, r.h)) for r in rows}


def test_every_window_gives_its_smallest_hash_rightmost_of_ties(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    got = chosen_runs(spark, texts)
    # A run alone is a text with one window, so its hash is known from the same function.
    runs = sorted({tuple(t.split()[i : i + fp.GRAM]) for t in texts for i in range(max(1, len(t.split()) - fp.GRAM + 1))})
    alone = {run: found[0][1] for run, found in zip(runs, chosen_runs(spark, [" ".join(r) for r in runs]).values())}
    for i, text in enumerate(texts):
        words = text.split()
        h = [alone[tuple(words[j : j + fp.GRAM])] for j in range(max(1, len(words) - fp.GRAM + 1))]
        want = set()
        for start in range(max(1, len(h) - fp.WINDOW + 1)):
            window = range(start, min(start + fp.WINDOW, len(h)))
            want.add(min(window, key=lambda j: (h[j], -j)))
        assert got[i] == [(j, h[j]) for j in sorted(want)], text


def test_shared_passages_always_share_a_hash(spark):
    rng = random.Random(8)
    new = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    texts = []
    for _ in range(60):
        shared = new(fp.GRAM + fp.WINDOW - 1)
        texts += [" ".join(new(rng.randrange(30)) + shared + new(rng.randrange(30))) for _ in range(2)]
    got = chosen_runs(spark, texts)
    for i in range(0, len(texts), 2):
        assert {h for _, h in got[i]} & {h for _, h in got[i + 1]}


@pytest.mark.parametrize("partitions", [1, 7])
def test_documents(spark, tmp_path, partitions):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice(["ab", "é", "漢", "\n", "word"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    ids = rng.sample(range(-500, 10**12), len(texts))
    df = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, next_text string").repartition(partitions)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = {r.doc_id: r for r in fp.document_fingerprints(spark, str(tmp_path)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    ordered = sorted(zip(ids, texts), reverse=True)
    assert len(rows) == len(ordered)
    prints = {}
    for k, (doc_id, text) in enumerate(ordered):
        text, following = text or "", ordered[(k + 1) % len(ordered)]
        half = len(text) // 2
        edited = text[: len(text) - half] + (following[1] or "")[:half]
        r = rows[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and len(r.positions) == len(r.fingerprint.split())
        assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        a, b, c = (set(x.split()) for x in (r.fingerprint, r.edited_fingerprint, rows[following[0]].fingerprint))
        assert r.near_edited == (len(a & b) / len(a | b) if a | b else 1.0)
        assert r.near_next == (len(a & c) / len(a | c) if a | c else 1.0)


def test_odd_tables(spark, tmp_path):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fp.document_fingerprints(spark, f"{tmp_path}/none").count() == 0
    spark.createDataFrame([(7, "a b c d")], schema).write.parquet(f"{tmp_path}/one/documents.parquet")
    row = fp.document_fingerprints(spark, f"{tmp_path}/one").first()
    assert row.near_next == 1.0 and row.edited_sha256 == hashlib.sha256(b"a b a b"[:4] + b"a b").hexdigest()
    rows = [(3, "x y"), (3, "x y"), (None, None), (3, "z")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/odd/documents.parquet")
    assert fp.document_fingerprints(spark, f"{tmp_path}/odd").count() == 4
