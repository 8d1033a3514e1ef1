"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import ticketlake.llm.near_duplicates as nd


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                ri, rj = root(i), root(j)
                parent[max(ri, rj)] = min(ri, rj)
    return {i: (len(sets[i]), root(i)) for i in ids}


def texts(rng):
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append(" ".join(copy))
    return rows + [None, "", " \n ", "One two", "one TWO", "É x", "é x", rows[0].upper()]


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    rows = list(enumerate(texts(rng)))
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, component_id string").repartition(4)
    want = brute(rows)
    for block, reach in ((2048, 512), (3, 2)):  # small blocks spread regions and runs over many tasks
        monkeypatch.setattr(nd, "BLOCK_SETS", block)
        monkeypatch.setattr(nd, "REACH", reach)
        monkeypatch.setattr(nd, "RUN_BLOCK", reach)
        got = nd.near_duplicates(df).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_every_link_among_texts_with_a_common_passage(spark, monkeypatch):
    """Thousands of texts start alike in most orders, and each resembles only its own copy."""
    passage = " ".join(f"common{i}" for i in range(45))
    rows = []
    for i in range(1500):
        own = [f"w{i}x{j}" for j in range(55)]
        copy = own[:25] + ["changed"] + own[26:40] + ["edited"] + own[41:]  # 86 of 106 shingles in common
        rows += [(2 * i, f"{passage} {' '.join(own)}"), (2 * i + 1, f"{passage} {' '.join(copy)}")]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for reach in (512, 40):
        monkeypatch.setattr(nd, "REACH", reach)
        monkeypatch.setattr(nd, "RUN_BLOCK", reach)
        assert {r.doc_id: r.component_id for r in nd.near_duplicates(df).collect()} == {i: i - i % 2 for i, _ in rows}


def test_odd_rows(spark):
    copy = "a b c d e f g h"
    df = spark.createDataFrame([(None, copy), (4, copy), (4, copy), (9, copy), (5, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in nd.near_duplicates(df).collect()), key=repr)
    assert got == sorted([(None, 4, None, True), (4, 4, 4, True), (4, 4, 4, True), (9, 4, 4, False), (5, 0, 5, True)], key=repr)
    assert nd.near_duplicates(df.limit(0)).count() == 0
    assert sorted(r.doc_id or 0 for r in nd.keep_one_of_each_group(df).collect()) == [0, 4, 4, 5]
