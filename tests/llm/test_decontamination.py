"""Tiles against a plain greedy tiling, and leaks in whole, reordered and clean documents."""

import random

import numpy as np
import pyarrow as pa

import ticketlake.llm.decontamination as dc


def greedy(a, b, least):
    """Covered words of b by the textbook algorithm on lists."""
    ma, mb, total = [False] * len(a), [False] * len(b), 0
    while True:
        best, found = least, []
        for j in range(len(b)):
            for i in range(len(a)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and not ma[i + k] and not mb[j + k]:
                    k += 1
                if k > best:
                    best, found = k, []
                if k == best:
                    found.append((i, j))
        if not found:
            return total
        for i, j in found:
            if not any(ma[i : i + best]) and not any(mb[j : j + best]):
                ma[i : i + best] = mb[j : j + best] = [True] * best
                total += best


def test_tiles_equal_greedy_tiling():
    rng = random.Random(6)
    for _ in range(300):
        a = [rng.randrange(4) for _ in range(rng.randrange(40))]
        b = [rng.randrange(4) for _ in range(rng.randrange(25))]
        code = np.random.default_rng(1).integers(1, 2**63, 4, dtype=np.uint64)
        tiles = dc.tile(code[np.array(a, int)], code[np.array(b, int)], 3)
        assert sum(n for _, _, n in tiles) == greedy(a, b, 3)
        for i, j, n in tiles:
            assert a[i : i + n] == b[j : j + n] and n >= 3


def test_leaks(spark, monkeypatch):
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefghijk") for _ in range(4)) for _ in range(n))

    items = [(i, prose(30)) for i in range(6)] + [(6, None), (7, "too short"), (None, prose(20))]
    words = items[1][1].split()
    reordered = " ".join(words[15:] + [prose(3)] + words[:15])
    docs = [(1, prose(50) + " " + items[0][1].upper() + "\n" + prose(9)), (2, reordered), (3, prose(200)), (4, None), (5, ""),
            (6, " ".join(words[:10])), (2, reordered), (None, items[2][1]), (9, items[8][1]), (10, prose(90000) + " " + items[3][1])]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted([(1, 0), (2, 1), (2, 1), (None, 2), (9, None), (10, 3)], key=repr)
    for size in (16 << 20, 200):  # one block, and several
        monkeypatch.setattr(dc, "BLOCK_BYTES", size)
        assert sorted(((r.doc_id, r.item_id) for r in dc.find_leaks(df, benchmark).collect()), key=repr) == want
    assert sorted(r.doc_id or 0 for r in dc.keep_clean_documents(df, benchmark).collect()) == [0, 3, 4, 5, 6]
    assert dc.find_leaks(df.limit(0), benchmark).count() == dc.find_leaks(df, benchmark.limit(0)).count() == 0


def test_common_instructions_bring_no_pairs_together():
    rng = random.Random(9)

    def prose(n):
        return ["".join(rng.choice("abcdefghijk") for _ in range(4)) for _ in range(n)]

    opening = prose(20)
    own = [prose(rng.choice([6, 12, 30])) for _ in range(60)]  # the opening covers 77, 62 and 40 % of an item
    items = [" ".join(opening + o) for o in own] + [" ".join(opening + own[2])]
    docs = [" ".join(prose(30) + opening[:9] + prose(30)) for _ in range(10)]
    docs += [" ".join(prose(5) + o[len(o) // 3 :] + prose(4) + opening[5:]) for o in own[:15]] + [" ".join(opening)]
    block = dc.BenchmarkBlock.build(pa.table({"item_id": range(len(items)), "text": items}))

    def leaks(text, item):
        mine, test = (dc.words(pa.array([t])).hash for t in (text, item))
        return sum(n for _, _, n in dc.tile(mine, test)) >= dc.MIN_COVERAGE * len(test)

    found = {(i, item_id) for i, item, _ in block.candidates(pa.array(docs)) for item_id in block.ids[item]}
    want = {(i, k) for i, d in enumerate(docs) for k, t in enumerate(items) if leaks(d, t)}
    assert want and want <= found and len(found) < 1.2 * len(want)
    assert not any(i < 10 for i, _ in found)
