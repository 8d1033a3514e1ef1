"""Deleted lines against a search of every run of lines in all that came before."""

import random

import ticketlake.llm.repeated_lines as rl


def brute(rows, least):
    docs = [(i, [(n, tuple(line.split())) for n, line in enumerate(t.split("\n")) if line.split()]) for i, t in sorted(rows)]
    seen, gone = set(), {}
    # All runs with enough words, by content, with the place of their first copy.
    first = {}
    for order, (_, lines) in enumerate(docs):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(w for _, w in lines[a:b])
                if sum(map(len, run)) >= least:
                    if (order, a) > first.setdefault(run, (order, a)):
                        gone.setdefault(docs[order][0], set()).update(n for n, _ in lines[a:b])
    return {i: sorted(g) for i, g in gone.items()}


def test_deleted_lines_equal_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choice("abcdefghij") for _ in range(rng.randrange(1, 5))) for _ in range(12)] + ["", " "]
    runs = [[rng.choice(pool) for _ in range(rng.randrange(2, 9))] for _ in range(8)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(1, 4)):
            lines += rng.choice(runs) if rng.random() < 0.6 else [f"only {i} {rng.random()}"]
        rows.append((i, "\n".join(lines)))
    rows.append((70, "q w e r t y u i"))
    rows.append((71, "x\n  q w e  r t y u i "))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in rl.delete_repeated_lines(df, 7).collect()}
    want = brute(rows, 7)
    assert {i: r.deleted_lines for i, r in got.items() if r.deleted_lines} == want and want
    for i, text in rows:
        assert got[i].text == "\n".join(line for n, line in enumerate(text.split("\n")) if n not in want.get(i, []))


def test_odd_rows(spark):
    passage = "\n".join(["some words of a passage that is long enough to count"] * 3 + ["and ends here with a few more words"] * 3)
    rows = [(3, passage, 1, "x"), (3, passage, 1, "x"), (None, passage, 1, "x"), (5, "own\n" + passage, 1, "x"), (6, passage, 9, None), (7, None, None, "x"), (8, "", 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, version string")
    got = rl.keep_first_copies(df)
    assert got.dtypes == df.dtypes
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in got.collect()), key=repr) == sorted(
        [(3, passage, 1), (3, passage, 1), (None, passage, 1), (5, "own", 3), (7, None, None), (8, "", 0)], key=repr)
    assert rl.keep_first_copies(df.limit(0)).count() == 0
