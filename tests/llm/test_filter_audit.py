"""The packed audit against applying every order of the filters one by one."""

import re
from itertools import permutations

import pytest

from ticketlake.llm import filter_audit as fa

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [None, "", " ", "short", "short", "$ " + LONG, LONG, LONG, LONG.upper(), "a " * 300, "a " * 300, "A% " * 300, "é" * 40 + " A", LONG + "|"]


def failed(text, doc_id, rows):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
    }


def plain_audit(rows, labels):
    """Filters applied one after another, as a reader would do it by hand."""
    good = {i for i, quality, _ in labels if quality == 1} - {None}
    toxic = {i for i, _, toxicity in labels if toxicity == 1} - {None}
    out = {}
    for part in {s or "" for _, _, s in rows}:
        docs = [(i, failed(t or "", i, rows)) for i, t, s in rows if (s or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[1][name]]
                redundant = sum(f[name] for _, f in docs) - len(gone)
                left = [d for d in left if not d[1][name]]
                removed_by[name] += len(gone)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in docs)
                lost = [sum(i in group for i, _ in gone) for group in (good, toxic)]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, alone, *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("repeated", [False, True])
def test_filter_interactions(spark, tmp_path, repeated):
    rows = [(i * 7 % 31, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(TEXTS * 2)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 40, 2)] + [(5, None, None)]
    if repeated:
        rows += rows[:5] + [(None, "short", "a"), (None, None, "b")]
        labels += labels + [(2, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, mask string").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in fa.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == plain_audit(rows, labels)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert fa.filter_interactions(spark, str(tmp_path)).count() == 0


def test_fields_never_overflow_into_each_other():
    total = fa.packed_outcomes(0b11111) * (2**40 - 1) + fa.packed_outcomes(0b00001) * 2**40
    counts = fa.unpacked(total)
    assert counts.sum() == len(fa.ORDERS) * (2**41 - 1)
    assert counts[fa.ORDERS.index("ABCDE")].tolist() == [2**41 - 1, 0, 0, 0, 0]
    assert counts[fa.ORDERS.index("BACDE")].tolist() == [2**40 - 1, 2**40, 0, 0, 0]
