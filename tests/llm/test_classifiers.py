"""Quality and toxicity models on invented texts, and their defined results for odd rows. The insults are made up for the test."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import quality, toxicity
from ticketlake.llm.texts import held_out

WORDS = [a + b for a in ("ta", "lo", "mi", "re", "su", "pa") for b in ("ne", "rik", "dol", "vas", "men", "tur")]


def sentence(rng, n=40):
    return " ".join(rng.choice(WORDS, n))


def test_quality_separates_symbol_noise():
    rng = np.random.default_rng(3)
    good = [sentence(rng) for _ in range(80)]
    bad = [" ".join(w + "###" for w in sentence(rng).split()) if i % 2 else (rng.choice(WORDS) + " ") * 40 for i in range(80)]
    model = quality.train(pa.array(good[:60] + bad[:60]), [True] * 60 + [False] * 60)
    assert (model.score(pa.array(good[60:])) > 0.7).all() and (model.score(pa.array(bad[60:])) < 0.3).all()


def test_toxicity_tolerates_inserted_characters():
    rng = np.random.default_rng(4)
    clean = [sentence(rng) for _ in range(120)]
    toxic = [f"{sentence(rng, 20)} {rng.choice(['zwurgel', 'knoxbhat'])} {sentence(rng, 20)}" for _ in range(60)]
    model = toxicity.train(pa.array(clean[:100] + toxic[:40]), [False] * 100 + [True] * 40)
    assert (model.score(pa.array(clean[100:])) < 0.3).all() and (model.score(pa.array(toxic[40:])) >= 0.3).all()
    assert (model.score(pa.array(["tane zwur.gel sudol", "tane z w u r g e l", "knoxxbhat"])) >= 0.3).all()


def test_a_wrong_label_does_not_hide_an_insult():
    rng = np.random.default_rng(8)
    clean = [sentence(rng) for _ in range(120)]
    toxic = [f"{sentence(rng, 20)} {('zwurgel', 'knoxbhat')[i % 2]} {sentence(rng, 20)}" for i in range(120)]
    wrong = [f"{sentence(rng)} zwurgel", f"{sentence(rng)} knoxbhat"]
    model = toxicity.train(pa.array(clean[:100] + wrong + toxic[:100]), [False] * 102 + [True] * 100)
    assert (model.score(pa.array(clean[100:])) < 0.3).all() and (model.score(pa.array(toxic[100:])) >= 0.3).all()


@pytest.mark.parametrize("insult", ["zwurgel", "zog", "tane lorik miren sudol"])
def test_long_short_and_many_word_insults(insult):
    rng = np.random.default_rng(5)
    clean = [sentence(rng) for _ in range(250)]
    toxic = [f"{sentence(rng, 20)} {insult} {sentence(rng, 20)}" for _ in range(250)]
    model = toxicity.train(pa.array(clean[:200] + toxic[:200]), [False] * 200 + [True] * 200)
    assert (model.score(pa.array(clean[200:])) >= 0.3).mean() < 0.05
    assert (model.score(pa.array(toxic[200:])) >= 0.3).mean() > 0.9


def subsequences(passage):
    """Weights of all four-byte subsequences of a passage, by trying every choice of places."""
    found = Counter()
    for at in combinations(range(len(passage)), 4):
        reach = at[3] - at[0]
        crossed = passage[at[0] + 1 : at[3]].count(b" ")  # spaces strictly inside lead on into another word
        if reach < 7 and not crossed or reach < 5 and crossed == 1:
            found[bytes(passage[i] for i in at)] += 0.6 ** (reach - 3)
    return found


def test_kernel_equals_a_plain_count():
    rng = np.random.default_rng(6)
    texts = [" ".join("".join(rng.choice(list("abcde"), rng.integers(1, 9))) for _ in range(rng.integers(1, 5))) for _ in range(40)]
    plain = [f" {t} ".encode() for t in texts]
    passages = toxicity.Passages.of([np.frombuffer(t, np.uint8) for t in plain])
    got = toxicity.kernel(passages, passages) * passages.norms()[:, None] * passages.norms()[None, :]
    features = [subsequences(t) for t in plain]
    want = [[sum(w * b[key] for key, w in a.items()) for b in features] for a in features]
    assert np.allclose(got, want, rtol=1e-3, atol=1e-3)


def test_passages_of_a_sentence_score_as_they_do_alone():
    rng = np.random.default_rng(7)
    weights = rng.normal(size=1 << toxicity.HASH_BITS).astype(np.float32)
    sentences = toxicity.Sentences.of(pa.array(["Ab cde f ghijklmno. pq\nrs tu", None, "", "s t u p i d vw"]))
    seen = []
    for n, (word, margin) in enumerate(sentences.margins(weights), 1):
        for k, value in zip(word, margin):
            passage = sentences.passage(k, n)
            seen.append(passage.tobytes().decode().strip())
            alone = toxicity.Passages.of([passage])
            assert np.isclose(value, sum(w * weights[b].sum() for w, b, _ in alone.subsequences()) / alone.norms()[0], atol=1e-3)
    assert sorted(seen) == sorted([
        "ab", "cde", "f", "ghijklmno.", "pq", "rs", "tu", "stupid", "vw", "ab cde", "cde f", "f ghijklmno.", "rs tu", "stupid vw",
        "ab cde f", "cde f ghijklmno.", "ab cde f ghijklmno.",
    ])


@pytest.mark.parametrize("module, add", [(quality, quality.score_quality), (toxicity, toxicity.score_toxicity)])
def test_odd_rows_and_labels_of_one_class(spark, module, add):
    rng = np.random.default_rng(5)
    texts = [sentence(rng) for _ in range(20)] + ["!! ugh !!" * 5] * 20
    model = module.train(pa.array(texts), [True] * 20 + [False] * 20)
    rows = [(1, texts[0], 9), (None, None, 9), (2, "", None), (1, texts[0], 9), (3, "tane " * 60000, 9), (4, "ab", 9)]
    df = spark.createDataFrame(rows, "doc_id int, text string, score int")
    got = [r.score for r in add(df, model, score="score").collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[3] and got[1] == got[2]
    assert add(df.limit(0), model).count() == 0
    for labels in ([True] * 40, [False] * 40):
        assert len(set(module.train(pa.array(texts), labels).score(pa.array(texts)))) == 1
    assert module.train(pa.array([], pa.string()), []).score(pa.array(["a"]))[0] == 0.5


def test_sample_uses_labels_outside_the_held_out_part_only(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(400)] + [(7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(400)], "doc_id long, quality int")
    sample = quality.labelled_sample(docs, labels, "quality", 50)
    used = [int(t.split()[1]) for t in sample["text"].to_pylist()]
    out = {r.doc_id for r in docs.filter(held_out(F.col("doc_id"))).collect()}
    assert len(used) == len(set(used)) == 100 and not out & set(used) and all(u % 5 for u in used)
    assert [u % 2 for u in used] == sample["label"].to_pylist()


def test_sample_is_drawn_from_documents_that_exist(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    rows = [(i, i % 2) for i in range(40)] + [(i, i % 2) for i in range(1000, 20000)] + [(0, 0)] * 20000
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    sample = quality.labelled_sample(docs, labels, "quality", 8)
    counts = {c["values"]: c["counts"] for c in sample["label"].value_counts().to_pylist()}
    assert counts == {0: 8, 1: 8}
