"""Languages of invented texts, forward-backward against all label paths, and odd rows."""

import itertools

import numpy as np
import pyarrow as pa

from ticketlake.llm.language import LanguageChain, cut_words, label_languages, train
from ticketlake.llm.training import labelled_sample
from ticketlake.llm.words import lowered_bytes, words

EN = "the house and the garden with this river that was not there before them "
DE = "der garten und das haus mit dem fluss nicht schon dort einen weg zwischen "


def test_label_chances_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    n, sizes = 3, [4, 1, 5]
    scores, switch = rng.normal(size=(sum(sizes), n)), rng.normal(size=(n, n))
    model = LanguageChain(["a", "b", "c"], None, None, switch)
    first = np.concatenate([[0], np.cumsum(sizes)])
    got, transitions = model.expectations(scores, first)
    assert np.allclose(got, model.label_chances(scores, first))
    expected = np.zeros((n, n))
    for a, b in itertools.pairwise(first):
        want, switched = np.zeros((b - a, n)), np.zeros((n, n))
        for path in itertools.product(range(n), repeat=b - a):
            weight = np.exp(sum(scores[a + t, k] for t, k in enumerate(path)) + sum(switch[i, j] for i, j in itertools.pairwise(path)))
            for t, k in enumerate(path):
                want[t, k] += weight
            for i, j in itertools.pairwise(path):
                switched[i, j] += weight
        expected += switched / want[0].sum()
        assert np.allclose(got[a:b], want / want.sum(1, keepdims=True), atol=1e-5)
    assert np.allclose(transitions, expected, atol=1e-5)


def test_a_very_long_line_is_read_in_parts():
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.permutation(source.split())) for source in (EN, DE) for _ in range(30)]
    model = train(pa.array(texts), ["en"] * 30 + ["de"] * 30)
    best, score = model.predict(pa.array(["", EN * 5000, DE, (DE + EN * 2) * 3000]))
    assert [model.languages[k] for k in best[1:]] == ["en", "de", "de"] and score[1] > 0.9


def test_labels_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.permutation(source.split())) for source in (EN, DE) for _ in range(30)]
    model = train(pa.array(texts), ["en"] * 30 + ["de"] * 30)
    rows = [(1, EN, "x"), (2, DE.upper(), "x"), (3, None, "x"), (4, "", "x"), (5, "12 !? \n", "x"), (1, EN, "x"), (6, (DE + "\n") * 2000, None), (7, DE * 2000, "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, language string")
    got = [(r.doc_id, r.language.language) for r in label_languages(df, model).collect()]
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (1, "en"), (6, "de"), (7, "de")]
    assert {r.language.language for r in label_languages(df, None).collect()} == {"und"}
    assert label_languages(df.limit(0), model).count() == 0
    assert train(pa.array([""]), ["en"]) is None


def test_pieces_of_unspaced_scripts_and_long_words():
    texts = pa.array(["ab 我们去学校iPhone。", None, "x" * 30 + " été", "ไทย"])
    data = lowered_bytes(texts)
    found = cut_words(data, words(texts))
    pieces = [bytes(data[a:b]).decode() for a, b in zip(found.start, found.end)]
    assert pieces == ["ab", "我们", "去学", "校", "iphone", "。", "x" * 8, "x" * 8, "x" * 8, "x" * 6, "été", "ไท", "ย"]
    assert found.first.tolist() == [0, 6, 6, 11, 13] and len(set(found.hash)) == 11


def test_languages_without_spaces():
    # Invented texts: both languages share most characters and differ in some inside the line.
    rng = np.random.default_rng(6)
    shared, own = list("山水人日月火木金土中大小上下学校生先年国"), {"zh": list("这们说吗给没"), "ja": list("のはをですま")}

    def text(language):
        middle = "".join(rng.choice(own[language] + shared[:12], 60))
        return "".join(rng.choice(shared, 12)) + middle + "".join(rng.choice(shared, 12))

    labels = ["zh", "ja"] * 40
    model = train(pa.array([text(k) for k in labels]), labels)
    best, _ = model.predict(pa.array([text(k) for k in labels * 5]))
    # Some random openings hold hardly a telling character.
    assert np.mean([model.languages[k] == want for k, want in zip(best, labels * 5)]) > 0.95


def test_every_language_is_sampled(spark):
    docs = spark.createDataFrame([(i, f"text {i}", f"l{i % 90}") for i in range(1800)], "doc_id int, text string, lang string")
    sample = labelled_sample(docs, docs, "lang", 3)
    counts = sample["label"].value_counts().to_pylist()
    assert len(counts) == 90 and {c["counts"] for c in counts} == {3}
