"""Text statistics against a brute-force count, and boilerplate lines of a host."""

import random
import re

from ticketlake.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "é\xa0è #* <b>\n\nx\nx \nx\x0b\n"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "#", "ü", "\r", "\x1c"]) for _ in range(rng.randrange(300))) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    for r in rules.text_statistics(df).collect():
        assert tuple(r)[1:] == brute(texts[r.doc_id]), repr(texts[r.doc_id])
    assert rules.text_statistics(df.limit(0)).count() == 0


def test_boilerplate(spark):
    rows = [(i, f"unique words number {i}\nShared  FOOTER of the site", "a") for i in range(30)]
    rows += [(100 + i, "shared footer of the site", None) for i in range(25)]
    rows += [(200 + i, "shared footer of the site", "b") for i in range(5)] + [(300, None, "a"), (0, rows[0][1], "a")]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.boilerplate_id: r.boilerplate_words for r in rules.boilerplate_words(df).collect()}
    assert got == {i: 5 for i in range(30)} | {100 + i: 5 for i in range(25)}
    assert rules.boilerplate_words(df.limit(0)).count() == 0


def test_boilerplate_of_a_part_of_a_large_host(spark):
    rows = [(i, f"unique words number {i}" + "\nfooter of one section" * (i < 25), "a") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.boilerplate_id: r.boilerplate_words for r in rules.boilerplate_words(df).collect()}
    assert got == {i: 4 for i in range(25)}
