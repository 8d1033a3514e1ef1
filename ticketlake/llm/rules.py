"""Quality rules on whole texts, and boilerplate found by cross-document line frequency.

Everything is built-in column work. Lines are normalised and hashed, and the
distinct documents of a host that hold a line are counted. Lines above the
limit count as removed, and a document that keeps too few words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import once, read_table
from ticketlake.session import saved

SPACE = r"[\x20\x09-\x0D]+"  # ASCII white space; everything else belongs to words
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_LINE_DOCS = 20
MIN_KEPT_SHARE = 0.3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _windows(hashes: Column) -> Column:
    """Hash of every run of ``WINDOW`` words."""
    last = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    return F.transform(
        F.slice(hashes, 1, last), lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the array of window hashes.

    Sorting (hash, place) brings equal windows together. In place order, each
    repeated window adds the words up to the next one, five at most.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        return F.transform(
            ordered,
            lambda s, k: F.when(
                (F.get(ordered, k - 1)["h"] == s["h"]) | (F.get(ordered, k + 1)["h"] == s["h"]), s["i"]
            ),
        )

    places = F.sort_array(F.filter(once(pairs, repeated), lambda i: i.isNotNull()))
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: word, symbol, duplicate-line and repeated-window counts; null texts count as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), _words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def repeats(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _repeated_words(windows)).otherwise(0)

    def statistics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            once(once(F.transform(words, lambda w: F.xxhash64(w)), _windows), repeats).cast("long").alias("n_repeat_words"),
        )

    return split.select(
        "doc_id",
        once(F.col("words"), statistics).alias("s"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        once(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "s.n_words", "s.word_chars", "n_symbols", "n_dup_lines", "s.n_repeat_words")


def host_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Distinct normalised lines of every document: (host, doc_id, line hash, words of the line and its repeats).

    A line is normalised to its lower-case words; lines without a word are left
    out. Repeated rows of a document hold the same lines at the same places, and
    count once.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return (
        docs.select(F.col(host).cast("string").alias("host"), "doc_id", F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .select("host", "doc_id", "place", _words(F.col("line")).alias("words"))
        .select("host", "doc_id", "place", F.xxhash64("words").alias("line"), F.size("words").alias("size"))
        .filter(F.col("size") > 0)
        .groupBy("host", "doc_id", "line", "size")
        .agg(F.count_distinct("place").alias("times"))
        .select("host", "doc_id", "line", (F.col("size") * F.col("times")).alias("words"))
    )


def boilerplate_words(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, boilerplate_words): words in lines that too many documents of the same host hold.

    The limit is ``MIN_LINE_DOCS`` documents whatever the size of the host: a footer
    of one section is a small share of a large host, and still no part of its texts.
    Documents without such lines have no row; a null host is a host of its own.
    """
    lines = saved(host_lines(docs, host), "host_lines")  # read twice below
    frequent = (
        lines.groupBy("host", "line").agg(F.count("*").alias("line_docs"))
        .filter(F.col("line_docs") >= MIN_LINE_DOCS)
        .select(F.col("host").alias("own_host"), F.col("line").alias("own_line"))
    )
    same = F.col("host").eqNullSafe(F.col("own_host")) & (F.col("line") == F.col("own_line"))
    return (
        lines.join(frequent, same)
        .groupBy(F.col("doc_id").alias("boilerplate_id"))
        .agg(F.sum("words").alias("boilerplate_words"))
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, the verdict of the base rules, and whether it stays.

    A document stays if it passes the base rules (enough words, few of them in
    repeated windows) and keeps enough of its words once boilerplate lines go.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    removed = F.coalesce("boilerplate_words", F.lit(0))
    kept = F.col("n_words") - removed >= F.greatest(MIN_KEPT_SHARE * F.col("n_words"), F.lit(MIN_WORDS))
    return (
        text_statistics(docs)
        .join(boilerplate_words(docs), F.col("doc_id") == F.col("boilerplate_id"), "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & kept).alias("kept"), removed.alias("boilerplate_words"),
        )
    )
