"""Line dedup: a suffix array over the lines of all documents finds repeated runs of lines.

Every line is an id, and a document is a sequence of ids. Prefix doubling
ranks all suffixes by their first line, then by two lines, four and so on: the
rank of 2h lines is that of the pair (rank of h lines, rank of the h lines after
them), found with a distributed sort. Suffixes that share their first n lines
are an interval of this order. A run of lines with at least ``MIN_WORDS`` words
that occurred before, in an earlier document or higher up in the same one, is a
later copy, and its lines are deleted. The first copy stays.

Each maximal repeated run is covered by its shortest parts that reach
``MIN_WORDS``, counted from every line forwards and backwards. A line has a word
at least, so no part is longer than ``MIN_WORDS`` lines, and the doubling stops
there whatever the length of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.texts import read_table, text_function
from ticketlake.llm.words import mix, powers, text_bytes, words
from ticketlake.operators.ranking import global_row_number
from ticketlake.session import saved

MIN_WORDS = 50
LINES = "array<struct<line:int,hash:long,ahead:int,back:int>>"
_LINE_TYPE = pa.struct([("line", pa.int32()), ("hash", pa.int64()), ("ahead", pa.int32()), ("back", pa.int32())])


def line_table(column: pa.Array, min_words: int = MIN_WORDS) -> pa.Array:
    """The lines with words of every text, as ``LINES``.

    ``hash`` stands for the words of the line, so white space doesn't matter.
    ``ahead`` and ``back`` are how many of these lines, from this one on or up
    to this one, have ``min_words`` words together; null if the text has too few.
    """
    data, offsets = text_bytes(column)
    found = words(column, lower=False)
    breaks = np.flatnonzero(data == 10)
    text = found.text
    row = np.searchsorted(breaks, found.start)  # lines of the whole batch, told apart by text as well
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(row)))
    place = np.arange(len(row)) - np.repeat(first, size)
    hashes = np.add.reduceat(found.hash * powers(0xC2B2AE3D27D4EB4F, int(size.max(initial=0)) + 1)[place], first) if len(first) else found.hash
    owner = text[first]
    line = row[first] - np.searchsorted(breaks, offsets[owner])
    total = np.concatenate([[0], np.cumsum(size)])
    bounds = np.searchsorted(owner, np.arange(len(column) + 1))
    ahead = np.searchsorted(total, total[:-1] + min_words) - np.arange(len(first))
    back = np.arange(len(first)) + 1 - (np.searchsorted(total, total[1:] - min_words, "right") - 1)
    no_ahead = np.arange(len(first)) + ahead > bounds[owner + 1]
    no_back = (total[1:] < min_words) | (np.arange(len(first)) + 1 - back < bounds[owner])
    rows = pa.StructArray.from_arrays(
        [
            pa.array(line, pa.int32()), pa.array(mix(hashes + np.uint64(1)).view(np.int64)),
            pa.array(ahead, pa.int32(), mask=no_ahead), pa.array(back, pa.int32(), mask=no_back),
        ],
        fields=list(_LINE_TYPE),
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)


def _double(suffixes: DataFrame, lines: int) -> DataFrame:
    """Add the ranks of the first 2 x ``lines`` lines; null where no other suffix shares them."""
    old, new = f"r{lines}", f"r{2 * lines}"
    doc = Window.partitionBy("doc_id", "version").orderBy("at")
    # Unique lines are gaps in the sequence, so the row to pair with must be in its place.
    there = F.lead("at", lines).over(doc) == F.col("at") + lines
    paired = saved(suffixes.withColumn("after", F.when(there, F.lead(old, lines).over(doc))), "suffix_pairs")
    pairs = (
        paired.filter(F.col(old).isNotNull() & F.col("after").isNotNull())
        .groupBy(F.col(old).alias("left"), F.col("after").alias("right"))
        .count().filter("count > 1").select("left", "right")
    )
    ranked = saved(global_row_number(pairs, [F.col("left"), F.col("right")], new, "long"), "suffix_ranks")
    same = (F.col(old) == F.col("left")) & (F.col("after") == F.col("right"))
    return saved(paired.join(ranked, same, "left").drop("left", "right", "after"), "suffixes")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, version, lines): the numbers of the lines to delete, for documents that have some.

    ``version`` is the hash of the text. Documents count in the order of
    doc_id; null texts have no lines, and rows without a doc_id neither lose
    lines nor count as a first copy. Repeated rows are one document.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")

    def table(column: pa.Array) -> pa.Array:
        return line_table(column, min_words)

    listed = docs.filter(F.col("doc_id").isNotNull() & text.isNotNull()).select(
        "doc_id", F.xxhash64(text).alias("version"), text_function(spark, table, LINES)(text).alias("lines")
    )
    every = saved(
        listed.select("doc_id", "version", F.posexplode("lines").alias("at", "s"))
        .select("doc_id", "version", "at", "s.*").dropDuplicates(["doc_id", "version", "at"]),
        "lines",
    )
    # First ranks: only lines that occur twice can be part of a repeated run.
    twice = every.groupBy(F.col("hash").alias("id")).count().filter("count > 1").select("id")
    ranked = saved(global_row_number(twice, [F.col("id")], "r1", "long"), "line_ranks")
    suffixes = saved(every.join(ranked, F.col("hash") == F.col("id")).drop("id", "hash"), "suffixes")
    longest = suffixes.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    size = 1
    while 2 * size <= longest:
        suffixes = _double(suffixes, size)
        size *= 2

    # Parts of n lines, h <= n < 2h: two blocks of h lines, the second one ending with the part.
    parts = suffixes.select(
        "doc_id", "version",
        F.explode(F.array(
            F.struct(F.col("at").alias("start"), F.col("ahead").alias("n")),
            F.struct((F.col("at") - F.col("back") + 1).alias("start"), F.col("back").alias("n")),
        )).alias("p"),
    ).select("doc_id", "version", "p.*").filter("n IS NOT NULL").distinct()
    half = F.lit(1)
    rank = F.col("r1")
    for h in [2**k for k in range(1, size.bit_length())]:
        half = F.when(F.col("n") >= h, h).otherwise(half)
        rank = F.when(F.col("n") >= h, F.col(f"r{h}")).otherwise(rank)
    heads = parts.join(suffixes.withColumnRenamed("at", "start").drop("ahead", "back", "line"), ["doc_id", "version", "start"]).select(
        "doc_id", "version", "start", "n", rank.alias("head"), (F.col("start") + F.col("n") - half).alias("tail_at")
    ).filter("head IS NOT NULL")
    whole = saved(
        heads.join(suffixes.withColumnRenamed("at", "tail_at").drop("ahead", "back", "line"), ["doc_id", "version", "tail_at"])
        .select("doc_id", "version", "start", "n", "head", rank.alias("tail")).filter("tail IS NOT NULL"),
        "line_runs",
    )
    place = F.struct("doc_id", "version", "start")
    intervals = saved(
        whole.groupBy(F.col("n").alias("of"), F.col("head").alias("h"), F.col("tail").alias("t"))
        .agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1"),
        "line_intervals",
    )
    same = (F.col("n") == F.col("of")) & (F.col("head") == F.col("h")) & (F.col("tail") == F.col("t"))
    later = whole.join(intervals, same).filter(place != F.col("first"))
    covered = later.select(
        "doc_id", "version", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")
    ).distinct()
    return (
        covered.join(suffixes.select("doc_id", "version", "at", "line"), ["doc_id", "version", "at"])
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def _without(text: pa.Array, lines: pa.Array) -> pa.Array:
    kept = []
    for whole, gone in zip(text.to_pylist(), lines.to_pylist()):
        if gone:
            gone = set(gone)
            whole = "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone)
        kept.append(whole)
    return pa.array(kept, pa.string())


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies deleted from ``text``, and the deleted line numbers as ``deleted_lines``.

    Documents without later copies keep their text to the byte and have a null there.
    """
    gone = saved(repeated_lines(docs, min_words), "deleted_lines").select(F.col("doc_id").alias("of"), "version", "lines")
    text = F.col("text").cast("string")
    whole = docs.select(F.struct("*").alias("document"), "doc_id", text.alias("text"))
    # Always the same kind of join: a broadcast would suit small inputs only.
    joined = whole.join(gone.hint("merge"), (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("version")), "left")
    cleaned = F.arrow_udf(_without, "string")("text", "lines").alias("text")
    columns = [cleaned if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != "deleted_lines"]
    return joined.select(*columns, F.col("lines").alias("deleted_lines"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies of lines, ``n_chars`` brought up to date; those left without a word go."""
    whole = delete_repeated_lines(docs.select(F.struct("*").alias("document"), "doc_id", "text"))
    changed = F.col("deleted_lines").isNotNull()
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("document.n_chars"))
    return whole.filter(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns]
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of repeated runs of lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs).select(
        "doc_id", "text", F.coalesce(F.size("deleted_lines"), F.lit(0)).alias("n_deleted_lines"), "deleted_lines"
    )
