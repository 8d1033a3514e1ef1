"""Document fingerprints by winnowing, all in built-in column functions.

A text is a sequence of words. Every run of ``GRAM`` words has a hash, and
every ``WINDOW`` consecutive runs give up their smallest hash, the rightmost
one of a tie. The chosen hashes and their positions are the fingerprint. Two
texts that share ``GRAM + WINDOW - 1`` words in a row always share a hash, and
its two positions tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.texts import once, read_table

GRAM = 3
WINDOW = 8  # a power of two
SPACE = r"[\x20\x09-\x0D]+"  # parts words
# Letters of scripts that don't part their words (Thai to Khmer, kana, ideographs) are words of their own.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF]"
RANGES_PER_PARTITION = 4  # evens out how many documents the tasks get
_LAST = (1 << 31) - 1


def _run_hashes(words: Column) -> Column:
    """One long for every run of words: 32 bits of hash, then 31 bits that fall with the position.

    The smallest of several longs thus has the smallest hash, and the
    rightmost place of a tie. Fewer than ``GRAM`` words make one run.
    """

    n = F.greatest(F.size(words) - (GRAM - 1), F.least(F.size(words), F.lit(1)))
    return F.transform(
        F.slice(words, 1, n),
        lambda w, i: F.shiftleft(F.shiftright(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, GRAM)]), 32), 31)
        + (_LAST - i),
    )


def _window_minima(runs: Column) -> Column:
    """The smallest long of every window; a text with fewer runs is one window.

    Minima of two neighbouring windows give those of windows twice as long.
    """

    def doubled(step: int):
        return lambda a: F.zip_with(a, F.slice(a, step + 1, F.greatest(F.size(a) - step, F.lit(0))), lambda x, y: F.least(x, y))

    minima, step = runs, 1
    while step < WINDOW:
        minima, step = once(minima, doubled(step)), 2 * step
    return once(minima, lambda a: F.slice(a, 1, F.greatest(F.size(a) - (WINDOW - 1), F.least(F.size(a), F.lit(1)))))


def winnow(text: Column) -> Column:
    """Chosen runs of a text in order of position, as longs that ``hashes`` and ``positions`` read.

    Null texts and texts without a word have none. Equal texts have equal ones.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    text = F.when(F.octet_length(text) == F.char_length(text), text).otherwise(F.regexp_replace(text, UNSPACED, " $0 "))
    words = F.array_remove(F.split(text, SPACE), "")
    return F.array_distinct(_window_minima(once(words, _run_hashes)))


def hashes(chosen: Column) -> Column:
    """32-bit hashes of the chosen runs."""
    return F.transform(chosen, lambda c: F.shiftright(c, 31).cast("int"))


def positions(chosen: Column) -> Column:
    """Number of words before each chosen run."""
    return F.transform(chosen, lambda c: (_LAST - c.bitwiseAND(_LAST)).cast("int"))


def as_text(chosen: Column) -> Column:
    """Hexadecimal hashes in order of position, parted by spaces."""
    return F.array_join(F.transform(chosen, lambda c: F.lower(F.hex(F.shiftright(c, 31).bitwiseAND(0xFFFFFFFF)))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints as a share of all their hashes; 1 if neither has any."""
    pair = F.struct(hashes(one).alias("a"), hashes(other).alias("b"))
    return once(
        pair,
        lambda p: F.coalesce(
            F.try_divide(F.size(F.array_intersect(p["a"], p["b"])), F.size(F.array_union(p["a"], p["b"]))), F.lit(1.0)
        ),
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by descending doc_id; after the last comes the first.

    Documents are dealt to ranges of ids, and each range is one window. Where a
    range ends, the row that follows is the first of the range below, which
    gets there as a second copy. Only the limits of the ranges, two numbers
    each, pass through the driver. Rows that share a doc_id follow each other
    by ``columns``; a null doc_id comes last.
    """
    n = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.select("doc_id").filter("doc_id is not null").repartitionByRange(n, "doc_id")
    limits = sorted(
        (r.low, r.high) for r in ranged.groupBy(F.spark_partition_id().alias("part"))
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).collect()
    )
    limits = limits or [(0, 0)]
    # Two short searches, for a block of ranges and a range in it, instead of one along all of them.
    block = max(1, int(len(limits) ** 0.5))
    lows = [[low for low, _ in limits[i : i + block]] for i in range(0, len(limits), block)]
    id_ = F.coalesce("doc_id", F.lit(limits[0][0]))
    at_block = F.size(F.filter(F.array(*[F.lit(b[0]) for b in lows]), lambda low: low <= id_)) - 1
    in_block = F.get(F.array(*[F.array(*map(F.lit, b)) for b in lows]), F.greatest(at_block, F.lit(0)))
    place = F.greatest(at_block, F.lit(0)) * block + F.greatest(F.size(F.filter(in_block, lambda low: low <= id_)) - 1, F.lit(0))
    highs = F.array(*[F.lit(high) for _, high in limits])
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("copy"))
    above = F.struct(((F.col("range") + 1) % len(limits)).alias("range"), F.lit(True).alias("copy"))
    dealt = (
        docs.withColumn("range", place)
        .withColumn("at", F.explode(F.when(F.col("doc_id") == F.get(highs, F.col("range")), F.array(own, above)).otherwise(F.array(own))))
    )
    order = Window.partitionBy("at.range").orderBy("at.copy", F.col("doc_id").desc_nulls_last(), *columns)
    following = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.filter(~F.col("at.copy")).drop("range", "at")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and of its text with the second half taken from the next document.

    ``near_edited`` and ``near_next`` compare the document with that edited
    text and with the next document. Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"))
    pairs = with_next(docs.withColumn("chosen", winnow(F.col("text"))), ["text", "chosen"])
    n, replaced = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - replaced), F.substring(F.col("next_text"), F.lit(1), replaced))
    edited = pairs.select("doc_id", n.cast("long").alias("n_chars"), "chosen", "next_chosen", edited.alias("edited"))

    def results(chosen: Column) -> Column:
        return F.struct(as_text(chosen).alias("edited_fingerprint"), likeness(F.col("chosen"), chosen).alias("near_edited"))

    return edited.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("chosen")).alias("fingerprint"), once(winnow(F.col("edited")), results).alias("r"),
        likeness(F.col("chosen"), F.col("next_chosen")).alias("near_next"), positions(F.col("chosen")).alias("positions"),
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "r.edited_fingerprint", "r.near_edited", "near_next", "positions")
