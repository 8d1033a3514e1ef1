"""What every order of five text filters removes, from one packed counter per part.

A document fails some of the filters, which makes a mask. In each of the 120
orders the first filter that it fails removes it. All 600 outcomes of a mask
(removed or not, at every step of every order) are the fields of one big
integer. Adding these integers up counts all outcomes at once; a field has 64
bits, so no count can reach its neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import once, read_table
from ticketlake.session import ship_package

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
FIELD_BYTES = 8
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
SPACE = r"[\x20\x09-\x0D]+"
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def packed_outcomes(mask: int) -> int:
    """All outcomes of a document that fails the filters of ``mask`` (bit 0: A): a field is 1 where it is removed."""
    total = 0
    for place, order in enumerate(ORDERS):
        for step, name in enumerate(order):
            if mask >> FILTERS.index(name) & 1:
                total |= 1 << 8 * FIELD_BYTES * (place * len(FILTERS) + step)
                break
    return total


def unpacked(total: int) -> np.ndarray:
    """The counts of a sum of packed outcomes, orders by steps."""
    size = FIELD_BYTES * len(ORDERS) * len(FILTERS)
    return np.frombuffer(total.to_bytes(size, "little"), "<u8").astype(np.int64).reshape(len(ORDERS), -1)


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def bits(words: Column) -> Column:
        n = F.size(words)
        return F.when(n < MIN_WORDS, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n, 2).otherwise(0)

    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return (
        once(F.array_remove(F.split(text, SPACE), ""), bits)
        + F.when(100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text), 4).otherwise(0)
        + F.when(text.rlike(SYMBOLS), 8).otherwise(0)
    )


def failure_masks(docs: DataFrame, part: str = "source") -> DataFrame:
    """(doc_id, part, mask): the filters that every document fails; bit 4 marks copies of a text with a smaller doc_id.

    Rows of one text are found by their hash. The smallest doc_id of a hash is
    a partial aggregate and is joined back on both columns, so a text that a
    third of all documents hold loads no single task. Repeated rows count each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(F.col("text")).alias("bits"), F.unhex(F.sha2(text, 256)).alias("text_hash"),
    )
    first = rows.groupBy("text_hash").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("text_hash", "first_hash")
    same = (F.col("text_hash") == F.col("first_hash")) & (F.col("doc_id") == F.col("first_id"))
    copy = F.when(F.col("first_id").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    return rows.join(first, same, "left").select("doc_id", "part", (F.col("bits") + copy).alias("mask"))


def audit(masks: DataFrame) -> DataFrame:
    """600 rows for every part of (part, mask, good, toxic): what each step of each order removes.

    Equal masks are counted first, so a part brings at most 32 integers, each
    times its count, whatever its size.
    """
    ship_package(masks.sparkSession)
    counts = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    entry = F.struct("mask", "n", "good", "toxic")
    parts = counts.groupBy("part").agg(F.collect_list(entry).alias("masks"))  # at most 32 a part
    return parts.mapInArrow(_audit_rows, AUDIT_SCHEMA)


def _audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    outcomes = [packed_outcomes(mask) for mask in range(1 << len(FILTERS))]
    filter_of = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    first = [next(i for i, order in enumerate(ORDERS) if order[0] == name) for name in FILTERS]
    last = [next(i for i, order in enumerate(ORDERS) if order[-1] == name) for name in FILTERS]
    names = pa.array(np.repeat(ORDERS, len(FILTERS)))
    steps = pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))
    for batch in batches:
        for row in batch.to_pylist():
            removed, good, toxic = (
                unpacked(sum(outcomes[m["mask"]] * m[what] for m in row["masks"])) for what in ("n", "good", "toxic")
            )
            total = sum(m["n"] for m in row["masks"])
            failed = removed[first, 0][filter_of]  # a filter that comes first removes all that fail it
            alone = removed[last, -1][filter_of]  # one that comes last removes what fails no other
            shapley = np.array([removed[filter_of == f].sum() for f in range(len(FILTERS))])
            columns = [total - removed.cumsum(1), removed, failed - removed, alone, good, toxic, shapley[filter_of]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(names)), names, steps, *(pa.array(c.ravel()) for c in columns)],
                names=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")],
            )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source, with the good and the toxic ones that each step loses.

    A document is good or toxic if any of its label rows says so.
    """
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    masks = failure_masks(read_table(spark, data_dir, "documents"))
    return audit(masks.join(labels, F.col("doc_id") == F.col("label_id"), "left"))
