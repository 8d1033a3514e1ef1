"""A bounded, repeatable sample of labelled texts for fitting a model on the driver."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.texts import held_out
from ticketlake.session import saved

MAX_CHARS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = MAX_CHARS) -> pa.Table:
    """Up to ``per_class`` texts of every value of ``label``, as a table (text, label).

    Only documents that are there, labelled and not held out are drawn, in the
    order of a hash of their doc_id, so the sample is the same on every run.
    Null texts and texts longer than ``max_chars`` are not used, which bounds
    the result to classes x per_class x max_chars characters. Repeated label
    rows count once; of contradicting ones the smallest label counts. A sample
    of fewer than two classes teaches nothing, and is logged as a warning.
    """
    known = (
        labels.select(F.col("doc_id").alias("sample_id"), F.col(label).alias("label"))
        .filter(F.col("sample_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("sample_id")))
        .groupBy("sample_id").agg(F.min("label").alias("label"))
    )
    usable = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    found = saved(usable.select("doc_id").distinct().join(known, F.col("doc_id") == F.col("sample_id")).drop("doc_id"), "labelled_ids")
    # Hashes are even, so the first rows of a class lie below a cut that follows from its size; only those are sorted.
    order = F.xxhash64("sample_id")
    sizes = found.groupBy(F.col("label").alias("class")).agg(F.count("*").alias("size"))
    near = found.join(F.broadcast(sizes), F.col("label") == F.col("class")).filter(
        order.cast("double") / 2.0**64 + 0.5 <= (2 * per_class + 100) / F.col("size")
    )
    place = F.row_number().over(Window.partitionBy("label").orderBy(order, "sample_id"))
    sample = near.withColumn("place", place).filter(F.col("place") <= per_class).select("sample_id", "label")
    rows = (
        usable.join(F.broadcast(sample), F.col("doc_id") == F.col("sample_id"))  # at most classes x per_class ids
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("text", "label")
    ).toArrow()
    if len(rows["label"].unique()) < 2:
        logging.getLogger(__name__).warning("labelled documents of fewer than two values of %s", label)
    return rows
