"""Column functions over whole texts that run as Arrow batches in bounded slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import ship_package

SLICE_BYTES = 1 << 20  # the arrays made from a slice take about 40 times as much
LONG_SLICE_BYTES = 4 << 20  # for work with a cost for each slice, or that gains from repeated words


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once a row.

    Inside another lambda a plain column would be computed again for every
    element, which takes quadratic time on long texts.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield column.slice(at, upto - at)
        at = upto


def text_function(
    spark: SparkSession, batch: Callable[[pa.Array], pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """A column function that applies ``batch`` to slices of about ``limit`` bytes of a string or binary column.

    It is marked nondeterministic so that Spark evaluates it once where later
    columns build on its result, instead of copying the call into each of them.
    """
    ship_package(spark)

    def over(column: pa.Array) -> pa.Array:
        parts = [batch(part) for part in slices(column, limit)]
        return pa.concat_arrays(parts) if parts else batch(column)

    # The type hints tell Spark that this is an array-to-array function.
    over.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(over, returns).asNondeterministic()


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that is kept for evaluation: crc32 of the id text modulo 4 is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
