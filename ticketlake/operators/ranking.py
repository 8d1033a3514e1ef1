"""Distributed ranking, min-max normalisation and detection metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.session import checkpoint, scalar

RANGE_EPS = 1e-9
FLAG_THRESHOLD = 0.6


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """1-based position of every row in a total order, without a single-partition window.

    Rows are range-partitioned on the order and sorted within each partition;
    ``monotonically_increasing_id`` then numbers them in order inside the
    partition (its upper bits are the partition id). The numbered rows are
    checkpointed, so that the row counts of earlier partitions, which shift
    each row, belong to the very same partitions whatever the plan. The
    counts are a table of one row per partition that is broadcast back.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = ranged.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    local = checkpoint(ids.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos")).cast(kind)).drop("_pid", "_mid", "_pos", "_off")


def exact_percentile(df: DataFrame, col: str, share: float, bins: int = 4096) -> float | None:
    """The interpolated percentile of a column, as ``percentile`` gives it, without gathering its values.

    Each pass counts the values of ``bins`` equal ranges and goes on with the
    range that holds the wanted rank, until it holds a single value. A task
    sends on one row per range, so no task ever holds the column. Nulls don't
    count; there must be no NaN.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where("x is not null")
    low, high, n = values.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if not n:
        return None
    rank = share * (n - 1)
    first, part = int(rank), rank - int(rank)
    below = 0  # values under the range
    upper = None  # the value after the wanted one, once they are apart
    while low < high:
        place = F.least(F.floor((F.col("x") - F.lit(low)) / F.lit(high - low) * bins), F.lit(bins - 1))
        ranges = (
            values.where(F.col("x").between(low, high)).groupBy(place.alias("place"))
            .agg(F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("place").collect()
        )
        for i, r in enumerate(ranges):
            if below + r["n"] > first:
                break
            below += r["n"]
        if below + r["n"] == first + 1:  # the wanted value is the last of its range
            if i + 1 < len(ranges):
                upper = ranges[i + 1]["low"]
            low = high = r["high"]
        else:
            low, high = r["low"], r["high"]
    return low if upper is None else low + part * (upper - low)


def minmax(df: DataFrame, col: str, out: str = "anomaly_score") -> DataFrame:
    """(x - min) / (max - min + 1e-9) over the whole batch (two scalars)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(col) - F.lit(lo)) / F.lit(hi - lo + RANGE_EPS))


def rank_and_flag(scored: DataFrame, key: str = "location_id", threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Add ``is_flagged`` (score >= threshold) and ``rank`` (score descending, key ascending)."""
    flagged = scored.withColumn("is_flagged", F.col("anomaly_score") >= F.lit(threshold))
    return global_row_number(flagged, [F.col("anomaly_score").desc(), F.col(key).asc()])


def detection_metrics(ranked: DataFrame, label: str = "is_anomalous") -> DataFrame:
    """Precision, recall, F1 of the flags and precision at K = number of true anomalies."""
    y, p = F.col(label), F.col("is_flagged")
    k = scalar(ranked.agg(F.count_if(y)))
    counts = ranked.agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(p).alias("n_flagged"),
        F.count_if(y & (F.col("rank") <= F.lit(k))).alias("hits"),
    )
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    p_at_k = F.when(F.lit(k) > 0, F.round(F.col("hits") / F.lit(k), 4))
    return counts.select(
        F.round(prec, 4).alias("precision"),
        F.round(rec, 4).alias("recall"),
        F.round(f1, 4).alias("f1"),
        p_at_k.cast("double").alias("precision_at_k"),
        F.col("n_flagged").cast("bigint").alias("n_flagged"),
        F.lit(k).cast("bigint").alias("n_true_anomalies"),
    )
