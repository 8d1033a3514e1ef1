"""Entity profiles: one row of features per player or retailer.

Everything is a ``groupBy(key).agg`` with map-side partial aggregation, so a
hot key (the shared walk-in account, a busy retailer) is combined inside each
task before the shuffle. Distinct counts use sets whose size is bounded by the
domain (calendar days, game names), not by the number of rows. Claim-amount
quantiles are computed from (retailer, amount, count) rows, which collapses
repeated prize values before anything is shuffled, and are selected exactly
after a range partitioning that spreads a hot retailer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import ratio_to_n, safe_div
from ticketlake.session import checkpoint, scalar

PLAYER_FEATURES = [
    "days_since_last_txn",
    "total_transactions",
    "active_days",
    "txn_per_active_day",
    "total_spend",
    "avg_spend_per_txn",
    "max_single_txn",
    "spend_std",
    "scratcher_ratio",
    "draw_game_ratio",
    "unique_games",
    "unique_game_types",
    "avg_ticket_price",
    "max_ticket_price",
]

RETAILER_FEATURES = [
    "total_claims",
    "total_claim_amount",
    "avg_claim_amount",
    "median_claim_amount",
    "max_claim_amount",
    "claim_amount_std",
    "large_claim_ratio",
    "avg_claim_hour",
    "claim_hour_std",
    "off_hours_ratio",
    "avg_days_since_draw",
    "min_days_since_draw",
    "same_day_claim_ratio",
    "claims_per_month",
    "top10_amount_ratio",
]

# Sub-types that count as draw games in a player's profile.
DRAW_SUB_TYPES = ["Multi-State", "In-State", "Quick Draw"]
SCRATCHER_SUB_TYPE = "Scratcher"
LARGE_CLAIM = 1000.0
# Claim hours counted as off-hours: 22:00-23:59 and 00:00-05:59.
OFF_HOURS = [22, 23, 0, 1, 2, 3, 4, 5]


def _distinct_count(c) -> F.Column:
    return F.size(F.collect_set(c)).cast("double")


def player_aggregates(tx: DataFrame) -> list:
    n = F.count("transaction_id")
    sub = F.col("game_sub_type")
    return [
        F.max("calendar_date").alias("_last"),
        F.min("calendar_date").alias("_first"),
        n.cast("double").alias("total_transactions"),
        _distinct_count("calendar_date").alias("active_days"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_spend"),
        F.avg("transaction_amount").alias("avg_spend_per_txn"),
        F.max("transaction_amount").alias("max_single_txn"),
        F.coalesce(F.stddev_samp("transaction_amount"), F.lit(0.0)).alias("spend_std"),
        ratio_to_n(sub == F.lit(SCRATCHER_SUB_TYPE), n).alias("scratcher_ratio"),
        ratio_to_n(sub.isin(DRAW_SUB_TYPES), n).alias("draw_game_ratio"),
        _distinct_count("game_name").alias("unique_games"),
        _distinct_count("game_sub_type").alias("unique_game_types"),
        F.avg("ticket_price").alias("avg_ticket_price"),
        F.max("ticket_price").alias("max_ticket_price"),
    ]


def finish_player_profiles(agg: DataFrame, snapshot) -> DataFrame:
    snap = snapshot if isinstance(snapshot, F.Column) else F.lit(snapshot)
    span = F.greatest(F.datediff("_last", "_first"), F.lit(1))
    return agg.select(
        "player_id",
        F.datediff(snap, F.col("_last")).cast("double").alias("days_since_last_txn"),
        "total_transactions",
        "active_days",
        safe_div("total_transactions", span).alias("txn_per_active_day"),
        *PLAYER_FEATURES[4:],
    )


def player_profiles(tx: DataFrame) -> DataFrame:
    """The 14 recency, frequency and spend features of every player.

    The snapshot date is the latest purchase date of the whole table (a
    scalar); rows without a player are dropped, repeats count.
    """
    snapshot = scalar(tx.agg(F.max("calendar_date")))
    agg = tx.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(*player_aggregates(tx))
    return finish_player_profiles(agg, snapshot)


def amount_counts(claims: DataFrame) -> DataFrame:
    """(retailer, amount, rows) for non-null amounts: repeats collapse map-side."""
    return (
        claims.where(F.col("claim_amount").isNotNull())
        .groupBy("location_id", "claim_amount")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def weighted_quantiles(counts: DataFrame, key: str, value: str, weight: str, probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles per key from (key, value, weight) rows.

    The rows are range-partitioned on (key, value), so a key holding most of
    the data is spread over many partitions in value order. A running weight
    inside each partition plus the weight of the key's earlier partitions
    (a table of one row per partition and key) gives every value its rank
    range; the values at the two ranks around p * (m - 1) are then picked by a
    conditional aggregate that combines partially inside each task.
    """
    ranged = counts.select(key, value, weight).repartitionByRange(key, value)
    # From a checkpoint both branches below see the same partitions whatever the plan.
    ranged = checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))
    chunks = ranged.groupBy("_pid", key).agg(F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_pid", key,
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_w").over(Window.partitionBy(key)).alias("_m"),
    )
    running = Window.partitionBy("_pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = ranged.withColumn("_cum", F.sum(weight).over(running)).join(offsets, ["_pid", key])
    hi = F.col("_off") + F.col("_cum")
    lo = hi - F.col(weight) + 1
    aggs = [F.first("_m").alias("_m")]
    for name, p in probs.items():
        h = F.lit(p) * (F.col("_m") - 1)
        a = F.floor(h) + 1
        b = F.least(a + 1, F.col("_m"))
        aggs += [
            F.max(F.when((lo <= a) & (a <= hi), F.col(value))).alias(f"_{name}_a"),
            F.max(F.when((lo <= b) & (b <= hi), F.col(value))).alias(f"_{name}_b"),
            F.max(h - F.floor(h)).alias(f"_{name}_f"),
        ]
    picked = ranks.groupBy(key).agg(*aggs)
    out = [key] + [
        (F.col(f"_{n}_a") + F.col(f"_{n}_f") * (F.col(f"_{n}_b") - F.col(f"_{n}_a"))).alias(n) for n in probs
    ]
    return picked.select(*out)


def amount_quantiles(counts: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile per retailer from value counts, skew-safe."""
    q = weighted_quantiles(counts, "location_id", "claim_amount", "cnt", {"median_claim_amount": 0.5, "q90": 0.9})
    sums = counts.groupBy("location_id").agg(F.sum(F.col("claim_amount") * F.col("cnt")).alias("_amount_sum"))
    return q.join(sums, "location_id")


def top_share(counts: DataFrame, thresholds: DataFrame, threshold_col: str) -> DataFrame:
    """Sum of amounts at or above the retailer's threshold, from value counts."""
    joined = counts.join(thresholds.select("location_id", threshold_col), "location_id")
    top = F.when(F.col("claim_amount") >= F.col(threshold_col), F.col("claim_amount") * F.col("cnt"))
    return joined.groupBy("location_id").agg(F.coalesce(F.sum(top), F.lit(0.0)).alias("_top_sum"))


def concentration(n_rows, amount_sum, top_sum) -> F.Column:
    """Top-decile ratio; 0 below two rows or for a non-positive total."""
    ok = (F.col(n_rows) >= 2) & (F.col(amount_sum) > 0)
    return F.when(ok, F.col(top_sum) / F.col(amount_sum)).otherwise(F.lit(0.0))


def top_decile_concentration(claims: DataFrame) -> DataFrame:
    """Share of each retailer's claimed money in claims at or above its 90th percentile."""
    claims = claims.where(F.col("location_id").isNotNull())
    rows = claims.groupBy("location_id").agg(F.count(F.lit(1)).alias("_rows"))
    counts = amount_counts(claims)
    q = amount_quantiles(counts)
    tops = top_share(counts, q, "q90")
    out = rows.join(q, "location_id", "left").join(tops, "location_id", "left")
    return out.select("location_id", "q90", concentration("_rows", "_amount_sum", "_top_sum").alias("top10_amount_ratio"))


def approx_quantiles(claims: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per retailer from a bounded-memory sketch.

    The rank error is at most m / accuracy, so a retailer holding a third of
    all claims still aggregates in fixed memory.
    """
    claims = claims.where(F.col("location_id").isNotNull())
    amt = F.col("claim_amount")
    q = F.percentile_approx(amt, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return claims.groupBy("location_id").agg(F.count(amt).alias("n_amounts"), q.alias("_q")).select(
        "location_id",
        "n_amounts",
        F.col("_q")[0].alias("approx_median"),
        F.col("_q")[1].alias("approx_q90"),
    )


def approx_top_decile_concentration(claims: DataFrame, accuracy: int = 1000) -> DataFrame:
    claims = claims.where(F.col("location_id").isNotNull())
    rows = claims.groupBy("location_id").agg(F.count(F.lit(1)).alias("_rows"))
    q = approx_quantiles(claims, accuracy)
    counts = amount_counts(claims)
    sums = counts.groupBy("location_id").agg(F.sum(F.col("claim_amount") * F.col("cnt")).alias("_amount_sum"))
    tops = top_share(counts, q, "approx_q90")
    out = rows.join(q, "location_id", "left").join(sums, "location_id", "left").join(tops, "location_id", "left")
    return out.select(
        "location_id", "approx_q90", concentration("_rows", "_amount_sum", "_top_sum").alias("top10_amount_ratio")
    )


def retailer_aggregates() -> list:
    n = F.count("claim_id")
    amt, hour, days = F.col("claim_amount"), F.col("claim_hour"), F.col("days_since_draw")
    return [
        n.cast("double").alias("total_claims"),
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("total_claim_amount"),
        F.avg(amt).alias("avg_claim_amount"),
        F.max(amt).alias("max_claim_amount"),
        F.coalesce(F.stddev_samp(amt), F.lit(0.0)).alias("claim_amount_std"),
        ratio_to_n(amt > F.lit(LARGE_CLAIM), n).alias("large_claim_ratio"),
        F.avg(hour).alias("avg_claim_hour"),
        F.coalesce(F.stddev_samp(hour), F.lit(0.0)).alias("claim_hour_std"),
        ratio_to_n(hour.isin(OFF_HOURS), n).alias("off_hours_ratio"),
        F.avg(days).alias("avg_days_since_draw"),
        F.min(days).cast("double").alias("min_days_since_draw"),
        ratio_to_n(days == 0, n).alias("same_day_claim_ratio"),
    ]


def months_of_span(span_days) -> float:
    """The table-wide claim span in 30-day months, at least 1."""
    return max((span_days or 0) / 30.0, 1.0)


def retailer_profiles(claims: DataFrame) -> DataFrame:
    """The 15 volume, timing, draw-proximity and concentration features of every retailer.

    ``claims_per_month`` divides by the whole table's date span in 30-day months
    (at least 1), the same for every retailer.
    """
    span = claims.agg(F.datediff(F.max("calendar_date"), F.min("calendar_date")).alias("d")).first()["d"]
    claims = claims.where(F.col("location_id").isNotNull())
    base = claims.groupBy("location_id").agg(*retailer_aggregates())
    return finish_retailer_profiles(base, amount_counts(claims), months_of_span(span))


def finish_retailer_profiles(base: DataFrame, counts: DataFrame, months: float) -> DataFrame:
    """Profiles from per-retailer aggregates and (retailer, amount, rows) counts."""
    q = amount_quantiles(counts)
    tops = top_share(counts, q, "q90")
    out = base.join(q, "location_id", "left").join(tops, "location_id", "left")
    out = out.withColumns(
        {
            "claims_per_month": F.col("total_claims") / F.lit(months),
            "top10_amount_ratio": concentration("_rows", "_amount_sum", "_top_sum"),
        }
    )
    return out.select("location_id", *RETAILER_FEATURES)


def retailer_labels(claims: DataFrame) -> DataFrame:
    """A retailer is anomalous if any of its claims is; a null label counts as false."""
    claims = claims.where(F.col("location_id").isNotNull())
    flag = F.coalesce(F.col("is_anomalous"), F.lit(False))
    return claims.groupBy("location_id").agg(F.bool_or(flag).alias("is_anomalous"))
