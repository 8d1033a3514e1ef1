"""Streaming jobs: weekly system totals and entity profiles kept current as feeds arrive.

Each job reads its feed as a file stream with the declared schema and runs
Spark's stateful aggregation in update mode. Every micro-batch's changed
groups are merged by key into a ``KeyedTable``; the values are absolute
aggregates, so replaying a batch after a restart rewrites the same rows, and
the checkpoint guarantees no batch is lost or counted twice. Late rows simply
update their group: there is no watermark, because no group is ever final.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import nan_to_null
from ticketlake.operators import profiles as PR
from ticketlake.session import new_run_id, table_path
from ticketlake.sources import tables as T
from ticketlake.sources.keyed import KeyedTable

BUCKETS = 16

MAX_FILES_PER_BATCH = 100


def read_feed(spark: SparkSession, path: str, name: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """A file stream of one input table with its declared schema.

    ``path`` is a folder that receives Parquet files, or one ``.parquet``
    file; a file is watched through a glob that matches only it.
    """
    if path.endswith(".parquet"):
        head, tail = os.path.split(path)
        path = os.path.join(head, tail[:-1] + "[" + tail[-1] + "]")
    return spark.readStream.schema(T.SCHEMAS[name]).option("maxFilesPerTrigger", max_files).parquet(path)


def run_into(agg: DataFrame, table: KeyedTable, checkpoint_dir: str, available_now: bool = True,
             interval: str = "1 minute"):
    """Run an update-mode aggregation, merging each micro-batch into ``table``.

    By default the query processes everything available and stops (a
    scheduled incremental run); with ``available_now=False`` it keeps running
    with a processing-time trigger of ``interval`` and the started query is
    returned for the caller to manage.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.merge(batch)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    if not available_now:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _state_key(column: str) -> F.Column:
    """A key that is never null and tells a missing id from an empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


# ------------------------------------------------------------------ system totals

SYSTEM_SCHEMA = "fiscal_year int, fiscal_week int, system_sales double, n_rows bigint"


def system_series_stream(spark: SparkSession, feed_path: str, root: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Keep weekly totals (sum of non-null amounts, rows received) current; returns the table."""
    feed = read_feed(spark, feed_path, "location_weekly_sales", max_files)
    agg = feed.groupBy("fiscal_year", "fiscal_week").agg(
        F.coalesce(F.sum(nan_to_null("weekly_sale_amount")), F.lit(0.0)).alias("system_sales"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    table = KeyedTable(spark, os.path.join(root, "table"), ["fiscal_year", "fiscal_week"], "fiscal_year", SYSTEM_SCHEMA)
    run_into(agg, table, os.path.join(root, "checkpoint"))
    return table.read().select("fiscal_year", "fiscal_week", "system_sales", "n_rows")


def stream_system_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly system sales maintained from the location sales feed read as a stream."""
    root = table_path(spark, "streams/system_series", new_run_id())
    return system_series_stream(spark, T.table_file(data_dir, "location_weekly_sales"), root)


# ------------------------------------------------------------------ player profiles

PLAYER_STATE = (
    "_pk string, _bucket int, player_id string, _last date, _first date, total_transactions double, "
    "active_days double, total_spend double, avg_spend_per_txn double, max_single_txn double, spend_std double, "
    "scratcher_ratio double, draw_game_ratio double, unique_games double, unique_game_types double, "
    "avg_ticket_price double, max_ticket_price double"
)


def player_profiles_stream(spark: SparkSession, feed_path: str, root: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Player profiles kept current from a purchase stream; returns the 14-feature profiles."""
    feed = read_feed(spark, feed_path, "player_transactions", max_files).withColumns(
        {"ticket_price": nan_to_null("ticket_price"), "transaction_amount": nan_to_null("transaction_amount")}
    )
    feed = feed.withColumn("_pk", _state_key("player_id"))
    agg = feed.groupBy("_pk").agg(F.first("player_id", ignorenulls=True).alias("player_id"), *PR.player_aggregates(feed))
    agg = agg.withColumn("_bucket", _bucket("_pk"))
    table = KeyedTable(spark, os.path.join(root, "table"), ["_pk"], "_bucket", PLAYER_STATE)
    run_into(agg, table, os.path.join(root, "checkpoint"))
    state = table.read()
    snapshot = state.agg(F.max("_last")).first()[0]
    return PR.finish_player_profiles(state.where(F.col("player_id").isNotNull()), snapshot)


def stream_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player profiles maintained as purchases stream in, late and repeated rows included."""
    root = table_path(spark, "streams/player_profiles", new_run_id())
    return player_profiles_stream(spark, T.table_file(data_dir, "player_transactions"), root)


# ------------------------------------------------------------------ retailer profiles

RETAILER_STATE = (
    "_lk string, _bucket int, location_id string, _min_date date, _max_date date, total_claims double, _rows bigint, "
    "total_claim_amount double, avg_claim_amount double, max_claim_amount double, claim_amount_std double, "
    "large_claim_ratio double, avg_claim_hour double, claim_hour_std double, off_hours_ratio double, "
    "avg_days_since_draw double, min_days_since_draw double, same_day_claim_ratio double"
)
COUNT_STATE = "_lk string, _bucket int, location_id string, claim_amount double, cnt bigint"


def retailer_profiles_stream(spark: SparkSession, feed_path: str, root: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Retailer profiles kept current from a claim stream; returns the 15-feature profiles.

    Two stateful aggregations run over the same feed: the per-retailer
    aggregates, and the (retailer, amount) row counts from which exact
    medians, 90th percentiles and top-decile sums are derived.
    """
    feed = read_feed(spark, feed_path, "retailer_claims", max_files).withColumn("claim_amount", nan_to_null("claim_amount"))
    feed = feed.withColumn("_lk", _state_key("location_id"))
    base = feed.groupBy("_lk").agg(
        F.first("location_id", ignorenulls=True).alias("location_id"),
        F.min("calendar_date").alias("_min_date"),
        F.max("calendar_date").alias("_max_date"),
        *PR.retailer_aggregates(),
    ).withColumn("_bucket", _bucket("_lk"))
    counts = (
        feed.where(F.col("claim_amount").isNotNull())
        .groupBy("_lk", "claim_amount")
        .agg(F.first("location_id", ignorenulls=True).alias("location_id"), F.count(F.lit(1)).alias("cnt"))
        .withColumn("_bucket", _bucket("_lk"))
    )
    base_table = KeyedTable(spark, os.path.join(root, "base"), ["_lk"], "_bucket", RETAILER_STATE)
    count_table = KeyedTable(spark, os.path.join(root, "counts"), ["_lk", "claim_amount"], "_bucket", COUNT_STATE)
    run_into(base, base_table, os.path.join(root, "base_checkpoint"))
    run_into(counts, count_table, os.path.join(root, "counts_checkpoint"))
    state = base_table.read()
    span = state.agg(F.datediff(F.max("_max_date"), F.min("_min_date"))).first()[0]
    located = state.where(F.col("location_id").isNotNull())
    value_counts = count_table.read().where(F.col("location_id").isNotNull()).select("location_id", "claim_amount", "cnt")
    return PR.finish_retailer_profiles(located, value_counts, PR.months_of_span(span))


def stream_retailer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer claim profiles maintained as claims stream in, late and repeated rows included."""
    root = table_path(spark, "streams/retailer_profiles", new_run_id())
    return retailer_profiles_stream(spark, T.table_file(data_dir, "retailer_claims"), root)
