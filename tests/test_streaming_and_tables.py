"""Streaming jobs equal their batch jobs, survive restarts, and keyed merges are idempotent."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ticketlake.plans import allocation as A
from ticketlake.plans import ingest as IN
from ticketlake.plans import profiles as PF
from ticketlake.sources.keyed import KeyedTable
from ticketlake.streaming import profiles as ST
from tests.conftest import data_dir


def _split_feed(name: str, parts: int, reverse: bool = True) -> str:
    """Copy a table into a folder as several files, newest rows first (late data)."""
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def _rows(df, cols):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=repr)


def test_system_stream_equals_batch_and_survives_restart(spark):
    feed = _split_feed("location_weekly_sales", 3)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = ST.system_series_stream(spark, feed, root, max_files=1)
    batch = A.system_series(spark, data_dir("odd"))
    cols = ["fiscal_year", "fiscal_week", "system_sales"]
    assert _rows(got, cols) == _rows(batch, cols)
    again = ST.system_series_stream(spark, feed, root, max_files=1)
    assert _rows(again, cols + ["n_rows"]) == _rows(got, cols + ["n_rows"])
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "location_weekly_sales.parquet"))
    assert got.agg(F.sum("n_rows")).first()[0] == raw.count()


def test_player_stream_equals_batch(spark):
    feed = _split_feed("player_transactions", 4)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = ST.player_profiles_stream(spark, feed, root, max_files=1)
    batch = PF.player_profiles(spark, data_dir("odd"))
    assert _rows(got, batch.columns) == _rows(batch, batch.columns)


def test_retailer_stream_equals_batch(spark):
    feed = _split_feed("retailer_claims", 3)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = ST.retailer_profiles_stream(spark, feed, root, max_files=1)
    batch = PF.retailer_profiles(spark, data_dir("odd"))
    assert _rows(got, batch.columns) == _rows(batch, batch.columns)


def test_upsert_is_idempotent_and_replaces_by_key(spark):
    root = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    table = IN.panel_table(spark, root)
    feed = spark.read.parquet(os.path.join(data_dir("odd"), "location_weekly_sales.parquet"))
    feed = feed.select("location_id", "fiscal_year", "fiscal_week", F.nanvl("weekly_sale_amount", F.lit(None)).alias("weekly_sale_amount"))
    table.merge(feed)
    first = _rows(table.read(), table.read().columns)
    table.merge(feed)
    assert _rows(table.read(), table.read().columns) == first
    keys = ["location_id", "fiscal_year", "fiscal_week"]
    assert table.read().groupBy(*keys).count().where("count > 1").count() == 0
    one = feed.limit(1).withColumn("weekly_sale_amount", F.lit(-1.0))
    table.merge(one)
    k = one.first()
    hit = table.read().where(
        (F.col("location_id") == k.location_id) & (F.col("fiscal_year") == k.fiscal_year) & (F.col("fiscal_week") == k.fiscal_week)
    ).collect()
    assert [r.weekly_sale_amount for r in hit] == [-1.0]
    assert table.read().count() == len(first)


def test_interrupted_merge_leaves_previous_version(spark):
    root = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    table = KeyedTable(spark, root, IN.PANEL_KEYS, "fiscal_year", IN.PANEL_SCHEMA)
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "location_weekly_sales.parquet"))
    table.merge(feed)
    before = _rows(table.read(), table.read().columns)
    # Data written without a manifest, as a merge stopped before its commit leaves it.
    feed.write.partitionBy("fiscal_year").parquet(os.path.join(root, "data", "run=interrupted"))
    assert _rows(table.read(), table.read().columns) == before
    table.merge(feed)
    assert _rows(table.read(), table.read().columns) == before


def test_merge_stopped_in_the_manifest_write_completes_later(spark):
    root = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    table = KeyedTable(spark, root, IN.PANEL_KEYS, "fiscal_year", IN.PANEL_SCHEMA)
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "location_weekly_sales.parquet"))
    table.merge(feed)
    before = _rows(table.read(), table.read().columns)
    # What a writer leaves that stops before its files are committed.
    os.makedirs(os.path.join(root, "manifests", "v=2", "attempt=stopped", "_temporary", "0"))
    assert table.version() == 1
    assert table.merge(feed) == 2
    assert _rows(table.read(), table.read().columns) == before


def test_empty_and_missing_player_ids_stay_apart_in_the_stream(spark):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "player_transactions.parquet")).slice(0, 9)
    ids = pa.array(["", None, "", None, None, "P1", "P1", "", None], pa.string())
    table = table.set_column(table.schema.get_field_index("player_id"), "player_id", ids)
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    pq.write_table(table, os.path.join(folder, "player_transactions.parquet"))
    got = ST.player_profiles_stream(spark, os.path.join(folder, "player_transactions.parquet"), tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    batch = PF.player_profiles(spark, folder)
    assert _rows(got, batch.columns) == _rows(batch, batch.columns)
    assert {r.player_id: r.total_transactions for r in got.collect()} == {"": 3, "P1": 2}
