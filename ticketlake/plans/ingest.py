"""Loading jobs: typed, cleaned input tables written as partitioned Parquet,
the restart-safe panel upsert, and the run-metrics sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans.allocation import naive_total_stockout_backtest
from ticketlake.session import new_run_id, table_path
from ticketlake.sources import tables as T
from ticketlake.sources.keyed import KeyedTable
from ticketlake.sources.sinks import record_run_metrics as record_metrics

PANEL_KEYS = ["location_id", "fiscal_year", "fiscal_week"]
PANEL_SCHEMA = "location_id string, fiscal_year int, fiscal_week int, weekly_sale_amount double"


def _write_back(spark: SparkSession, df: DataFrame, name: str, partition: str) -> DataFrame:
    path = table_path(spark, name, new_run_id())
    # Gathers each partition value in few, evenly sized files instead of one file from every task.
    df.hint("rebalance", partition).write.mode("error").partitionBy(partition).parquet(path)
    return spark.read.parquet(path)


def load_location_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location-week panel read with its declared schema, cleaned and written by fiscal year."""
    panel = T.location_sales(spark, data_dir).where(
        F.col("fiscal_week").between(1, 53) & F.col("location_id").isNotNull()
    )
    out = _write_back(spark, panel, "location_weekly_sales", "fiscal_year")
    return out.select("fiscal_year", "fiscal_week", "location_id", "weekly_sale_amount")


LOAD_LOCATION_SALES_SQL = """
SELECT fiscal_year, fiscal_week, location_id,
       CASE WHEN isnan(weekly_sale_amount) THEN NULL ELSE weekly_sale_amount END AS weekly_sale_amount
FROM location_weekly_sales WHERE fiscal_week BETWEEN 1 AND 53 AND location_id IS NOT NULL
"""


def load_player_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player purchases read with their declared schema, cleaned and written by calendar month."""
    tx = T.player_transactions(spark, data_dir).withColumn("calendar_month", F.date_format("calendar_date", "yyyy-MM"))
    out = _write_back(spark, tx, "player_transactions", "calendar_month")
    return out.select(*[f.name for f in T.PLAYER_TRANSACTIONS.fields])


LOAD_PLAYER_TRANSACTIONS_SQL = """
SELECT transaction_id, player_id, calendar_date, game_name, game_sub_type,
       CASE WHEN isnan(ticket_price) THEN NULL ELSE ticket_price END AS ticket_price, quantity,
       CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount
FROM player_transactions
"""


def load_retailer_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer claims read with their declared schema, cleaned and written by calendar month."""
    claims = T.retailer_claims(spark, data_dir).withColumn(
        "calendar_month", F.date_format("calendar_date", "yyyy-MM")
    )
    out = _write_back(spark, claims, "retailer_claims", "calendar_month")
    return out.select(*[f.name for f in T.RETAILER_CLAIMS.fields])


LOAD_RETAILER_CLAIMS_SQL = """
SELECT claim_id, location_id, calendar_date, claim_hour,
       CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount, days_since_draw, is_anomalous
FROM retailer_claims
"""


def panel_table(spark: SparkSession, root: str | None = None) -> KeyedTable:
    root = root or table_path(spark, "location_panel", new_run_id())
    return KeyedTable(spark, root, PANEL_KEYS, "fiscal_year", PANEL_SCHEMA)


def upsert_location_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly sales feed into a keyed panel table; returns the table after the merge."""
    feed = T.location_sales(spark, data_dir).select("location_id", "fiscal_year", "fiscal_week", "weekly_sale_amount")
    table = panel_table(spark)
    table.merge(feed)
    return table.read().select("location_id", "fiscal_year", "fiscal_week", "weekly_sale_amount")


UPSERT_LOCATION_WEEKS_SQL = """
SELECT DISTINCT location_id, fiscal_year, fiscal_week,
       CASE WHEN isnan(weekly_sale_amount) THEN NULL ELSE weekly_sale_amount END AS weekly_sale_amount
FROM location_weekly_sales
"""


def record_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the nine metrics of the trailing-mean backtest to the run-metrics table."""
    result = naive_total_stockout_backtest(spark, data_dir)
    return record_metrics(spark, "inventory-backtest", result)
