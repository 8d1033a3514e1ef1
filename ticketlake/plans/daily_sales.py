"""The daily sales table: purchases by day, game, sub-type and price, with the jackpot that was advertised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import fiscal_year_july
from ticketlake.plans.draws import SERIES_SQL, draw_series
from ticketlake.session import new_run_id, table_path
from ticketlake.sources.tables import player_transactions

KEYS = ["calendar_date", "game_name", "game_sub_type", "ticket_price"]


def next_jackpots(draws: DataFrame, days: DataFrame) -> DataFrame:
    """(game_name, calendar_date, jackpot_amount): the jackpot of the first draw on or after each day.

    Draws and days of a game are sorted together once, and each day takes the
    next jackpot below it. Both are one row per game and day at most. Of
    several draws on a date the largest jackpot counts; days after the last
    draw get null.
    """
    offered = draws.groupBy("game_name", F.col("draw_date").alias("calendar_date")).agg(F.max("jackpot_amount").alias("jackpot"))
    both = days.withColumn("asked", F.lit(True)).join(offered, ["game_name", "calendar_date"], "full")
    ahead = Window.partitionBy("game_name").orderBy("calendar_date").rowsBetween(0, Window.unboundedFollowing)
    found = both.withColumn("jackpot_amount", F.first("jackpot", ignorenulls=True).over(ahead))
    return found.where("asked").select("game_name", "calendar_date", "jackpot_amount")


def daily_sales(purchases: DataFrame, draws: DataFrame) -> DataFrame:
    """Sales of each day, game, sub-type and price. Repeated transactions count once; undated ones are left out."""
    dated = purchases.where(F.col("calendar_date").isNotNull()).dropDuplicates(["transaction_id"])
    sales = dated.groupBy(*KEYS).agg(F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_sale_amount"))
    games = F.broadcast(draws.select("game_name").distinct())  # the games that have a workbook
    days = purchases.select("game_name", "calendar_date").where("calendar_date is not null").distinct().join(games, "game_name")
    jackpots = next_jackpots(draws, days).withColumn("drawn", F.lit(True))
    day, month = F.col("calendar_date"), F.month("calendar_date")
    return sales.join(jackpots, ["game_name", "calendar_date"], "left").select(
        day,
        fiscal_year_july(day).cast("int").alias("fiscal_year"),
        (F.floor(F.pmod(month - 7, F.lit(12)) / 3) + 1).cast("int").alias("fiscal_quarter"),
        month.alias("fiscal_month"),
        F.weekofyear(day).alias("fiscal_week"),
        "game_name", "game_sub_type", "ticket_price",
        F.when(F.col("drawn"), F.col("jackpot_amount")).otherwise(0.0).alias("jackpot_amount"),
        "total_sale_amount",
    )


def daily_game_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales table, write it by fiscal year and read it back."""
    path = table_path(spark, "daily_game_sales", new_run_id())
    table = daily_sales(player_transactions(spark, data_dir), draw_series(spark, data_dir))
    table.hint("rebalance", "fiscal_year").write.partitionBy("fiscal_year").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


DAILY_GAME_SALES_SQL = SERIES_SQL + """,
t AS (
  SELECT DISTINCT transaction_id, calendar_date, game_name, game_sub_type,
    CASE WHEN isnan(ticket_price) THEN NULL ELSE ticket_price END AS ticket_price,
    CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM player_transactions WHERE calendar_date IS NOT NULL
),
d AS (
  SELECT calendar_date, game_name, game_sub_type, ticket_price, COALESCE(SUM(amount), 0) AS total_sale_amount
  FROM t GROUP BY ALL
)
SELECT calendar_date, CAST(year(calendar_date) + (month(calendar_date) >= 7)::INT AS INTEGER) AS fiscal_year,
  CAST((month(calendar_date) + 5) % 12 // 3 + 1 AS INTEGER) AS fiscal_quarter,
  CAST(month(calendar_date) AS INTEGER) AS fiscal_month, CAST(weekofyear(calendar_date) AS INTEGER) AS fiscal_week,
  game_name, game_sub_type, ticket_price,
  CASE WHEN game_name IN (SELECT game_name FROM series) THEN (
    SELECT MAX(s.jackpot_amount) FROM series s
    WHERE s.game_name = d.game_name AND s.draw_date = (
      SELECT MIN(n.draw_date) FROM series n
      WHERE n.game_name = d.game_name AND n.draw_date >= d.calendar_date AND n.jackpot_amount IS NOT NULL
    )
  ) ELSE 0 END AS jackpot_amount,
  total_sale_amount
FROM d
"""
