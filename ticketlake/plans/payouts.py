"""Claimed prizes against ticket sales of each retailer, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import nan_to_null
from ticketlake.sources.tables import location_sales, retailer_claims

WEEK = ["fiscal_year", "fiscal_week"]


def retailer_weekly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, claims and payout ratio of every retailer in the weeks that have claims.

    A retailer that pays out more than it sells week after week is worth a
    look. Re-delivered rows count once on both sides.
    """
    day = F.col("calendar_date")
    claims = (
        retailer_claims(spark, data_dir)
        .where(F.col("location_id").isNotNull())
        .groupBy("claim_id")
        .agg(*[F.first(c).alias(c) for c in ("location_id", "calendar_date", "claim_amount")])
        .groupBy("location_id", F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("fiscal_year"), F.weekofyear(day).alias("fiscal_week"))
        .agg(F.count(F.lit(1)).alias("n_claims"), F.coalesce(F.sum(nan_to_null("claim_amount")), F.lit(0.0)).alias("claim_amount"))
    )
    sales = (
        location_sales(spark, data_dir)
        .groupBy("location_id", *WEEK)
        .agg(F.first(nan_to_null("weekly_sale_amount")).alias("sales_amount"))
    )
    both = claims.join(sales.join(claims.select(*WEEK).distinct(), WEEK, "left_semi"), ["location_id", *WEEK], "full")
    claimed = F.coalesce("claim_amount", F.lit(0.0))
    return both.select(
        "location_id", *WEEK, "sales_amount",
        F.coalesce("n_claims", F.lit(0)).alias("n_claims"),
        claimed.alias("claim_amount"),
        F.when(F.col("sales_amount") > 0, claimed / F.col("sales_amount")).alias("payout_ratio"),
    )


RETAILER_WEEKLY_PAYOUTS_SQL = """
WITH claims AS (
  SELECT location_id, CAST(isoyear(calendar_date) AS INTEGER) AS fiscal_year,
         CAST(weekofyear(calendar_date) AS INTEGER) AS fiscal_week,
         COUNT(*) AS n_claims, COALESCE(SUM(CASE WHEN NOT isnan(claim_amount) THEN claim_amount END), 0) AS claim_amount
  FROM (SELECT DISTINCT claim_id, location_id, calendar_date, claim_amount FROM retailer_claims)
  WHERE location_id IS NOT NULL GROUP BY 1, 2, 3
), weeks AS (SELECT DISTINCT fiscal_year, fiscal_week FROM claims
), sales AS (
  SELECT DISTINCT location_id, fiscal_year, fiscal_week,
         CASE WHEN NOT isnan(weekly_sale_amount) THEN weekly_sale_amount END AS sales_amount
  FROM location_weekly_sales JOIN weeks USING (fiscal_year, fiscal_week)
)
SELECT location_id, fiscal_year, fiscal_week, sales_amount, COALESCE(n_claims, 0) AS n_claims,
       COALESCE(claim_amount, 0.0) AS claim_amount,
       CASE WHEN sales_amount > 0 THEN COALESCE(claim_amount, 0.0) / sales_amount END AS payout_ratio
FROM claims FULL JOIN sales USING (location_id, fiscal_year, fiscal_week)
"""
