"""Declared schemas and readers of the raw input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers check
the file schema against the declared one (footer only) and then scan with the
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ticketlake.functions.expressions import nan_to_null


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DRAW_SHEETS = _schema(
    ("file_name", StringType()),
    ("sheet_row", IntegerType()),
    ("jackpot_date", StringType()),
    ("draw_sales", StringType()),
    ("jackpot", StringType()),
)

LOCATION_WEEKLY_SALES = _schema(
    ("fiscal_year", IntegerType()),
    ("fiscal_week", IntegerType()),
    ("location_id", StringType()),
    ("weekly_sale_amount", DoubleType()),
)

PLAYER_TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("player_id", StringType()),
    ("calendar_date", DateType()),
    ("game_name", StringType()),
    ("game_sub_type", StringType()),
    ("ticket_price", DoubleType()),
    ("quantity", IntegerType()),
    ("transaction_amount", DoubleType()),
)

RETAILER_CLAIMS = _schema(
    ("claim_id", StringType()),
    ("location_id", StringType()),
    ("calendar_date", DateType()),
    ("claim_hour", IntegerType()),
    ("claim_amount", DoubleType()),
    ("days_since_draw", IntegerType()),
    ("is_anomalous", BooleanType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("game_name", StringType()),
    ("horizon_days", IntegerType()),
    ("jackpot_amount", DoubleType()),
)

ALLOCATION_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("horizon_weeks", IntegerType()),
    ("top_n", IntegerType()),
)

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

SCORE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("location_id", StringType()),
    *[(f, DoubleType()) for f in RETAILER_FEATURES],
)

SCHEMAS = {
    "draw_sheets": DRAW_SHEETS,
    "location_weekly_sales": LOCATION_WEEKLY_SALES,
    "player_transactions": PLAYER_TRANSACTIONS,
    "retailer_claims": RETAILER_CLAIMS,
    "forecast_requests": FORECAST_REQUESTS,
    "allocation_requests": ALLOCATION_REQUESTS,
    "score_requests": SCORE_REQUESTS,
}

_TIMESTAMPS = (TimestampType, TimestampNTZType)


class SchemaMismatch(ValueError):
    """The file's columns or types differ from the declared schema."""


def table_file(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _same_type(a, b) -> bool:
    if isinstance(a, _TIMESTAMPS) and isinstance(b, _TIMESTAMPS):
        return True
    return a == b


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Scan one input table with its declared schema.

    With ``strict`` the file schema (read from the Parquet footers only) must
    match the declared one, otherwise ``SchemaMismatch`` is raised.
    """
    path = table_file(data_dir, name)
    declared = SCHEMAS[name]
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def location_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-week panel with NaN amounts read as null."""
    df = read_table(spark, data_dir, "location_weekly_sales")
    return df.withColumn("weekly_sale_amount", nan_to_null("weekly_sale_amount"))


def player_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "player_transactions")
    return df.withColumns(
        {
            "ticket_price": nan_to_null("ticket_price"),
            "transaction_amount": nan_to_null("transaction_amount"),
        }
    )


def retailer_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "retailer_claims")
    return df.withColumn("claim_amount", nan_to_null("claim_amount"))
