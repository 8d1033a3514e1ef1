"""Request validation as a table check: defaults, sorted violation codes, validity.

Every rule is a column expression, so a batch of any size is validated in one
scan; invalid rows are written to a rejects table by the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.expressions import KNOWN_GAMES
from ticketlake.operators.profiles import RETAILER_FEATURES

# Request rules: horizon and top-N bounds, and their defaults.
FORECAST_HORIZON_DAYS = (1, 30)
DEFAULT_HORIZON_DAYS = 7
DEFAULT_JACKPOT = 0.0
ALLOCATION_HORIZON_WEEKS = (1, 8)
DEFAULT_HORIZON_WEEKS = 1
TOP_N_RANGE = (1, 3000)
DEFAULT_TOP_N = 20
RATIO_FEATURES = ["large_claim_ratio", "off_hours_ratio", "same_day_claim_ratio", "top10_amount_ratio"]
MAX_MEAN_HOUR = 23


def _violations(checks: list[tuple[Column, str]]) -> Column:
    codes = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    return F.array_sort(F.filter(codes, lambda x: x.isNotNull()))


def _outside(c: Column, bounds: tuple[int, int]) -> Column:
    return (c < bounds[0]) | (c > bounds[1])


def validate_forecast_requests(req: DataFrame) -> DataFrame:
    game = F.col("game_name")
    h = F.coalesce(F.col("horizon_days"), F.lit(DEFAULT_HORIZON_DAYS))
    j = F.coalesce(F.col("jackpot_amount"), F.lit(DEFAULT_JACKPOT))
    out = req.select("request_id", "game_name", h.cast("int").alias("horizon_days"), j.alias("jackpot_amount"))
    v = _violations(
        [
            (game.isNull(), "missing_game"),
            (game.isNotNull() & ~game.isin(KNOWN_GAMES), "unknown_game"),
            (_outside(F.col("horizon_days"), FORECAST_HORIZON_DAYS), "horizon_days_out_of_range"),
            (F.col("jackpot_amount") < 0, "negative_jackpot"),
        ]
    )
    return out.withColumn("violations", v).withColumn("is_valid", F.size("violations") == 0)


def validate_allocation_requests(req: DataFrame) -> DataFrame:
    h = F.coalesce(F.col("horizon_weeks"), F.lit(DEFAULT_HORIZON_WEEKS))
    n = F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N))
    out = req.select("request_id", h.cast("int").alias("horizon_weeks"), n.cast("int").alias("top_n"))
    v = _violations(
        [
            (_outside(F.col("horizon_weeks"), ALLOCATION_HORIZON_WEEKS), "horizon_weeks_out_of_range"),
            (_outside(F.col("top_n"), TOP_N_RANGE), "top_n_out_of_range"),
        ]
    )
    return out.withColumn("violations", v).withColumn("is_valid", F.size("violations") == 0)


def validate_score_requests(req: DataFrame) -> DataFrame:
    checks = [(F.col("location_id").isNull(), "missing_location_id")]
    for f in RETAILER_FEATURES:
        c = F.col(f)
        checks.append((c.isNull(), f"missing_{f}"))
        checks.append((c < 0, f"negative_{f}"))
        if f in RATIO_FEATURES:
            checks.append((c > 1, f"{f}_above_1"))
    checks.append((F.col("avg_claim_hour") > MAX_MEAN_HOUR, "avg_claim_hour_above_23"))
    out = req.withColumn("violations", _violations(checks))
    return out.withColumn("is_valid", F.size("violations") == 0)
