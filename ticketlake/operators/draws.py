"""Draw-game series: workbook ingest, the 25 draw features, splits and folds.

All series live in one DataFrame; windows are partitioned by the series key
(game, plus fold and frame where a model needs its own history), and ordered
by ``(draw_date, sheet_row)`` so repeated rows have a fixed place.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import (
    fiscal_year_july,
    game_draw_days,
    game_exponent,
    game_of_file,
    game_uses_prior,
    iso_date,
    null_safe_pow,
    plain_decimal,
    strip_ws,
)

log = logging.getLogger(__name__)

SERIES = "game_name"
ORDER = ["draw_date", "sheet_row"]
SERIES_COLUMNS = ["file_name", "sheet_row", "game_name", "draw_date", "draw_sales", "jackpot_amount"]

CALENDAR_FEATURES = [
    "dow_1", "dow_2", "dow_3", "dow_4", "dow_5", "dow_6",
    "month", "quarter", "fiscal_year", "week_of_year", "is_weekend",
]
JACKPOT_FEATURES = ["is_draw_day", "jackpot_power", "jackpot_growth_power", "is_large_jackpot", "prior_jackpot_power"]
SALES_LAGS = (1, 2, 3, 7, 14)
SALES_ROLLS = (3, 7, 14)
LAG_FEATURES = [f"sales_lag_{k}" for k in SALES_LAGS] + [f"sales_roll_{k}" for k in SALES_ROLLS] + ["sales_trend"]
DRAW_FEATURES = [
    "dow_1", "dow_2", "dow_3", "dow_4", "dow_5", "dow_6",
    "month", "quarter", "fiscal_year", "week_of_year", "is_weekend",
    "is_draw_day", "jackpot_power", "jackpot_growth_power", "is_large_jackpot", "prior_jackpot_power",
    *LAG_FEATURES,
]
WARMUP_ROWS = 14
LARGE_JACKPOT_PERCENTILE = 0.9


class BadDateCell(ValueError):
    """A non-blank date cell of a known workbook is not a YYYY-MM-DD date."""


def parse_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Typed draw rows of the known workbooks.

    The game comes from the file name alone; cells are parsed as strict
    numerals and dates. A non-blank date cell in a known workbook that is not
    a date fails the job inside the scan (``raise_error``), so bad input never
    reaches a model. Rows without a date or sales are dropped.
    """
    game = game_of_file("file_name")
    parsed = iso_date("jackpot_date")
    blank = F.col("jackpot_date").isNull() | (strip_ws("jackpot_date") == "")
    bad = game.isNotNull() & ~blank & parsed.isNull()
    message = F.concat(
        F.lit("bad date cell in "), F.col("file_name"), F.lit(" row "), F.col("sheet_row").cast("string"),
        F.lit(": "), F.col("jackpot_date"),
    )
    draw_date = F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)
    rows = sheets.select(
        "file_name",
        "sheet_row",
        game.alias("game_name"),
        draw_date.alias("draw_date"),
        plain_decimal("draw_sales").alias("draw_sales"),
        plain_decimal("jackpot").alias("jackpot_amount"),
    )
    return rows.where(
        F.col("game_name").isNotNull() & F.col("draw_date").isNotNull() & F.col("draw_sales").isNotNull()
    )


def unknown_files(sheets: DataFrame) -> list[str]:
    """Names of workbooks that map to no known game (one row per file)."""
    unknown = sheets.where(game_of_file("file_name").isNull()).select("file_name").distinct()
    return sorted(r[0] for r in unknown.collect())


def warn_unknown(sheets: DataFrame) -> None:
    names = unknown_files(sheets)
    if names:
        log.warning("skipping workbooks of unknown games: %s", ", ".join(names))


def calendar_columns(d: str = "draw_date") -> dict[str, Column]:
    w = F.weekday(F.col(d))
    cols = {f"dow_{i}": (w == i).cast("double") for i in range(1, 7)}
    cols.update(
        {
            "month": F.month(d).cast("double"),
            "quarter": F.quarter(d).cast("double"),
            "fiscal_year": fiscal_year_july(d).cast("double"),
            "week_of_year": F.weekofyear(d).cast("double"),
            "is_weekend": (w >= 5).cast("double"),
        }
    )
    return cols


def _series_window(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(*ORDER)


def jackpot_columns(partition: list[str], q90: Column | None = None) -> list[dict[str, Column]]:
    """Jackpot features as two dependent column batches.

    ``q90`` overrides the large-jackpot threshold (a fitted value); by default
    it is the interpolated 90th percentile over the partition's frame.
    """
    w = _series_window(partition)
    j = F.col("jackpot_amount")
    e = game_exponent(SERIES)
    prev = F.lag(j, 1).over(w)
    growth = F.when(j.isNotNull() & prev.isNotNull(), F.pow(F.greatest(j - prev, F.lit(0.0)), e))
    threshold = q90 if q90 is not None else F.percentile(j, F.lit(LARGE_JACKPOT_PERCENTILE)).over(
        Window.partitionBy(*partition)
    )
    first = {
        "is_draw_day": F.array_contains(game_draw_days(SERIES), F.weekday("draw_date")).cast("double"),
        "jackpot_power": null_safe_pow(j, e),
        "jackpot_growth_power": F.coalesce(growth, F.lit(0.0)),
        "is_large_jackpot": F.when(j >= threshold, 1.0).otherwise(0.0),
    }
    second = {
        "prior_jackpot_power": F.when(
            game_uses_prior(SERIES), F.coalesce(F.lag("jackpot_power", 1).over(w), F.lit(0.0))
        ).otherwise(F.lit(0.0)),
    }
    return [first, second]


def lag_columns(partition: list[str], y: str = "draw_sales") -> list[dict[str, Column]]:
    w = _series_window(partition)
    first = {f"sales_lag_{k}": F.lag(F.col(y), k).over(w).cast("double") for k in SALES_LAGS}
    for k in SALES_ROLLS:
        frame = w.rowsBetween(-k, -1)
        first[f"sales_roll_{k}"] = F.when(F.count(F.col(y)).over(frame) == k, F.avg(F.col(y)).over(frame))
    second = {"sales_trend": F.col("sales_roll_7") - F.col("sales_roll_14")}
    return [first, second]


def draw_features(series: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add the 25 draw features, each computed within ``partition`` (default: the game)."""
    partition = partition or [SERIES]
    out = series.withColumns(calendar_columns())
    for batch in jackpot_columns(partition) + lag_columns(partition):
        out = out.withColumns(batch)
    return out


def complete_rows(df: DataFrame, features: list[str] = DRAW_FEATURES) -> DataFrame:
    return df.dropna(subset=features)


def holdout_by_days(series: DataFrame, test_days: int = 90) -> DataFrame:
    """'train' up to the game's last date minus ``test_days``, 'test' after."""
    last = F.max("draw_date").over(Window.partitionBy(SERIES))
    split = F.when(F.col("draw_date") <= F.date_sub(last, test_days), "train").otherwise("test")
    return series.withColumn("split", split)


def expanding_folds(series: DataFrame, n_splits: int = 5, horizon: int = 30) -> DataFrame:
    """Expanding-window folds: fold i trains on rows [0, m*i) and tests on [m*i, m*i + horizon)."""
    w = _series_window([SERIES])
    numbered = series.withColumns(
        {
            "_r": F.row_number().over(w) - 1,
            "_n": F.count(F.lit(1)).over(Window.partitionBy(SERIES)),
        }
    )
    m = F.floor(F.col("_n") / (n_splits + 1))
    folds = numbered.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    start = m * F.col("fold")
    role = F.when(F.col("_r") < start, "train").when(
        F.col("_r") < F.least(start + horizon, F.col("_n")), "test"
    )
    out = folds.withColumn("role", role).where(F.col("role").isNotNull() & (start < F.col("_n")))
    return out.withColumn("fold", F.col("fold").cast("int")).drop("_r", "_n")


def context_frames(labelled: DataFrame, keys: list[str], warmup: int = WARMUP_ROWS) -> DataFrame:
    """Per key group, the last ``warmup`` train rows followed by all test rows.

    ``labelled`` carries a ``role`` column ('train' or 'test'). Returns the
    frame rows with ``is_context`` marking the warm-up rows.
    """
    train = labelled.where(F.col("role") == "train")
    back = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in ORDER])
    ctx = train.withColumn("_k", F.row_number().over(back)).where(F.col("_k") <= warmup).drop("_k")
    test = labelled.where(F.col("role") == "test")
    return ctx.withColumn("is_context", F.lit(True)).unionByName(test.withColumn("is_context", F.lit(False)))


def warmup_features(labelled: DataFrame, keys: list[str], warmup: int = WARMUP_ROWS) -> DataFrame:
    """Draw features of the test rows, computed on warm-up rows plus test rows only."""
    frames = context_frames(labelled, keys, warmup)
    feats = draw_features(frames, keys)
    return feats.where(~F.col("is_context")).drop("is_context")


def last_n(series: DataFrame, n: int = 30) -> DataFrame:
    """The latest ``n`` rows of each game (a per-group top-k)."""
    w = Window.partitionBy(SERIES).orderBy(F.col("draw_date").desc(), F.col("sheet_row").desc())
    return series.withColumn("recency_rank", F.row_number().over(w).cast("int")).where(F.col("recency_rank") <= n)
