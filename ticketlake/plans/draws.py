"""Draw-series jobs: ingest, selection, coverage, features, splits and folds.

The ``*_SQL`` constants state the exact results in plain SQL over the raw
``draw_sheets`` cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import GAME_FILES, KNOWN_GAMES
from ticketlake.operators import draws as D
from ticketlake.operators import requests as RQ
from ticketlake.session import new_run_id, table_path
from ticketlake.sources.tables import read_table

DEFAULT_GAME = "Powerball"
HISTORY_ROWS = 30


def draw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean draw series of every known game (not written)."""
    return D.parse_sheet_rows(read_table(spark, data_dir, "draw_sheets"))


def ingest_draw_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn workbook cells into one draw series per known game and write it partitioned by game.

    Unknown workbooks are skipped with a warning naming them; a bad date cell
    in a known workbook fails the job. Returns the table as written.
    """
    sheets = read_table(spark, data_dir, "draw_sheets")
    D.warn_unknown(sheets)
    path = table_path(spark, "draw_series", new_run_id())
    D.parse_sheet_rows(sheets).write.mode("error").partitionBy("game_name").parquet(path)
    written = spark.read.parquet(path)
    return written.select(*D.SERIES_COLUMNS)


def ingest_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a folder of ``.xlsx`` draw-sales workbooks as ``ingest_draw_workbooks`` does the cells table."""
    from ticketlake.sources.workbooks import read_workbook_cells

    sheets = read_workbook_cells(spark, folder).persist()
    D.warn_unknown(sheets)
    path = table_path(spark, "draw_series", new_run_id())
    D.parse_sheet_rows(sheets).write.mode("error").partitionBy("game_name").parquet(path)
    return spark.read.parquet(path).select(*D.SERIES_COLUMNS)


_GAME_CASE = "CASE file_name " + " ".join(f"WHEN '{f}' THEN '{g}'" for f, g in GAME_FILES.items()) + " END"
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUM = (
    "CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({s} AS DOUBLE) END"
)

SERIES_SQL = f"""
WITH series AS (
  SELECT * FROM (
    SELECT file_name, sheet_row, {_GAME_CASE} AS game_name,
      CASE WHEN regexp_full_match({_STRIP.format(c='jackpot_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN TRY_CAST({_STRIP.format(c='jackpot_date')} AS DATE) END AS draw_date,
      {_NUM.format(s=_STRIP.format(c='draw_sales'))} AS draw_sales,
      {_NUM.format(s=_STRIP.format(c='jackpot'))} AS jackpot_amount
    FROM draw_sheets
  ) WHERE game_name IS NOT NULL AND draw_date IS NOT NULL AND draw_sales IS NOT NULL
)
"""

INGEST_DRAW_WORKBOOKS_SQL = SERIES_SQL + "SELECT file_name, sheet_row, game_name, draw_date, draw_sales, jackpot_amount FROM series"


def select_game_series(spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME) -> DataFrame:
    """One game's clean draw series; an unknown game fails, listing the valid names."""
    if game not in KNOWN_GAMES:
        raise ValueError(f"unknown game {game!r}; valid games are: {', '.join(KNOWN_GAMES)}")
    return draw_series(spark, data_dir).where(F.col("game_name") == F.lit(game)).select(*D.SERIES_COLUMNS)


SELECT_GAME_SERIES_SQL = INGEST_DRAW_WORKBOOKS_SQL + " WHERE game_name = 'Powerball'"


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw count and first and last draw date of each game."""
    return draw_series(spark, data_dir).groupBy("game_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("draw_date").alias("first_date"), F.max("draw_date").alias("last_date")
    )


SERIES_COVERAGE_SQL = SERIES_SQL + """
SELECT game_name, COUNT(*) AS n_rows, MIN(draw_date) AS first_date, MAX(draw_date) AS last_date
FROM series GROUP BY game_name
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, fiscal-year and weekday indicators of every draw."""
    s = draw_series(spark, data_dir)
    return s.withColumns(D.calendar_columns()).select("game_name", "sheet_row", "draw_date", *D.CALENDAR_FEATURES)


_CAL_SQL = """
  CAST(isodow(draw_date) = 2 AS DOUBLE) AS dow_1, CAST(isodow(draw_date) = 3 AS DOUBLE) AS dow_2,
  CAST(isodow(draw_date) = 4 AS DOUBLE) AS dow_3, CAST(isodow(draw_date) = 5 AS DOUBLE) AS dow_4,
  CAST(isodow(draw_date) = 6 AS DOUBLE) AS dow_5, CAST(isodow(draw_date) = 7 AS DOUBLE) AS dow_6,
  CAST(month(draw_date) AS DOUBLE) AS month, CAST(quarter(draw_date) AS DOUBLE) AS quarter,
  CAST(year(draw_date) + CASE WHEN month(draw_date) >= 7 THEN 1 ELSE 0 END AS DOUBLE) AS fiscal_year,
  CAST(weekofyear(draw_date) AS DOUBLE) AS week_of_year, CAST(isodow(draw_date) >= 6 AS DOUBLE) AS is_weekend
"""

CALENDAR_FEATURES_SQL = SERIES_SQL + f"SELECT game_name, sheet_row, draw_date, {_CAL_SQL} FROM series"


def jackpot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game jackpot response, growth, large-jackpot and draw-day features."""
    out = draw_series(spark, data_dir)
    for batch in D.jackpot_columns([D.SERIES]):
        out = out.withColumns(batch)
    return out.select("game_name", "sheet_row", "draw_date", *D.JACKPOT_FEATURES)


_PARAMS_SQL = """
params(game_name, e, days, prior) AS (VALUES
  ('Fantasy 5', 1.0, [0, 1, 2, 3, 4, 5], false), ('Mega Millions', 1.66, [1, 4], true),
  ('Powerball', 1.61, [0, 2, 5], false), ('The Pick', 0.88, [2, 5], false),
  ('Triple Twist', 0.33, [0, 1, 2, 3, 4, 5], false)),
jp AS (
  SELECT s.*, p.e, p.days, p.prior,
    LAG(jackpot_amount) OVER w AS prev_j,
    quantile_cont(jackpot_amount, 0.9) OVER (PARTITION BY game_name) AS q90,
    CASE WHEN jackpot_amount IS NOT NULL THEN pow(GREATEST(jackpot_amount, 0), p.e) END AS jackpot_power
  FROM series s JOIN params p USING (game_name)
  WINDOW w AS (PARTITION BY game_name ORDER BY draw_date, sheet_row)
),
jf AS (
  SELECT *, CAST(list_contains(days, isodow(draw_date) - 1) AS DOUBLE) AS is_draw_day,
    COALESCE(CASE WHEN jackpot_amount IS NOT NULL AND prev_j IS NOT NULL
                  THEN pow(GREATEST(jackpot_amount - prev_j, 0), e) END, 0.0) AS jackpot_growth_power,
    CASE WHEN jackpot_amount >= q90 THEN 1.0 ELSE 0.0 END AS is_large_jackpot,
    CASE WHEN prior THEN COALESCE(LAG(jackpot_power) OVER (PARTITION BY game_name ORDER BY draw_date, sheet_row), 0.0)
         ELSE 0.0 END AS prior_jackpot_power
  FROM jp
)
"""

JACKPOT_FEATURES_SQL = (
    SERIES_SQL.rstrip()
    + ",\n"
    + _PARAMS_SQL
    + """
SELECT game_name, sheet_row, draw_date, is_draw_day, jackpot_power, jackpot_growth_power, is_large_jackpot,
       prior_jackpot_power FROM jf
"""
)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lags, trailing means and trend by draw row."""
    out = draw_series(spark, data_dir)
    for batch in D.lag_columns([D.SERIES]):
        out = out.withColumns(batch)
    return out.select("game_name", "sheet_row", "draw_date", *D.LAG_FEATURES)


_LAG_SQL = """
  LAG(draw_sales, 1) OVER w AS sales_lag_1, LAG(draw_sales, 2) OVER w AS sales_lag_2,
  LAG(draw_sales, 3) OVER w AS sales_lag_3, LAG(draw_sales, 7) OVER w AS sales_lag_7,
  LAG(draw_sales, 14) OVER w AS sales_lag_14,
  CASE WHEN COUNT(draw_sales) OVER r3 = 3 THEN AVG(draw_sales) OVER r3 END AS sales_roll_3,
  CASE WHEN COUNT(draw_sales) OVER r7 = 7 THEN AVG(draw_sales) OVER r7 END AS sales_roll_7,
  CASE WHEN COUNT(draw_sales) OVER r14 = 14 THEN AVG(draw_sales) OVER r14 END AS sales_roll_14,
  (CASE WHEN COUNT(draw_sales) OVER r7 = 7 THEN AVG(draw_sales) OVER r7 END)
    - (CASE WHEN COUNT(draw_sales) OVER r14 = 14 THEN AVG(draw_sales) OVER r14 END) AS sales_trend
"""
_LAG_WINDOWS = """
WINDOW w AS (PARTITION BY game_name ORDER BY draw_date, sheet_row),
  r3 AS (PARTITION BY game_name ORDER BY draw_date, sheet_row ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  r7 AS (PARTITION BY game_name ORDER BY draw_date, sheet_row ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  r14 AS (PARTITION BY game_name ORDER BY draw_date, sheet_row ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
"""

LAG_ROLLING_FEATURES_SQL = SERIES_SQL + f"SELECT game_name, sheet_row, draw_date, {_LAG_SQL} FROM series {_LAG_WINDOWS}"


def draw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 25-feature draw table the forecasters train on."""
    feats = D.draw_features(draw_series(spark, data_dir))
    return feats.select("game_name", "sheet_row", "draw_date", "draw_sales", *D.DRAW_FEATURES)


DRAW_FEATURES_SQL = (
    SERIES_SQL.rstrip()
    + ",\n"
    + _PARAMS_SQL
    + f"""
SELECT game_name, sheet_row, draw_date, draw_sales, {_CAL_SQL},
  is_draw_day, jackpot_power, jackpot_growth_power, is_large_jackpot, prior_jackpot_power, {_LAG_SQL}
FROM jf {_LAG_WINDOWS}
"""
)


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw rows whose 25 features are all present."""
    feats = D.complete_rows(D.draw_features(draw_series(spark, data_dir)))
    return feats.select("game_name", "sheet_row", "draw_date", "draw_sales", "jackpot_power", "sales_lag_14", "sales_roll_14")


COMPLETE_FEATURE_ROWS_SQL = (
    "SELECT game_name, sheet_row, draw_date, draw_sales, jackpot_power, sales_lag_14, sales_roll_14 FROM ("
    + DRAW_FEATURES_SQL
    + ") WHERE COLUMNS(* EXCLUDE (game_name, sheet_row, draw_date, draw_sales)) IS NOT NULL"
)


def holdout_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's draws split into training and a final 90-day test period."""
    return D.holdout_by_days(draw_series(spark, data_dir)).select("game_name", "sheet_row", "draw_date", "split")


HOLDOUT_BY_DAYS_SQL = SERIES_SQL + """
SELECT game_name, sheet_row, draw_date,
  CASE WHEN draw_date <= MAX(draw_date) OVER (PARTITION BY game_name) - INTERVAL 90 DAY THEN 'train' ELSE 'test' END
    AS split
FROM series
"""


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds per game with 30-row test windows."""
    folds = D.expanding_folds(draw_series(spark, data_dir))
    return folds.select("game_name", "fold", "sheet_row", "draw_date", "role")


EXPANDING_FOLDS_SQL = SERIES_SQL + """,
num AS (
  SELECT *, row_number() OVER (PARTITION BY game_name ORDER BY draw_date, sheet_row) - 1 AS r,
         COUNT(*) OVER (PARTITION BY game_name) AS n FROM series
),
f AS (
  SELECT num.*, CAST(i AS INTEGER) AS fold, (n // 6) * i AS st FROM num, range(1, 6) t(i)
)
SELECT game_name, fold, sheet_row, draw_date,
       CASE WHEN r < st THEN 'train' ELSE 'test' END AS role
FROM f WHERE st < n AND r < LEAST(st + 30, n)
"""


def holdout_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    split = D.holdout_by_days(draw_series(spark, data_dir))
    return split.withColumnRenamed("split", "role")


def warmup_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period features of the 90-day holdout, warmed up by the last 14 training rows."""
    feats = D.warmup_features(holdout_frames(spark, data_dir), [D.SERIES])
    return feats.select(
        "game_name", "sheet_row", "draw_date", "draw_sales", "is_large_jackpot", "jackpot_growth_power",
        "sales_lag_1", "sales_lag_14", "sales_roll_14", "sales_trend",
    )


WARMUP_CONTEXT_SQL = (
    SERIES_SQL.rstrip()
    + """,
split AS (
  SELECT *, CASE WHEN draw_date <= MAX(draw_date) OVER (PARTITION BY game_name) - INTERVAL 90 DAY
                 THEN 'train' ELSE 'test' END AS role
  FROM series
),
ctx AS (
  SELECT * FROM split WHERE role = 'train'
  QUALIFY row_number() OVER (PARTITION BY game_name ORDER BY draw_date DESC, sheet_row DESC) <= 14
),
frame AS (SELECT * FROM ctx UNION ALL SELECT * FROM split WHERE role = 'test'),
"""
    + _PARAMS_SQL.replace("FROM series s JOIN params p", "FROM frame s JOIN params p")
    + f"""
SELECT game_name, sheet_row, draw_date, draw_sales, is_large_jackpot, jackpot_growth_power,
       sales_lag_1, sales_lag_14, sales_roll_14, sales_trend
FROM (SELECT *, {_LAG_SQL} FROM jf {_LAG_WINDOWS}) WHERE role = 'test'
"""
)


def last_n_per_series(spark: SparkSession, data_dir: str, n: int = HISTORY_ROWS) -> DataFrame:
    """The latest ``n`` draws of each game."""
    out = D.last_n(draw_series(spark, data_dir), n)
    return out.select("game_name", "recency_rank", "sheet_row", "draw_date", "draw_sales", "jackpot_amount")


LAST_N_PER_SERIES_SQL = SERIES_SQL + """
SELECT * FROM (
  SELECT game_name,
    CAST(row_number() OVER (PARTITION BY game_name ORDER BY draw_date DESC, sheet_row DESC) AS INTEGER) AS recency_rank,
    sheet_row, draw_date, draw_sales, jackpot_amount
  FROM series
) WHERE recency_rank <= 30
"""


def _rejects(spark: SparkSession, checked: DataFrame, name: str) -> None:
    checked.where(~F.col("is_valid")).write.mode("error").parquet(table_path(spark, f"rejects/{name}", new_run_id()))


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if forecast requests with defaults applied and violations listed; rejects are written."""
    checked = RQ.validate_forecast_requests(read_table(spark, data_dir, "forecast_requests"))
    _rejects(spark, checked, "forecast_requests")
    return checked


_KNOWN = ", ".join(f"'{g}'" for g in KNOWN_GAMES)

_FORECAST_CHECKS = f"""
r AS (
  SELECT request_id, game_name, CAST(COALESCE(horizon_days, 7) AS INTEGER) AS horizon_days,
         COALESCE(jackpot_amount, 0.0) AS jackpot_amount FROM forecast_requests
), v AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN game_name IS NULL THEN 'missing_game' END,
      CASE WHEN game_name IS NOT NULL AND game_name NOT IN ({_KNOWN}) THEN 'unknown_game' END,
      CASE WHEN horizon_days < 1 OR horizon_days > 30 THEN 'horizon_days_out_of_range' END,
      CASE WHEN jackpot_amount < 0 THEN 'negative_jackpot' END], lambda x: x IS NOT NULL)) AS violations
  FROM r
)
"""

VALIDATE_FORECAST_REQUESTS_SQL = "WITH " + _FORECAST_CHECKS + "SELECT *, len(violations) = 0 AS is_valid FROM v"


def valid_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = RQ.validate_forecast_requests(read_table(spark, data_dir, "forecast_requests"))
    return checked.where("is_valid")


def future_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The future calendar days each valid what-if request asks for."""
    valid = valid_forecast_requests(spark, data_dir)
    last = draw_series(spark, data_dir).groupBy("game_name").agg(F.max("draw_date").alias("_last"))
    joined = valid.join(F.broadcast(last), "game_name")
    steps = joined.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("horizon_days"))))
    return steps.select(
        "request_id",
        F.col("step").cast("int").alias("step"),
        "game_name",
        F.date_add("_last", F.col("step")).alias("draw_date"),
        F.lit(0.0).alias("draw_sales"),
        "jackpot_amount",
    )


FUTURE_DAYS_SQL = SERIES_SQL.rstrip() + ",\n" + _FORECAST_CHECKS + """,
last AS (SELECT game_name, MAX(draw_date) AS d FROM series GROUP BY game_name)
SELECT request_id, CAST(s AS INTEGER) AS step, game_name, CAST(d + CAST(s AS INTEGER) AS DATE) AS draw_date,
       0.0 AS draw_sales, jackpot_amount
FROM v JOIN last USING (game_name), range(1, 31) t(s)
WHERE len(violations) = 0 AND s <= horizon_days
"""


def validate_allocation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation requests with defaults applied and violations listed; rejects are written."""
    checked = RQ.validate_allocation_requests(read_table(spark, data_dir, "allocation_requests"))
    _rejects(spark, checked, "allocation_requests")
    return checked


VALIDATE_ALLOCATION_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, CAST(COALESCE(horizon_weeks, 1) AS INTEGER) AS horizon_weeks,
         CAST(COALESCE(top_n, 20) AS INTEGER) AS top_n FROM allocation_requests
), v AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN horizon_weeks < 1 OR horizon_weeks > 8 THEN 'horizon_weeks_out_of_range' END,
      CASE WHEN top_n < 1 OR top_n > 3000 THEN 'top_n_out_of_range' END], lambda x: x IS NOT NULL)) AS violations
  FROM r
)
SELECT *, len(violations) = 0 AS is_valid FROM v
"""


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted retailer profiles with their rule violations; rejects are written."""
    checked = RQ.validate_score_requests(read_table(spark, data_dir, "score_requests"))
    _rejects(spark, checked, "score_requests")
    return checked.select("request_id", "location_id", "violations", "is_valid")


def _score_checks_sql() -> str:
    from ticketlake.operators.profiles import RETAILER_FEATURES

    parts = ["CASE WHEN location_id IS NULL THEN 'missing_location_id' END"]
    for f in RETAILER_FEATURES:
        parts.append(f"CASE WHEN {f} IS NULL THEN 'missing_{f}' END")
        parts.append(f"CASE WHEN {f} < 0 THEN 'negative_{f}' END")
        if f in RQ.RATIO_FEATURES:
            parts.append(f"CASE WHEN {f} > 1 THEN '{f}_above_1' END")
    parts.append("CASE WHEN avg_claim_hour > 23 THEN 'avg_claim_hour_above_23' END")
    return ",\n      ".join(parts)


VALIDATE_SCORE_REQUESTS_SQL = f"""
WITH v AS (
  SELECT request_id, location_id, list_sort(list_filter([
      {_score_checks_sql()}], lambda x: x IS NOT NULL)) AS violations
  FROM score_requests
)
SELECT *, len(violations) = 0 AS is_valid FROM v
"""


def fit_jackpot_exponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's response to its jackpot: sales = scale * jackpot ** exponent, by regression of the logarithms."""
    x, y = F.log("jackpot_amount"), F.log("draw_sales")
    fits = (
        draw_series(spark, data_dir)
        .where((F.col("draw_sales") > 0) & (F.col("jackpot_amount") > 0))
        .select("game_name", x.alias("x"), y.alias("y"))
        .groupBy("game_name")
        .agg(
            F.count(F.lit(1)).alias("n_draws"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("cut"),
            F.corr("y", "x").alias("r"), (F.min("x") < F.max("x")).alias("varied"), (F.min("y") < F.max("y")).alias("moved"),
        )
    )
    return fits.select(
        "game_name", "n_draws",
        F.when(F.col("varied"), F.col("slope")).alias("exponent"),
        F.when(F.col("varied"), F.exp("cut")).alias("scale"),
        F.when(F.col("varied") & F.col("moved"), F.col("r") * F.col("r")).alias("r_squared"),
    )


FIT_JACKPOT_EXPONENTS_SQL = SERIES_SQL + """
, logs AS (SELECT game_name, ln(jackpot_amount) AS x, ln(draw_sales) AS y FROM series WHERE draw_sales > 0 AND jackpot_amount > 0)
SELECT game_name, COUNT(*) AS n_draws,
       CASE WHEN MIN(x) < MAX(x) THEN regr_slope(y, x) END AS exponent,
       CASE WHEN MIN(x) < MAX(x) THEN exp(regr_intercept(y, x)) END AS scale,
       CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM logs GROUP BY game_name
"""
