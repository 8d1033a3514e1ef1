"""Inventory allocation jobs over the location x week sales panel.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables.
The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(used by the tests as an independent check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import panel as P
from ticketlake.sources.tables import location_sales

TEST_WEEKS = 52
TOP_N = 20
HORIZON = 8


class PanelContext:
    """The panel with its week index, shared by the allocation jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = location_sales(spark, data_dir)
        self.weeks = P.week_dimension(self.raw)
        self.panel = P.with_week_index(self.raw, self.weeks)
        self.system = P.system_series(self.raw, self.weeks)
        self.last_week = P.max_week(self.weeks)


def week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed fiscal weeks numbered in time order."""
    ctx = PanelContext(spark, data_dir)
    return ctx.weeks.select(P.YEAR, P.WEEK, "week_index")


WEEK_INDEX_SQL = """
SELECT fiscal_year, fiscal_week,
       CAST(row_number() OVER (ORDER BY fiscal_year, fiscal_week) - 1 AS INTEGER) AS week_index
FROM (SELECT DISTINCT fiscal_year, fiscal_week FROM location_weekly_sales)
"""

_PANEL_SQL = """
WITH weeks AS ({weeks}),
panel AS (
  SELECT s.location_id, s.fiscal_year, s.fiscal_week, w.week_index,
         CASE WHEN isnan(s.weekly_sale_amount) THEN NULL ELSE s.weekly_sale_amount END AS weekly_sale_amount
  FROM location_weekly_sales s JOIN weeks w USING (fiscal_year, fiscal_week)
),
system AS (
  SELECT fiscal_year, fiscal_week, week_index, COALESCE(SUM(weekly_sale_amount), 0.0) AS system_sales
  FROM panel GROUP BY ALL
)
""".format(weeks=WEEK_INDEX_SQL)


def system_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weekly sales over all locations, one row per observed week."""
    return PanelContext(spark, data_dir).system


SYSTEM_SERIES_SQL = _PANEL_SQL + "SELECT fiscal_year, fiscal_week, week_index, system_sales FROM system"


def holdout_by_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed weeks labelled train, with the final 52 weeks as test."""
    return P.holdout_by_weeks(PanelContext(spark, data_dir).weeks, TEST_WEEKS)


HOLDOUT_BY_WEEKS_SQL = """
WITH w AS ({weeks})
SELECT week_index, fiscal_year, fiscal_week,
       CASE WHEN week_index <= (SELECT MAX(week_index) FROM w) - 52 THEN 'train' ELSE 'test' END AS split
FROM w
""".format(weeks=WEEK_INDEX_SQL)


def rolling_location_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location-week's trailing 13-row mean as a share of the week's total of such means."""
    return P.rolling_location_shares(PanelContext(spark, data_dir).panel)


ROLLING_LOCATION_SHARES_SQL = _PANEL_SQL + """,
rolled AS (
  SELECT *, AVG(weekly_sale_amount) OVER (PARTITION BY location_id ORDER BY week_index
            ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS loc_roll
  FROM panel
)
SELECT location_id, fiscal_year, fiscal_week, week_index, weekly_sale_amount, loc_roll,
       COALESCE(loc_roll / NULLIF(SUM(loc_roll) OVER (PARTITION BY week_index), 0), 0.0) AS share
FROM rolled
"""


def naive_location_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location-week forecast by the location's own trailing 13-row mean."""
    return P.naive_location_forecast(PanelContext(spark, data_dir).panel)


NAIVE_LOCATION_FORECAST_SQL = _PANEL_SQL + """
SELECT location_id, fiscal_year, fiscal_week, week_index, weekly_sale_amount,
       AVG(weekly_sale_amount) OVER (PARTITION BY location_id ORDER BY week_index
            ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS naive_forecast
FROM panel
"""


def current_location_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's share of next week's sales from its mean over the latest 13 weeks."""
    ctx = PanelContext(spark, data_dir)
    return P.current_location_shares(ctx.panel, P.DEFAULT_WINDOW, ctx.last_week)


CURRENT_LOCATION_SHARES_SQL = _PANEL_SQL + """,
means AS (
  SELECT location_id, AVG(weekly_sale_amount) AS mean_recent FROM panel
  WHERE week_index > (SELECT MAX(week_index) FROM panel) - 13
  GROUP BY location_id HAVING AVG(weekly_sale_amount) IS NOT NULL
)
SELECT location_id, mean_recent, mean_recent / SUM(mean_recent) OVER () AS share FROM means
"""


def future_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal keys of the eight weeks after the last observed week."""
    return P.future_weeks(PanelContext(spark, data_dir).weeks, HORIZON)


FUTURE_WEEKS_SQL = """
WITH w AS ({weeks}),
last AS (SELECT week_index, fiscal_year, LEAST(fiscal_week, 52) AS fw FROM w ORDER BY week_index DESC LIMIT 1)
SELECT CAST(s AS INTEGER) AS step, CAST(week_index + s AS INTEGER) AS week_index,
       CAST(fiscal_year + (fw + s - 1) // 52 AS INTEGER) AS fiscal_year,
       CAST((fw + s - 1) % 52 + 1 AS INTEGER) AS fiscal_week
FROM last, range(1, 9) t(s)
""".format(weeks=WEEK_INDEX_SQL)


def next_week_par_levels(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Top locations by next week's par level under a trailing-mean system forecast."""
    ctx = PanelContext(spark, data_dir)
    shares = P.current_location_shares(ctx.panel, P.DEFAULT_WINDOW, ctx.last_week)
    forecast = P.latest_system_mean(ctx.system, P.DEFAULT_WINDOW)
    return P.par_levels(shares, forecast, top_n)


NEXT_WEEK_PAR_LEVELS_SQL = CURRENT_LOCATION_SHARES_SQL.replace(
    "SELECT location_id, mean_recent, mean_recent / SUM(mean_recent) OVER () AS share FROM means",
    """, shares AS (SELECT location_id, mean_recent / SUM(mean_recent) OVER () AS share FROM means),
fc AS (SELECT AVG(system_sales) AS f FROM system WHERE week_index > (SELECT MAX(week_index) FROM system) - 13),
priced AS (SELECT location_id, share, share * f AS predicted_sales, share * f * 1.10 AS par_level FROM shares, fc)
SELECT CAST(row_number() OVER (ORDER BY par_level DESC, location_id) AS INTEGER) AS rank, location_id,
       ROUND(share, 6) AS share, ROUND(predicted_sales, 2) AS predicted_sales, ROUND(par_level, 2) AS par_level
FROM priced QUALIFY rank <= 20""",
)


def _naive_allocation(ctx: PanelContext) -> DataFrame:
    split = P.holdout_by_weeks(ctx.weeks, TEST_WEEKS)
    test_weeks = split.where(F.col("split") == "test").select("week_index")
    forecast = P.trailing_system_mean(ctx.system).join(test_weeks, "week_index")
    shares = P.rolling_location_shares(ctx.panel)
    return P.allocate(shares, forecast), forecast


def allocate_naive_system_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-mean system forecast of each test week split down to locations by rolling shares."""
    alloc, _ = _naive_allocation(PanelContext(spark, data_dir))
    return alloc.select(P.LOC, "week_index", "share", "predicted_system_sales", "location_forecast")


ALLOCATE_NAIVE_SYSTEM_FORECAST_SQL = _PANEL_SQL + """,
rolled AS (
  SELECT *, AVG(weekly_sale_amount) OVER (PARTITION BY location_id ORDER BY week_index
            ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS loc_roll
  FROM panel
),
shares AS (
  SELECT *, COALESCE(loc_roll / NULLIF(SUM(loc_roll) OVER (PARTITION BY week_index), 0), 0.0) AS share FROM rolled
),
fc AS (
  SELECT week_index, AVG(system_sales) OVER (ORDER BY week_index ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
         AS predicted_system_sales FROM system
)
SELECT location_id, week_index, share, predicted_system_sales, share * predicted_system_sales AS location_forecast
FROM shares JOIN fc USING (week_index)
WHERE week_index > (SELECT MAX(week_index) FROM system) - 52
"""


def naive_total_stockout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out rates of share-based and naive par levels at equal budget (trailing-mean total)."""
    ctx = PanelContext(spark, data_dir)
    split = P.holdout_by_weeks(ctx.weeks, TEST_WEEKS)
    test_weeks = split.where(F.col("split") == "test").select("week_index")
    weekly = P.trailing_system_mean(ctx.system).join(test_weeks, "week_index")
    rows = P.backtest_rows(ctx.panel, weekly)
    return P.equal_budget_backtest(rows, weekly, TEST_WEEKS)


NAIVE_TOTAL_STOCKOUT_BACKTEST_SQL = ALLOCATE_NAIVE_SYSTEM_FORECAST_SQL.replace(
    "SELECT location_id, week_index, share, predicted_system_sales, share * predicted_system_sales AS location_forecast\nFROM shares JOIN fc USING (week_index)\nWHERE week_index > (SELECT MAX(week_index) FROM system) - 52\n",
    """, t AS (
  SELECT weekly_sale_amount AS actual, share * predicted_system_sales AS ml, loc_roll AS naive
  FROM shares JOIN fc USING (week_index)
  WHERE week_index > (SELECT MAX(week_index) FROM system) - 52
    AND share * predicted_system_sales IS NOT NULL AND loc_roll IS NOT NULL
),
tot AS (SELECT COUNT(*) AS n, 1.10 * COALESCE(SUM(actual), 0) AS budget, SUM(ml) AS s_ml, SUM(naive) AS s_naive FROM t),
sc AS (SELECT n, budget, budget / s_ml AS ml_scale, budget / s_naive AS naive_scale FROM tot),
rates AS (
  SELECT AVG(CASE WHEN actual > ml * ml_scale THEN 1.0 ELSE 0.0 END) AS ml_rate,
         AVG(CASE WHEN actual > naive * naive_scale THEN 1.0 ELSE 0.0 END) AS naive_rate
  FROM t, sc
),
mape AS (
  SELECT AVG(ABS(system_sales - predicted_system_sales) / GREATEST(ABS(system_sales), 2.220446049250313e-16)) AS m
  FROM system JOIN fc USING (week_index) WHERE week_index > (SELECT MAX(week_index) FROM system) - 52
)
SELECT CAST(n AS BIGINT) AS n_location_weeks, CAST(52 AS INTEGER) AS test_weeks, ROUND(budget, 2) AS total_budget,
       ROUND(naive_rate, 4) AS naive_stock_out_rate, ROUND(ml_rate, 4) AS ml_stock_out_rate,
       ROUND(CASE WHEN naive_rate > 0 THEN 100 * (naive_rate - ml_rate) / naive_rate ELSE 0 END, 2)
         AS stock_out_reduction_pct,
       ROUND(ml_scale, 4) AS ml_scale_factor, ROUND(naive_scale, 4) AS naive_scale_factor,
       ROUND(m, 4) AS system_mape
FROM sc, rates, mape
""",
)


def system_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 weekly features of the system demand forecaster."""
    return P.system_features(PanelContext(spark, data_dir).system)


SYSTEM_FEATURES_SQL = _PANEL_SQL + """
SELECT week_index, fiscal_year, fiscal_week, system_sales,
  sin(2 * pi() * fiscal_week / 52) AS week_sin, cos(2 * pi() * fiscal_week / 52) AS week_cos,
  CAST(LEAST((fiscal_week - 1) // 13 + 1, 4) AS DOUBLE) AS fiscal_quarter,
  LAG(system_sales, 1) OVER w AS sales_lag_1, LAG(system_sales, 2) OVER w AS sales_lag_2,
  LAG(system_sales, 4) OVER w AS sales_lag_4, LAG(system_sales, 8) OVER w AS sales_lag_8,
  LAG(system_sales, 13) OVER w AS sales_lag_13,
  CASE WHEN COUNT(system_sales) OVER r4 = 4 THEN AVG(system_sales) OVER r4 END AS sales_roll_4,
  CASE WHEN COUNT(system_sales) OVER r8 = 8 THEN AVG(system_sales) OVER r8 END AS sales_roll_8,
  CASE WHEN COUNT(system_sales) OVER r13 = 13 THEN AVG(system_sales) OVER r13 END AS sales_roll_13,
  (CASE WHEN COUNT(system_sales) OVER r4 = 4 THEN AVG(system_sales) OVER r4 END)
  - (CASE WHEN COUNT(system_sales) OVER r13 = 13 THEN AVG(system_sales) OVER r13 END) AS sales_trend
FROM system
WINDOW w AS (ORDER BY week_index),
       r4 AS (ORDER BY week_index ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       r8 AS (ORDER BY week_index ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
       r13 AS (ORDER BY week_index ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
"""


def recursive_naive_system_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Eight weeks of system sales, each the trailing 13-week mean with predictions fed back.

    The recursion only needs the latest 13 weekly totals, which are carried as
    a state array; the loop unrolls into ``horizon`` column expressions.
    """
    ctx = PanelContext(spark, data_dir)
    window = P.DEFAULT_WINDOW
    tail = ctx.system.where(F.col("week_index") > F.lit(ctx.last_week - window))
    state = tail.agg(F.array_sort(F.collect_list(F.struct("week_index", "system_sales"))).alias("s"))
    hist = F.transform(F.col("s"), lambda x: x["system_sales"])

    def step(acc, _):
        last = F.slice(acc, F.greatest(F.size(acc) - (window - 1), F.lit(1)), window)
        mean = F.aggregate(last, F.lit(0.0), lambda a, x: a + x) / F.size(last)
        return F.concat(acc, F.array(mean))

    grown = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), hist, step)
    preds = F.slice(grown, F.size(hist) + 1, horizon)
    forecasts = state.select(F.posexplode(preds).alias("pos", "predicted_system_sales"))
    forecasts = forecasts.select((F.col("pos") + 1).cast("int").alias("step"), "predicted_system_sales")
    keys = P.future_weeks(ctx.weeks, horizon)
    return keys.join(forecasts, "step").select("step", "week_index", P.YEAR, P.WEEK, "predicted_system_sales")
