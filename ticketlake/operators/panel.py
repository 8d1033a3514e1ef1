"""Location x week panel: week index, system totals, shares and allocation.

The panel is long (one row per location-week). Windows are partitioned by
location, so each location's history is sorted within one task; every
per-week quantity is aggregated map-side into a table with one row per
calendar week, whose size is bounded by the calendar rather than by the data,
and is broadcast back after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import MACHINE_EPSILON, TWO_PI, round_money, safe_div
from ticketlake.session import bounded_broadcast, scalar

YEAR, WEEK, LOC, AMOUNT = "fiscal_year", "fiscal_week", "location_id", "weekly_sale_amount"
# A week table beyond this many rows (about 190 years of weeks) is not broadcast.
MAX_WEEKS = 10_000
DEFAULT_WINDOW = 13
BUDGET_MULTIPLIER = 1.10
SAFETY_FACTOR = 1.10


def week_index(panel: DataFrame) -> DataFrame:
    """Number the distinct observed (fiscal_year, fiscal_week) pairs 0, 1, ... in time order.

    The distinct pairs are few (one per calendar week), so the ordering window
    over them is cheap; absent weeks get no number, so gaps collapse.
    """
    weeks = panel.select(YEAR, WEEK).distinct()
    w = Window.orderBy(YEAR, WEEK)
    return weeks.withColumn("week_index", (F.row_number().over(w) - 1).cast("int"))


def week_dimension(panel: DataFrame) -> DataFrame:
    """The week index as a checked broadcast dimension."""
    return bounded_broadcast(week_index(panel), MAX_WEEKS, "weeks")


def with_week_index(panel: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    weeks = week_dimension(panel) if weeks is None else weeks
    return panel.join(weeks, [YEAR, WEEK], "left")


def system_series(panel: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Total sales per observed week; nulls ignored, an all-null week sums to 0."""
    weeks = week_dimension(panel) if weeks is None else weeks
    totals = panel.groupBy(YEAR, WEEK).agg(F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("system_sales"))
    return totals.join(weeks, [YEAR, WEEK]).select(YEAR, WEEK, "week_index", "system_sales")


def max_week(weeks: DataFrame) -> int:
    return scalar(weeks.agg(F.max("week_index")))


def holdout_by_weeks(weeks: DataFrame, test_weeks: int = 52) -> DataFrame:
    """Label each observed week 'train' or 'test'; the last ``test_weeks`` are test."""
    m = max_week(weeks)
    split = F.when(F.col("week_index") <= F.lit(m - test_weeks), "train").otherwise("test")
    return weeks.select("week_index", YEAR, WEEK, split.alias("split"))


def future_weeks(weeks: DataFrame, h: int = 8) -> DataFrame:
    """Fiscal keys of the ``h`` weeks after the last observed one.

    Weeks wrap after 52; a last week numbered 53 is treated as 52 so that the
    following week is week 1 of the next year.
    """
    last = weeks.orderBy(F.col("week_index").desc()).limit(1)
    fw = F.least(F.col(WEEK), F.lit(52))
    steps = last.select(
        "week_index", YEAR, fw.alias("fw"), F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step")
    )
    k = F.col("fw") + F.col("step") - 1
    return steps.select(
        F.col("step").cast("int").alias("step"),
        (F.col("week_index") + F.col("step")).cast("int").alias("week_index"),
        (F.col(YEAR) + F.floor(k / 52)).cast("int").alias(YEAR),
        (F.pmod(k, F.lit(52)) + 1).cast("int").alias(WEEK),
    )


def _trailing(order_col: str, partition: list[str], n: int):
    w = Window.orderBy(order_col) if not partition else Window.partitionBy(*partition).orderBy(order_col)
    return w.rowsBetween(-n, -1)


def trailing_location_mean(panel_idx: DataFrame, window: int = DEFAULT_WINDOW, name: str = "loc_roll") -> DataFrame:
    """Mean of the non-null amounts in the up to ``window`` rows before each row of a location."""
    w = _trailing("week_index", [LOC], window)
    return panel_idx.withColumn(name, F.avg(AMOUNT).over(w))


def rolling_location_shares(panel_idx: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Each location-week's trailing mean as a share of that week's summed trailing means."""
    rolled = trailing_location_mean(panel_idx, window)
    week_tot = rolled.groupBy("week_index").agg(F.sum("loc_roll").alias("_week_roll"))
    week_tot = bounded_broadcast(week_tot, MAX_WEEKS, "week totals")
    out = rolled.join(week_tot, "week_index", "left")
    share = F.coalesce(safe_div("loc_roll", "_week_roll"), F.lit(0.0))
    return out.select(LOC, YEAR, WEEK, "week_index", AMOUNT, "loc_roll", share.alias("share"))


def naive_location_forecast(panel_idx: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The location's own trailing mean used directly as its forecast."""
    out = trailing_location_mean(panel_idx, window, "naive_forecast")
    return out.select(LOC, YEAR, WEEK, "week_index", AMOUNT, "naive_forecast")


def current_location_shares(panel_idx: DataFrame, window: int = DEFAULT_WINDOW, m: int | None = None) -> DataFrame:
    """Each location's mean over the latest ``window`` observed weeks, normalised to sum to 1."""
    if m is None:
        m = scalar(panel_idx.agg(F.max("week_index")))
    recent = panel_idx.where(F.col("week_index") > F.lit(m - window))
    means = recent.groupBy(LOC).agg(F.avg(AMOUNT).alias("mean_recent")).where(F.col("mean_recent").isNotNull())
    means = means.persist()
    total = scalar(means.agg(F.sum("mean_recent")))
    return means.select(LOC, "mean_recent", (F.col("mean_recent") / F.lit(total)).alias("share"))


def shares_by_origin(panel_idx: DataFrame, first: int, last: int, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(location_id, origin, share): the current shares as they stood after each week from ``first`` to ``last``.

    Every week's sums of a location are handed on to the ``window`` origins
    that count it as recent, so no origin sees a later week.
    """
    weekly = panel_idx.where(F.col("week_index").between(first - window + 1, last)).groupBy(LOC, "week_index").agg(
        F.sum(AMOUNT).alias("s"), F.count(AMOUNT).alias("n")
    )
    week = F.col("week_index")
    origins = F.sequence(F.greatest(week, F.lit(first)), F.least(week + (window - 1), F.lit(last)))
    means = weekly.where("n > 0").select(LOC, F.explode(origins).alias("origin"), "s", "n").groupBy(LOC, "origin").agg(
        (F.sum("s") / F.sum("n")).alias("mean_recent")
    )
    totals = means.groupBy("origin").agg(F.sum("mean_recent").alias("total"))
    return means.join(totals, "origin").select(LOC, "origin", safe_div("mean_recent", "total").alias("share"))


def par_outcomes(panel_idx: DataFrame, shares: DataFrame, forecasts: DataFrame, horizon: int,
                 safety: float = SAFETY_FACTOR) -> DataFrame:
    """Stock-out and overstock rates by horizon of par levels set ``horizon_weeks`` before each week.

    ``forecasts`` holds a system forecast for every (origin, horizon_weeks).
    """
    sold = panel_idx.where(F.col(AMOUNT).isNotNull()).select(
        LOC, F.col(AMOUNT).alias("amount"), "week_index", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_weeks")
    )
    sold = sold.withColumn("origin", F.col("week_index") - F.col("horizon_weeks"))
    # One forecast for each origin and horizon, so this also drops origins outside the backtest.
    asked = sold.join(bounded_broadcast(forecasts, MAX_WEEKS, "forecasts"), ["origin", "horizon_weeks"])
    par = F.lit(safety) * F.coalesce("share", F.lit(0.0)) * F.col("predicted_system_sales")
    compared = asked.join(shares, [LOC, "origin"], "left").select("horizon_weeks", "amount", par.alias("par_level"))
    return compared.groupBy("horizon_weeks").agg(
        F.count(F.lit(1)).alias("n_location_weeks"),
        F.round(F.count_if(F.col("amount") > F.col("par_level")) / F.count(F.lit(1)), 4).alias("stock_out_rate"),
        F.round(safe_div(F.sum(F.greatest(F.col("par_level") - F.col("amount"), F.lit(0.0))), F.sum("amount")), 4).alias("overstock_rate"),
    )


def trailing_system_mean(system: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Per week, the mean system sales of the up to ``window`` weeks before it.

    The weekly series has one row per calendar week, so this window runs on a
    small table.
    """
    w = _trailing("week_index", [], window)
    return system.withColumn("predicted_system_sales", F.avg("system_sales").over(w))


def latest_system_mean(system: DataFrame, window: int = DEFAULT_WINDOW) -> float:
    m = scalar(system.agg(F.max("week_index")))
    return scalar(system.where(F.col("week_index") > F.lit(m - window)).agg(F.avg("system_sales")))


def par_levels(shares: DataFrame, forecast, top_n: int, safety: float = SAFETY_FACTOR) -> DataFrame:
    """Split a system forecast by shares and keep the ``top_n`` largest par levels.

    Ranking uses ``orderBy(...).limit`` (a distributed top-k), and the rank
    column is numbered on the at most ``top_n`` rows that remain.
    """
    f = forecast if not isinstance(forecast, (int, float)) else F.lit(float(forecast))
    priced = shares.select(LOC, "share", (F.col("share") * f).alias("predicted_sales"))
    priced = priced.withColumn("par_level", F.col("predicted_sales") * F.lit(safety))
    top = priced.orderBy(F.col("par_level").desc(), F.col(LOC).asc()).limit(int(top_n))
    w = Window.orderBy(F.col("par_level").desc(), F.col(LOC).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        LOC,
        F.round("share", 6).alias("share"),
        round_money("predicted_sales").alias("predicted_sales"),
        round_money("par_level").alias("par_level"),
    )


def allocate(shares_rows: DataFrame, weekly_forecast: DataFrame) -> DataFrame:
    """Top-down split: location_forecast = share x predicted system sales of the week."""
    wf = bounded_broadcast(weekly_forecast.select("week_index", "predicted_system_sales"), MAX_WEEKS, "forecasts")
    out = shares_rows.join(wf, "week_index")
    return out.withColumn("location_forecast", F.col("share") * F.col("predicted_system_sales"))


def equal_budget_backtest(
    rows: DataFrame,
    system_test: DataFrame,
    test_weeks: int,
    budget_multiplier: float = BUDGET_MULTIPLIER,
) -> DataFrame:
    """Stock-out rates of model and naive par levels scaled to the same budget.

    ``rows`` holds test location-weeks with ``weekly_sale_amount`` (actual),
    ``location_forecast`` (model) and ``naive_forecast``; ``system_test`` holds
    the test weeks' ``system_sales`` and ``predicted_system_sales``. Two
    aggregate passes: the totals that fix both scales, then the stock-out
    counts at those scales.
    """
    kept = rows.where(F.col("location_forecast").isNotNull() & F.col("naive_forecast").isNotNull())
    kept = kept.select(AMOUNT, "location_forecast", "naive_forecast").persist()
    tot = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("actual"),
        F.sum("location_forecast").alias("ml"),
        F.sum("naive_forecast").alias("naive"),
    ).first()
    budget = budget_multiplier * tot["actual"]
    ml_scale = budget / tot["ml"] if tot["ml"] else None
    naive_scale = budget / tot["naive"] if tot["naive"] else None
    actual = F.col(AMOUNT)
    ml_out = actual > F.col("location_forecast") * F.lit(ml_scale)
    naive_out = actual > F.col("naive_forecast") * F.lit(naive_scale)
    rates = kept.agg(
        safe_div(F.count_if(ml_out), F.count(F.lit(1))).alias("ml_rate"),
        safe_div(F.count_if(naive_out), F.count(F.lit(1))).alias("naive_rate"),
    )
    err = F.abs(F.col("system_sales") - F.col("predicted_system_sales")) / F.greatest(
        F.abs(F.col("system_sales")), F.lit(MACHINE_EPSILON)
    )
    mape = scalar(system_test.agg(F.avg(err)))
    reduction = F.when(
        F.col("naive_rate") > 0, 100.0 * (F.col("naive_rate") - F.col("ml_rate")) / F.col("naive_rate")
    ).otherwise(0.0)
    return rates.select(
        F.lit(tot["n"]).cast("bigint").alias("n_location_weeks"),
        F.lit(test_weeks).cast("int").alias("test_weeks"),
        round_money(F.lit(budget)).alias("total_budget"),
        F.round("naive_rate", 4).alias("naive_stock_out_rate"),
        F.round("ml_rate", 4).alias("ml_stock_out_rate"),
        round_money(reduction).alias("stock_out_reduction_pct"),
        F.round(F.lit(ml_scale).cast("double"), 4).alias("ml_scale_factor"),
        F.round(F.lit(naive_scale).cast("double"), 4).alias("naive_scale_factor"),
        F.round(F.lit(mape).cast("double"), 4).alias("system_mape"),
    )


SYSTEM_LAGS = (1, 2, 4, 8, 13)
SYSTEM_ROLLS = (4, 8, 13)
SYSTEM_FEATURES = [
    "week_sin",
    "week_cos",
    "fiscal_quarter",
    *[f"sales_lag_{k}" for k in SYSTEM_LAGS],
    *[f"sales_roll_{k}" for k in SYSTEM_ROLLS],
    "sales_trend",
]


def system_features(system: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """The 12 weekly features of the system demand forecaster (lags count rows).

    ``partition`` names extra series keys so many weekly totals can be
    featurised at once; without it the single weekly series is one small window.
    """
    partition = partition or []
    base = Window.partitionBy(*partition).orderBy("week_index") if partition else Window.orderBy("week_index")
    y = F.col("system_sales")
    cols = {
        "week_sin": F.sin(F.lit(TWO_PI) * F.col(WEEK) / 52.0),
        "week_cos": F.cos(F.lit(TWO_PI) * F.col(WEEK) / 52.0),
        "fiscal_quarter": F.least(F.floor((F.col(WEEK) - 1) / 13) + 1, F.lit(4)).cast("double"),
    }
    for k in SYSTEM_LAGS:
        cols[f"sales_lag_{k}"] = F.lag(y, k).over(base).cast("double")
    for k in SYSTEM_ROLLS:
        frame = base.rowsBetween(-k, -1)
        cols[f"sales_roll_{k}"] = F.when(F.count(y).over(frame) == k, F.avg(y).over(frame))
    out = system.withColumns(cols)
    out = out.withColumn("sales_trend", F.col("sales_roll_4") - F.col("sales_roll_13"))
    return out.select(*partition, "week_index", YEAR, WEEK, "system_sales", *SYSTEM_FEATURES)


def backtest_rows(panel_idx: DataFrame, weekly_forecast: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Test location-weeks carrying the model forecast and the naive forecast on the same row.

    The naive forecast and the rolling share's numerator are the same trailing
    mean, so both come from one window pass and no self-join is needed.
    """
    shares = rolling_location_shares(panel_idx, window).withColumn("naive_forecast", F.col("loc_roll"))
    return allocate(shares, weekly_forecast)
