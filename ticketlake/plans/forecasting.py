"""Forecasting jobs: the system demand forecaster, per-game draw forecasters,
cross-validated model comparison and what-if scenarios.

Fitted models are written to the model store and read back before scoring,
so every scoring step runs from the saved artifact. Later jobs on the same
files, in this application or another, find it in the model catalogue.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import MACHINE_EPSILON, round_money
from ticketlake.kernels import boosting
from ticketlake.operators import draws as D
from ticketlake.operators import forecasting as FC
from ticketlake.operators import panel as P
from ticketlake.operators import requests as RQ
from ticketlake.operators.ranking import global_row_number
from ticketlake.plans.allocation import HORIZON, TEST_WEEKS, PanelContext
from ticketlake.plans.draws import SERIES_SQL, draw_series, valid_forecast_requests
from ticketlake.session import checkpoint, new_run_id, ship_package, table_path
from ticketlake.sources import catalogue
from ticketlake.sources.sinks import load_model_table, record_run_metrics
from ticketlake.sources.tables import read_table, table_file

SYSTEM_KEY = "series"
SYSTEM_MODEL = "location-system-forecast"
PROBE_ROWS = 50


def draw_model_name(game: str) -> str:
    """Name of a game's forecaster in the model catalogue."""
    return "forecast-" + game.lower().replace(" ", "-")


def save_forecasters(spark: SparkSession, name: str, models: DataFrame, frames: DataFrame, key: str, features: list[str]) -> str:
    """Write fitted models with some rows of ``frames`` and what they predict for them, which a later load can repeat."""
    root = table_path(spark, f"models/{name}", new_run_id())
    models = checkpoint(models)
    models.write.parquet(f"{root}/models")
    few = F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64(*features)))
    probe = frames.select(key, *features).withColumn("_n", few).where(F.col("_n") <= PROBE_ROWS)
    FC.predict_boosted(models, probe, key, features, "expected").select(key, "_n", *features, "expected").write.parquet(f"{root}/probe")
    return root


def _params_row(spark: SparkSession, p: boosting.BoostParams) -> DataFrame:
    return spark.range(1).select(
        F.lit(p.n_trees).alias("n_trees"),
        F.lit(p.max_depth).alias("max_depth"),
        F.lit(p.learning_rate).alias("learning_rate"),
        F.lit(p.subsample).alias("subsample"),
        F.lit(p.colsample).alias("colsample"),
        F.lit(p.min_child_weight).alias("min_child_weight"),
        F.lit(p.seed).alias("seed"),
    )


# ------------------------------------------------------------------ system level


def system_frames(ctx: PanelContext) -> DataFrame:
    """Weekly features with the train/test split (one row per observed week)."""
    feats = P.system_features(ctx.system).withColumn(SYSTEM_KEY, F.lit("system"))
    split = P.holdout_by_weeks(ctx.weeks, TEST_WEEKS).select("week_index", "split")
    return feats.join(split, "week_index")


def system_model(spark: SparkSession, data_dir: str, ctx: PanelContext | None = None) -> str:
    """Path of the saved system forecaster, fitting it on the train weeks if needed."""
    trained_on = catalogue.source_version(spark, table_file(data_dir, "location_weekly_sales"))
    root = catalogue.latest_path(spark, SYSTEM_MODEL, trained_on)
    if root is None:
        ctx = ctx or PanelContext(spark, data_dir)
        train = system_frames(ctx).where(F.col("split") == "train").dropna(subset=P.SYSTEM_FEATURES)
        models = FC.fit_boosted(train, SYSTEM_KEY, P.SYSTEM_FEATURES, "system_sales", boosting.SYSTEM)
        root = save_forecasters(spark, "system_forecaster", models, train, SYSTEM_KEY, P.SYSTEM_FEATURES)
        catalogue.register(spark, {SYSTEM_MODEL: "system"}, root, trained_on)
    return f"{root}/models"


def _fit_quality(pred: DataFrame, keys: list[str]) -> list:
    err = F.abs(F.col("y") - F.col("p"))
    ape = err / F.greatest(F.abs(F.col("y")), F.lit(MACHINE_EPSILON))
    out = []
    for part in ("train", "test"):
        on = F.col("part") == part
        out += [
            F.count_if(on).cast("bigint").alias(f"n_{part}"),
            F.round(F.avg(F.when(on, ape)), 4).alias(f"{part}_mape"),
            round_money(F.avg(F.when(on, err))).alias(f"{part}_mae"),
        ]
    return out


def train_system_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree forecaster of weekly system sales on a 52-week holdout and score it."""
    ctx = PanelContext(spark, data_dir)
    path = system_model(spark, data_dir, ctx)
    models = load_model_table(spark, path)
    frames = system_frames(ctx).dropna(subset=P.SYSTEM_FEATURES)
    pred = FC.predict_boosted(models, frames, SYSTEM_KEY, P.SYSTEM_FEATURES, "p")
    pred = pred.select(F.col("split").alias("part"), F.col("system_sales").alias("y"), "p")
    metrics = pred.agg(*_fit_quality(pred, [])).select(
        "n_train", "n_test", "train_mape", "train_mae", "test_mape", "test_mae"
    ).persist()
    run_id = new_run_id()
    record_run_metrics(spark, "system-forecaster-params", _params_row(spark, boosting.SYSTEM), run_id)
    record_run_metrics(spark, "system-forecaster", metrics, run_id)
    return metrics


def inventory_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-based against naive par levels at equal budget on the last 52 weeks."""
    ctx = PanelContext(spark, data_dir)
    models = load_model_table(spark, system_model(spark, data_dir, ctx))
    test = system_frames(ctx).where(F.col("split") == "test")
    pred = FC.predict_boosted(models, test, SYSTEM_KEY, P.SYSTEM_FEATURES, "predicted_system_sales")
    weekly = pred.select("week_index", "system_sales", "predicted_system_sales").persist()
    rows = P.backtest_rows(ctx.panel, weekly)
    result = P.equal_budget_backtest(rows, weekly, TEST_WEEKS).persist()
    record_run_metrics(spark, "inventory-backtest", result)
    return result


def _system_step_features(history: list[float], fiscal_week: int) -> list[float]:
    """The 12 system features of the next week from its history (nulls as 0)."""
    x = history

    def mean_last(k):
        return float(np.mean(x[-k:])) if len(x) >= k else None

    rolls = {k: mean_last(k) for k in P.SYSTEM_ROLLS}
    trend = rolls[4] - rolls[13] if rolls[4] is not None and rolls[13] is not None else None
    vals = [
        math.sin(2 * math.pi * fiscal_week / 52.0),
        math.cos(2 * math.pi * fiscal_week / 52.0),
        float(min((fiscal_week - 1) // 13 + 1, 4)),
        *[x[-k] if len(x) >= k else None for k in P.SYSTEM_LAGS],
        *[rolls[k] for k in P.SYSTEM_ROLLS],
        trend,
    ]
    return [0.0 if v is None else float(v) for v in vals]


def recursive_forecast(models: DataFrame, system: DataFrame, horizon: int, by: str | None = None) -> DataFrame:
    """Predict ``horizon`` weeks ahead, feeding each prediction back as history: (step, predicted_system_sales).

    Each value of ``by`` is a history of its own. A history is the weekly
    totals of a series, whose length is bounded by the calendar.
    """
    group = by or SYSTEM_KEY
    histories = system.withColumn(SYSTEM_KEY, F.lit(0)).select(F.col(group).cast("int").alias(group), "week_index", P.WEEK, "system_sales")
    trees = [row.asDict(recursive=True) for row in models.collect()]  # one model

    def roll(hpdf: pd.DataFrame) -> pd.DataFrame:
        ens = boosting.Ensemble.from_records(trees)
        hpdf = hpdf.sort_values("week_index")
        x = hpdf["system_sales"].astype(float).tolist()
        fw0 = min(int(hpdf[P.WEEK].iloc[-1]), 52)
        preds = []
        for s in range(1, horizon + 1):
            fw = (fw0 + s - 1) % 52 + 1
            y = float(ens.predict(np.array([_system_step_features(x, fw)]))[0])
            preds.append(y)
            x.append(y)
        return pd.DataFrame(
            {group: hpdf[group].iloc[0], "step": np.arange(1, horizon + 1, dtype=np.int32), "predicted_system_sales": preds}
        )

    ship_package(system.sparkSession)
    found = histories.groupBy(group).applyInPandas(roll, f"{group} int, step int, predicted_system_sales double")
    return found if by else found.drop(group)


def horizon_par_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Test the par levels that allocation requests get, one to ``horizon`` weeks ahead.

    Every week from the last train week on is an origin. Its shares and its
    forecasts come from the weeks up to it alone.
    """
    ctx = PanelContext(spark, data_dir)
    last = ctx.last_week
    first = max(last - TEST_WEEKS, 0)
    models = load_model_table(spark, system_model(spark, data_dir, ctx))
    week = F.col("week_index")
    known = ctx.system.withColumn("origin", F.explode(F.sequence(F.greatest(week, F.lit(first)), F.lit(last))))
    steps = recursive_forecast(models, known, horizon, by="origin").withColumnRenamed("step", "horizon_weeks")
    steps = checkpoint(steps.where(F.col("origin") + F.col("horizon_weeks") <= last))
    outcomes = P.par_outcomes(ctx.panel, P.shares_by_origin(ctx.panel, first, last), steps, horizon)
    actual = ctx.system.select("week_index", "system_sales")
    met = steps.withColumn("week_index", F.col("origin") + F.col("horizon_weeks")).join(actual, "week_index")
    error = F.try_divide(F.abs(F.col("system_sales") - F.col("predicted_system_sales")), F.abs("system_sales"))
    result = outcomes.join(met.groupBy("horizon_weeks").agg(F.round(F.avg(error), 4).alias("system_mape")), "horizon_weeks")
    result = checkpoint(result.select(F.col("horizon_weeks").cast("int").alias("horizon_weeks"), *result.columns[1:]))
    record_run_metrics(spark, "horizon-par-backtest", result, keys=["horizon_weeks"])
    return result


def recursive_system_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """System sales for the next ``horizon`` weeks from the saved forecaster, fed back step by step."""
    ctx = PanelContext(spark, data_dir)
    models = load_model_table(spark, system_model(spark, data_dir, ctx))
    steps = recursive_forecast(models, ctx.system, horizon)
    keys = P.future_weeks(ctx.weeks, horizon)
    return keys.join(steps, "step").select(
        "step", "week_index", P.YEAR, P.WEEK, round_money("predicted_system_sales").alias("predicted_system_sales")
    )


def ranked_shares(shares: DataFrame) -> DataFrame:
    """Current shares ranked three ways, by the sign of the forecast they will multiply.

    With a positive forecast the par level orders like the share, with a
    negative one in reverse, and with zero all pars tie and the location id
    decides. Long form (sign, rank, location) makes the request join an
    equi-join on (sign, rank).
    """
    loc = F.col(P.LOC).asc()
    pos = global_row_number(shares, [F.col("share").desc(), loc], "rank").withColumn("sign", F.lit(1))
    neg = global_row_number(shares, [F.col("share").asc(), loc], "rank").withColumn("sign", F.lit(-1))
    zero = global_row_number(shares, [loc], "rank").withColumn("sign", F.lit(0))
    return pos.unionByName(neg).unionByName(zero)


def allocate_request_par_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top locations and par levels for the last week of each valid allocation request."""
    ctx = PanelContext(spark, data_dir)
    checked = RQ.validate_allocation_requests(read_table(spark, data_dir, "allocation_requests"))
    checked.where(~F.col("is_valid")).write.mode("error").parquet(
        table_path(spark, "rejects/allocation_requests", new_run_id())
    )
    valid = checked.where("is_valid").select("request_id", "horizon_weeks", "top_n")
    models = load_model_table(spark, system_model(spark, data_dir, ctx))
    steps = recursive_forecast(models, ctx.system, RQ.ALLOCATION_HORIZON_WEEKS[1])
    steps = F.broadcast(steps.select(F.col("step").alias("horizon_weeks"), F.col("predicted_system_sales").alias("target")))
    req = valid.join(steps, "horizon_weeks").withColumn("sign", F.signum("target").cast("int"))
    req = req.withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("top_n"))))
    shares = P.current_location_shares(ctx.panel, P.DEFAULT_WINDOW, ctx.last_week)
    out = req.join(ranked_shares(shares), ["sign", "rank"])
    predicted = F.col("share") * F.col("target")
    return out.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        P.LOC,
        F.round("share", 6).alias("share"),
        round_money(predicted).alias("predicted_sales"),
        round_money(predicted * F.lit(P.SAFETY_FACTOR)).alias("par_level"),
    )


# ------------------------------------------------------------------ draw level


def _holdout_frames(spark: SparkSession, data_dir: str):
    labelled = D.holdout_by_days(draw_series(spark, data_dir)).withColumnRenamed("split", "role")
    train = D.draw_features(labelled.where(F.col("role") == "train"), [D.SERIES])
    test = D.warmup_features(labelled, [D.SERIES])
    return labelled, train, test


def draw_models(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved per-game production forecasters, fitting them if needed."""
    trained_on = catalogue.source_version(spark, table_file(data_dir, "draw_sheets"))
    games = [r[0] for r in draw_series(spark, data_dir).select(D.SERIES).distinct().collect()]  # the known games
    paths = {catalogue.latest_path(spark, draw_model_name(game), trained_on) for game in games}
    if len(paths) != 1 or None in paths:
        _, train, _ = _holdout_frames(spark, data_dir)
        train = D.complete_rows(train)
        models = FC.fit_boosted(train, D.SERIES, D.DRAW_FEATURES, "draw_sales", boosting.PRODUCTION)
        root = save_forecasters(spark, "draw_forecasters", models, train, D.SERIES, D.DRAW_FEATURES)
        catalogue.register(spark, {draw_model_name(game): game for game in games}, root, trained_on)
        paths = {root}
    return f"{paths.pop()}/models"


def train_draw_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production forecaster of every game on a 90-day holdout and report its accuracy."""
    labelled, train, test = _holdout_frames(spark, data_dir)
    models = load_model_table(spark, draw_models(spark, data_dir))
    parts = D.complete_rows(train).withColumn("part", F.lit("train")).unionByName(
        D.complete_rows(test).withColumn("part", F.lit("test"))
    )
    pred = FC.predict_boosted(models, parts, D.SERIES, D.DRAW_FEATURES, "p")
    pred = pred.select(D.SERIES, "part", F.col("draw_sales").alias("y"), "p")
    quality = pred.groupBy(D.SERIES).agg(*_fit_quality(pred, [D.SERIES]))
    span = labelled.where(F.col("role") == "train").groupBy(D.SERIES).agg(
        F.min("draw_date").alias("train_start"), F.max("draw_date").alias("train_end")
    )
    result = span.join(quality, D.SERIES).select(
        D.SERIES, "n_train", "n_test", "train_start", "train_end", "train_mape", "train_mae", "test_mape", "test_mae"
    ).persist()
    run_id = new_run_id()
    record_run_metrics(spark, "draw-forecaster-params", _params_row(spark, boosting.PRODUCTION), run_id)
    record_run_metrics(
        spark, "draw-forecasters", result.drop("train_start", "train_end"), run_id, keys=[D.SERIES]
    )
    return result


def forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales forecasts for each valid what-if request from the saved model of its game."""
    valid = valid_forecast_requests(spark, data_dir)
    checked = RQ.validate_forecast_requests(read_table(spark, data_dir, "forecast_requests"))
    checked.where(~F.col("is_valid")).write.mode("error").parquet(
        table_path(spark, "rejects/forecast_requests", new_run_id())
    )
    series = draw_series(spark, data_dir)
    history = D.last_n(series, 30).select(D.SERIES, "sheet_row", "draw_date", "draw_sales", "jackpot_amount")
    last = series.groupBy(D.SERIES).agg(F.max("draw_date").alias("_last"))
    req = valid.join(last, D.SERIES)
    future = req.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("horizon_days")))).select(
        "request_id", D.SERIES, F.col("step").cast("int").alias("sheet_row"),
        F.date_add("_last", F.col("step")).alias("draw_date"), F.lit(0.0).alias("draw_sales"), "jackpot_amount",
        F.lit(True).alias("_future"),
    )
    past = valid.select("request_id", D.SERIES).join(history, D.SERIES).withColumn("_future", F.lit(False))
    frames = past.unionByName(future)
    feats = D.draw_features(frames, ["request_id"]).where("_future")
    models = load_model_table(spark, draw_models(spark, data_dir))
    pred = FC.predict_boosted(models, feats, D.SERIES, D.DRAW_FEATURES, "p", incomplete="fill_zero")
    return pred.select(
        "request_id", F.col("sheet_row").alias("step"), D.SERIES, "draw_date", round_money("p").alias("predicted_sales")
    )


# ------------------------------------------------------------------ cross-validation


def cv_frames(spark: SparkSession, data_dir: str):
    """Expanding folds, per-fold train features and warmed-up test features."""
    folds = D.expanding_folds(draw_series(spark, data_dir))
    keys = [D.SERIES, "fold"]
    train = D.draw_features(folds.where(F.col("role") == "train"), keys)
    test = D.warmup_features(folds, keys)
    return folds, train, test


def cv_model_predictions(spark: SparkSession, data_dir: str, models: list[str]) -> DataFrame:
    folds, train, test = cv_frames(spark, data_dir)
    parts = []
    grouped = [m for m in models if m in FC.GROUPED_MODELS]
    if grouped:
        parts.append(FC.cv_predictions(train, test, D.DRAW_FEATURES, grouped))
    if "naive_rolling_mean" in models:
        parts.append(FC.naive_fold_predictions(folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    pred = cv_model_predictions(spark, data_dir, [model])
    return pred.select(D.SERIES, "fold", "sheet_row", "draw_date", "actual", "prediction")


def ridge_draw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test draws predicted by ridge regression on the 25 features."""
    return _one_model(spark, data_dir, "linear_regression")


def gbt_draw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test draws predicted by depth-wise boosted trees."""
    return _one_model(spark, data_dir, "xgboost_direct")


def leafwise_gbt_draw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test draws predicted by leaf-wise boosted trees."""
    return _one_model(spark, data_dir, "lightgbm_direct")


def seasonal_draw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test draws predicted by the trend x seasonality x jackpot model."""
    return _one_model(spark, data_dir, "prophet_only")


def residual_ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test draws predicted by the seasonal model plus trees on its residuals."""
    return _one_model(spark, data_dir, "prophet_xgboost_ensemble")


def arimax_draw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test draws predicted by ARIMA(1,1,1) with jackpot power as regressor."""
    return _one_model(spark, data_dir, "arimax_1_1_1")


def naive_draw_forecast_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing 7-draw mean scored on every fold of every game."""
    folds = D.expanding_folds(draw_series(spark, data_dir))
    pred = FC.naive_fold_predictions(folds)
    pos = F.col("actual") > 0
    err = F.abs(F.col("actual") - F.col("prediction"))
    return pred.groupBy(D.SERIES, "fold").agg(
        F.first("prediction").alias("prediction"),
        F.count_if(pos).cast("bigint").alias("n_scored"),
        F.round(F.avg(F.when(pos, err / F.col("actual"))), 4).alias("mape"),
        round_money(F.avg(F.when(pos, err))).alias("mae"),
    )


NAIVE_DRAW_FORECAST_CV_SQL = SERIES_SQL + """,
num AS (
  SELECT *, row_number() OVER (PARTITION BY game_name ORDER BY draw_date, sheet_row) - 1 AS r,
         COUNT(*) OVER (PARTITION BY game_name) AS n FROM series
),
f AS (SELECT num.*, CAST(i AS INTEGER) AS fold, (n // 6) * i AS st FROM num, range(1, 6) t(i)),
fr AS (SELECT * FROM f WHERE st < n AND r < LEAST(st + 30, n)),
tr AS (SELECT game_name, fold, AVG(draw_sales) AS prediction FROM fr WHERE r < st AND r >= st - 7 GROUP BY ALL),
te AS (SELECT * FROM fr WHERE r >= st)
SELECT game_name, fold, prediction, COUNT(*) FILTER (WHERE draw_sales > 0) AS n_scored,
  ROUND(AVG(ABS(draw_sales - prediction) / draw_sales) FILTER (WHERE draw_sales > 0), 4) AS mape,
  ROUND(AVG(ABS(draw_sales - prediction)) FILTER (WHERE draw_sales > 0), 2) AS mae
FROM te JOIN tr USING (game_name, fold) GROUP BY game_name, fold, prediction
"""


def compare_draw_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate seven forecasters per game and rank them by mean fold MAPE."""
    pred = cv_model_predictions(spark, data_dir, FC.CV_MODELS)
    fold_metrics = FC.error_metrics(pred, [D.SERIES, "model", "fold"], positive_only=True).persist()
    run_id = new_run_id()
    record_run_metrics(
        spark, "draw-forecaster-cv", fold_metrics.select(D.SERIES, "model", "fold", "mape", "mae"), run_id,
        keys=[D.SERIES, "model", "fold"],
    )
    folds = D.expanding_folds(draw_series(spark, data_dir)).select(D.SERIES, "fold").distinct()
    expected = folds.withColumn("model", F.explode(F.array(*[F.lit(m) for m in FC.CV_MODELS])))
    failed = expected.join(fold_metrics, [D.SERIES, "fold", "model"], "left_anti").select(
        D.SERIES, "model", "fold", F.lit(1.0).alias("failed")
    )
    record_run_metrics(spark, "draw-forecaster-cv-status", failed, run_id, keys=[D.SERIES, "model", "fold"])
    return FC.leaderboard(fold_metrics)


def overall_forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven forecasters ranked across games by mean cross-validated MAPE."""
    board = compare_draw_forecasters(spark, data_dir)
    agg = board.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("n_games"),
        F.avg("cv_mape").alias("mean_cv_mape"),
        F.avg("cv_mae").alias("mean_cv_mae"),
    )
    return agg.withColumn("rank", F.rank().over(Window.orderBy("mean_cv_mape")).cast("int"))
