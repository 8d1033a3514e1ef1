"""Grouped forecasters: fit and apply many small per-series models in parallel.

A *model table* has one row per tree, keyed by a series key, so fitted models
are ordinary Spark data: they are written as Parquet, reloaded and joined to
the rows they score with ``cogroup``. The unit of parallelism is the series
(or the series x fold x model in cross-validation); each group holds one short
series, whose size is bounded by the calendar rather than by the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.functions.expressions import MACHINE_EPSILON, round_money
from ticketlake.kernels import boosting, series
from ticketlake.session import ship_package, spread

MODEL_SCHEMA = (
    "key string, tree int, base double, feature array<int>, threshold array<double>, "
    "left array<int>, right array<int>, value array<double>"
)


def fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so both sides of a cogroup carry distinct attributes.

    Two inputs derived from the same scan share column identities, and the
    cogroup would otherwise pass such columns to one side only.
    """
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def fit_boosted(df: DataFrame, key: str, features: list[str], target: str, params: boosting.BoostParams) -> DataFrame:
    """One boosted ensemble per ``key`` value, as a model table."""

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        k = str(pdf[key].iloc[0])
        ens = boosting.fit(pdf[features].to_numpy(np.float64), pdf[target].to_numpy(np.float64), params)
        recs = ens.to_records() or [
            {"tree": -1, "base": ens.base, "feature": [], "threshold": [], "left": [], "right": [], "value": []}
        ]
        out = pd.DataFrame(recs)
        out.insert(0, "key", k)
        return out

    ship_package(df.sparkSession)
    data = df.select(key, *features, target)
    n = data.select(key).distinct().count()
    return spread(data, [key], n).groupBy(key).applyInPandas(fit_group, MODEL_SCHEMA)


def predict_boosted(
    models: DataFrame,
    df: DataFrame,
    key: str,
    features: list[str],
    out: str = "prediction",
    incomplete: str = "fill_zero",
) -> DataFrame:
    """Score ``df`` with the model of its key; rows stay in their tasks, whatever the share of one key.

    ``incomplete`` decides rows with a null feature: ``fill_zero`` reads the
    nulls as 0, ``predict_zero`` predicts 0 for the row.
    """
    schema = StructType(df.schema.fields + [_double_field(out)])
    by_key: dict[str, list[dict]] = {}
    for tree in models.collect():  # a bounded model for each game or series
        by_key.setdefault(tree["key"], []).append(tree.asDict(recursive=True))
    shared = df.sparkSession.sparkContext.broadcast(by_key)

    def score(batches):
        ensembles = {}
        for xpdf in batches:
            for k, rows in xpdf.groupby(key):
                if k not in ensembles:
                    trees = shared.value.get(k)
                    ensembles[k] = boosting.Ensemble.from_records(trees) if trees else boosting.Ensemble(0.0)
                X = rows[features].astype(np.float64)
                missing = X.isna().any(axis=1).to_numpy()
                pred = ensembles[k].predict(X.fillna(0.0).to_numpy())
                if incomplete == "predict_zero":
                    pred = np.where(missing, 0.0, pred)
                yield rows.assign(**{out: pred})

    ship_package(df.sparkSession)
    return df.mapInPandas(score, schema)


def _double_field(name: str):
    from pyspark.sql.types import DoubleType, StructField

    return StructField(name, DoubleType(), True)


def error_metrics(pred: DataFrame, keys: list[str], y: str = "actual", p: str = "prediction", positive_only: bool = False):
    """MAPE (fraction) and MAE per key group.

    With ``positive_only`` only rows with a positive actual are scored;
    otherwise the MAPE denominator is floored at machine epsilon.
    """
    rows = pred.where(F.col(y) > 0) if positive_only else pred
    err = F.abs(F.col(y) - F.col(p))
    ape = err / F.col(y) if positive_only else err / F.greatest(F.abs(F.col(y)), F.lit(MACHINE_EPSILON))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.round(F.avg(ape), 4).alias("mape"),
        round_money(F.avg(err)).alias("mae"),
    )


# ---------------------------------------------------------------- cross-validation

CV_MODELS = [
    "naive_rolling_mean",
    "linear_regression",
    "prophet_only",
    "xgboost_direct",
    "lightgbm_direct",
    "arimax_1_1_1",
    "prophet_xgboost_ensemble",
]
GROUPED_MODELS = CV_MODELS[1:]
PRED_SCHEMA = "game_name string, fold int, model string, sheet_row int, draw_date date, actual double, prediction double"


def _days(d: pd.Series) -> np.ndarray:
    return (pd.to_datetime(d) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(np.float64)


def fit_predict_fold(model: str, train: pd.DataFrame, test: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Predictions of one model for one fold's test rows (in ``test`` order)."""
    complete_tr = train.dropna(subset=features)
    Xte = test[features].astype(np.float64)
    te_missing = Xte.isna().any(axis=1).to_numpy()
    if model == "linear_regression":
        if complete_tr.empty:
            raise ValueError("no complete training rows")
        m = series.ridge(complete_tr[features].to_numpy(np.float64), complete_tr["draw_sales"].to_numpy(np.float64))
        pred = series.ridge_predict(m, Xte.fillna(0.0).to_numpy())
        return np.where(te_missing, 0.0, pred)
    if model in ("xgboost_direct", "lightgbm_direct"):
        params = boosting.COMPARISON if model == "xgboost_direct" else boosting.LEAFWISE
        ens = boosting.fit(complete_tr[features].to_numpy(np.float64), complete_tr["draw_sales"].to_numpy(np.float64), params)
        pred = ens.predict(Xte.fillna(0.0).to_numpy())
        return np.where(te_missing, 0.0, pred)
    if model in ("prophet_only", "prophet_xgboost_ensemble"):
        sm = series.SeasonalModel().fit(
            _days(train["draw_date"]), train["draw_sales"].to_numpy(np.float64),
            train["jackpot_power"].fillna(0.0).to_numpy(np.float64),
        )
        base = sm.predict(_days(test["draw_date"]), test["jackpot_power"].fillna(0.0).to_numpy(np.float64))
        if model == "prophet_only":
            return base
        fitted = sm.predict(_days(complete_tr["draw_date"]), complete_tr["jackpot_power"].fillna(0.0).to_numpy(np.float64))
        resid = complete_tr["draw_sales"].to_numpy(np.float64) - fitted
        ens = boosting.fit(complete_tr[features].to_numpy(np.float64), resid, boosting.COMPARISON)
        corr = ens.predict(Xte.fillna(0.0).to_numpy())
        return base + np.where(te_missing, 0.0, corr)
    if model == "arimax_1_1_1":
        return series.arimax_111(
            train["draw_sales"].to_numpy(np.float64),
            train["jackpot_power"].fillna(0.0).to_numpy(np.float64),
            test["jackpot_power"].fillna(0.0).to_numpy(np.float64),
        )
    raise ValueError(f"unknown model {model}")


def cv_predictions(train_feats: DataFrame, test_feats: DataFrame, features: list[str], models: list[str]) -> DataFrame:
    """Fit every grouped model on every (game, fold) and predict the fold's test rows.

    Both frames are replicated once per model so that each (game, fold, model)
    is its own task. A fold whose fit fails yields no rows for that model.
    """
    keys = ["game_name", "fold", "model"]
    model_col = F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    cols = ["game_name", "fold", "sheet_row", "draw_date", "draw_sales", *features]
    tr = fresh(train_feats.select(*cols).select("*", model_col))
    te = fresh(test_feats.select(*cols).select("*", model_col))

    def run(trp: pd.DataFrame, tep: pd.DataFrame) -> pd.DataFrame:
        if tep.empty or trp.empty:
            return pd.DataFrame(columns=["game_name", "fold", "model", "sheet_row", "draw_date", "actual", "prediction"])
        trp = trp.sort_values(["draw_date", "sheet_row"]).reset_index(drop=True)
        tep = tep.sort_values(["draw_date", "sheet_row"]).reset_index(drop=True)
        model = tep["model"].iloc[0]
        try:
            pred = fit_predict_fold(model, trp, tep, features)
        except (ValueError, np.linalg.LinAlgError):
            return pd.DataFrame(columns=["game_name", "fold", "model", "sheet_row", "draw_date", "actual", "prediction"])
        return pd.DataFrame(
            {
                "game_name": tep["game_name"],
                "fold": tep["fold"].astype("int32"),
                "model": model,
                "sheet_row": tep["sheet_row"].astype("int32"),
                "draw_date": tep["draw_date"],
                "actual": tep["draw_sales"].astype(np.float64),
                "prediction": np.asarray(pred, dtype=np.float64),
            }
        )

    ship_package(train_feats.sparkSession)
    n = te.select(*keys).distinct().count()
    tr, te = spread(tr, keys, n), spread(te, keys, n)
    return tr.groupBy(*keys).cogroup(te.groupBy(*keys)).applyInPandas(run, PRED_SCHEMA)


def naive_fold_predictions(folds: DataFrame, window: int = 7) -> DataFrame:
    """Each fold's test rows predicted by the mean of its last ``window`` train rows."""
    train = folds.where(F.col("role") == "train")
    back = Window.partitionBy("game_name", "fold").orderBy(F.col("draw_date").desc(), F.col("sheet_row").desc())
    last = train.withColumn("_k", F.row_number().over(back)).where(F.col("_k") <= window)
    const = last.groupBy("game_name", "fold").agg(F.avg("draw_sales").alias("prediction"))
    test = folds.where(F.col("role") == "test")
    return test.join(const, ["game_name", "fold"]).select(
        "game_name", "fold", F.lit("naive_rolling_mean").alias("model"), "sheet_row", "draw_date",
        F.col("draw_sales").alias("actual"), "prediction",
    )


def leaderboard(fold_metrics: DataFrame) -> DataFrame:
    """Per (game, model): folds, mean rounded fold MAPE and MAE, rank by cv_mape within the game."""
    agg = fold_metrics.groupBy("game_name", "model").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("mape").alias("cv_mape"),
        F.avg("mae").alias("cv_mae"),
    )
    w = Window.partitionBy("game_name").orderBy("cv_mape")
    return agg.withColumn("rank", F.rank().over(w).cast("int"))
