"""Saved models: a round trip of every kind, and the latest versions that another application can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import anomaly as AN
from ticketlake.operators import draws as D
from ticketlake.operators import forecasting as FC
from ticketlake.operators import panel as P
from ticketlake.operators import segments as SG
from ticketlake.plans import anomaly as AP
from ticketlake.plans import forecasting as FP
from ticketlake.plans import segmentation as SP
from ticketlake.plans.allocation import PanelContext
from ticketlake.session import checkpoint
from ticketlake.sources import catalogue
from ticketlake.sources.sinks import load_model_table, save_model_table


def _compare(name: str, a: DataFrame, b: DataFrame, key: list[str], col: str) -> DataFrame:
    joined = a.select(*key, F.col(col).alias("_a")).join(b.select(*key, F.col(col).alias("_b")), key, "full")
    diff = F.abs(F.col("_a").cast("double") - F.col("_b").cast("double"))
    return joined.agg(
        F.lit(name).alias("model"),
        F.count(F.lit(1)).alias("n_scored"),
        F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"),
        (F.count_if(F.col("_a").isNull() | F.col("_b").isNull() | (diff > 0)) == 0).alias("identical"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model family: rows scored, largest difference, and whether the reload is identical."""
    out = []

    ctx = PanelContext(spark, data_dir)
    feats = FP.system_frames(ctx)
    train = feats.where(F.col("split") == "train").dropna(subset=P.SYSTEM_FEATURES)
    fitted = checkpoint(FC.fit_boosted(train, FP.SYSTEM_KEY, P.SYSTEM_FEATURES, "system_sales", FP.boosting.SYSTEM))
    loaded = load_model_table(spark, save_model_table(spark, "roundtrip/system", fitted))
    a = FC.predict_boosted(fitted, feats, FP.SYSTEM_KEY, P.SYSTEM_FEATURES, "p")
    b = FC.predict_boosted(loaded, feats, FP.SYSTEM_KEY, P.SYSTEM_FEATURES, "p")
    out.append(_compare("system_forecaster", a, b, ["week_index"], "p"))

    _, dtrain, dtest = FP._holdout_frames(spark, data_dir)
    dfit = checkpoint(
        FC.fit_boosted(D.complete_rows(dtrain), D.SERIES, D.DRAW_FEATURES, "draw_sales", FP.boosting.PRODUCTION)
    )
    dload = load_model_table(spark, save_model_table(spark, "roundtrip/draws", dfit))
    a = FC.predict_boosted(dfit, dtest, D.SERIES, D.DRAW_FEATURES, "p")
    b = FC.predict_boosted(dload, dtest, D.SERIES, D.DRAW_FEATURES, "p")
    out.append(_compare("draw_forecasters", a, b, [D.SERIES, "sheet_row"], "p"))

    pctx = SP._context(spark, data_dir)
    km, segs = SP._kmeans(spark, data_dir)
    names = SG.name_segments(pctx.profiles, segs, "player_id")
    scaler2, km2, names2 = SP.load_segmentation(spark, SP.save_segmentation(spark, pctx.scaler, km, names, pctx.profiles))
    a = SG.assign(km, pctx.scaler.transform(pctx.profiles, "player_id"), "player_id")
    b = SG.assign(km2, scaler2.transform(pctx.profiles, "player_id"), "player_id")
    a = a.withColumn("named", SG.name_column(names))
    b = b.withColumn("named", SG.name_column(names2))
    out.append(_compare("player_segments", a, b, ["player_id"], "kmeans_segment"))

    prof, scaler, _ = AP._matrix(spark, data_dir)
    forest = AP._forest(spark, data_dir)
    scaler3, forest3, threshold3 = AP.load_detector(spark, AP.save_detector(spark, scaler, forest, prof))
    va = prof.select("location_id", F.array(*scaler.z_columns()).alias("features"))
    vb = prof.select("location_id", F.array(*scaler3.z_columns()).alias("features"))
    a = AN.fixed_scale_scores(va, "location_id", "features", forest, AN.THRESHOLD)
    b = AN.fixed_scale_scores(vb, "location_id", "features", forest3, threshold3)
    out.append(_compare("retailer_detector", a, b, ["location_id"], "anomaly_score"))

    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def _same(got: DataFrame, probe: DataFrame, keys: list[str]) -> bool:
    """Whether every probe row gets the very prediction that was written with the model."""
    rows = probe.select(*keys, "expected").join(got.select(*keys, F.col("expected").alias("_again")), keys, "left")
    n, same = rows.agg(F.count(F.lit(1)), F.count_if(F.col("expected").eqNullSafe(F.col("_again")))).first()
    return n > 0 and n == same


def loads(spark: SparkSession, name: str, part: str, root: str) -> bool:
    """Load a catalogued model with all its parts and repeat the predictions that were written with it."""
    probe = spark.read.parquet(f"{root}/probe")
    if name == SP.SEGMENT_MODEL:
        found = SP.assign_saved_segments(spark, root, probe.drop("expected"))
        return _same(found.withColumnRenamed("segment_name", "expected"), probe, ["player_id"])
    if name == AP.DETECTOR_MODEL:
        found = AP.fixed_scores(*AP.load_detector(spark, root), probe.drop("expected"))
        return _same(found.withColumnRenamed("anomaly_score", "expected"), probe, [AP.KEY])
    key, features = (FP.SYSTEM_KEY, P.SYSTEM_FEATURES) if name == FP.SYSTEM_MODEL else (D.SERIES, D.DRAW_FEATURES)
    probe = probe.where(F.col(key) == part)
    models = load_model_table(spark, f"{root}/models").where(F.col("key") == part)
    return _same(FC.predict_boosted(models, probe.drop("expected"), key, features, "expected"), probe, [key, "_n"])


def loaded_models(spark: SparkSession) -> DataFrame:
    """(model_name, version, is_loaded) for the latest version of every model in the catalogue, without refitting."""
    rows = [
        (r["model_name"], r["version"], loads(spark, r["model_name"], r["part"], r["path"]))
        for r in catalogue.latest(spark).orderBy("model_name").collect()  # a handful of names
    ]
    return spark.createDataFrame(rows, "model_name string, version bigint, is_loaded boolean")


def load_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each model, loaded from the catalogue alone; models not yet fitted on these tables are first."""
    FP.system_model(spark, data_dir)
    FP.draw_models(spark, data_dir)
    SP.kmeans_player_segments(spark, data_dir)
    AP._detector_path(spark, data_dir)
    return loaded_models(spark)
