"""Sinks: the long run-metrics table and the model store.

Both live under the work root (``spark.checkpoint.dir``). The run-metrics
table is append-only, one row per (experiment, run, metric); each fitted
model is written once under its own run folder and read back from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import table_path

RUN_METRICS = "run_metrics"


def record_run_metrics(spark: SparkSession, experiment: str, metrics: DataFrame, run_id: str | None = None,
                       keys: list[str] | None = None) -> DataFrame:
    """Append the numeric columns of ``metrics`` as (experiment, run_id, metric, value) rows.

    ``keys`` are label columns kept in the metric name (for example the game),
    so one run can hold one metric row per group. Returns the appended rows.
    """
    run_id = run_id or uuid.uuid4().hex
    keys = keys or []
    values = [c for c in metrics.columns if c not in keys]
    long = metrics.select(*keys, *[F.col(c).cast("double").alias(c) for c in values]).unpivot(
        keys, values, "metric", "value"
    )
    if keys:
        label = F.concat_ws("/", *[F.col(k).cast("string") for k in keys], F.col("metric"))
        long = long.withColumn("metric", label)
    rows = long.select(
        F.lit(experiment).alias("experiment"), F.lit(run_id).alias("run_id"), "metric", "value"
    )
    rows.write.mode("append").parquet(table_path(spark, RUN_METRICS))
    return spark.read.parquet(table_path(spark, RUN_METRICS)).where(
        (F.col("experiment") == experiment) & (F.col("run_id") == run_id)
    )


def run_metrics_table(spark: SparkSession) -> DataFrame:
    return spark.read.parquet(table_path(spark, RUN_METRICS))


def save_model_table(spark: SparkSession, name: str, models: DataFrame) -> str:
    """Write a model table under a fresh run folder and return its path."""
    path = table_path(spark, f"models/{name}", uuid.uuid4().hex[:16])
    models.write.mode("error").parquet(path)
    return path


def load_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
