"""Catalogue of saved models: which versions exist, and where they lie.

A model and all its parts are written under a folder of their own first; then
one row goes into the catalogue table. A save that stops partway leaves no row,
so it is never found. Earlier versions stay as they were. Any application that
knows the work folder can look a model up and load it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.session import fingerprint, table_path

SCHEMA = "model_name string, part string, path string, trained_on string, saved_at timestamp"


def _path(spark: SparkSession) -> str:
    return table_path(spark, "model_catalogue")


def source_version(spark: SparkSession, path: str) -> str:
    """A text that changes with the files of a table; models are reused for the very files that they were fitted on."""
    return "-".join(str(part) for part in fingerprint(spark, path))


def register(spark: SparkSession, models: dict[str, str], path: str, trained_on: str) -> None:
    """Add a version of every model in ``models``, which maps its name to its part of the finished folder ``path``."""
    rows = [(name, part, path, trained_on) for name, part in models.items()]
    frame = spark.createDataFrame(rows, "model_name string, part string, path string, trained_on string")
    frame.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_path(spark))


def versions(spark: SparkSession) -> DataFrame:
    """(model_name, version, part, path, trained_on) of every completed save; versions of a name count from 1."""
    spark.createDataFrame([], SCHEMA).write.mode("ignore").parquet(_path(spark))
    order = Window.partitionBy("model_name").orderBy("saved_at", "path")
    saved = spark.read.schema(SCHEMA).parquet(_path(spark))
    return saved.select("model_name", F.row_number().over(order).cast("bigint").alias("version"), "part", "path", "trained_on")


def latest(spark: SparkSession, name: str | None = None, trained_on: str | None = None) -> DataFrame:
    """The latest version of each model, or of the model ``name``; ``trained_on`` leaves out fits on other data."""
    found = versions(spark)
    if name is not None:
        found = found.where(F.col("model_name") == name)
    if trained_on is not None:
        found = found.where(F.col("trained_on") == trained_on)
    newest = Window.partitionBy("model_name")
    return found.withColumn("_last", F.max("version").over(newest)).where("version = _last").drop("_last")


def latest_path(spark: SparkSession, name: str, trained_on: str | None = None) -> str | None:
    """Folder of the latest version of a model, or None if there is no such save."""
    row = latest(spark, name, trained_on).first()
    return row["path"] if row else None
