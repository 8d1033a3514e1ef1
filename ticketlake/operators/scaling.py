"""Standardisation of feature columns into a z-score vector.

The scaler is fitted by one aggregate pass (mean and population standard
deviation per feature) and holds only 2 x d numbers, so it is kept on the
driver, saved as a one-row table and applied as plain column arithmetic.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Scaler:
    features: list[str]
    means: list[float]
    scales: list[float]

    def z_columns(self, df_cols=None) -> list:
        return [
            ((F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias(f)
            for f, m, s in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame, key: str, out: str = "features") -> DataFrame:
        """One row per entity with ``out`` = array of z-scores in feature order."""
        return df.select(key, F.array(*self.z_columns()).alias(out))

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "means": self.means, "scales": self.scales})

    @staticmethod
    def from_json(text: str) -> "Scaler":
        d = json.loads(text)
        return Scaler(d["features"], d["means"], d["scales"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "scaler string").write.mode("error").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Scaler":
        return Scaler.from_json(spark.read.parquet(path).first()["scaler"])


def fit_scaler(df: DataFrame, features: list[str]) -> Scaler:
    """Mean and population sd of each feature (nulls read as 0); sd 0 divides by 1."""
    aggs = []
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    means = [float(row[f"m_{f}"] or 0.0) for f in features]
    scales = []
    for f in features:
        s = row[f"s_{f}"]
        scales.append(float(s) if s is not None and s > 0 else 1.0)
    return Scaler(list(features), means, scales)
