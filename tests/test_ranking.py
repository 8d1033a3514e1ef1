"""Ranks and quantiles hold whatever plan Spark picks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.operators.profiles import weighted_quantiles
from ticketlake.operators.ranking import exact_percentile, rank_and_flag


@pytest.fixture
def conf(spark):
    old = {}

    def put(key, value):
        old[key] = spark.conf.get(key)
        spark.conf.set(key, value)

    yield put
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("adaptive, n", [("false", 20_000), ("true", 1_000_000)])
def test_ranks_are_one_to_n(spark, conf, adaptive, n):
    conf("spark.sql.adaptive.enabled", adaptive)
    scored = spark.range(n).select(F.col("id").cast("string").alias("location_id"), (F.xxhash64("id") % 5000 / 5000.0).alias("anomaly_score"))
    ranked = rank_and_flag(scored)
    assert tuple(ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()) == (n, 1, n)


def test_quantiles_without_exchange_reuse(spark, conf):
    conf("spark.sql.exchange.reuse", "false")
    rng = np.random.default_rng(3)
    rows = [(f"k{i % 37 if i % 3 else 0}", float(v), int(w)) for i, (v, w) in enumerate(zip(rng.permutation(30_000), rng.integers(1, 4, 30_000)))]
    got = weighted_quantiles(spark.createDataFrame(rows, "k string, v double, w long"), "k", "v", "w", {"m": 0.5, "q": 0.9})
    values = {}
    for k, v, w in rows:
        values.setdefault(k, []).extend([v] * w)
    got = {r.k: (r.m, r.q) for r in got.collect()}
    assert got.keys() == values.keys()
    for k, v in values.items():
        np.testing.assert_allclose(got[k], np.quantile(v, [0.5, 0.9]))


def test_exact_percentile_equals_the_builtin(spark):
    rng = np.random.default_rng(4)
    for values in ([5.0], [1.0, 2.0], [3.0] * 50, [0.0, 1e-300, 1e300, -1e5] * 3, rng.normal(size=3001).tolist(),
                   np.exp(rng.normal(size=2000) * 9).round(3).tolist()):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(5)
        for share in (0.0, 0.3, 0.5, 0.95, 1.0):
            want = df.agg(F.percentile("x", F.lit(share))).first()[0]
            assert exact_percentile(df, "x", share, bins=16) == pytest.approx(want, rel=1e-12)
    assert exact_percentile(df.limit(0), "x", 0.5) is None
