"""Player segments: reports recomputed from the segment rows, silhouettes over all players, saved models."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.operators import segments as SG
from ticketlake.operators.profiles import PLAYER_FEATURES
from ticketlake.plans import payouts as PY
from ticketlake.plans import draws as DR
from tests.conftest import assert_same_rows, data_dir

FOLDER = "sf0.001"


@pytest.mark.parametrize("dir_name", ["sf0.001", "odd"])
def test_payouts_and_exponents_match_sql(spark, dir_name):
    assert_same_rows(PY.retailer_weekly_payouts(spark, data_dir(dir_name)), PY.RETAILER_WEEKLY_PAYOUTS_SQL, dir_name)
    assert_same_rows(DR.fit_jackpot_exponents(spark, data_dir(dir_name)), DR.FIT_JACKPOT_EXPONENTS_SQL, dir_name, rel=1e-6)


def test_starts_with_the_same_centroids_go_on_as_one():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(5, 3)), rng.normal(size=(5, 3))
    moved = a.copy()
    moved[2] += 1e-3
    assert SG._different(np.stack([a, b, a[::-1], moved, b + 1e-12])).tolist() == [0, 1, 3]


def test_a_kmeans_pass_needs_little_memory_and_gives_each_row_to_one_centroid():
    rng = np.random.default_rng(3)
    x, centers = rng.normal(size=(20_000, 4)), rng.normal(size=(20, 5, 4))
    centers[:, 3] = centers[:, 1]  # equally near to every row: the first has them
    tracemalloc.start()
    got = SG._round_sums(x, centers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000  # all distances at once would take 16 MB
    for s, mine in enumerate(centers):
        d2 = ((x[:, None] - mine) ** 2).sum(2)
        near = d2.argmin(1)
        assert got[s] == pytest.approx(d2.min(1).sum())
        assert got[20 + 5 * s : 25 + 5 * s].tolist() == np.bincount(near, minlength=5).tolist()
        sums = [x[near == j].sum(0) for j in range(5)]
        assert got[120 + 20 * s : 140 + 20 * s] == pytest.approx(np.ravel(sums), abs=1e-6)


def test_few_passes_bring_the_starts_to_rest(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(4000, 3))  # no clusters: centroids move for long
    df = spark.createDataFrame([(f"p{i}", v.tolist()) for i, v in enumerate(x)], "id string, features array<double>")
    passes, add_up = [], SG.partial_sums
    monkeypatch.setattr(SG, "SAMPLE_ROWS", 200)
    monkeypatch.setattr(SG, "partial_sums", lambda *args: passes.append(1) or add_up(*args))
    centers = SG.fit_kmeans(df, "id").centers
    near = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
    assert centers == pytest.approx(np.array([x[near == j].mean(0) for j in range(SG.K)]), abs=1e-8)
    assert len(passes) <= 15
