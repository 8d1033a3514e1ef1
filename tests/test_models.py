"""Models recover planted structure; allocation keeps its invariants."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketlake.kernels import boosting, isolation, series
from ticketlake.operators import anomaly as AN
from ticketlake.operators import segments as SG
from ticketlake.plans import forecasting as FP
from tests.conftest import data_dir


def test_boosting_learns_and_round_trips():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(600, 6))
    y = 5 * X[:, 0] + np.where(X[:, 1] > 0, 3.0, -3.0) + rng.normal(scale=0.1, size=600)
    for params in (boosting.PRODUCTION, boosting.LEAFWISE):
        m = boosting.fit(X[:500], y[:500], params)
        err = np.abs(m.predict(X[500:]) - y[500:]).mean()
        assert err < 0.25 * np.abs(y[500:] - y[:500].mean()).mean()
        again = boosting.Ensemble.from_records(m.to_records())
        np.testing.assert_array_equal(again.predict(X), m.predict(X))


def test_leafwise_respects_leaf_limits():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(400, 4))
    y = X[:, 0] ** 2 + X[:, 1]
    m = boosting.fit(X, y, boosting.LEAFWISE)
    for t in m.trees:
        leaves = np.flatnonzero(t.feature < 0)
        assert len(leaves) <= 31
        counts = np.bincount(t.apply(X), minlength=len(t.feature))
        assert (counts[leaves] >= 20).all()


def test_ridge_matches_closed_form():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(80, 5)) * [1, 10, 100, 0.1, 1]
    y = X @ [1, 2, 3, 4, 5] + 7
    mean, sd, b, w = series.ridge(X, y, alpha=1.0)
    Z = (X - X.mean(0)) / X.std(0)
    w2 = np.linalg.solve(Z.T @ Z + np.eye(5), Z.T @ (y - y.mean()))
    np.testing.assert_allclose(w, w2)
    assert b == pytest.approx(y.mean())


def test_seasonal_model_recovers_weekly_cycle():
    days = np.arange(0, 700, dtype=float)
    reg = np.zeros_like(days)
    y = (1000 + 0.5 * days) * (1 + 0.2 * np.sin(2 * np.pi * days / 7))
    m = series.SeasonalModel().fit(days[:600], y[:600], reg[:600])
    pred = m.predict(days[600:], reg[600:])
    assert np.mean(np.abs(pred - y[600:]) / y[600:]) < 0.05


def test_arimax_forecasts_are_floored():
    rng = np.random.default_rng(4)
    y = np.cumsum(rng.normal(-5, 1, size=60)) + 100
    out = series.arimax_111(y, np.zeros(60), np.zeros(40))
    assert (out >= 0).all() and len(out) == 40


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(5)
    X = np.vstack([rng.normal(0, 1, size=(300, 4)), rng.normal(8, 0.5, size=(5, 4))])
    rows = [(f"r{i:03d}", [float(v) for v in x]) for i, x in enumerate(X)]
    df = spark.createDataFrame(rows, "location_id string, features array<double>")
    scores = AN.isolation_forest_scores(df, "location_id", "features").orderBy(F.desc("anomaly_score")).collect()
    assert {r.location_id for r in scores[:5]} == {f"r{i:03d}" for i in range(300, 305)}
    assert all(0.0 <= r.anomaly_score <= 1.0 for r in scores)


def test_isolation_path_length_constant():
    assert isolation.avg_path(np.array([256]))[0] == pytest.approx(10.244770920116851, rel=1e-9)


def test_kmeans_recovers_blobs_and_centroids_are_member_means(spark):
    rng = np.random.default_rng(6)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [5, 20]], dtype=float)
    X = np.vstack([c + rng.normal(0, 0.3, size=(40, 2)) for c in centers])
    rows = [(f"p{i:03d}", [float(v) for v in x]) for i, x in enumerate(X)]
    df = spark.createDataFrame(rows, "player_id string, features array<double>")
    model = SG.fit_kmeans(df, "player_id", n_starts=4)
    seg = SG.assign(model, df, "player_id").toPandas().sort_values("player_id")
    truth = np.repeat(np.arange(5), 40)
    pairs = pd.crosstab(truth, seg["kmeans_segment"].to_numpy())
    assert (pairs.gt(0).sum(axis=1) == 1).all()
    for c, center in enumerate(model.centers):
        members = X[seg["kmeans_segment"].to_numpy() == c]
        np.testing.assert_allclose(members.mean(axis=0), center, atol=1e-6)


def _planted_panel(folder: str, seasonal: bool):
    rows = []
    for loc in range(12):
        for t in range(1, 200):
            year, week = 2020 + (t - 1) // 52, (t - 1) % 52 + 1
            base = 1000 * (loc + 1)
            amp = 0.5 if seasonal else 0.0
            rows.append((year, week, f"LOC_{loc:08d}", base * (1 + amp * np.sin(2 * np.pi * t / 13))))
    pdf = pd.DataFrame(rows, columns=["fiscal_year", "fiscal_week", "location_id", "weekly_sale_amount"])
    pdf["fiscal_year"] = pdf["fiscal_year"].astype("int32")
    pdf["fiscal_week"] = pdf["fiscal_week"].astype("int32")
    pdf.to_parquet(os.path.join(folder, "location_weekly_sales.parquet"), index=False)


def test_system_model_beats_trailing_mean_on_seasonal_panel(spark):
    folder = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    _planted_panel(folder, seasonal=True)
    model = FP.inventory_backtest(spark, folder).first()
    from ticketlake.plans.allocation import naive_total_stockout_backtest

    naive = naive_total_stockout_backtest(spark, folder).first()
    assert model.system_mape < naive.system_mape
    assert model.total_budget == naive.total_budget
    assert model.naive_stock_out_rate == naive.naive_stock_out_rate


def test_recursive_forecast_has_horizon_rows(spark):
    folder = tempfile.mkdtemp(prefix="panel-", dir="/tmp")
    _planted_panel(folder, seasonal=False)
    out = FP.recursive_system_forecast(spark, folder, 5).orderBy("step").collect()
    assert [r.step for r in out] == [1, 2, 3, 4, 5]
    assert all(r.predicted_system_sales > 0 for r in out)


def test_request_par_levels_follow_shares(spark):
    d = data_dir("sf0.01")
    out = FP.allocate_request_par_levels(spark, d).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    for rows in by_req.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        shares = [r.share for r in rows]
        assert shares == sorted(shares, reverse=True)


def test_forecast_scenarios_cover_each_requested_day(spark):
    from ticketlake.plans import draws as DR

    d = data_dir("sf0.01")
    out = FP.forecast_scenarios(spark, d).collect()
    valid = {r.request_id: r for r in DR.valid_forecast_requests(spark, d).collect()}
    last = {r.game_name: r.last_date for r in DR.series_coverage(spark, d).collect()}
    by = {}
    for r in out:
        by.setdefault(r.request_id, []).append(r)
    assert set(by) == set(valid)
    for rid, rows in by.items():
        rows.sort(key=lambda r: r.step)
        req = valid[rid]
        assert [r.step for r in rows] == list(range(1, req.horizon_days + 1))
        assert [(r.draw_date - last[req.game_name]).days for r in rows] == [r.step for r in rows]
        assert all(np.isfinite(r.predicted_sales) for r in rows)


def test_kmeans_keeps_the_best_of_all_starts(spark):
    # More rows than the warm-up sample would need; each start alone is a plain k-means from the same seeds.
    rng = np.random.default_rng(9)
    X = np.vstack([rng.normal(c, 0.8, size=(30, 2)) for c in ((0, 0), (4, 0), (0, 4), (4, 4), (2, 9), (9, 2), (9, 9))])
    df = spark.createDataFrame([(f"p{i:03d}", x.tolist()) for i, x in enumerate(X)], "player_id string, features array<double>")

    def cost(model):
        return sum(r.distance**2 for r in SG.assign(model, df, "player_id").collect())

    alone = [cost(SG.fit_kmeans(df, "player_id", k=7, n_starts=1, seed=42 + i)) for i in range(3)]
    assert cost(SG.fit_kmeans(df, "player_id", k=7, n_starts=12)) <= min(alone) * (1 + 1e-9)
