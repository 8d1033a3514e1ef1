"""Profile jobs against SQL, and the scaled matrices against NumPy."""

import numpy as np
from pyspark.sql import functions as F
import pytest

from ticketlake.operators.profiles import PLAYER_FEATURES, RETAILER_FEATURES
from ticketlake.plans import profiles as PF
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (PF.player_profiles, PF.PLAYER_PROFILES_SQL),
    (PF.retailer_profiles, PF.RETAILER_PROFILES_SQL),
    (PF.top_decile_concentration, PF.TOP_DECILE_CONCENTRATION_SQL),
    (PF.retailer_labels, PF.RETAILER_LABELS_SQL),
    (PF.dataset_summary, PF.DATASET_SUMMARY_SQL),
    (PF.standardize_player_profiles, PF.STANDARDIZE_PLAYER_PROFILES_SQL),
    (PF.retailer_feature_matrix, PF.RETAILER_FEATURE_MATRIX_SQL),
    (PF.zscore_anomaly_ranking, PF.ZSCORE_ANOMALY_RANKING_SQL),
    (PF.zscore_detection_metrics, PF.ZSCORE_DETECTION_METRICS_SQL),
]


@pytest.mark.parametrize("dir_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, dir_name):
    assert_same_rows(job(spark, data_dir(dir_name)), sql, dir_name, rel=1e-7)


def _zscores(rows, key, feats):
    x = np.array([[0.0 if r[f] is None else r[f] for f in feats] for r in rows])
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    return {r[key]: z for r, z in zip(rows, (x - x.mean(axis=0)) / sd)}


def test_player_matrix_matches_numpy(spark):
    d = data_dir("odd")
    prof = PF.player_profiles(spark, d).collect()
    want = _zscores(prof, "player_id", PLAYER_FEATURES)
    got = {r.player_id: np.array(r.features) for r in PF.standardize_player_profiles(spark, d).collect()}
    assert set(got) == set(want)
    for k in want:
        np.testing.assert_allclose(got[k], want[k], rtol=1e-7, atol=1e-9)


def test_zscore_ranking_and_metrics(spark):
    d = data_dir("sf0.01")
    prof = PF.retailer_profiles(spark, d).collect()
    z = _zscores(prof, "location_id", RETAILER_FEATURES)
    f = {k: float((v**2).sum()) for k, v in z.items()}
    lo, hi = min(f.values()), max(f.values())
    score = {k: (v - lo) / (hi - lo + 1e-9) for k, v in f.items()}
    order = sorted(score, key=lambda k: (-score[k], k))
    got = PF.zscore_anomaly_ranking(spark, d).collect()
    by_key = {r.location_id: r for r in got}
    assert len(got) == len(prof)
    for i, k in enumerate(order, 1):
        assert by_key[k].rank == i
        assert by_key[k].anomaly_score == pytest.approx(score[k], abs=1e-9)
        assert by_key[k].is_flagged == (score[k] >= 0.6)
    m = PF.zscore_detection_metrics(spark, d).first()
    labels = {r.location_id: r.is_anomalous for r in got}
    k = sum(labels.values())
    assert m.n_true_anomalies == k
    if k:
        assert m.precision_at_k == round(sum(labels[x] for x in order[:k]) / k, 4)


def test_seeded_sample_is_stable(spark):
    d = data_dir("sf0.01")
    a = {r.player_id for r in PF.seeded_player_sample(spark, d).collect()}
    tx = spark.read.parquet(f"{d}/player_transactions.parquet").repartition(7)
    b = {r.player_id for r in PF.seeded_sample(tx.where("player_id is not null").select("player_id").distinct(), "player_id").collect()}
    assert a == b
    assert len(a) == len({r.player_id for r in PF.player_profiles(spark, d).collect()}) or len(a) == 10_000


def test_approx_quantiles_within_rank_tolerance(spark):
    d = data_dir("odd")
    con = duck("odd")
    amounts = {}
    for loc, amt in con.sql(
        "SELECT location_id, claim_amount FROM retailer_claims WHERE location_id IS NOT NULL AND NOT isnan(claim_amount)"
    ).fetchall():
        amounts.setdefault(loc, []).append(amt)
    for r in PF.approx_retailer_claim_quantiles(spark, d).collect():
        xs = sorted(amounts.get(r.location_id, []))
        m = len(xs)
        assert r.n_amounts == m
        for val, p in ((r.approx_median, 0.5), (r.approx_q90, 0.9)):
            target = int(np.ceil(p * m))
            ranks = [i + 1 for i, x in enumerate(xs) if x == val]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * m, 0) + 1e-9 or (
                min(ranks) <= target <= max(ranks)
            )


def test_weighted_quantiles_with_a_hot_key(spark):
    from ticketlake.operators.profiles import weighted_quantiles

    rng = np.random.default_rng(11)
    rows = []
    expanded = {}
    # One key holds most rows (and spans several range partitions); others are small, one has a single value.
    sizes = {"hot": 3000, "a": 7, "b": 2, "c": 1}
    for key, n in sizes.items():
        values = np.round(rng.exponential(50, size=n), 0)
        uniq, counts = np.unique(values, return_counts=True)
        for v, c in zip(uniq, counts):
            rows.append((key, float(v), int(c)))
        expanded[key] = np.sort(values)
    df = spark.createDataFrame(rows, "k string, v double, w long")
    got = {r.k: r for r in weighted_quantiles(df, "k", "v", "w", {"p50": 0.5, "p90": 0.9}).collect()}
    for key, xs in expanded.items():
        assert got[key].p50 == pytest.approx(np.percentile(xs, 50), abs=1e-9)
        assert got[key].p90 == pytest.approx(np.percentile(xs, 90), abs=1e-9)


def test_seeded_sample_takes_the_smallest_hashes(spark):
    ids = [f"P{i:09d}" for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in ids], "player_id string").repartition(9)
    small = {r.player_id for r in PF.seeded_sample(df, "player_id", n=300).collect()}
    full = {r.player_id for r in PF.seeded_sample(df, "player_id", n=5000).collect()}
    assert len(small) == 300 and full == set(ids)
    u = df.select("player_id", (F.abs(F.xxhash64("player_id", F.lit(42))) % F.lit(1 << 52)).alias("h"))
    want = {r.player_id for r in u.orderBy("h", "player_id").limit(300).collect()}
    assert small == want
