"""Neighbour jobs against brute-force NumPy on small planted inputs."""

import numpy as np
import pytest

from ticketlake.operators import neighbors as NB


def _points(spark, X, prefix="p"):
    rows = [(f"{prefix}{i:04d}", [float(v) for v in x]) for i, x in enumerate(X)]
    return spark.createDataFrame(rows, "id string, features array<double>"), [r[0] for r in rows]


def _dist(X):
    return np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(7)
    a = rng.normal(0, 0.1, size=(60, 3))
    b = rng.normal(3, 0.1, size=(60, 3))
    noise = rng.uniform(-6, 9, size=(15, 3))
    dup = np.repeat(a[:1], 3, axis=0)  # identical rows are valid input
    return np.vstack([a, b, noise, dup])


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_eps_counts_and_dbscan_match_brute_force(spark, blobs, block_rows):
    df, ids = _points(spark, blobs)
    eps, min_samples = 0.35, 10
    d = _dist(blobs)
    cnt = (d <= eps).sum(1)
    core = cnt >= min_samples
    got = {r.id: r for r in NB.dbscan(df, "id", "features", eps, min_samples, block_rows).collect()}
    for i, k in enumerate(ids):
        assert got[k].is_core == bool(core[i])
        near_core = bool((d[i] <= eps)[core].any())
        assert got[k].is_noise == (not core[i] and not near_core)
    # Core points share a cluster exactly when they are density-connected.
    ci = np.flatnonzero(core)
    lab = {}
    for s in ci:
        if s in lab:
            continue
        stack, lab[s] = [s], s
        while stack:
            u = stack.pop()
            for v in ci:
                if v not in lab and d[u, v] <= eps:
                    lab[v] = s
                    stack.append(v)
    for i in ci:
        for j in ci:
            assert (got[ids[i]].dbscan_cluster == got[ids[j]].dbscan_cluster) == (lab[i] == lab[j])


def test_small_blocks_give_the_same_counts(spark, blobs):
    df, ids = _points(spark, blobs)
    full = {r.id: r.n_neighbors for r in NB.eps_counts(df, "id", "features", 0.35, block_rows=8).collect()}
    d = _dist(blobs)
    assert full == {k: int((d[i] <= 0.35).sum()) for i, k in enumerate(ids)}


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_lof_matches_brute_force(spark, blobs, block_rows):
    X = blobs
    df, ids = _points(spark, X)
    k = 20
    d = _dist(X)
    n = len(X)
    nbrs = []
    for i in range(n):
        order = sorted((d[i, j], ids[j], j) for j in range(n) if j != i)[:k]
        nbrs.append([j for _, _, j in order])
    kd = np.array([d[i, nbrs[i][-1]] for i in range(n)])
    lrd = np.array([1.0 / (np.mean([max(kd[o], d[i, o]) for o in nbrs[i]]) + 1e-10) for i in range(n)])
    lof = np.array([np.mean([lrd[o] / lrd[i] for o in nbrs[i]]) for i in range(n)])
    got = {r.id: r.lof for r in NB.local_outlier_factor(df, "id", "features", k, block_rows).collect()}
    for i, key in enumerate(ids):
        assert got[key] == pytest.approx(lof[i], rel=1e-6)


def test_silhouette_matches_brute_force(spark, blobs):
    X = blobs[:120]
    labels = np.array([0] * 60 + [1] * 60)
    labels[5] = 2  # a lone member scores 0
    rows = [(f"p{i:04d}", [float(v) for v in x], int(labels[i])) for i, x in enumerate(X)]
    df = spark.createDataFrame(rows, "id string, features array<double>, seg int")
    d = _dist(X)
    s = []
    for i in range(len(X)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own & (np.arange(len(X)) != i)].mean()
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    got = {r.id: r.s for r in NB.silhouette(df, "id", "features", "seg", block_rows=16).collect()}
    for i, r in enumerate(rows):
        assert got[r[0]] == pytest.approx(s[i], abs=1e-9)


def test_knn_includes_self_when_asked(spark, blobs):
    df, ids = _points(spark, blobs[:40])
    got = NB.knn(df, "id", "features", 3, include_self=True).where("nbr_rank = 1").collect()
    assert len(got) == 40
    assert all(r.dist == 0.0 for r in got)


@pytest.mark.parametrize("block_rows", [5, 16, 1024])
def test_knn_against_subset_refs(spark, blobs, block_rows):
    df, ids = _points(spark, blobs)
    refs = df.where("id < 'p0070'")
    d = _dist(blobs)
    ref_idx = [i for i, k in enumerate(ids) if k < "p0070"]
    got = NB.knn(df, "id", "features", 5, refs=refs, include_self=True, block_rows=block_rows).collect()
    by = {}
    for r in got:
        by.setdefault(r.id, []).append((r.nbr_rank, r.dist))
    for i, k in enumerate(ids):
        want = sorted(d[i, j] for j in ref_idx)[:5]
        np.testing.assert_allclose([x for _, x in sorted(by[k])], want, atol=1e-9)


def test_all_pairs_tiles_with_many_blocks(spark, blobs):
    # Several blocks per side exercise the block-pair join itself.
    df, ids = _points(spark, blobs)
    d = _dist(blobs)
    counts = {r.id: r.n_neighbors for r in NB.eps_counts(df, "id", "features", 0.35, block_rows=16).collect()}
    assert counts == {k: int((d[i] <= 0.35).sum()) for i, k in enumerate(ids)}
    near = NB.knn(df, "id", "features", 4, include_self=False, block_rows=16).collect()
    assert len(near) == 4 * len(ids)
    by = {}
    for r in near:
        by.setdefault(r.id, []).append(r.dist)
    for i, k in enumerate(ids):
        want = sorted(d[i, j] for j in range(len(ids)) if j != i)[:4]
        np.testing.assert_allclose(sorted(by[k]), want, atol=1e-9)


def test_a_long_chain_is_one_cluster(spark):
    # 560 points in a row, each within reach of its neighbours only, over many small blocks.
    df = spark.createDataFrame([(f"p{i:04d}", [i * 0.4, 0.0]) for i in range(560)], "id string, features array<double>")
    got = NB.dbscan(df, "id", "features", 0.5, 2, block_rows=4).collect()
    assert {r.dbscan_cluster for r in got} == {0} and len(got) == 560


def test_a_lone_point_has_an_outlier_factor(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0])], "id string, features array<double>")
    assert [tuple(r) for r in NB.local_outlier_factor(df, "id", "features").collect()] == [("a", 1.0)]


@pytest.mark.parametrize("block_rows", [40, 1024])
def test_full_cells_match_a_plain_density_search(spark, block_rows):
    # Two crowded blobs with a narrow gap, a bridge between two others, copies of one point, and sparse points.
    rng = np.random.default_rng(3)
    blob = lambda x, y, n: rng.uniform(-0.3, 0.3, size=(n, 2)) + [x, y]
    bridge = np.column_stack([np.linspace(5.3, 6.7, 40), np.zeros(40)])
    X = np.vstack([blob(0, 0, 300), blob(0.87, 0, 300), blob(5, 0, 300), bridge, blob(7, 0, 300), np.full((60, 2), 9.0),
                   rng.uniform(-3, 12, size=(80, 2))])
    df, ids = _points(spark, X)
    eps, min_samples = 0.25, 12
    near = _dist(X) <= eps
    core = near.sum(1) >= min_samples
    part = np.arange(len(X))
    while True:
        new = np.where(core, np.where(near & core[None, :], part[None, :], len(X)).min(1), part)
        if (new == part).all():
            break
        part = new
    got = {r.id: r for r in NB.dbscan(df, "id", "features", eps, min_samples, block_rows).collect()}
    pairs = set()
    for i, key in enumerate(ids):
        assert got[key].is_core == core[i] and got[key].is_noise == (not (near[i] & core).any())
        if core[i]:
            pairs.add((part[i], got[key].dbscan_cluster))
    assert len(pairs) == len({p for p, _ in pairs}) == len({c for _, c in pairs}) >= 3


def test_points_visit_few_regions(spark):
    # Evenly spread points: most lie deep inside one of 64 regions and reach no other.
    df, _ = _points(spark, np.random.default_rng(5).uniform(0, 100, size=(4096, 2)))
    regions = NB.Regions(df, "id", "features", ["features"], block_rows=64)
    assert sum(regions.sizes) == 4096 and max(regions.sizes) <= 128
    visits = regions.visit(df, lambda q, r: q[["id"]], "id string", NB.F.lit(0.5))
    assert 4096 <= visits.count() < 1.5 * 4096 and visits.distinct().count() == 4096


def test_a_small_table_is_searched_by_several_tasks(spark):
    rows = [(f"p{i}", x.tolist()) for i, x in enumerate(np.random.default_rng(5).normal(size=(5000, 3)))]
    df = spark.createDataFrame(rows, "id string, features array<double>")
    assert len(NB.Regions(df, "id", "features", ["features"], NB.REGION_ROWS).ids) > 1
