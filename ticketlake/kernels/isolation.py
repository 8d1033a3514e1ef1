"""Isolation trees (Liu, Ting & Zhou, 2008).

One tree is grown per Spark group from a sample of at most 256 rows, and the
flat node arrays are collected into a forest whose size is bounded by
``n_trees x (2 x 256 - 1)`` nodes whatever the data size.
"""

from __future__ import annotations

import math

import numpy as np

EULER = 0.5772156649015329


def avg_path(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(X: np.ndarray, seed: int, max_depth: int | None = None):
    """Grow one isolation tree; returns (feature, threshold, left, right, size) arrays."""
    rng = np.random.default_rng(seed)
    n = X.shape[0]
    limit = max_depth if max_depth is not None else int(math.ceil(math.log2(max(n, 2))))
    feature, threshold, left, right, size = [], [], [], [], []

    def node(ix, depth):
        k = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(ix))
        if depth >= limit or len(ix) <= 1:
            return k
        sub = X[ix]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        free = np.flatnonzero(hi > lo)
        if len(free) == 0:
            return k
        f = int(rng.choice(free))
        t = float(rng.uniform(lo[f], hi[f]))
        mask = sub[:, f] < t
        feature[k], threshold[k] = f, t
        lk = node(ix[mask], depth + 1)
        rk = node(ix[~mask], depth + 1)
        left[k], right[k] = lk, rk
        return k

    node(np.arange(n), 0)
    return (
        np.asarray(feature, dtype=np.int64),
        np.asarray(threshold, dtype=np.float64),
        np.asarray(left, dtype=np.int64),
        np.asarray(right, dtype=np.int64),
        np.asarray(size, dtype=np.int64),
    )


def path_lengths(tree, X: np.ndarray) -> np.ndarray:
    """Depth of each row's leaf plus c(leaf size)."""
    feature, threshold, left, right, size = tree
    n = X.shape[0]
    node = np.zeros(n, dtype=np.int64)
    depth = np.zeros(n)
    rows = np.arange(n)
    for _ in range(64):
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            break
        x = X[rows, np.where(inner, f, 0)]
        nxt = np.where(x < threshold[node], left[node], right[node])
        node = np.where(inner, nxt, node)
        depth += inner
    return depth + avg_path(size[node])


def scores(forest, X: np.ndarray, psi: int) -> np.ndarray:
    """Anomaly score s = 2^(-E[h] / c(psi)) of each row."""
    X = np.asarray(X, dtype=np.float64)
    if not forest:
        return np.full(X.shape[0], 0.5)
    h = np.mean([path_lengths(t, X) for t in forest], axis=0)
    c = float(avg_path(np.array([psi]))[0]) or 1.0
    return np.power(2.0, -h / c)
