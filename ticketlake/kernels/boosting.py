"""Gradient-boosted regression trees (squared error) for short series.

Used inside grouped Spark tasks, where each group is one series or one
cross-validation fold of a few thousand rows at most. Features are binned
once (up to 128 quantile bins per feature); split search uses per-node histograms
built with one ``bincount`` over all features. Two growth policies:

* depth-wise: every node is split down to ``max_depth`` (histogram boosting
  with L2 leaf penalty ``reg_lambda``, minimum hessian per child, row and
  per-tree column sampling);
* leaf-wise: the leaf with the largest gain is split next, up to
  ``max_leaves`` leaves of at least ``min_leaf_rows`` rows.

A fitted ensemble is a list of flat node arrays, so it travels as rows of a
model table and predicts with vectorised traversal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostParams:
    n_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    seed: int = 42
    max_bins: int = 128


@dataclass
class Tree:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def apply(self, X: np.ndarray) -> np.ndarray:
        n = X.shape[0]
        node = np.zeros(n, dtype=np.int64)
        rows = np.arange(n)
        for _ in range(64):
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            x = X[rows, np.where(inner, f, 0)]
            go_left = x <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(inner, nxt, node)
        return node

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.value[self.apply(X)]


@dataclass
class Ensemble:
    base: float
    trees: list[Tree] = field(default_factory=list)

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=np.float64)
        out = np.full(X.shape[0], self.base)
        for t in self.trees:
            out += t.predict(X)
        return out

    def to_records(self) -> list[dict]:
        return [
            {
                "tree": i,
                "base": self.base,
                "feature": t.feature.astype(int).tolist(),
                "threshold": t.threshold.astype(float).tolist(),
                "left": t.left.astype(int).tolist(),
                "right": t.right.astype(int).tolist(),
                "value": t.value.astype(float).tolist(),
            }
            for i, t in enumerate(self.trees)
        ]

    @staticmethod
    def from_records(records) -> "Ensemble":
        records = sorted(records, key=lambda r: r["tree"])
        base = float(records[0]["base"]) if records else 0.0
        trees = [
            Tree(
                np.asarray(r["feature"], dtype=np.int64),
                np.asarray(r["threshold"], dtype=np.float64),
                np.asarray(r["left"], dtype=np.int64),
                np.asarray(r["right"], dtype=np.int64),
                np.asarray(r["value"], dtype=np.float64),
            )
            for r in records
            if r["feature"] is not None and len(r["feature"]) > 0
        ]
        return Ensemble(base, trees)


def _bin(X: np.ndarray, max_bins: int):
    n, d = X.shape
    bins = np.zeros((n, d), dtype=np.int64)
    cuts = []
    for j in range(d):
        u = np.unique(X[:, j])
        if len(u) <= 1:
            c = np.empty(0)
        elif len(u) <= max_bins:
            c = (u[:-1] + u[1:]) / 2.0
        else:
            q = np.quantile(X[:, j], np.linspace(0, 1, max_bins + 1)[1:-1])
            c = np.unique(q)
        cuts.append(c)
        bins[:, j] = np.searchsorted(c, X[:, j], side="left")
    return bins, cuts


class _Grower:
    def __init__(self, bins, cuts, p: BoostParams):
        self.bins = bins
        self.cuts = cuts
        self.p = p
        self.d = bins.shape[1]
        self.B = max(1, max((len(c) for c in cuts), default=0) + 1)
        self.keys = bins + (np.arange(self.d) * self.B)[None, :]
        self.nsplit = np.array([len(c) for c in cuts])
        self.valid_bin = np.arange(self.B)[None, :] < self.nsplit[:, None]

    def histogram(self, idx, grad):
        size = self.d * self.B
        keys = self.keys[idx].ravel()
        G = np.bincount(keys, weights=np.repeat(grad[idx], self.d), minlength=size).reshape(self.d, self.B)
        H = np.bincount(keys, minlength=size).reshape(self.d, self.B).astype(np.float64)
        return G, H

    def best_split(self, hist, cols):
        p = self.p
        G, H = hist
        G, H = G[cols], H[cols]
        GL, HL = np.cumsum(G, axis=1), np.cumsum(H, axis=1)
        Gt, Ht = GL[:, -1:], HL[:, -1:]
        GR, HR = Gt - GL, Ht - HL
        lam = p.reg_lambda
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = GL**2 / (HL + lam) + GR**2 / (HR + lam) - Gt**2 / (Ht + lam)
        lo = max(p.min_child_weight, p.min_leaf_rows, 1e-12)
        ok = (HL >= lo) & (HR >= lo) & self.valid_bin[cols]
        gain = np.where(ok, gain, -np.inf)
        flat = int(np.argmax(gain))
        best = gain.flat[flat]
        if not np.isfinite(best) or best <= 1e-12:
            return None
        fi, b = divmod(flat, self.B)
        return best, int(np.flatnonzero(cols)[fi]), b

    def leaf_value(self, idx, grad):
        return -grad[idx].sum() / (len(idx) + self.p.reg_lambda) * self.p.learning_rate

    def grow_levels(self, idx, grad, cols) -> Tree:
        """Depth-wise growth with every node of a level split in one batch.

        One ``bincount`` builds the histograms of all nodes at a depth; gains
        and best splits are found for all of them at once.
        """
        p = self.p
        d, B = self.d, self.B
        lam = p.reg_lambda
        lo = max(p.min_child_weight, p.min_leaf_rows, 1e-12)
        min_split = 2 * max(p.min_leaf_rows, int(np.ceil(p.min_child_weight)), 1)
        feature, threshold, left, right = [-1], [0.0], [-1], [-1]
        node_of = np.zeros(len(idx), dtype=np.int64)
        active = np.array([0])
        col_idx = np.flatnonzero(cols)
        valid = self.valid_bin[col_idx]
        for _ in range(p.max_depth):
            if len(active) == 0:
                break
            pos = np.full(len(feature), -1, dtype=np.int64)
            pos[active] = np.arange(len(active))
            rpos = pos[node_of]
            live = rpos >= 0
            rows, rp = idx[live], rpos[live]
            size = len(active) * d * B
            keys = (rp[:, None] * (d * B) + self.keys[rows]).ravel()
            G = np.bincount(keys, weights=np.repeat(grad[rows], d), minlength=size).reshape(len(active), d, B)
            H = np.bincount(keys, minlength=size).reshape(len(active), d, B).astype(np.float64)
            G, H = G[:, col_idx], H[:, col_idx]
            GL, HL = np.cumsum(G, axis=2), np.cumsum(H, axis=2)
            Gt, Ht = GL[:, :, -1:], HL[:, :, -1:]
            GR, HR = Gt - GL, Ht - HL
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = GL**2 / (HL + lam) + GR**2 / (HR + lam) - Gt**2 / (Ht + lam)
            ok = (HL >= lo) & (HR >= lo) & valid[None, :, :]
            ok &= (Ht[:, :1, :1] >= min_split)
            gain = np.where(ok, gain, -np.inf).reshape(len(active), -1)
            best = np.argmax(gain, axis=1)
            best_gain = gain[np.arange(len(active)), best]
            split = np.isfinite(best_gain) & (best_gain > 1e-12)
            if not split.any():
                break
            fi, b = np.divmod(best, B)
            f = col_idx[fi]
            new_active = []
            node_feature = np.full(len(active), -1, dtype=np.int64)
            node_bin = np.zeros(len(active), dtype=np.int64)
            child_left = np.full(len(active), -1, dtype=np.int64)
            for j in np.flatnonzero(split):
                nd = int(active[j])
                feature[nd], threshold[nd] = int(f[j]), float(self.cuts[f[j]][b[j]])
                for _side in range(2):
                    feature.append(-1)
                    threshold.append(0.0)
                    left.append(-1)
                    right.append(-1)
                left[nd], right[nd] = len(feature) - 2, len(feature) - 1
                new_active += [left[nd], right[nd]]
                node_feature[j], node_bin[j], child_left[j] = f[j], b[j], left[nd]
            moving = live.copy()
            moving[live] = split[rp]
            mrows = idx[moving]
            mpos = rpos[moving]
            go_left = self.bins[mrows, node_feature[mpos]] <= node_bin[mpos]
            node_of[moving] = np.where(go_left, child_left[mpos], child_left[mpos] + 1)
            active = np.asarray(new_active, dtype=np.int64)
        n_nodes = len(feature)
        gsum = np.bincount(node_of, weights=grad[idx], minlength=n_nodes)
        cnt = np.bincount(node_of, minlength=n_nodes)
        value = -gsum / (cnt + lam) * p.learning_rate
        return Tree(
            np.asarray(feature, dtype=np.int64),
            np.asarray(threshold, dtype=np.float64),
            np.asarray(left, dtype=np.int64),
            np.asarray(right, dtype=np.int64),
            np.asarray(value, dtype=np.float64),
        )

    def grow(self, idx, grad, cols) -> Tree:
        feature, threshold, left, right, value = [], [], [], [], []
        min_split = 2 * max(self.p.min_leaf_rows, int(np.ceil(self.p.min_child_weight)), 1)

        def new_node(ix):
            feature.append(-1)
            threshold.append(0.0)
            left.append(-1)
            right.append(-1)
            value.append(self.leaf_value(ix, grad))
            return len(feature) - 1

        def split(node, ix, s, hist):
            _, f, b = s
            mask = self.bins[ix, f] <= b
            li, ri = ix[mask], ix[~mask]
            feature[node], threshold[node] = f, float(self.cuts[f][b])
            left[node], right[node] = new_node(li), new_node(ri)
            small, large = (li, ri) if len(li) <= len(ri) else (ri, li)
            hs = self.histogram(small, grad)
            hl = (hist[0] - hs[0], hist[1] - hs[1])
            lh, rh = (hs, hl) if small is li else (hl, hs)
            return (left[node], li, lh), (right[node], ri, rh)

        def candidate(ix, hist):
            return self.best_split(hist, cols) if len(ix) >= min_split else None

        root = new_node(idx)
        root_hist = self.histogram(idx, grad)
        if self.p.max_leaves is None:
            stack = [(root, idx, root_hist, 0)]
            while stack:
                node, ix, hist, depth = stack.pop()
                if depth >= self.p.max_depth:
                    continue
                s = candidate(ix, hist)
                if s is None:
                    continue
                (ln, li, lh), (rn, ri, rh) = split(node, ix, s, hist)
                stack += [(ln, li, lh, depth + 1), (rn, ri, rh, depth + 1)]
        else:
            cand = {}
            depth = {root: 0}
            s = candidate(idx, root_hist)
            if s is not None:
                cand[root] = (s, idx, root_hist)
            leaves = 1
            while cand and leaves < self.p.max_leaves:
                node = max(cand, key=lambda k: cand[k][0][0])
                s, ix, hist = cand.pop(node)
                children = split(node, ix, s, hist)
                leaves += 1
                for child, cix, chist in children:
                    depth[child] = depth[node] + 1
                    if depth[child] < self.p.max_depth:
                        cs = candidate(cix, chist)
                        if cs is not None:
                            cand[child] = (cs, cix, chist)
        return Tree(
            np.asarray(feature, dtype=np.int64),
            np.asarray(threshold, dtype=np.float64),
            np.asarray(left, dtype=np.int64),
            np.asarray(right, dtype=np.int64),
            np.asarray(value, dtype=np.float64),
        )


def fit(X: np.ndarray, y: np.ndarray, params: BoostParams | None = None) -> Ensemble:
    """Fit a boosted ensemble; an empty input gives the constant-zero model."""
    p = params or BoostParams()
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, d = X.shape
    if n == 0:
        return Ensemble(0.0, [])
    base = float(y.mean())
    bins, cuts = _bin(X, p.max_bins)
    grower = _Grower(bins, cuts, p)
    rng = np.random.default_rng(p.seed)
    pred = np.full(n, base)
    ens = Ensemble(base, [])
    n_rows = max(1, int(round(p.subsample * n)))
    n_cols = max(1, int(round(p.colsample * d)))
    for _ in range(p.n_trees):
        grad = pred - y
        idx = np.sort(rng.choice(n, n_rows, replace=False)) if n_rows < n else np.arange(n)
        cols = np.zeros(d, dtype=bool)
        cols[rng.choice(d, n_cols, replace=False) if n_cols < d else np.arange(d)] = True
        tree = grower.grow(idx, grad, cols) if p.max_leaves is not None else grower.grow_levels(idx, grad, cols)
        ens.trees.append(tree)
        pred += tree.predict(X)
    return ens


# Production settings of the draw forecaster and the comparison's variants.
PRODUCTION = BoostParams(n_trees=500, max_depth=6, learning_rate=0.05, subsample=0.8, colsample=0.8, min_child_weight=5)
COMPARISON = BoostParams(n_trees=500, max_depth=6, learning_rate=0.05, subsample=0.8, colsample=0.8, min_child_weight=1)
LEAFWISE = BoostParams(
    n_trees=500, max_depth=6, learning_rate=0.05, subsample=1.0, colsample=0.8, min_child_weight=1e-3,
    reg_lambda=0.0, max_leaves=31, min_leaf_rows=20,
)
SYSTEM = BoostParams(n_trees=300, max_depth=5, learning_rate=0.05, subsample=0.8, colsample=0.8, min_child_weight=5)
