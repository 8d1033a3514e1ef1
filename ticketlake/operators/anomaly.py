"""Anomaly detectors over standardised entity vectors.

* Isolation forest: each tree's sample is the ``psi`` smallest seeded hashes
  of the entity keys (uniform, without replacement, independent of
  partitioning); trees grow in one grouped task each, and the forest, bounded
  by ``n_trees x (2 psi - 1)`` nodes, scores every entity in ``mapInPandas``.
* One-class SVM: random Fourier features of the RBF kernel (Rahimi & Recht,
  2007) with the linear one-class objective fitted by full-batch subgradient
  steps; each step is one aggregate over all entities.
* Robust Mahalanobis: minimum covariance determinant by concentration steps
  (Rousseeuw & Van Driessen, 1999); means and cross-products are aggregated in
  Spark, the 15 x 15 pseudo-inverse is a scalar parameter.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.kernels import isolation
from ticketlake.operators.ranking import exact_percentile, minmax
from ticketlake.session import checkpoint, scalar, ship_package, spread

N_TREES = 200
MAX_SAMPLES = 256
CONTAMINATION = 0.05
SEED = 42
SERVING_OFFSET = 0.3
SERVING_SPAN = 0.6
THRESHOLD = 0.6


def _dim(vectors: DataFrame, vec: str) -> int:
    return int(scalar(vectors.agg(F.max(F.size(vec)))) or 0)


class IsolationForestModel:
    """Fitted forest: trees as node arrays plus the contamination offset."""

    def __init__(self, trees, psi: int, offset: float | None = None):
        self.trees = trees
        self.psi = psi
        self.offset = offset

    def score_frame(self, df: DataFrame, key: str, vec: str) -> DataFrame:
        """Add ``s`` = 2^(-E[h]/c(psi)) to every row."""
        trees, psi = self.trees, self.psi
        schema = f"{key} string, s double"

        def score(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
                yield pd.DataFrame({key: pdf[key].to_numpy(), "s": isolation.scores(trees, X, psi)})

        ship_package(df.sparkSession)
        return df.select(key, vec).mapInPandas(score, schema)

    def to_json(self) -> str:
        return json.dumps(
            {
                "psi": self.psi,
                "offset": self.offset,
                "trees": [[a.tolist() for a in t] for t in self.trees],
            }
        )

    @staticmethod
    def from_json(text: str) -> "IsolationForestModel":
        d = json.loads(text)
        trees = [
            tuple(np.asarray(a, dtype=np.int64 if i != 1 else np.float64) for i, a in enumerate(t))
            for t in d["trees"]
        ]
        return IsolationForestModel(trees, d["psi"], d["offset"])


def fit_isolation_forest(vectors: DataFrame, key: str, vec: str, n_trees: int = N_TREES,
                         max_samples: int = MAX_SAMPLES, seed: int = SEED) -> IsolationForestModel:
    n = vectors.count()
    psi = min(max_samples, n)
    # Keep a candidate row for tree t with probability p, generous enough that
    # each tree still has its psi smallest hashes among the candidates.
    p = 1.0 if n <= psi else min(1.0, (psi + 10 * math.sqrt(psi) + 50) / n)
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    cand = vectors.select(key, trees)
    u = (F.abs(F.xxhash64(F.col(key), F.col("tree"), F.lit(seed))) % F.lit(1 << 52)) / F.lit(float(1 << 52))
    cand = cand.withColumn("_u", u).where(F.col("_u") < F.lit(p))
    from pyspark.sql import Window

    w = Window.partitionBy("tree").orderBy("_u", key)
    picked = cand.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= psi).select("tree", key, "_u")
    # The sample holds at most n_trees x psi rows, so it is the broadcast side;
    # only sampled entities carry their vectors into the tree tasks.
    sample = vectors.select(key, vec).join(F.broadcast(picked), key)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        X = np.stack(pdf.sort_values(["_u", key])[vec].to_numpy()).astype(np.float64)
        f, th, le, ri, sz = isolation.grow_tree(X, seed * 100003 + t, int(math.ceil(math.log2(max(psi, 2)))))
        return pd.DataFrame(
            {"tree": [t], "feature": [f.tolist()], "threshold": [th.tolist()], "left": [le.tolist()],
             "right": [ri.tolist()], "size": [sz.tolist()]}
        )

    schema = "tree int, feature array<long>, threshold array<double>, left array<long>, right array<long>, size array<long>"
    ship_package(vectors.sparkSession)
    rows = spread(sample, ["tree"], n_trees).groupBy("tree").applyInPandas(grow, schema).collect()
    rows.sort(key=lambda r: r["tree"])
    forest = [
        (np.asarray(r["feature"], np.int64), np.asarray(r["threshold"], np.float64), np.asarray(r["left"], np.int64),
         np.asarray(r["right"], np.int64), np.asarray(r["size"], np.int64))
        for r in rows
    ]
    model = IsolationForestModel(forest, psi)
    scored = checkpoint(model.score_frame(vectors, key, vec))
    model.offset = exact_percentile(scored, "s", 1.0 - CONTAMINATION)
    return model


def isolation_forest_scores(vectors: DataFrame, key: str, vec: str, model: IsolationForestModel | None = None) -> DataFrame:
    """(key, raw_score, anomaly_score): raw = offset - s, score = min-max of -raw over the batch."""
    model = model or fit_isolation_forest(vectors, key, vec)
    scored = model.score_frame(vectors, key, vec).withColumn("raw_score", F.lit(model.offset) - F.col("s"))
    scored = checkpoint(scored.withColumn("_f", -F.col("raw_score")))
    return minmax(scored, "_f").select(key, "raw_score", "anomaly_score")


def fixed_scale_scores(df: DataFrame, key: str, vec: str, model: IsolationForestModel,
                       threshold: float = THRESHOLD) -> DataFrame:
    """Batch-independent score clip((0.3 - raw) / 0.6, 0, 1), flagged before rounding."""
    scored = model.score_frame(df, key, vec).withColumn("raw", F.lit(model.offset) - F.col("s"))
    score = F.least(F.greatest((F.lit(SERVING_OFFSET) - F.col("raw")) / F.lit(SERVING_SPAN), F.lit(0.0)), F.lit(1.0))
    return scored.select(
        key,
        F.round(score, 4).alias("anomaly_score"),
        (score >= F.lit(threshold)).alias("is_flagged"),
        F.lit(float(threshold)).alias("threshold"),
    )


# ----------------------------------------------------------------- one-class SVM


def random_fourier_features(vectors: DataFrame, key: str, vec: str, W: np.ndarray, b: np.ndarray) -> DataFrame:
    """(key, phi) with phi(x) = sqrt(2/D) cos(W x + b), computed per Arrow batch."""
    scale = math.sqrt(2.0 / W.shape[0])

    def featurize(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            phi = scale * np.cos(X @ W.T + b[None, :])
            yield pd.DataFrame({key: pdf[key].to_numpy(), "phi": list(phi)})

    ship_package(vectors.sparkSession)
    return vectors.select(key, vec).mapInPandas(featurize, f"{key} string, phi array<double>")


def partial_sums(df: DataFrame, fn, width: int) -> np.ndarray:
    """Sum of ``fn(batch) -> vector`` over all rows, reduced inside Spark.

    Each task adds up its own batches and emits one vector; the vectors are
    summed per position by a Spark aggregation, so only the final ``width``
    numbers reach the driver whatever the number of tasks.
    """

    def run(batches):
        acc = np.zeros(width)
        for pdf in batches:
            if not pdf.empty:
                acc += np.asarray(fn(pdf), dtype=np.float64)
        yield pd.DataFrame({"v": [acc.tolist()]})

    ship_package(df.sparkSession)
    parts = df.mapInPandas(run, "v array<double>")
    sums = parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
    total = np.zeros(width)
    for r in sums:
        total[r["i"]] = r["x"]
    return total


def _stack(pdf: pd.DataFrame, vec: str) -> np.ndarray:
    return np.stack(pdf[vec].to_numpy()).astype(np.float64)


def _with_values(df: DataFrame, key: str, vec: str, fn, name: str) -> DataFrame:
    """Add one double column computed from the vectors of each Arrow batch."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            yield pd.DataFrame({key: pdf[key].to_numpy(), name: fn(_stack(pdf, vec))})

    ship_package(df.sparkSession)
    return df.select(key, vec).mapInPandas(run, f"{key} string, {name} double")


def one_class_svm_scores(vectors: DataFrame, key: str, vec: str, nu: float = CONTAMINATION,
                         n_components: int = 128, iterations: int = 40, seed: int = SEED) -> DataFrame:
    """(key, raw_score, anomaly_score) of an approximate RBF one-class SVM.

    gamma = 1 / (d * variance of all standardised values). With phi the random
    Fourier features, the primal objective 1/2 |w|^2 - rho + 1/(nu n) sum
    max(0, rho - w.phi) is minimised by alternating an approximate nu-quantile
    for rho with a full-batch subgradient step on w. The decision value is
    w.phi(x) - rho, positive inside the learned support.
    """
    d = _dim(vectors, vec)
    stats = vectors.select(F.explode(vec).alias("v")).agg(F.var_pop("v").alias("var")).first()
    var = stats["var"] or 1.0
    gamma = 1.0 / (d * var) if var > 0 else 1.0
    rng = np.random.default_rng(seed)
    W = rng.normal(scale=math.sqrt(2 * gamma), size=(n_components, d))
    b = rng.uniform(0, 2 * math.pi, size=n_components)
    phi = checkpoint(random_fourier_features(vectors, key, vec, W, b))
    n = phi.count()
    w = partial_sums(phi, lambda pdf: _stack(pdf, "phi").sum(axis=0), n_components) / n
    bins = 4096

    def measure(w_now: np.ndarray, below: float | None) -> tuple[float, np.ndarray]:
        """The nu-quantile of w.phi, and the sum of the features that score under ``below``.

        |w.phi| <= |w| sqrt(2), so a fixed histogram on that range locates the
        quantile to within one bin width.
        """
        bound = float(np.linalg.norm(w_now) * math.sqrt(2.0)) or 1.0

        def step(pdf):
            X = _stack(pdf, "phi")
            s = X @ w_now
            hist = np.histogram(s, bins=bins, range=(-bound, bound))[0]
            return np.concatenate([hist, X[s < below].sum(axis=0) if below is not None else np.zeros(len(w_now))])

        tot = partial_sums(phi, step, bins + n_components)
        edge = int(np.searchsorted(np.cumsum(tot[:bins]), nu * n))
        return -bound + (edge + 1) * (2 * bound / bins), tot[bins:]

    rho = None
    for it in range(iterations):
        rho_new, outside = measure(w.copy(), rho)
        if rho is not None:
            w = w - (1.0 / (it + 1)) * (w - outside / (nu * n))
        rho = rho_new
    rho, _ = measure(w.copy(), None)  # the offset belongs to the final weights
    w_final = w.copy()
    scored = _with_values(phi, key, "phi", lambda X: X @ w_final, "s")
    scored = scored.withColumn("raw_score", F.col("s") - F.lit(rho)).withColumn("_f", -F.col("raw_score"))
    return minmax(checkpoint(scored), "_f").select(key, "raw_score", "anomaly_score")


# ----------------------------------------------------------------- robust covariance


def _moments(df: DataFrame, vec: str, d: int, keep=None):
    """Count, mean and covariance (population) of the vectors, from partial sums."""

    def part(pdf):
        X = _stack(pdf, vec)
        if keep is not None:
            X = X[keep(X)]
        return np.concatenate([[len(X)], X.sum(axis=0), (X.T @ X).ravel()])

    tot = partial_sums(df.select(vec), part, 1 + d + d * d)
    n = tot[0]
    mu = tot[1 : 1 + d] / n
    second = tot[1 + d :].reshape(d, d) / n
    return n, mu, second - np.outer(mu, mu)


def _sq_mahalanobis(X: np.ndarray, mu: np.ndarray, prec: np.ndarray) -> np.ndarray:
    Z = X - mu
    return np.einsum("ij,jk,ik->i", Z, prec, Z)


def robust_mahalanobis_scores(vectors: DataFrame, key: str, vec: str, support: float = 0.9,
                              starts: int = 4) -> DataFrame:
    """(key, raw_score, anomaly_score) under a minimum-covariance-determinant fit.

    Concentration steps keep the ``support`` fraction with the smallest squared
    distances (cut at their exact percentile). They start from the full data
    and from seeded small samples; after two steps each, the start with the
    smallest determinant goes on until its determinant no longer falls, which
    it does at every step before. A pseudo-inverse handles a singular covariance.
    raw = the 95th percentile of the squared distances minus the squared
    distance.
    """
    d = _dim(vectors, vec)
    data = checkpoint(vectors.select(key, vec))

    def concentrate(mu: np.ndarray, cov: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        prec = np.linalg.pinv(cov)
        d2 = _with_values(data, key, vec, lambda X: _sq_mahalanobis(X, mu, prec), "d2")
        cut = exact_percentile(d2, "d2", support)
        _, new_mu, new_cov = _moments(data, vec, d, keep=lambda X: _sq_mahalanobis(X, mu, prec) <= cut)
        return np.linalg.slogdet(new_cov + 1e-12 * np.eye(d))[1], new_mu, new_cov

    tried = []
    for start in range(starts + 1):
        rows = data.orderBy(F.xxhash64(F.col(key), F.lit(SEED + start)), key).limit(5 * (d + 1)) if start else data
        _, mu, cov = _moments(rows, vec, d)
        _, mu, cov = concentrate(mu, cov)
        tried.append(concentrate(mu, cov))
    last, mu, cov = min(tried, key=lambda t: t[0])
    while (step := concentrate(mu, cov))[0] < last - 1e-9:
        last, mu, cov = step
    m_fin, p_fin = mu.copy(), np.linalg.pinv(cov)
    scored = checkpoint(_with_values(data, key, vec, lambda X: _sq_mahalanobis(X, m_fin, p_fin), "d2"))
    offset = exact_percentile(scored, "d2", 1.0 - CONTAMINATION)
    scored = scored.withColumn("raw_score", F.lit(offset) - F.col("d2")).withColumn("_f", -F.col("raw_score"))
    return minmax(scored, "_f").select(key, "raw_score", "anomaly_score")


def density_outlier_scores(vectors: DataFrame, key: str, vec: str, eps: float = 0.5, min_samples: int = 50,
                           k: int = 5) -> DataFrame:
    """0.7 x noise + 0.3 x min-max of the mean distance to the k nearest non-noise points."""
    from ticketlake.operators.neighbors import dbscan, knn

    labels = checkpoint(dbscan(vectors, key, vec, eps, min_samples).select(key, "is_noise"))
    n_noise = scalar(labels.agg(F.count_if("is_noise")))
    n = labels.count()
    if n_noise == 0 or n_noise == n:
        return labels.select(key, "is_noise", F.col("is_noise").cast("double").alias("anomaly_score"))
    dense = vectors.join(labels.where(~F.col("is_noise")).select(key), key)
    nb = knn(vectors, key, vec, k, refs=dense, include_self=True)
    dist = nb.groupBy(key).agg(F.avg("dist").alias("_d"))
    scored = minmax(labels.join(dist, key, "left"), "_d", "_dn")
    score = F.lit(0.7) * F.col("is_noise").cast("double") + F.lit(0.3) * F.col("_dn")
    return scored.select(key, "is_noise", score.alias("anomaly_score"))
