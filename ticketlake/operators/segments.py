"""Player segmentation: k-means with restarts, segment naming and summaries.

All starts of k-means advance together, so one pass over the data serves the
whole round. They begin where they converge on a bounded sample, which leaves
few rounds for the full data, and starts that have reached the same centroids
go on as one. The passes read vectors packed into matrices, and each covers
many steps: only rows near a boundary can change clusters while centroids
move a little, so a bounded number of them is enough until they have moved
farther. Naming uses the k
cluster means (k rows) only.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.anomaly import partial_sums
from ticketlake.session import checkpoint

K = 5
N_STARTS = 20
MAX_ITER = 500
SEED = 42
SAMPLE_ROWS = 10_000  # rows on which the starts are warmed up
CHUNK_CELLS = 32_768  # distances that are worked on at once; they fit in a core's cache
STILL = 1e-9  # centres that move less have converged
NEAR_ROWS = 100_000  # most rows near a boundary, over all starts, that steps between two passes work on
REACHES = 2.0 ** -np.arange(0, 30, 0.5)  # how far centroids may move between two passes; the largest with few enough rows holds
SAME = 1e-7  # starts whose centres differ less are one
# Greedy naming order: (profile column, segment name), each cluster used once.
NAMING_RULES = [
    ("days_since_last_txn", "dormant"),
    ("total_spend", "high_value"),
    ("draw_game_ratio", "draw_enthusiast"),
    ("scratcher_ratio", "regular_scratcher"),
]
DEFAULT_NAME = "casual"


@dataclass
class SegmentModel:
    """Centroids of the segments, in the space of the standardised vectors."""

    centers: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, c.tolist()) for i, c in enumerate(self.centers)]
        spark.createDataFrame(rows, "segment int, center array<double>").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SegmentModel:
        rows = spark.read.parquet(path).orderBy("segment").collect()  # a row per segment
        return SegmentModel(np.array([r["center"] for r in rows]))


def _round_sums(X: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Cost, member counts and member sums of every start, from starts x k x d centroids."""
    starts, k, d = centers.shape
    flat = centers.transpose(1, 0, 2).reshape(-1, d)
    twice, length = 2 * flat, (flat * flat).sum(1)[:, None]
    cost, counts, sums = np.zeros(starts), np.zeros((k, starts)), np.zeros((k * starts, d))
    step = max(1, CHUNK_CELLS // len(flat))
    for at in range(0, len(X), step):
        rows = X[at : at + step]
        d2 = ((rows * rows).sum(1) - twice @ rows.T + length).reshape(k, starts, len(rows))
        least = d2.min(axis=0)
        members, free = np.empty(d2.shape), np.ones(least.shape, bool)
        for j in range(k):  # of equally near centroids the first has the row
            mine = free & (d2[j] == least)
            members[j] = mine
            free &= ~mine
        cost += np.maximum(least, 0).sum(1)
        counts += members.sum(2)
        sums += members.reshape(-1, len(rows)) @ rows
    return np.concatenate([cost, counts.T.ravel(), sums.reshape(k, starts, d).transpose(1, 0, 2).ravel()])


def _advance(total: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of the centroids that ``total`` was summed for, and the means that follow them; empty clusters stay."""
    starts, k, d = centers.shape
    counts = total[starts : starts + starts * k].reshape(starts, k, 1)
    sums = total[starts + starts * k :].reshape(starts, k, d)
    return total[:starts], np.where(counts > 0, sums / np.maximum(counts, 1), centers)


def _spread_start(X: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k rows, each drawn with a chance that grows with the squared distance to those before it (k-means++)."""
    picked = [X[rng.integers(len(X))]]
    while len(picked) < k:
        away = np.min([((X - c) ** 2).sum(1) for c in picked], axis=0)
        picked.append(X[rng.choice(len(X), p=away / away.sum())] if away.any() else picked[0])
    return np.array(picked)


def _different(centers: np.ndarray) -> np.ndarray:
    """First of each group of starts with the same centroids, in whatever order they are numbered."""
    kept: list[int] = []
    for i, mine in enumerate(centers):
        away = np.abs(mine[None, :, None] - centers[kept][:, None]).max(axis=3)
        if not ((away.min(axis=1) <= SAME).all(axis=1) & (away.min(axis=2) <= SAME).all(axis=1)).any():
            kept.append(i)
    return np.array(kept)


def _leeway(X: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """How far all centroids of a start may move before a row can change clusters, as starts x rows."""
    d2 = (X * X).sum(1) - 2 * centers @ X.T + (centers * centers).sum(2)[:, :, None]
    away = np.sort(np.sqrt(np.maximum(d2, 0)), axis=1)
    return (away[:, 1] - away[:, 0]) / 2 - 1e-6 if away.shape[1] > 1 else np.full(away[:, 0].shape, np.inf)


def _follow(near: np.ndarray, total: np.ndarray, start: np.ndarray, reach: float, steps: int) -> tuple[np.ndarray, int]:
    """Steps of one start from the sums of all rows at its centroids, while these stay within ``reach``.

    ``near`` holds every row that can change clusters meanwhile. Returns the
    centroids and how many steps are left, none if the centroids rest.
    """
    rest, now = total - _round_sums(near, start[None]), start
    while steps:
        before, now = now, _advance(rest + _round_sums(near, now[None]), now[None])[1][0]
        steps -= 1
        if np.abs(now - before).max() <= STILL:
            return now, 0
        if np.sqrt(((now - start) ** 2).sum(1)).max() > reach:
            break
    return now, steps


def _packed(vectors: DataFrame, vec: str) -> DataFrame:
    """The vectors as matrices of one Arrow batch each, which every pass can use as they are."""

    def pack(batches):
        for pdf in batches:
            if not pdf.empty:
                yield pd.DataFrame({"n": [len(pdf)], "matrix": [np.stack(pdf[vec].to_numpy()).astype(np.float64).tobytes()]})

    return checkpoint(vectors.select(vec).mapInPandas(pack, "n int, matrix binary"))


def fit_kmeans(vectors: DataFrame, key: str, vec: str = "features", k: int = K, n_starts: int = N_STARTS,
               max_iter: int = MAX_ITER, seed: int = SEED) -> SegmentModel:
    """Best of ``n_starts`` seeded k-means fits by the within-cluster sum of squares.

    Every start runs until its centroids rest, or for ``max_iter`` steps over
    the full data. A pass reads the vectors for all starts that still move.
    """
    rows = vectors.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(SAMPLE_ROWS).select(vec).collect()
    sample = np.array([r[0] for r in rows], np.float64)
    if not len(sample):
        raise ValueError("k-means needs at least one row")
    centers = np.stack([_spread_start(sample, k, np.random.default_rng(seed + i)) for i in range(n_starts)])
    for _ in range(max_iter):
        before = centers
        centers = _advance(_round_sums(sample, centers), centers)[1]
        if np.abs(centers - before).max() <= STILL:
            break
    data = _packed(vectors, vec)
    centers = centers[_different(centers)]
    left = np.full(len(centers), max_iter)
    while (moving := np.flatnonzero(left)).size:
        now = centers[moving]
        totals, n_near = _pass(data, now)
        fits = n_near <= NEAR_ROWS // len(now)
        reach = np.where(fits.any(axis=1), REACHES[fits.argmax(axis=1)], -1.0)
        near = _near_rows(data, now, reach)
        for i, start in enumerate(moving):
            centers[start], left[start] = _follow(near[i], totals[i], now[i], reach[i], left[start])
        kept = _different(centers)
        centers, left = centers[kept], left[kept]
    cost = [total[0] for total in _pass(data, centers)[0]]
    return SegmentModel(centers[int(np.argmin(cost))])


def _matrices(pdf: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(m).reshape(n, -1) for n, m in zip(pdf["n"], pdf["matrix"])]


def _pass(data: DataFrame, centers: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sums of all rows for each start, and how many rows can change clusters within each of ``REACHES``."""
    starts, k, d = centers.shape

    def sums(pdf: pd.DataFrame) -> np.ndarray:
        found = 0
        for X in _matrices(pdf):
            near = [np.searchsorted(np.sort(x), REACHES, side="right") for x in _leeway(X, centers)]
            found = found + np.concatenate([_round_sums(X, centers), np.ravel(near)])
        return found

    width = starts * (1 + k + k * d)
    cost, counts, members, near = np.split(
        partial_sums(data, sums, width + starts * len(REACHES)), [starts, starts * (1 + k), width])
    parts = zip(cost.reshape(starts, 1), counts.reshape(starts, -1), members.reshape(starts, -1))
    return [np.concatenate(p) for p in parts], near.reshape(starts, -1)


def _near_rows(data: DataFrame, centers: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
    """For each start the rows that can change clusters while its centroids move by ``reach``; at most ``NEAR_ROWS``."""

    def pick(batches):
        for pdf in batches:
            for X in _matrices(pdf):
                near = _leeway(X, centers) <= reach[:, None]
                yield pd.DataFrame({"start": range(len(near)), "matrix": [X[rows].tobytes() for rows in near]})

    found: list[list[bytes]] = [[] for _ in centers]
    for r in data.mapInPandas(pick, "start int, matrix binary").collect():
        found[r["start"]].append(bytes(r["matrix"]))
    return [np.frombuffer(b"".join(parts)).reshape(-1, centers.shape[2]) for parts in found]


def assign(model: SegmentModel, vectors: DataFrame, key: str, vec: str = "features") -> DataFrame:
    """(key, kmeans_segment, distance) to the nearest final centroid."""

    def squared(center: np.ndarray) -> Column:
        centre = F.array(*[F.lit(float(x)) for x in center])
        return F.aggregate(F.zip_with(vec, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)

    away = vectors.select(key, F.array(*[squared(c) for c in model.centers]).alias("_d"))
    nearest = F.array_min("_d")
    return away.select(
        key, (F.array_position("_d", nearest) - 1).cast("int").alias("kmeans_segment"), F.sqrt(nearest).alias("distance")
    )


def name_segments(profiles: DataFrame, segments: DataFrame, key: str) -> dict[int, str]:
    """Greedy names from unscaled cluster means; ties go to the lower cluster id."""
    cols = [c for c, _ in NAMING_RULES]
    means = (
        profiles.join(segments, key)
        .groupBy("kmeans_segment")
        .agg(*[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in cols])
        .collect()
    )
    remaining = {r["kmeans_segment"]: r for r in means}
    names: dict[int, str] = {}
    for col, name in NAMING_RULES:
        if not remaining:
            break
        best = sorted(remaining, key=lambda c: (-(remaining[c][col] or 0.0), c))[0]
        names[best] = name
        del remaining[best]
    for c in remaining:
        names[c] = DEFAULT_NAME
    return names


def name_column(names: dict[int, str]) -> Column:
    items = []
    for c, n in sorted(names.items()):
        items += [F.lit(int(c)), F.lit(n)]
    m = F.create_map(*items) if items else F.create_map().cast("map<int,string>")
    return F.coalesce(m[F.col("kmeans_segment")], F.lit(DEFAULT_NAME))


def names_to_json(names: dict[int, str]) -> str:
    return json.dumps({str(k): v for k, v in names.items()})


def names_from_json(text: str) -> dict[int, str]:
    return {int(k): v for k, v in json.loads(text).items()}
