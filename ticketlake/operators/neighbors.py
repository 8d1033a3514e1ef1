"""Exact neighbour queries among feature vectors, as blocked Spark jobs.

A search cuts its references into regions (``Regions``), the leaves of a k-d
tree with about ``block_rows`` rows each. References stay in their region, and
a query visits only regions whose bounding box lies within the distance that it
searches. Each visit is part of one ``cogroup`` task that emits per-point results
(a count, the k nearest candidates, or component links), never the pairs
themselves. Regions and their visitors are cut into blocks where they are
crowded, so memory per task is bounded whatever the data size.

Built on the regions:

* ``dbscan``: density clusters (Ester et al., 1996). Cells whose diagonal is
  ``eps`` make crowded places cheap: a full cell is core without any distance,
  and counts as one node when clusters are joined.
* ``knn``: k nearest neighbours with ties broken by key.
* ``local_outlier_factor`` (Breunig et al., 2000).

``silhouette`` compares all pairs of a bounded sample, by pairs of blocks (``tiles``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.components import connected_components
from ticketlake.operators.ranking import global_row_number
from ticketlake.session import bounded_broadcast, checkpoint, saved, scalar, ship_package, spread

BLOCK_ROWS = 1024  # of a tile of all pairs
REGION_ROWS = 32_768  # larger regions have fewer visitors from outside
KNN_REGION_ROWS = 4096  # within a region, the k nearest are found among all references
MAX_DEPTH = 10  # of the tree of regions; each query is compared with all boxes
TREE_SAMPLE = 50_000  # references that the tree is cut by
LEAST_REGIONS = 16  # of tables too small to fill as many, so that their search isn't left to one task
LEAST_ROWS = 4096  # smaller regions aren't worth a task
SMALL_BLOCK = 128
SEED = 42
# Points of a full cell that are tried first when cells are joined into clusters.
CELL_SAMPLE = 16
# Cluster-number tables above this many rows are joined with a shuffle.
MAX_BROADCAST_CLUSTERS = 100_000


def _fresh(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _matrix(pdf: pd.DataFrame, vec: str) -> np.ndarray:
    if pdf.empty:
        return np.empty((0, 0))
    return np.stack(pdf[vec].to_numpy()).astype(np.float64)


def _distances(Q: np.ndarray, R: np.ndarray) -> np.ndarray:
    """Euclidean distances; near-zero entries are recomputed exactly, so equal rows are 0."""
    q2 = (Q * Q).sum(axis=1)[:, None]
    r2 = (R * R).sum(axis=1)[None, :]
    d2 = np.maximum(q2 + r2 - 2.0 * (Q @ R.T), 0.0)
    close = np.nonzero(d2 <= 1e-9 * (q2 + r2 + 1.0))
    if len(close[0]):
        diff = Q[close[0]] - R[close[1]]
        d2[close] = (diff * diff).sum(axis=1)
    return np.sqrt(d2)


def tiles(points: DataFrame, key: str, cols: list[str], fn, schema: str, refs: DataFrame | None = None,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run ``fn(query_pdf, ref_pdf)`` on every pair of blocks of ``points`` x ``refs``."""
    refs = points if refs is None else refs
    nq = max(1, math.ceil(points.count() / block_rows))
    nr = max(1, math.ceil(refs.count() / block_rows))
    h = F.xxhash64(F.col(key))
    # Block ids are ints on both sides: the cogroup's hash partitioning must see
    # identical key types, or equal ids would land in different partitions.
    q = points.select(key, *cols, F.pmod(h, F.lit(nq)).cast("int").alias("qb"))
    q = q.withColumn("rb", F.explode(F.sequence(F.lit(0), F.lit(nr - 1)).cast("array<int>")))
    r = refs.select(key, *cols, F.pmod(h, F.lit(nr)).cast("int").alias("rb"))
    r = r.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)).cast("array<int>")))
    ship_package(points.sparkSession)
    q, r = spread(_fresh(q), ["qb", "rb"], nq * nr), spread(_fresh(r), ["qb", "rb"], nq * nr)
    return q.groupBy("qb", "rb").cogroup(r.groupBy("qb", "rb")).applyInPandas(fn, schema)


def _within(gap: np.ndarray, reach) -> np.ndarray:
    """Whether gaps per component add up to at most ``reach``, with room for rounding."""
    return np.sqrt((gap * gap).sum(axis=-1)) <= reach * (1 + 1e-6) + 1e-6


def _cut_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and cut of every inner node of a k-d tree, the children of node i being 2i + 1 and 2i + 2."""
    axes, cuts = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    inside = {0: sample}
    for node in range(len(axes)):
        rows = inside.pop(node)
        if len(rows):
            low, high = np.quantile(rows, [0.1, 0.9], axis=0)
            axis = int((high - low).argmax()) if (high > low).any() else int(np.ptp(rows, axis=0).argmax())
            x = rows[:, axis]
            middle = np.median(x)
            below = x[x < middle]
            # Many rows may share the middle value: they go to the side that leaves the halves more even.
            if len(below) and abs(2 * len(below) - len(x)) < abs(2 * (x <= middle).sum() - len(x)):
                middle = below.max()
            axes[node], cuts[node] = axis, middle
        right = rows[:, axes[node]] > cuts[node]
        inside[2 * node + 1], inside[2 * node + 2] = rows[~right], rows[right]
    return axes, cuts


class Regions:
    """References dealt to the leaves of a k-d tree, each with the bounding box of its references."""

    def __init__(self, refs: DataFrame, key: str, vec: str, cols: list[str], block_rows: int):
        self.key, self.vec, self.cols = key, vec, cols
        ship_package(refs.sparkSession)
        total = refs.count()
        self.block_rows = block_rows = min(block_rows, max(LEAST_ROWS, math.ceil(total / LEAST_REGIONS)))
        depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(total, 1) / block_rows))))
        picked = refs
        if total > TREE_SAMPLE:
            share = F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(1_000_000)) < math.ceil(1e6 * TREE_SAMPLE / total)
            picked = refs.where(share)
        sample = np.array([r[0] for r in picked.select(vec).collect()], np.float64) if depth else np.zeros((0, 1))
        self.axes, self.cuts = _cut_tree(sample, depth)
        self.refs = checkpoint(refs.select(key, *cols, self._home().alias("region")))
        d = int(scalar(self.refs.select(F.size(vec)).limit(1)) or 0)
        sides = [f(F.get(vec, F.lit(i))) for f in (F.min, F.max) for i in range(d)]
        found = self.refs.groupBy("region").agg(F.count(F.lit(1)), *sides).collect()  # a row per region
        self.ids = np.array([r[0] for r in found], np.int32)
        self.sizes = [r[1] for r in found]
        self.low = np.array([r[2 : 2 + d] for r in found], np.float64)
        self.high = np.array([r[2 + d :] for r in found], np.float64)

    def _home(self) -> Column:
        axes, cuts = self.axes, self.cuts

        @F.pandas_udf("int")
        def home(vectors: pd.Series) -> pd.Series:
            node = np.zeros(len(vectors), np.int64)
            if len(axes) and len(vectors):
                X, rows = np.stack(vectors.to_numpy()).astype(np.float64), np.arange(len(vectors))
                while node[0] < len(axes):
                    node = 2 * node + 1 + (X[rows, axes[node]] > cuts[node])
            return pd.Series(node - (len(axes) if len(axes) else 0), dtype=np.int32)

        return home(self.vec)

    def _reached(self, reach: Column) -> Column:
        ids, low, high = self.ids, self.low, self.high

        @F.pandas_udf("array<int>")
        def reached(vectors: pd.Series, reach: pd.Series) -> pd.Series:
            found = []
            for x, r in zip(vectors, reach):
                found.append(ids[_within(np.maximum(np.maximum(low - x, x - high), 0.0), r)])
            return pd.Series(found, dtype=object)

        return reached(self.vec, reach)

    def visit(self, queries: DataFrame, fn, schema: str, reach: Column | None = None) -> DataFrame:
        """Run ``fn(query_pdf, ref_pdf)`` for every region and the queries within ``reach`` of its box.

        Without ``reach`` each query visits only the region that it falls in.
        """
        at = self._home() if reach is None else F.explode(self._reached(reach))
        visits = queries.select(self.key, *self.cols, at.alias("region"))
        n_queries = {r["region"]: r["count"] for r in visits.groupBy("region").count().collect()}
        blocks = [(int(i), math.ceil(n_queries[i] / self.block_rows), math.ceil(n / (2 * self.block_rows)))
                  for i, n in zip(self.ids, self.sizes) if i in n_queries]
        sizes = F.broadcast(queries.sparkSession.createDataFrame(blocks, "region int, n_qb int, n_rb int"))  # a row per region
        h = F.xxhash64(F.col(self.key))

        def others(n: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

        q = visits.join(sizes, "region").withColumn("qb", F.pmod(h, F.col("n_qb")).cast("int")).withColumn("rb", others("n_rb"))
        r = self.refs.join(sizes, "region").withColumn("rb", F.pmod(h, F.col("n_rb")).cast("int")).withColumn("qb", others("n_qb"))
        group, n_groups = ["region", "qb", "rb"], sum(a * b for _, a, b in blocks)
        q, r = (spread(_fresh(side.select(self.key, *self.cols, *group)), group, n_groups) for side in (q, r))
        return q.groupBy(*group).cogroup(r.groupBy(*group)).applyInPandas(fn, schema)


def _near_blocks(Q: np.ndarray, R: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of few queries and of the references near them; together they hold every pair within ``reach``."""
    todo = [(np.arange(len(Q)), np.arange(len(R)))] if len(Q) and len(R) else []
    while todo:
        qi, ri = todo.pop()
        X, Y = Q[qi], R[ri]
        ri = ri[_within(np.maximum(np.maximum(X.min(axis=0) - Y, Y - X.max(axis=0)), 0.0), reach)]
        if not len(ri):
            continue
        if len(qi) <= SMALL_BLOCK:
            yield qi, ri
            continue
        half = len(qi) // 2
        order = np.argpartition(X[:, np.ptp(np.quantile(X, [0.1, 0.9], axis=0), axis=0).argmax()], half)
        todo += [(qi[order[:half]], ri), (qi[order[half:]], ri)]


def eps_counts(points: DataFrame, key: str, vec: str, eps: float, block_rows: int = REGION_ROWS,
               refs: DataFrame | None = None) -> DataFrame:
    """Number of references (the point itself included) within ``eps`` of each point."""

    def count_near(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        Q, R, n = _matrix(qp, vec), _matrix(rp, vec), np.zeros(len(qp), np.int64)
        for qi, ri in _near_blocks(Q, R, eps):
            n[qi] += (_distances(Q[qi], R[ri]) <= eps).sum(axis=1)
        return pd.DataFrame({key: qp[key].to_numpy(), "cnt": n}, dtype=object)

    regions = Regions(points if refs is None else refs, key, vec, [vec], block_rows)
    part = regions.visit(points, count_near, f"{key} string, cnt long", F.lit(float(eps)))
    return part.groupBy(key).agg(F.sum("cnt").alias("n_neighbors"))


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of ``n`` nodes, which the edges ``a`` - ``b`` join."""
    labels = np.arange(n)
    while True:
        new, low = labels.copy(), np.minimum(labels[a], labels[b])
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _link_near(key: str, vec: str, eps: float):
    """Per task: edges that join the nodes of each local component of core points in a star, and border links.

    Points whose ``part`` is known to be the same are not compared again.
    """

    def link(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        Q, R, core = _matrix(qp, vec), _matrix(rp, vec), qp["is_core"].to_numpy(bool)
        codes, names = pd.factorize(np.concatenate([qp["node"].to_numpy(), rp["node"].to_numpy()]))
        parts = pd.factorize(np.concatenate([qp["part"].to_numpy(), rp["part"].to_numpy()]))[0]
        (qn, rn), (qpart, rpart) = np.split(codes, [len(qp)]), np.split(parts, [len(qp)])
        ends, border = [], []
        for qi, ri in _near_blocks(Q, R, eps):
            near = (_distances(Q[qi], R[ri]) <= eps) & (qpart[qi][:, None] != rpart[ri][None, :])
            lone, edge = near[~core[qi]], near[core[qi]]
            hit = lone.any(axis=1)
            border.append((qi[~core[qi]][hit], rn[ri[lone[hit].argmax(axis=1)]] if hit.any() else rn[:0]))
            if edge.any():
                # Queries that share a reference are joined, and each reference is tied to one of its queries.
                mine, seen, shared = qn[qi[core[qi]]], edge.any(axis=0), edge.astype(np.float32)
                one, other = np.nonzero(np.triu(shared @ shared.T, 1))
                ends += [(mine[one], mine[other]), (rn[ri[seen]], mine[edge[:, seen].argmax(axis=0)])]
        a, b = (np.concatenate([e[i] for e in ends]) if ends else codes[:0] for i in (0, 1))
        root = _components(len(names), a, b)
        joined = np.flatnonzero(root != np.arange(len(names)))
        bq, br = (np.concatenate([e[i] for e in border]) if border else codes[:0] for i in (0, 1))
        return pd.DataFrame({
            "src": np.concatenate([names[joined], qp[key].to_numpy()[bq]]),
            "dst": np.concatenate([names[root[joined]], names[br]]),
            "kind": ["core"] * len(joined) + ["border"] * len(bq),
        }, dtype=object)

    return link


def connected_labels(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Smallest node key of each node's component."""
    found = connected_components(edges).withColumnRenamed("node", "_node")
    return nodes.join(found, F.col(key) == F.col("_node"), "left").select(key, F.coalesce("component", key).alias("label"))


def _cells(points: DataFrame, key: str, vec: str, eps: float) -> DataFrame:
    """Add ``cell`` (grid places on all components), ``cell_key`` (its smallest key) and ``cell_n`` (its points).

    Two points of a cell are never farther apart than its diagonal, ``eps``.
    """
    d = int(scalar(points.agg(F.max(F.size(vec)))) or 1)
    side = eps / math.sqrt(d) * (1 - 1e-9)
    at = points.select(key, vec, F.transform(vec, lambda x: F.floor(x / side)).alias("cell"))
    cells = at.groupBy(F.col("cell").alias("_cell")).agg(F.min(key).alias("cell_key"), F.count(F.lit(1)).alias("cell_n"))
    return at.join(cells, F.col("cell") == F.col("_cell")).drop("_cell")


def _neighbouring_parts(full: DataFrame, key: str, eps: float, block_rows: int) -> DataFrame:
    """Keys of full cells that lie within ``eps`` of a full cell of another part."""
    side = 1.0 / math.sqrt(int(scalar(full.agg(F.max(F.size("cell")))) or 1))  # in units of eps
    cells = full.groupBy("cell_key", "part").agg(F.first("cell").alias("cell"))
    cells = cells.select("cell_key", "part", F.transform("cell", lambda c: c * F.lit(side)).alias("corner"))

    def meet(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        Q, R, found = _matrix(qp, "corner"), _matrix(rp, "corner"), np.zeros(len(qp), bool)
        qpart, rpart = np.split(pd.factorize(np.concatenate([qp["part"].to_numpy(), rp["part"].to_numpy()]))[0], [len(qp)])
        for qi, ri in _near_blocks(Q, R, 2.0):
            for i in qi:
                away = ri[rpart[ri] != qpart[i]]
                found[i] |= _within(np.maximum(np.abs(R[away] - Q[i]) - side, 0.0), 1.0).any()
        return pd.DataFrame({"cell_key": qp["cell_key"].to_numpy()[found]}, dtype=object)

    # Corners of two such cells are at most a diagonal and the gap apart.
    regions = Regions(cells, "cell_key", "corner", ["corner", "part"], block_rows)
    return regions.visit(cells, meet, "cell_key string", F.lit(2.0)).distinct()


def dbscan(points: DataFrame, key: str, vec: str, eps: float = 0.5, min_samples: int = 50,
           block_rows: int = REGION_ROWS) -> DataFrame:
    """Density clusters: (key, is_core, is_noise, dbscan_cluster), noise labelled -1.

    A cell with ``min_samples`` points is full: all of them are core and one
    node of the cluster graph, and none is searched around. Only points outside
    full cells count their neighbours. Full cells are joined over a few points
    of each; those near a cell of another cluster are then compared in full.
    A crowded place so costs time in proportion to its points. Cluster numbers
    are dense ranks of each component's smallest node.
    """
    placed = checkpoint(_cells(points, key, vec, eps).withColumn("full", F.col("cell_n") >= min_samples))
    counts = eps_counts(placed.where("!full"), key, vec, eps, block_rows, refs=placed)
    node = F.when(F.col("full"), F.col("cell_key")).otherwise(F.col(key))
    flagged = placed.join(counts, key, "left").select(
        key, vec, "cell", "cell_key", "full", node.alias("node"), (F.col("full") | (F.col("n_neighbors") >= min_samples)).alias("is_core")
    )
    flagged = checkpoint(flagged.withColumn("part", F.col(key)))
    n_core, n_full = flagged.agg(F.count_if("is_core"), F.count_if("full")).first()
    if not n_core:
        return flagged.select(
            key, "is_core", F.lit(True).alias("is_noise"), F.lit(-1).cast("int").alias("dbscan_cluster")
        )
    link, link_schema = _link_near(key, vec, eps), "src string, dst string, kind string"
    cols = [vec, "is_core", "node", "part"]

    def links(queries: DataFrame, refs: DataFrame) -> DataFrame:
        regions = Regions(refs, key, vec, cols, block_rows)
        return saved(regions.visit(queries, link, link_schema, F.lit(float(eps))), "density_links")

    found = links(flagged.where("!full"), flagged.where("is_core"))
    if n_full:
        place = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64(key), key))
        few = flagged.where("full").withColumn("_k", place).where(F.col("_k") <= CELL_SAMPLE).drop("_k")
        found = found.unionByName(links(few, few))
        parts = connected_labels(flagged.where("full").select("node").distinct(), found.where("kind = 'core'"), "node")
        full = checkpoint(flagged.where("full").drop("part").join(parts.withColumnRenamed("label", "part"), "node"))
        rest = checkpoint(full.join(_neighbouring_parts(full, key, eps, block_rows), "cell_key", "left_semi"))
        if not rest.isEmpty():
            found = found.unionByName(links(rest, rest))
    nodes = flagged.where("is_core").select("node").distinct()
    labels = checkpoint(connected_labels(nodes, found.where("kind = 'core'"), "node"))
    border = found.where("kind = 'border'").join(labels.withColumnRenamed("node", "dst"), "dst")
    border = border.groupBy(F.col("src").alias("node")).agg(F.min("label").alias("label"))
    roots = labels.select("label").distinct()
    ids = global_row_number(roots, [F.col("label")], "_n").select("label", (F.col("_n") - 1).alias("dbscan_cluster"))
    numbered = labels.unionByName(border).join(bounded_broadcast(ids, MAX_BROADCAST_CLUSTERS, "clusters"), "label")
    out = flagged.join(numbered, "node", "left")
    return out.select(
        key,
        "is_core",
        F.col("dbscan_cluster").isNull().alias("is_noise"),
        F.coalesce("dbscan_cluster", F.lit(-1)).cast("int").alias("dbscan_cluster"),
    )


def _knn_tile(key: str, vec: str, k: int, include_self: bool):
    def best(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        Q, R, qk, rk = _matrix(qp, vec), _matrix(rp, vec), qp[key].to_numpy(), rp[key].to_numpy()
        found = [(qk[:0], rk[:0], np.zeros(0))]
        for start in range(0, len(qp) if len(rp) else 0, SMALL_BLOCK):
            names = qk[start : start + SMALL_BLOCK]
            d = _distances(Q[start : start + SMALL_BLOCK], R)
            if not include_self:
                d = np.where(names[:, None] == rk[None, :], np.inf, d)
            kk = min(k, d.shape[1])
            kth = np.partition(d, kk - 1, axis=1)[:, kk - 1 : kk]
            rows, cols = np.nonzero((d <= kth) & np.isfinite(d))
            dist = d[rows, cols]
            order = np.lexsort((rk[cols].astype(str), dist, rows))
            rows, cols, dist = rows[order], cols[order], dist[order]
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < k
            found.append((names[rows[keep]], rk[cols[keep]], dist[keep]))
        return pd.DataFrame({c: np.concatenate(x) for c, x in zip((key, "nbr", "dist"), zip(*found))}, dtype=object)

    return best


def _top_k(cand: DataFrame, key: str, k: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy("dist", "nbr")
    return cand.withColumn("nbr_rank", F.row_number().over(w)).where(F.col("nbr_rank") <= k)


def knn(points: DataFrame, key: str, vec: str, k: int, refs: DataFrame | None = None,
        include_self: bool = False, block_rows: int = KNN_REGION_ROWS) -> DataFrame:
    """The ``k`` nearest references of every point: (key, nbr, dist, nbr_rank).

    Ties at equal distance go to the smaller reference key. The k best of the
    region that a query falls in tell how far it must search; it then visits
    the regions within that distance, and a top-k window merges what it finds. Of
    references with equal vectors only the smallest keys can be neighbours, so
    the others are left out however many they are.
    """
    fn = _knn_tile(key, vec, k, include_self)
    wanted = k if include_self else k + 1  # the point itself may be among the nearest
    copy = F.row_number().over(Window.partitionBy(vec).orderBy(key))
    others = (points if refs is None else refs).select(key, vec).withColumn("_copy", copy)
    others = checkpoint(others.where(F.col("_copy") <= wanted).drop("_copy"))
    regions, schema = Regions(others, key, vec, [vec], block_rows), f"{key} string, nbr string, dist double"
    near = regions.visit(points, fn, schema)
    if len(regions.ids) > 1:
        kth = F.get(F.sort_array(F.collect_list("dist")), F.lit(k - 1))
        reach = near.groupBy(F.col(key).alias("_key")).agg(kth.alias("reach"))
        far = points.select(key, vec).join(reach, F.col(key) == F.col("_key"), "left")
        far = checkpoint(far.select(key, vec, F.coalesce("reach", F.lit(math.inf)).alias("reach")))
        near = regions.visit(far, fn, schema, F.col("reach"))
    return _top_k(near, key, k)


def local_outlier_factor(points: DataFrame, key: str, vec: str, k: int = 20, block_rows: int = KNN_REGION_ROWS) -> DataFrame:
    """LOF of every point with ``k = min(k, n - 1)`` neighbours: (key, lof); a lone point has 1."""
    k = max(1, min(k, points.count() - 1))
    nb = checkpoint(knn(points, key, vec, k, block_rows=block_rows))
    kdist = nb.groupBy(key).agg(F.max("dist").alias("kdist"))
    reach = nb.join(kdist.withColumnRenamed(key, "nbr").withColumnRenamed("kdist", "nbr_kdist"), "nbr")
    reach = reach.withColumn("reach", F.greatest("nbr_kdist", "dist"))
    lrd = reach.groupBy(key).agg((1.0 / (F.avg("reach") + F.lit(1e-10))).alias("lrd"))
    ratio = nb.join(lrd.withColumnRenamed(key, "nbr").withColumnRenamed("lrd", "nbr_lrd"), "nbr")
    ratio = ratio.join(lrd, key).groupBy(key).agg(F.avg(F.col("nbr_lrd") / F.col("lrd")).alias("lof"))
    return points.select(key).join(ratio, key, "left").select(key, F.coalesce("lof", F.lit(1.0)).alias("lof"))


def silhouette(points: DataFrame, key: str, vec: str, label: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per-point silhouette over ``points`` (already a bounded sample): (key, s)."""

    def sums(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or rp.empty:
            return pd.DataFrame({key: pd.Series(dtype=object), "cluster": pd.Series(dtype=np.int32),
                                 "dsum": pd.Series(dtype=np.float64), "cnt": pd.Series(dtype=np.int64)})
        d = _distances(_matrix(qp, vec), _matrix(rp, vec))
        qk, rk = qp[key].to_numpy(), rp[key].to_numpy()
        d = np.where(qk[:, None] == rk[None, :], np.nan, d)
        rl = rp[label].to_numpy()
        out = []
        for c in np.unique(rl):
            m = rl == c
            sub = d[:, m]
            out.append(pd.DataFrame({key: qk, "cluster": int(c), "dsum": np.nansum(sub, axis=1),
                                     "cnt": (~np.isnan(sub)).sum(axis=1).astype(np.int64)}))
        return pd.concat(out, ignore_index=True)

    parts = tiles(points, key, [vec, label], sums, f"{key} string, cluster int, dsum double, cnt long",
                  block_rows=block_rows)
    mean = parts.groupBy(key, "cluster").agg(
        F.try_divide(F.sum("dsum"), F.sum("cnt")).alias("md"), F.sum("cnt").alias("n")
    )
    own = points.select(key, F.col(label).alias("cluster"))
    a = mean.join(own, [key, "cluster"]).select(key, F.col("md").alias("a"), F.col("n").alias("n_own"))
    b = mean.join(own.withColumnRenamed("cluster", "own"), key).where(F.col("cluster") != F.col("own"))
    b = b.where(F.col("n") > 0).groupBy(key).agg(F.min("md").alias("b"))
    s = own.join(a, key, "left").join(b, key, "left")
    val = F.when(
        F.col("a").isNull() | (F.col("n_own") == 0) | F.col("b").isNull(), F.lit(0.0)
    ).otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")))
    return s.select(key, F.coalesce(val, F.lit(0.0)).alias("s"))
