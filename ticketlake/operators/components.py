"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.session import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest lower neighbour of every node that has one."""
    # From a table the later joins read plain shuffles, which Spark can split where a node is hot.
    return saved(edges.groupBy(F.col("node").alias("of")).agg(F.min("lower").alias("lowest")), "lowest_neighbours")


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "lower").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """(node, component): the smallest node that each node can reach, for nodes that aren't the smallest themselves.

    Alternates two steps until nothing changes: every edge moves its lower end
    to the lowest neighbour of that end, then the lower neighbours of a node are
    tied to the lowest of them. The number of rounds grows with the logarithm
    of a component's length, and each works on at most as many edges as before.
    Self-loops, repeated edges and edges with a null end are ignored.
    """
    ends = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower"), (F.col(a) != F.col(b)).alias("real"))
    now = saved(ends.filter("real").select("node", "lower").distinct(), "component_edges")
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        moved = now.join(_lowest(now), F.col("lower") == F.col("of"), "left").select(
            "node", F.coalesce("lowest", "lower").alias("lower")
        )
        moved = saved(moved.distinct(), "component_edges")
        tied = moved.join(_lowest(moved), F.col("node") == F.col("of"))
        now = saved(
            tied.select("node", F.col("lowest").alias("lower"))
            .unionByName(tied.filter("lower != lowest").select(F.col("lower").alias("node"), F.col("lowest").alias("lower")))
            .distinct(),
            "component_edges",
        )
    return now.select("node", F.col("lower").alias("component"))
