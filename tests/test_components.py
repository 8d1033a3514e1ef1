"""Connected components against a plain union-find, chains and stars included."""

import random

from ticketlake.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent if root(x) != x}


def test_components(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(5000 + i, 5001 + i) for i in range(300)]
    edges += [(2000, 2000 + i) for i in range(200)] + [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    edges += [(7, 7), (None, 3), (1000, 1001), (1000, 1001)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.component for r in got.collect()} == union_find(edges)
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
