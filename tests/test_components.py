"""Connected components against a union-find brute force."""

from __future__ import annotations

import random

from returnlens.operators.components import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = {}
    for left, right in edges:
        by_right.setdefault(right, []).append(left)
    for lefts in by_right.values():
        for other in lefts[1:]:
            a, b = find(lefts[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain (many rounds) plus random links and isolated nodes.
    edges = [(nodes[i], f"c{i}") for i in range(30)] + [(nodes[i + 1], f"c{i}") for i in range(29)]
    edges += [(rng.choice(nodes[40:100]), f"r{rng.randint(0, 25)}") for _ in range(80)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "left string, right string")
    got = {r["node"]: r["label"] for r in connected_components(node_df, edge_df).collect()}
    assert got == union_find(nodes, edges)


def test_long_chain_of_renames_is_one_component(spark):
    """Several hundred tickers linked one after the other, in shuffled order."""
    names = [f"t{(i * 157) % 400:03d}" for i in range(400)]
    edges = [(names[i + k], f"issuer {i}") for i in range(399) for k in (0, 1)]
    node_df = spark.createDataFrame([(n,) for n in names], "node string")
    got = connected_components(node_df, spark.createDataFrame(edges, "left string, right string"))
    assert {r["label"] for r in got.collect()} == {"t000"} and got.count() == 400
