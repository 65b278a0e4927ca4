"""Nearest neighbours against distances to all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from returnlens.llm import nearest


def test_neighbours_match_all_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 100)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 48)) + rng.normal(size=(12, 48))[rng.integers(0, 12, 3000)]
    points[5] = points[6] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(7000, None), (7020, [0.0] * 48), (7040, [float("nan")] * 48), (7060, [1.0, 2.0]), rows[20]]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "3 AS list", "'x' AS label")
    got = nearest.nearest_neighbours(docs, F.col("vec_id") % 20 == 0).collect()
    by_query = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 3000, 20):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = by_query.pop(q)
        assert [v for v, _ in own] == [v for v, _ in sorted(own, key=lambda x: (x[1], x[0]))] and len(own) == 10
        assert np.allclose([s for _, s in own], distance[[v for v, _ in own]], rtol=1e-12)
        hits += len({v for v, _ in own} & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
    assert by_query == {} and hits / 1500 > 0.95


def test_outliers_get_all_their_neighbours(spark, monkeypatch):
    """One vector alone in its list and three in another, too few to change what most queries scan."""
    rng = np.random.default_rng(2)
    centres = np.array([[0.0] * 16, [50.0] * 16, [400.0] * 16, [-300.0] * 16])
    monkeypatch.setattr(nearest, "centroids", lambda points, count: centres)
    own = np.repeat([0, 1, 2, 3], [600, 600, 1, 3])
    points = centres[own] + rng.normal(size=(len(own), 16))
    docs = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = nearest.nearest_neighbours(docs, F.col("vec_id") >= 0).where("query_id >= 1200").collect()
    for q in range(1200, 1204):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        found = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert found == np.argsort(distance)[:10].tolist()


def test_few_candidates_and_empty_table(spark):
    docs = spark.createDataFrame([(0, [1.0]), (1, [3.0]), (2, [-1.0])], "vec_id bigint, embedding array<float>")
    got = nearest.nearest_neighbours(docs, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest.nearest_neighbours(docs.limit(0), F.col("vec_id") == 0).count() == 0
