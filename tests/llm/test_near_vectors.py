"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np

from returnlens.llm.near_vectors import near_duplicate_vectors


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("returnlens.llm.near_vectors.TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 24))
    points[:150] = points[0] + rng.normal(size=(150, 24)) * 0.25  # a crowd of near copies
    points[200:260] = points[300:360] + rng.normal(size=(60, 24)) * 0.2
    labels = [int(i % 3 == 0) if i >= 150 else 1 for i in range(600)]
    for i in range(200, 260):
        labels[i] = labels[i + 100]
    scale = rng.uniform(0.01, 50, (600, 1))
    rows = [(i * 3, p.tolist(), label) for i, (p, label) in enumerate(zip(points * scale, labels, strict=True))]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    rows += [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, rows[0][1], None), rows[7], (6001, [1.0, 2.0], 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS component", "2 AS size")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels) & ~np.eye(600, dtype=bool)
    least = np.arange(600)
    while True:
        new = np.minimum(least, np.where(near, least, 10**9).min(axis=1))
        if (new == least).all():
            break
        least = new
    want = {i * 3: (near[i].sum(), least[i] * 3) for i in range(600)} | {i: (0, i) for i in [*range(5000, 5006), 6000, 6001]}
    assert near.sum() > 5000
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want and len(got) == len(want)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def compare_all(spark, points, labels):
    """Links found for ``points``, and those among all pairs."""
    rows = [(i, p.tolist(), label) for i, (p, label) in enumerate(zip(points, labels, strict=True))]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    least = np.arange(len(points))
    for _ in points:
        least = np.where(near, least, len(points)).min(axis=1)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    return found, {i: (near[i].sum() - 1, least[i]) for i in range(len(points))}


def test_small_groups_have_all_their_links(spark):
    """Groups of 3 to 12: most tight, and two looser ones that are in nobody's short list."""
    rng = np.random.default_rng(3)
    points = []
    for size in [*range(3, 13)] * 4:
        centre = rng.normal(size=64)
        spread = np.where(np.arange(size) < size - 2, 0.02, 0.2)[:, None]
        points.append(centre + rng.normal(size=(size, 64)) * spread)
    found, want = compare_all(spark, np.concatenate(points), [1] * sum(map(len, points)))
    assert found == want


def test_pairs_beside_a_crowd_are_found(spark, monkeypatch):
    """A search too narrow for the pairs: the crowd's many links must not hide that."""
    monkeypatch.setattr("returnlens.llm.near_vectors.PROJECTIONS", 1)
    monkeypatch.setattr("returnlens.llm.near_vectors.NEARBY_ROWS", 4)
    monkeypatch.setattr("returnlens.llm.near_vectors.MOST_ROUNDS", 1)
    monkeypatch.setattr("returnlens.llm.near_vectors.TILE_ROWS", 100)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(900, 32))
    points[:300] = points[0] + rng.normal(size=(300, 32)) * 0.02
    points[300:340] = points[400:440] + rng.normal(size=(40, 32)) * 0.25
    found, want = compare_all(spark, points, [1] * 900)
    assert found == want


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
