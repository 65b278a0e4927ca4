"""Proofs against a plain tree built level by level; all records are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlens.llm import manifest


def plain_hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_paths(leaves):
    """The root, and each leaf's siblings as (left, right) texts on every level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i : i + 16] for i in range(0, len(leaves), 16)]
        for path, n in zip(paths, at, strict=True):
            run = runs[n // 16]
            path.append(("".join(run[: n % 16]), "".join(run[n % 16 + 1 :])))
        leaves, at = [plain_hash("".join(run)) for run in runs], [n // 16 for n in at]
    return leaves[0], paths


def plain_manifest(rows):
    """``(leaf, subroot, root, path)`` of every record; rows are (doc_id, source, lang, n_chars, text)."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: (sorted(trees[s]), *plain_paths([leaf for *_, leaf in sorted(trees[s])])) for s in order}
    root, upper = plain_paths([built[s][1] for s in order])
    out = []
    for source, above in zip(order, upper, strict=True):
        records, subroot, paths = built[source]
        out += [(leaf, subroot, root, tuple(path + above)) for (*_, leaf), path in zip(records, paths, strict=True)]
    return sorted(out)


def test_nodes_fill_the_layout():
    for levels in range(1, 6):
        places = np.concatenate([manifest.address(d, np.arange(16**d), levels) for d in range(levels)])
        assert sorted(places.tolist()) == list(range(manifest.tree_nodes(levels)))
    # Two levels of a lower subtree lie side by side.
    assert manifest.address(3, np.array([16, 17]), 4).tolist() == [17 + 17 + 1, 17 + 17 + 2]


@pytest.fixture(scope="module")
def rows():
    out = [(i, "big", "en", i % 7, f"Text {i}") for i in range(4096 + 300)]
    out += [(i, "full", None, None, f"{i}") for i in range(10_000, 10_256)]
    out += [(20_000 + i, f"s{i}", "es", 1, "é") for i in range(18)]
    out += [(1, None, None, None, None), (None, None, "x", 2, ""), (2, "", "", 0, ""), (3, "ü", "-", 0, "-")]
    return out + [out[-1], (3, "ü", "-", 0, "other")]


def test_proofs_match_plain_trees(spark, rows):
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id bigint, source string, lang string, n_chars int, text string, tree int")
    docs = docs.withColumn("now", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))).repartition(5)
    found = manifest.verified(manifest.build_manifest(docs, {"text": F.col("now")})).collect()
    got = sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in found)
    assert got == plain_manifest(rows)
    assert {r["doc_id"] for r in found if not r["verified"]} == {5}
    assert all(r["leaf"] == r["present"] for r in found if r["doc_id"] != 5)


def test_one_record_and_none(spark):
    docs = spark.createDataFrame([(7, "a", "en", 1, "x")], "doc_id bigint, source string, lang string, n_chars int, text string")
    row = manifest.verified(manifest.build_manifest(docs)).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == plain_leaf((7, "a", "en", 1, "x"))
    assert row["path"] == [] and row["verified"]
    assert manifest.verified(manifest.build_manifest(docs.limit(0))).count() == 0
