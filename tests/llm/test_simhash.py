"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from returnlens.llm import simhash

WORDS = [f"w{i}" for i in range(300)]


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, radius):
    """Least index reachable over pairs within ``radius`` bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "One two", "ÀB c É x", "a b c", "a b c a b c"]
    for _ in range(25):
        base = rng.choices(WORDS, k=rng.randint(60, 400))
        texts.append(" ".join(base))
        texts.append("\n".join(base).upper())
        for _ in range(3):
            changed = list(base)
            changed[rng.randrange(len(base))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    texts.append("long " * 50_000)
    return list(enumerate(texts, start=100))


def test_groups_match_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id bigint, text string, `group` string, Component_ID int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs.repartition(5)).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_groups(prints, 2)
    assert len(set(groups)) < len(set(prints))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, groups, strict=True)
    }
    kept = simhash.keep_one_of_each(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({rows[g][0] for g in groups})
    assert kept.columns == docs.columns


def test_rows_without_or_with_repeated_ids_are_kept(spark):
    one, two, three, four = (" ".join(WORDS[i : i + 60]) for i in (0, 60, 120, 180))
    rows = [(None, one), (None, two), (7, two), (7, three), (7, four), (7, four), (8, three), (None, None), (None, one)]
    for kind in ("bigint", "string"):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(f"CAST(doc_id AS {kind}) AS doc_id", "text")
        kept = simhash.keep_one_of_each(docs.repartition(3)).selectExpr("CAST(doc_id AS bigint)", "text").collect()
        assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, one), (7, two), (7, three), (7, four), (None, None)]))


@pytest.mark.parametrize("radius", [1, 2])
def test_crowded_blocks_keep_their_links(spark, radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64)}
    while len(values) < 150:
        value = rng.choice(sorted(values))
        for _ in range(rng.choice([1, 2, 4])):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    want = plain_groups(values, radius)
    for block_rows in (4, 1 << 14):
        links = simhash.fingerprint_links(prints, radius, block_rows)
        label = {r["node"]: r["label"] for r in simhash.component_labels(links).collect()}
        seen = {}
        for value, group in zip(signed, want, strict=True):
            assert seen.setdefault(group, label.get(value, value)) == label.get(value, value)
        assert len(set(seen.values())) == len(set(want))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
