"""Near words and forms against a comparison of all pairs; the words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from returnlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, lift):
    out = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= lift * n else None
        out[word] = (form, n, len(near), words[form] if form else None)
    rows = set()
    for word, (form, n, n_near, form_n) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, n, n_near, form_n))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    stems = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(120)] + ["aaaaa", "aaaaaa", "aaaaaaa", "abababab"]
    long = "".join(rng.choices("abcd", k=450))
    stems += [long, long[:200] + long[201:], long[:-1] + "z", "x" + long]
    chain = "pqrst " * 3 + "pqrsu " * 7 + "pqrvu " * 20
    return [chain] + [" ".join(rng.choices(stems, rng.choices([1, 5, 40], k=len(stems)), k=60)) for _ in range(150)]


@pytest.mark.parametrize("limit", [3, 20_000])
def test_variants_match_all_pairs(spark, texts, limit):
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "12 - Aaaaa,aAAAa1aaaaa É éé"), (902, texts[0])]
    docs = spark.createDataFrame([(i, t, "w") for i, t in rows], "doc_id bigint, text string, word string").repartition(3)
    words = Counter(w for _, t in rows for w in spelling.WORD.findall(spelling.lower_ascii(t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    got = [tuple(r) for r in spelling.spelling_variants(docs, limit=limit).collect()]
    assert len(got) == len(words)
    assert set(got) == plain_variants(words, 2)
    assert any(root != form and form for _, form, root, *_ in got)


def test_pairs_are_found_once():
    words = ["aab", "abb", "bbb", "aaa"]
    longer = ["aaab", "aabb", "abab", "baaa", "aaaa"]
    got = spelling.near_pairs(words, longer)
    want = {(a, b) for a in words for b in words if a < b and one_edit(a, b)} | {(a, b) for a in words for b in longer if one_edit(a, b)}
    assert len(got) == len(want) and {tuple(sorted(p)) for p in got} == {tuple(sorted(p)) for p in want}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
