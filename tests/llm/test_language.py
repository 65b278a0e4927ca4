"""Scores against the formulas computed pair by pair; the texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from returnlens.llm import language

SPACES = " \t\n\r\x0b\x0c"


def plain_tokens(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [""]
    for c in text:
        if c in SPACES:
            words.append("")
        else:
            words[-1] += c
    return [w for w in words if w] + [None]


def plain_scores(rows, prior):
    single, pairs = Counter(), Counter()
    for _, text, learn in rows:
        if learn:
            words = plain_tokens(text)
            single.update(words)
            pairs.update(zip([None, *words], words, strict=False))
    n, v = sum(single.values()), len(single)
    out = []
    for doc_id, text, learn in rows:
        words = plain_tokens(text)
        plain = [(single[w] + 1) / (n + v + 1) for w in words]
        full = [(pairs[a, b] + prior * p) / (single[a] + prior) for a, b, p in zip([None, *words], words, plain, strict=False)]
        logs = [sum(map(math.log10, ps)) for ps in (plain, full)]
        out.append((doc_id, bool(learn), len(words), sum(single[w] > 0 for w in words), n, *logs))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["Ala", "ala", "né", "NÉ", "o o", "ti,", "ra", "su", " x", "mo"]
    out = []
    for i in range(300):
        walk = [rng.randrange(10)]
        for _ in range(rng.randint(0, 60)):
            walk.append((walk[-1] * 3 + rng.choice([1, 1, 1, 2])) % 10)
        out.append((i, rng.choice(SPACES).join(words[w] for w in walk) + rng.choice(["", " ", f" only{i}"]), i % 5 != 0))
    return out + [(900, None, True), (901, "", False), (902, " \n", None), (903, "unseen words", False), (1, out[1][1], True)]


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_the_formulas(spark, rows, small, monkeypatch):
    if small:
        monkeypatch.setattr(language, "SHARD_BYTES", 5000)
        monkeypatch.setattr(language, "BUCKET_ROWS", 1000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, use boolean, shard int").repartition(3)
    got = sorted((tuple(r) for r in language.language_scores(docs, F.col("use")).collect()), key=str)
    want = plain_scores(rows, language.PRIOR)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want, strict=True):
        assert g[5:] == pytest.approx(w[5:], rel=1e-9)


def test_histories_help_with_unseen_texts(spark, rows):
    docs = spark.createDataFrame(rows[:300], "doc_id bigint, text string, use boolean")
    scores = language.language_scores(docs, F.col("use"), prior=5.0).where("NOT learnt")
    total = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert total[1] > 0.8 * total[0]


def test_without_training_texts_and_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = language.language_scores(docs, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)
    assert language.language_scores(docs.limit(0), F.lit(True)).count() == 0
