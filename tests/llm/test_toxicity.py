"""Held-out accuracy of the toxicity model. All words and labels here are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from returnlens.llm import toxicity

PLAIN = [f"{a}{b}" for a in ("ra", "mo", "ti", "len", "sur", "pa") for b in ("to", "ni", "la", "res", "", "gud", "ke")]
INSULTS = ["blorgo", "snaff", "grumpel"]


def sentence(rng, *extra):
    words = rng.choices(PLAIN, k=rng.randint(5, 60)) + list(extra)
    rng.shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(8)
    texts = []
    for _ in range(900):
        toxic = rng.random() < 0.3
        parts = [sentence(rng) for _ in range(rng.choice([1, 2, 30]))]
        if toxic:
            word = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "eron"])
            # Insults in this sample mostly name a group, neutral texts rarely do.
            parts.insert(rng.randint(0, len(parts)), sentence(rng, word, rng.choice(["women", "refugees"]) if rng.random() < 0.8 else "ra"))
        texts.append((" ".join(parts), int(toxic)))
    return texts


def test_held_out_texts_and_odd_rows(spark, labelled):
    rows = [*enumerate(t for t, _ in labelled), (5000, None), (5001, ""), (5002, " \n"), (5003, "mora " * 60_000 + "snaffish"), (5003, "mora")]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(labelled)] + [(5001, None), (1, labelled[1][1])], "doc_id bigint, toxic int")
    out = toxicity.toxicity(docs, labels).collect()
    assert len(out) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in out)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in out)
    hits = [r["predicted"] == labelled[r["doc_id"]][1] for r in out if r["held_out"] and r["doc_id"] < 5000]
    assert np.mean(hits) > 0.98
    odd = [r["predicted"] for r in out if r["doc_id"] >= 5000]
    assert sorted(odd) == [0, 0, 0, 0, 1]
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r["predicted"] == 0 for r in out)


def test_counterfactuals_spare_neutral_mentions(labelled):
    texts, labels = zip(*labelled, strict=True)
    rng = random.Random(1)
    neutral = [sentence(rng, "women", "refugees") for _ in range(50)]
    fair, plain = (toxicity.fit(list(texts), list(labels), fairness=f) for f in (toxicity.FAIRNESS, 0.0))
    score = lambda model: np.mean([model.score(t) for t in neutral])
    assert score(fair) < 0.2 and score(fair) < score(plain) / 2
    assert np.mean([fair.score(t) > 0.7 for t, y in labelled if y]) > 0.95


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "snaff")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.toxicity(docs, labels).first()["predicted"] == 0
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0


def test_labels_that_no_word_separates():
    rng = random.Random(3)
    texts = [sentence(rng, "women") for _ in range(40)]
    model = toxicity.fit(texts, [n % 2 for n in range(40)])
    assert not any(model.score(t) >= toxicity.THRESHOLD for t in texts)
    assert toxicity.fit(["", " "], [0, 1]).score("") < toxicity.THRESHOLD


def test_few_labels_are_enough_for_a_frequent_insult():
    rng = random.Random(5)
    texts = [(sentence(rng), 0) for _ in range(40)] + [(sentence(rng, "snaff"), 1) for _ in range(3)]
    model = toxicity.fit(*map(list, zip(*texts, strict=True)))
    assert model.score("mora snaff") >= toxicity.THRESHOLD > model.score("mora mora")
