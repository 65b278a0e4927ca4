"""Removed bytes against a plain count of every 200-byte window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from returnlens.llm import repeats


def plain_digests(texts, size):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in raw for i in range(len(d) - size + 1))
    out = []
    for d in raw:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    letters = "abcdefgh éß日\n"
    text = lambda n: "".join(rng.choices(letters, k=n))
    passages = [text(n) for n in (150, 199, 200, 201, 260, 900)]
    line = text(90)
    out = [None, "", "x" * 199, "y" * 200, "y" * 201, "z" * 1000, "ab" * 400, "abc\0" * 90, text(60) + "q" * 450 + text(50)]
    for _ in range(60):
        parts = [text(rng.randint(0, 500)), rng.choice(passages), text(rng.randint(0, 9)), line, text(rng.randint(0, 300))]
        out.append("".join(parts))
    out += [out[-1], out[-1][3:], out[-2][:-150], out[20][:300] + "!" + out[20][301:]]
    long = text(4000)
    out += [long + text(300) + long[100:3000], long[500:900] * 3]
    return out


@pytest.mark.parametrize("crowd", [3, 2048])
def test_removed_bytes_match_plain_count(spark, texts, crowd):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    got = {r[0]: tuple(r[1:]) for r in repeats.repeat_digests(docs.repartition(4), crowd=crowd).collect()}
    want = dict(enumerate(plain_digests(texts, 200)))
    assert {i: (w, got[i]) for i, w in want.items() if got[i] != w} == {}
    assert len(got) == len(texts)


def test_long_text_is_searched_in_segments():
    rng = random.Random(2)
    block = bytes(rng.choices(range(256), k=1 << 20))
    data = block + b"-" + block[:70_000]
    found = repeats.stretches(data)
    assert [a for _, a, _ in found] == [0, *(b + 1 for _, _, b in found[:-1])] and found[-1][2] == len(data) - 200
    grams = Counter(data[p : p + repeats.GRAM] for p, _, _ in found)
    assert sum(n > 1 for n in grams.values()) > 900
    assert all(a <= p <= b + 200 - repeats.GRAM for p, a, b in found)


@pytest.mark.parametrize("gram", [64, 128, 200])
def test_every_window_belongs_to_one_gram_in_it(gram):
    data = bytes(random.Random(6).choices(b"abc", k=3000))
    found = repeats.stretches(data, 200, gram)
    assert [a for _, a, _ in found] == [0, *(b + 1 for _, _, b in found[:-1])] and found[-1][2] == len(data) - 200
    assert all(b <= p and p + gram <= a + 200 for p, a, b in found)


def test_remaining_text_keeps_split_characters(spark):
    rng = random.Random(4)
    shared = "é" * 3 + "".join(rng.choices("abcdef", k=260)) + "ü"
    docs = spark.createDataFrame([(1, "à" + shared + "ý"), (2, "è" + shared + "þ"), (3, None)], "spans bigint, text string")
    docs = docs.withColumn("doc_id", docs["spans"]).withColumn("text_key", docs["spans"])
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, "àý", 1, 1), (2, "èþ", 2, 2), (3, None, 3, 3)}


def test_empty_table(spark):
    assert repeats.repeat_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
