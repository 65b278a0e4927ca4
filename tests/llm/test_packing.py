"""Token pieces against the tokenizer itself, and packing against its bound."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from returnlens.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["  two  spaces ", "\n a\n\nb \t c", "it's 12,5 日本 é", "a<|endoftext|>b", " ", "", "x" * 90, " a  b \x1c c"]


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab Zé'st\n\t 1,.　日<|>"), max_size=40) | st.text(max_size=20))
def test_ids_match_the_tokenizer(text):
    texts = [text, "a b " + text + " b", text + "c"]
    for text, ids in zip(texts, packing.tokenizer(FOLDER).encode(texts), strict=True):
        want = packing.tokenizer(FOLDER).whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want


def test_documents_are_packed_whole(spark, whole):
    rng = random.Random(1)
    texts = [None, *ODD, *(" ".join(rng.choices(["the", "of", "market", "rose,", "Buenos"], k=int(rng.expovariate(1 / 400)))) for _ in range(400))]
    texts.append("very long " * 20_000)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, `offset` int")
    packed = packing.pack_documents(docs.repartition(6), FOLDER).localCheckpoint()
    rows = packed.collect()
    sums = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packing.with_checksums(packed).collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert all(r["length"] == 1024 for r in pieces[1:])
        at = 0
        for r in pieces:
            part = ids[at : at + r["length"]]
            assert (r["start"], r["ids"]) == (at, part)
            assert sums[i, r["piece"]] == zlib.crc32(np.array(part, "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own])
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= 1024
    least = -(-sum(r["length"] for r in rows) // 1024)
    assert len(by_sequence) <= least * 1.02 + 1


def test_pieces_that_never_share_stay_bounded(spark, monkeypatch):
    """Lengths over half a sequence: nothing fits together, and every piece is still placed once."""
    monkeypatch.setattr(packing, "GROUP_ROWS", 64)
    pieces = spark.range(0, 3000, 1, 5).selectExpr("id", "600 + id % 300 AS length")
    rows = packing.pack(pieces).collect()
    assert sorted(r["id"] for r in rows) == list(range(3000))
    assert len({r["sequence_id"] for r in rows}) == 3000 and {r["offset"] for r in rows} == {0}


@pytest.mark.parametrize("group_rows", [1 << 16, 500])
def test_lengths_that_lie_in_different_tasks_meet(spark, monkeypatch, group_rows):
    monkeypatch.setattr(packing, "GROUP_ROWS", group_rows)
    pieces = spark.range(0, 2000, 1, 2).selectExpr("id", "IF(id < 1000, 600, 424) AS length")
    rows = packing.pack(pieces).collect()
    assert sorted(r["id"] for r in rows) == list(range(2000))
    assert len({r["sequence_id"] for r in rows}) <= (1000 if group_rows > 2000 else 1050)
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 2000


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), FOLDER).count() == 0
