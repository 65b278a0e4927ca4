"""Ids against the SentencePiece library and a plain search of all pieces, and exact round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from returnlens.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = st.text(st.sampled_from("the ancito. ñ日\n😀▁A"), max_size=30) | st.text(max_size=20)


def plain_best(model, text):
    """Greatest sum of scores over all ways to cut ``text`` into pieces or spelled characters."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[a] + model.scores[text[a:end]][1] for a in range(max(0, end - 20), end) if text[a:end] in model.scores]
        if text[end - 1] not in model.scores:
            ways.append(best[end - 1] + model.spelled)
        best.append(max(ways, default=-math.inf))
    return best[-1]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_ids_of_merge_model(library, text):
    model = pieces.piece_model(PATH)
    assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text)
    assert model.decode(model.encode(text)) == text.replace("▁", " ")


def test_ids_of_documents(library):
    model = pieces.piece_model(PATH)
    texts = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"), columns=["text"])["text"]
    for text in texts.dropna():
        assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text)


def test_words_are_read_once(library, monkeypatch):
    """A word is segmented once, whatever stands around it, and frequent words stay remembered when others fill the memory."""
    monkeypatch.setattr(pieces, "MOST_STRETCHES", 50)
    model, read = pieces.PieceModel(PATH), []
    segment = model.segment
    monkeypatch.setattr(model, "segment", lambda text: read.append(text) or segment(text))
    text = " ".join(f"market{end}" for end in ("", ".", ",", ";", ":", "!", "?", "\n", "7", "日"))
    assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text)
    for number in range(500):
        rare = f"market {''.join('abcdefghij'[int(d)] for d in str(number))}"
        assert np.frombuffer(model.encode(rare), "<u4").tolist() == library.encode(rare)
    assert sum("market" in stretch for stretch in read) == 1
    assert len(model.seen) + len(model.seen.older) <= 100


@pytest.fixture(scope="module")
def scored():
    """The pieces with scores to be summed: the logarithm of each piece's rank."""
    model = pieces.PieceModel(PATH)
    ranked = sorted(model.scores, key=model.ranks.get)
    model.index({piece: (model.scores[piece][0], -math.log(rank + 2)) for rank, piece in enumerate(ranked)})
    return model


@settings(max_examples=200, deadline=None)
@given(text=TEXTS)
def test_best_score_and_round_trip(scored, text):
    model = scored
    ids = np.frombuffer(model.encode(text), "<u4").tolist()
    assert model.decode(model.encode(text)) == text.replace("▁", " ")
    if text:
        by_id = dict(model.scores.values())
        byte_ids = {i: b for b, i in model.byte_ids.items()}
        spelled = sum(i in byte_ids and byte_ids[i] & 0xC0 != 0x80 for i in ids)
        score = sum(by_id[i] for i in ids if i not in byte_ids) + spelled * model.spelled
        assert math.isclose(score, plain_best(model, "▁" + text.replace(" ", "▁")), rel_tol=1e-9)


def test_tables(spark):
    rows = [(1, None), (2, ""), (3, "  two  spaces "), (4, "long text, " * 30_000), (4, "x"), (5, "été\n日本")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 AS ids", "1 AS n_ids")
    assert all(r["restored"] for r in pieces.piece_digests(docs, PATH).collect())
    back = pieces.decode_pieces(pieces.encode_pieces(docs, PATH), PATH)
    assert sorted(back.collect()) == sorted((i, t or "") for i, t in rows)
    assert pieces.piece_digests(docs.limit(0), PATH).count() == 0
