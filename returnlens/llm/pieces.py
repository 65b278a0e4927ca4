"""Encoding text into the pieces of a SentencePiece model, and back.

An Aho-Corasick automaton over all pieces reads a text once. At each place it
reports every piece that ends there, the longest first, by following its output
links; each offers a path from the place where it starts, and the best score is
kept. One look back along the kept pieces gives the segmentation with the greatest
sum of scores.

Models of merge type have no sums of scores: they join the neighbouring pair of best
rank until no pair is left. A segmentation comes from such merges exactly if that
holds for every two neighbours in it alone. So the pass accepts a piece only if
merging it with the piece before it leaves both as they are. One piece at each
place does, and the ids are the model's own.

Spaces become ``▁``, which only starts pieces, so no piece spans the place before a
run of them. Nor does one span two characters that pieces never join, such as a letter
and a full stop. The stretches between such places are encoded on their own and
remembered, so a word is read once, whatever stands around it. Characters without a
piece are spelled in byte pieces.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import operator
import os
import re
import zlib
from collections.abc import Callable, Hashable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from returnlens.llm.tables import load

SPACE = "▁"
#: Score below that of the worst piece for a character spelled in bytes.
BYTES_PENALTY = 10.0
#: Stretches, and neighbouring pieces whose merges, are remembered in a Python worker; up to twice as many.
MOST_STRETCHES = 400_000
MOST_PAIRS = 400_000
#: Longer stretches hardly come again and aren't remembered.
LONGEST_STRETCH = 39


class Remembered(dict):
    """Results of ``compute`` by key. At ``most`` keys a new round begins, which takes over what it uses of the last one."""

    def __init__(self, compute: Callable, most: int) -> None:
        self.compute, self.most = compute, most
        self.older: dict = {}

    def __missing__(self, key: Hashable) -> object:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def stretch_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches spaces and then a run of characters that ``pieces`` join, directly or through others, or one character."""
    group_of: dict[str, set[str]] = {}
    for a, b in {pair for piece in pieces for pair in itertools.pairwise(piece.lstrip(SPACE))}:
        group = group_of.get(a, {a}) | group_of.get(b, {b})
        group_of |= dict.fromkeys(group, group)
    groups = sorted({"".join(sorted(g)) for g in group_of.values()}, key=lambda g: (-len(g), g))
    return re.compile(f"{SPACE}*(?:{''.join(f'[{re.escape(g)}]+|' for g in groups)}.)", re.DOTALL)


class PieceModel:
    """Pieces, scores and automaton of the model file at ``path``."""

    def __init__(self, path: str) -> None:
        source = sentencepiece.SentencePieceProcessor(model_file=path)
        size = source.get_piece_size()
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        scores = {}
        for number in range(size):
            piece = source.id_to_piece(number)
            if source.is_byte(number):
                self.byte_ids[int(piece[3:5], 16)] = number
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(number) or source.is_unknown(number) or source.is_unused(number):
                self.bytes_of.append(b"")
            else:
                scores[piece] = (number, source.get_score(number))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.index(scores)

    def index(self, scores: dict[str, tuple[int, float]]) -> None:
        """Build the automaton of pieces with their ids and scores; those of merge models are whole numbers."""
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces with a space after other characters aren't supported")
        self.ranks = {piece: -score for piece, (_, score) in scores.items()}
        self.merges = all(rank == int(rank) for rank in self.ranks.values())
        if self.merges:
            scores = {piece: (number, 0.0) for piece, (number, _) in scores.items()}
        self.scores = scores
        self.spelled = 0.0 if self.merges else min((score for _, score in scores.values()), default=0.0) - BYTES_PENALTY
        self.stays = Remembered(self._stays, MOST_PAIRS)
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in scores.items():
            self.automaton.add_word(piece, (len(piece), number, score, piece))
        self.automaton.make_automaton()
        self.stretches = stretch_pattern(scores).findall
        self.seen = Remembered(self.stretch_ids, MOST_STRETCHES)

    def _stays(self, neighbours: tuple[str, str]) -> bool:
        """Whether merging the characters of two neighbours gives just these two; the first may be empty."""
        before, piece = neighbours
        parts, ranks = list(before + piece), self.ranks
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(itertools.pairwise(parts)))
            if rank == math.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([before, piece] if before else [piece])

    def segment(self, text: str) -> list[int]:
        """Piece ids of the best path through ``text``, in which spaces are ``▁`` already."""
        best = [0.0] + [-math.inf] * len(text)
        last = [(0, -1, 0.0, "")] * (len(text) + 1)  # length, id, score and text of the piece that ends here
        merges, stays = self.merges, self.stays
        matches = self.automaton.iter(text)
        if not self.scores.keys() >= set(text):
            spelled = ((at, (1, -1, self.spelled, c)) for at, c in enumerate(text) if c not in self.scores)
            matches = heapq.merge(matches, spelled, key=operator.itemgetter(0))
        for at, found in matches:
            length, _, score, piece = found
            start = at + 1 - length
            score += best[start]
            if score > best[at + 1] and (not merges or stays[last[start][3], piece]):
                best[at + 1], last[at + 1] = score, found
        out, at = [], len(text)
        while at:
            length, number = last[at][:2]
            out += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "surrogatepass"))]
            at -= length
        return out[::-1]

    def stretch_ids(self, stretch: str) -> bytes:
        """Ids of one stretch as little-endian 32-bit bytes."""
        return np.array(self.segment(stretch), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit bytes; a space is put before a text that isn't empty."""
        if not text:
            return b""
        seen, most = self.seen, LONGEST_STRETCH
        return b"".join([seen[s] if len(s) <= most else self.stretch_ids(s) for s in self.stretches(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: bytes) -> str:
        """The text that ``encode`` got; a ``▁`` of its own comes back as a space."""
        pieces = self.bytes_of
        return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode("utf-8", "surrogatepass")


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model for each Python worker, with the stretches it has seen."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (an array) of each row of ``docs`` (``doc_id``, ``text``); NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_model(model_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [np.frombuffer(encode(t.as_py() or ""), "<u4").astype(np.int32) for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of each row of ``encoded`` (``doc_id``, ``ids``); NULL ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_model(model_path).decode
        for batch in batches:
            texts = [decode(np.array(ids.as_py() or [], "<u4").tobytes()) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row of ``docs`` and decode it again.

    Returns ``doc_id, n_ids, ids_crc32`` (of the ids as little-endian 32-bit
    numbers) and ``restored``, whether decoding gives the text back; one row for
    each input row. A NULL text counts as empty and has no ids. Texts with a ``▁`` of
    their own count as restored with a space in its place. An empty table gives no
    rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            rows = [(len(i) // 4, zlib.crc32(i), model.decode(i) == t.replace(SPACE, " ")) for t in texts for i in (model.encode(t),)]
            columns = list(zip(*rows, strict=True)) if rows else [(), (), ()]
            arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.bool_()), strict=True)]
            yield pa.record_batch([batch.column(0), *arrays], ["doc_id", "n_ids", "ids_crc32", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_ids bigint, ids_crc32 bigint, restored boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in SentencePiece pieces, with a check of the way back."""
    return piece_digests(load(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
