"""Packing token sequences into as few training sequences as possible.

Texts are tokenised, closed with an end token and, if longer than a sequence,
cut into full pieces after a shorter first one. Pieces are then packed by best
fit up a tree:

- every task packs the pieces it already holds, longest first, each into the
  fullest sequence that still takes it;
- sequences that are nearly full are final; the pieces of all others go up, are
  mixed over as many tasks as their number needs, and are packed again;
- when that no longer lowers their number of sequences, they stay as they were.

Tasks hold whatever lengths their files had, so one may hold only pieces that
don't fit together. Mixing gives every task of the next level all lengths.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from returnlens.llm.tables import cut, load

CAPACITY = 1024
END_ID = 2
#: Free tokens that a finished sequence may have, and pieces packed together.
SLACK = 4
GROUP_ROWS = 1 << 16
PLACE = ("sequence_id", "offset", "underfull")


class ByteTokenizer:
    """Token ids of the byte-level vocabulary in ``folder``, as little-endian 32-bit bytes.

    A token never spans the place before a single space, so each word is encoded
    once and remembered. Texts with other white space after a space or with the
    vocabulary's special strings, and very long ones, are encoded whole.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    MOST_WORDS = 250_000
    LONG_TEXT = 1 << 20

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        special = [re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return self.ranks.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word after a space, all encoded in one call."""
        ids = self._ids(" " + " ".join(words)) if words else np.array([], "<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * 4
        raw, begin = ids.tobytes(), 0
        for word, end in zip(words, cuts.tolist(), strict=True):
            self.words[word] = raw[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes | None] = []
        split: list[tuple[int, list[str]]] = []
        for at, text in enumerate(texts):
            if self.special.search(text):
                out.append(np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
            elif len(text) > self.LONG_TEXT or re.search(r" (?:\s|$)", text):
                out.append(self._ids(text).tobytes())
            else:
                first, *rest = text.split(" ")
                out.append(self._ids(first).tobytes())
                split.append((at, rest))
        if len(self.words) > self.MOST_WORDS:
            self.words.clear()
        known = self.words
        self._learn(list({w for _, rest in split for w in rest if w not in known}))
        for at, rest in split:
            out[at] += b"".join(map(known.__getitem__, rest))
        return out


@functools.lru_cache(maxsize=1)
def tokenizer(folder: str) -> ByteTokenizer:
    """One tokenizer for each Python worker, with the words it has seen."""
    return ByteTokenizer(folder)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of each piece of each text, its end token included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_dir).encode
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [ids + end for ids in encode([t or "" for t in part.column(1).to_pylist()])]
                owner, rows = [], []
                for row, ids in enumerate(texts):
                    first = len(ids) // 4 % capacity or capacity
                    starts = [0, *range(first, len(ids) // 4, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True)):
                        owner.append(row)
                        rows.append((piece, a, b - a))
                kinds = (pa.int32(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                ends = np.cumsum([0, *(length for _, _, length in rows)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), "<i4")))
                doc_ids = part.column(0).take(pa.array(owner, pa.int64()))
                yield pa.record_batch([doc_ids, *columns, ids], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids array<int>"
    )


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest first, in the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pack_round(batches: Iterator[pa.RecordBatch], level: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's pieces; ``underfull`` marks those whose sequence has room left."""
    task = TaskContext.get().partitionId()
    opened = 0

    def pack(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal opened
        lengths = np.concatenate([batch.column("length").to_numpy() for batch in held])
        bins, offsets = best_fit(lengths, capacity)
        count = int(bins.max()) + 1
        underfull = (np.bincount(bins, lengths, count) < capacity - SLACK)[bins]
        ids = (level << 56) + (task << 32) + opened + bins
        opened += count
        at = 0
        for batch in held:
            own = slice(at, at := at + batch.num_rows)
            places = [pa.array(column[own]) for column in (ids, offsets, underfull)]
            yield pa.record_batch([*batch.columns, *places], [*batch.schema.names, *PLACE])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= GROUP_ROWS:
            yield from pack(held)
            held = []
    if held:
        yield from pack(held)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Offsets in a sequence run from 0 without gaps. An empty table gives no rows.
    """
    waiting = pieces.drop(*PLACE)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in waiting.schema)
    done = former = None
    least = level = tasks = 0
    while True:
        packed = cut(
            waiting.mapInArrow(
                lambda batches, level=level: _pack_round(batches, level, capacity),
                f"{schema}, sequence_id bigint, offset bigint, underfull boolean",
            )
        )
        first = F.col("offset") == 0
        size = packed.agg(
            F.count_if(first).alias("sequences"),
            F.count_if(first & F.col("underfull")).alias("open"),
            F.count_if("underfull").alias("pieces"),
        ).first()
        if former is not None and size["sequences"] >= least:
            return done.unionByName(former).drop("underfull")
        # One task alone would pack what it left underfull in the same way again.
        if size["open"] < 2 or tasks == 1:
            return (packed if done is None else done.unionByName(packed)).drop("underfull")
        placed, former = packed.where("NOT underfull"), packed.where("underfull")
        done = placed if done is None else done.unionByName(placed)
        least, level = size["open"], level + 1
        # Rows are dealt in turn after sorting by their hash, so each task gets all lengths.
        tasks = -(-size["pieces"] // GROUP_ROWS)
        waiting = former.drop(*PLACE).repartition(tasks)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack the rows of ``docs`` (``doc_id``, ``text``).

    Returns one row for each piece: ``doc_id, piece, start, length, ids,
    sequence_id, offset``. A sequence's tokens are the ``ids`` of its pieces by
    ``offset``. A NULL text counts as empty and still has its end token. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    return pack(token_pieces(docs, tokenizer_dir, capacity), capacity)


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit words, in place of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids = batch.column(at)
            raw = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            ends = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in itertools.pairwise(ends.tolist())], pa.int64())
            names = ["ids_crc32" if name == "ids" else name for name in batch.schema.names]
            yield pa.record_batch([*batch.columns[:at], sums, *batch.columns[at + 1 :]], names)

    kinds = {f.name: f.dataType.simpleString() for f in packed.schema}
    return packed.mapInArrow(
        run, ", ".join("ids_crc32 bigint" if name == "ids" else f"`{name}` {kind}" for name, kind in kinds.items())
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and checksums of all documents in training sequences of at most 1024 tokens."""
    return with_checksums(pack_documents(load(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"]))
