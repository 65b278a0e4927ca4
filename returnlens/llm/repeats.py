"""Passages that repeat across a corpus, removed byte by byte.

A byte goes if it lies in any ``min_bytes``-long string that starts at a second
place too, in the same text or another one. Matches are found with a
run-length index: a Burrows-Wheeler transform of which only the runs' ends are
sampled.

1. *Anchors.* Every window of ``min_bytes`` bytes owns the 64-byte gram in it
   with the least hash. Equal windows own equal grams, so only grams that occur
   twice can lead to a repeat. Each occurrence stands for a contiguous range of
   windows, its *stretch*, and each window belongs to exactly one stretch.
2. *Copies.* Equal stretches collapse to one with a count. Where all stretches
   of a gram are equal, as inside long copies, nothing is left to compare.
3. *Index.* Differing stretches of a gram meet in one task, which sorts their
   suffixes and keeps the transform's runs. Where two neighbours in suffix order
   are preceded by the same byte, their match is the tail of the match one byte
   earlier, so lengths are computed at the ends of runs only and streamed along
   each stretch. These are the matching statistics; long ones mark bytes.
4. *Crowded grams.* A boilerplate line may stand in any share of all texts, each
   time with other text around it. The stretches of a gram with more than ``CROWD``
   differing ones are searched in the same way, by grams twice as long. These hold
   more of the text around the line, so most occur once and drop out; grams as long
   as a window leave nothing to compare.

Texts are identified by a hash of their content, so repeated rows and repeated
or NULL ids are no special case: equal texts have equal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.tables import cut, load

MIN_BYTES = 200
GRAM = 64
#: Differing stretches of one gram that one task indexes, and bytes indexed at a time.
CROWD = 1024
BLOCK_BYTES = 1 << 18
#: Windows looked at together; positions take as many low bits of the hashes.
SEGMENT_BITS = 20


def stretches(data: bytes, min_bytes: int = MIN_BYTES, gram: int = GRAM) -> list[tuple[int, int, int]]:
    """``(gram position, first window, last window)`` for each range of windows owned by one gram of so many bytes."""
    out = []
    windows = len(data) - min_bytes + 1
    mask = np.uint64((1 << SEGMENT_BITS) - 1)
    # A segment's grams, also those of its last window, must be numbered in SEGMENT_BITS bits.
    step = (1 << SEGMENT_BITS) - min_bytes
    for begin in range(0, windows, step):
        end = min(begin + step, windows)
        h = np.frombuffer(data, np.uint8, end - begin + min_bytes - 1, begin).astype(np.uint64)
        h += np.uint64(1)
        size = 1
        while size < gram:
            shift = min(size, gram - size)  # the last two parts may overlap
            h = h[:-shift] * np.uint64(0x9E3779B97F4A7C15) + h[shift:]
            h ^= h >> np.uint64(31)
            size += shift
        h *= np.uint64(0xD6E8FEB86659FD93)
        h = (h & ~mask) | np.arange(len(h), dtype=np.uint64)
        span, size = min_bytes - gram + 1, 1
        while size * 2 <= span:
            h = np.minimum(h[:-size], h[size:])
            size *= 2
        if size < span:
            h = np.minimum(h[: len(h) - (span - size)], h[span - size :])
        owner = (h & mask).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        last = np.append(first[1:], len(owner)) - 1
        out += zip((owner[first] + begin).tolist(), (first + begin).tolist(), (last + begin).tolist(), strict=True)
    return out


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _occurrences(texts: DataFrame, min_bytes: int, length: int) -> DataFrame:
    """One row for each stretch of each text: hashes of its gram and content, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                gram, content, key, start, size = [], [], [], [], []
                for text_key, data in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()), strict=True):
                    data = data.as_py()
                    if not data or len(data) < min_bytes:
                        continue
                    for place, first, last in stretches(data, min_bytes, length):
                        gram.append(digest(data[place : place + length]))
                        content.append(digest(data[first : last + min_bytes], place - first))
                        key.append(text_key)
                        start.append(first)
                        size.append(last - first + min_bytes)
                yield pa.record_batch(
                    [_signed(gram), _signed(content), pa.array(key, pa.int64()), pa.array(start, pa.int64()), pa.array(size, pa.int32())],
                    ["gram", "content", "text_key", "start", "size"],
                )

    return texts.select("text_key", "text").mapInArrow(
        run, "gram bigint, content bigint, text_key bigint, start bigint, size int"
    )


def _suffix_order(data: np.ndarray, owner: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Suffixes of the stretches in ``data``, by group, then by content, then by place.

    ``data`` holds each byte plus one and a zero after each stretch; ``owner``
    names a position's stretch, ``ends`` the place of a stretch's zero.
    """
    n = len(data)
    place = np.arange(n, dtype=np.uint64)
    room = ends[owner] - place.astype(np.int64)
    bits = np.uint64(n.bit_length())
    low = np.uint64((1 << n.bit_length()) - 1)
    key = group[owner].astype(np.uint64) * np.uint64(257) + data.astype(np.uint64)
    size, ranks = 0, 0
    while True:
        ordered = np.sort(key << bits | place)
        order = (ordered & low).astype(np.int64)
        value = ordered >> bits
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([True], value[1:] != value[:-1])), dtype=np.uint64)
        found = int(rank[order[-1]])
        if found in (ranks, n):
            return order
        ranks, size = found, max(1, size * 2)
        following = np.zeros(n, np.uint64)
        following[: n - size] = rank[size:]
        following[room < size] = 0
        key = rank * np.uint64(found + 1) + following


def _common_prefix(data: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``i`` and ``j``, up to ``limit``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    length = np.zeros(len(i), np.int64)
    left = np.flatnonzero(limit > 0)
    while len(left):
        differ = words[i[left] + length[left]] ^ words[j[left] + length[left]]
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        length[left] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        left = left[(differ == 0) & (length[left] < limit[left])]
    return np.minimum(length, limit)


def long_matches(parts: list[bytes], groups: list[int], min_bytes: int = MIN_BYTES) -> list[tuple[int, int, int]]:
    """``(part, from, to)`` for the bytes of each part in a long match with its group.

    Parts of one group must follow each other. A match may lie in the same part.
    """
    sizes = np.array([len(p) for p in parts])
    raw = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    coded = raw.astype(np.uint16) + 1
    coded[ends] = 0
    group = np.cumsum(np.concatenate(([0], np.diff(np.array(groups)) != 0)))
    order = _suffix_order(coded, owner, ends, group)

    # The transform: the byte before each suffix; a stretch's first suffix has none and ends a run.
    before = np.where(order == begins[owner[order]], 0, coded[order - 1])
    tops = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))  # last rows of runs
    upper, lower = order[tops], order[tops + 1]
    room = np.minimum(ends[owner[upper]] - upper, ends[owner[lower]] - lower)
    room[group[owner[upper]] != group[owner[lower]]] = 0
    shared = _common_prefix(raw, upper, lower, room)

    # Matching statistics: between samples a match keeps its end.
    reach = np.zeros(len(raw), np.int64)
    place = np.arange(len(raw))
    for sampled, edge in ((lower, order[0]), (upper, order[-1])):
        sample = np.zeros(len(raw), np.int64)
        known = np.zeros(len(raw), bool)
        sample[sampled], known[sampled] = sampled + shared, True
        sample[edge], known[edge] = edge, True
        reach = np.maximum(reach, sample[np.maximum.accumulate(np.where(known, place, 0))])
    starts = np.flatnonzero(reach - place >= min_bytes)
    if not len(starts):
        return []
    open_ = np.zeros(len(raw) + 1, np.int64)
    np.add.at(open_, starts, 1)
    np.add.at(open_, reach[starts], -1)
    covered = np.concatenate(([0], (np.cumsum(open_) > 0).astype(np.int8)))
    edges = np.flatnonzero(np.diff(covered))
    lo, hi = edges[::2], edges[1::2]
    part = owner[lo]
    return list(zip(part.tolist(), (lo - begins[part]).tolist(), (hi - begins[part]).tolist(), strict=True))


def _wanted_stretches(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``gram, content, contents, stretch`` for the places in ``wanted`` (``text_key, gram, content, contents, start, size``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            for row in range(batch.num_rows):
                key = batch.column(0)[row].as_py()
                if key == previous:  # copies of a text follow each other after the join
                    continue
                previous = key
                data = batch.column(1)[row].cast(pa.binary()).as_py()
                gram, content, contents, start, size = batch.column(2)[row].values.flatten()
                found = [data[a : a + n] for a, n in zip(start.to_pylist(), size.to_pylist(), strict=True)]
                yield pa.record_batch([gram, content, contents, pa.array(found, pa.binary())], ["gram", "content", "contents", "stretch"])

    places = wanted.groupBy("text_key").agg(F.collect_list(F.struct("gram", "content", "contents", "start", "size")).alias("places"))
    return (
        texts.join(places, "text_key")
        .select("text_key", "text", "places")
        .mapInArrow(run, "gram bigint, content bigint, contents bigint, stretch binary")
    )


def _indexed_matches(parts: DataFrame, min_bytes: int) -> DataFrame:
    """``gram, content, lo, hi``: repeated bytes of each stretch, by the run-length index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matches(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            found = long_matches([r[2] for r in rows], [r[0] for r in rows], min_bytes) if rows else []
            columns = [[rows[p][0] for p, _, _ in found], [rows[p][1] for p, _, _ in found], [f[1] for f in found], [f[2] for f in found]]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["gram", "content", "lo", "hi"])

        held: list[tuple[int, int, bytes]] = []
        held_bytes = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and row[:2] == held[-1][:2]:
                    continue
                if held_bytes > BLOCK_BYTES and row[0] != held[-1][0]:
                    yield matches(held)
                    held, held_bytes = [], 0
                held.append(row)
                held_bytes += len(row[2]) + 1
        yield matches(held)

    return (
        parts.repartition("gram")
        .sortWithinPartitions("gram", "content")
        .mapInArrow(run, "gram bigint, content bigint, lo bigint, hi bigint")
    )


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), "text"
    )


def repeated_spans(texts: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = CROWD, length: int = GRAM) -> DataFrame:
    """``text_key`` and ``spans`` (``lo, hi`` in bytes, overlapping) for texts that hold repeats.

    ``length`` is that of the grams to begin with.
    """
    grams = _occurrences(texts, min_bytes, length)
    # The small sides of these joins are cut off first: adaptive execution splits a hot key
    # only where both sides of a join come straight from a shuffle.
    twice = cut(grams.groupBy("gram").count().where("count > 1").select("gram"))
    # Counting right after the join would keep a hot gram's rows in one task.
    repeated = cut(grams.join(twice, "gram", "left_semi"))
    places = cut(repeated.groupBy("gram", "content", "text_key", "start", "size").agg(F.count("*").alias("copies")))
    contents = cut(
        places.groupBy("gram", "content").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("text_key", "start", "size")).alias("one")
        )
    )
    differing = cut(contents.groupBy("gram").agg(F.count("*").alias("contents")).where("contents > 1"))
    wanted = cut(contents.join(differing, "gram").select("gram", "content", "contents", "one.*"))
    # The texts are shuffled once for all stretches.
    parts = cut(_wanted_stretches(texts, wanted))
    matches = _indexed_matches(parts.where(F.col("contents") <= crowd).select("gram", "content", "stretch"), min_bytes)
    crowded = parts.where(F.col("contents") > crowd)
    if not crowded.isEmpty():
        # A stretch holds exactly its own windows, so what repeats among stretches repeats among texts.
        own = crowded.select(F.col("content").alias("text_key"), F.col("stretch").alias("text"))
        inner = repeated_spans(own, min_bytes, crowd, min(2 * length, min_bytes)).withColumnRenamed("text_key", "content")
        matches = matches.unionByName(
            crowded.select("gram", "content").join(inner, "content").select("gram", "content", F.inline("spans"))
        )
    # Copies are covered from end to end.
    whole = contents.where("copies > 1").select(
        "gram", "content", F.lit(0).cast("bigint").alias("lo"), F.col("one.size").cast("bigint").alias("hi")
    )
    marks = cut(
        matches.unionByName(whole)
        .groupBy("gram", "content")
        .agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    )
    found = places.join(marks, ["gram", "content"]).select("text_key", "start", F.explode("spans").alias("s"))
    return found.groupBy("text_key").agg(
        F.collect_list(F.struct((F.col("start") + F.col("s.lo")).alias("lo"), (F.col("start") + F.col("s.hi")).alias("hi"))).alias("spans")
    )


def merged(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    if not spans.is_valid:
        return []
    lo, hi = (np.asarray(a) for a in spans.values.flatten())
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], np.maximum.accumulate(hi[order])
    first = np.concatenate(([True], lo[1:] > hi[:-1]))
    return list(zip(lo[first].tolist(), hi[np.append(first[1:], True)].tolist(), strict=True))


def remaining(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without ``spans``."""
    edges = [0, *(e for span in spans for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans shrunk so that they don't split a UTF-8 character."""
    out = []
    for lo, hi in spans:
        while lo < hi and data[lo] & 0xC0 == 0x80:
            lo += 1
        while lo < hi < len(data) and data[hi] & 0xC0 == 0x80:
            hi -= 1
        if lo < hi:
            out.append((lo, hi))
    return out


def _with_spans(docs: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    texts = _keyed(docs)
    return texts.join(repeated_spans(texts, min_bytes, crowd), "text_key", "left").select("doc_id", "text_key", "text", "spans")


def repeat_digests(docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = CROWD) -> DataFrame:
    """What removing repeats leaves of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and
    ``kept_sha256``, one row for each input row. A NULL text counts as empty;
    texts shorter than ``min_bytes`` keep every byte. Repeated rows are copies of
    each other. An empty table gives no rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(2), batch.column(3), strict=True):
                data, spans = text.as_py().encode("utf-8", "surrogatepass"), merged(found)
                rows.append((len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(remaining(data, spans)).hexdigest()))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            arrays = [pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(columns[3], pa.string())]
            yield pa.record_batch([batch.column(0), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_spans(docs, min_bytes, crowd).mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with repeats removed from ``text``; characters that a repeat splits stay.

    All columns and rows stay, also rows whose text is empty afterwards or NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = batch.column(0), []
            for text, found in zip(rows.field("text"), batch.column(1), strict=True):
                if not found.is_valid:
                    kept.append(text.as_py())
                    continue
                data = text.as_py().encode("utf-8", "surrogatepass")
                kept.append(remaining(data, whole_characters(data, merged(found))).decode("utf-8", "surrogatepass"))
            columns = {f.name: rows.field(f.name) for f in rows.type}
            yield pa.record_batch(columns | {"text": pa.array(kept, pa.string())})

    spans = repeated_spans(_keyed(docs), min_bytes)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    return rows.join(spans, "text_key", "left").select("row", "spans").mapInArrow(run, docs.schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document outside passages of 200 bytes or more that repeat anywhere."""
    return repeat_digests(load(spark, tables_dir, "documents"))
