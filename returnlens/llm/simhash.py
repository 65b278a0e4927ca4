"""Near-duplicate texts by SimHash, compared 64 at a time on bit planes.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it. Texts link when their fingerprints differ in at most ``max_bits``
bits, and the links' connected components are the groups of near duplicates.

Candidates: a fingerprint has four 16-bit quarters. Two fingerprints that
differ in at most two bits agree in at least two quarters, so distinct
fingerprints are dealt into blocks by each of the six pairs of quarters and
compared within blocks only. No pair at that distance can be missed.

Comparison: the fingerprints of consecutive rows are stored vertically, one
machine word for bit 0 of 64 rows, one for bit 1, and so on. XOR with a probe's
bit gives 64 differences at once, which carry-save counters add up. A word is
abandoned as soon as all of its 64 distances exceed the radius.

Skew: copies share a fingerprint and enter once. A block with more than
``block_rows`` distinct fingerprints isn't compared in one task. Its rows are
keyed by every fingerprint one bit away instead: two of them lie within two bits
of each other exactly if they share such a neighbour, and at most 65 can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.tables import cut, load
from returnlens.operators.components import component_labels

QUARTER_PAIRS = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3))
ALL = np.uint64(2**64 - 1)
#: Planes added between two looks at which words can be abandoned.
STRIDE = 8
ROW_KEY = "__row_key"


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of ``text`` (unsigned); 0 for a NULL text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, last + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits set where a vertical counter exceeds ``radius``."""
    more, same = over, ~over
    for place in reversed(range(len(counters))):
        if radius >> place & 1:
            same = same & counters[place]
        else:
            more, same = more | same & counters[place], same & ~counters[place]
    return more


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8").reshape(64, words)
    signs = np.where(bits[:n].T == 1, ALL, np.uint64(0))
    found_i, found_j = [], []
    rows = np.arange(n)
    ahead = 0
    while len(rows := rows[(rows // 64 + ahead) * 64 < ends[rows]]):
        probe, word = rows, rows // 64 + ahead
        counters = [np.zeros(len(probe), np.uint64) for _ in range(max(radius.bit_length(), 1))]
        over = np.zeros(len(probe), np.uint64)
        for first in range(0, 64, STRIDE):
            for plane in range(first, first + STRIDE):
                carry = planes[plane][word] ^ signs[plane][probe]
                for place, held in enumerate(counters):
                    counters[place], carry = held ^ carry, held & carry
                over |= carry
            beyond = _beyond(counters, over, radius)
            alive = beyond != ALL
            if not alive.all():
                probe, word, over = probe[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
        near = ~_beyond(counters, over, radius)
        at, bit = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = probe[at], word[at] * 64 + bit
        keep = (j > i) & (j < ends[i])
        found_i.append(i[keep])
        found_j.append(j[keep])
        ahead += 1
    return np.concatenate([*found_i, rows]), np.concatenate([*found_j, rows])


def local_least(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Least row that each of ``n`` rows reaches over the pairs."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label


def _compare_blocks(frames: Iterator[pd.DataFrame], radius: int, block_rows: int) -> Iterator[pd.DataFrame]:
    """Links within the blocks of rows sorted by ``pair, part``; crowded rows get no partner."""
    held = pd.DataFrame({"pair": [], "part": [], "fingerprint": []}).astype("int64")
    crowded = None  # the block whose rows are being passed on

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows["pair"].to_numpy() << 32 | rows["part"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.array([], int)
        sizes = np.diff(np.append(starts, len(key)))
        shared = np.repeat(sizes > 1, sizes)
        prints = rows["fingerprint"].to_numpy()[shared]
        sizes = sizes[sizes > 1]
        least = local_least(len(prints), *near_pairs(prints.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius))
        moved = least != np.arange(len(prints))
        return pd.DataFrame({"a": prints[moved], "b": pd.array(prints[least[moved]], "Int64")})

    def alone(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"a": rows["fingerprint"], "b": pd.array([None] * len(rows), "Int64")})

    for frame in frames:
        rows = pd.concat([held, frame], ignore_index=True)
        if crowded is not None:
            same = (rows["pair"] == crowded[0]) & (rows["part"] == crowded[1])
            yield alone(rows[same])
            rows = rows[~same]
        if rows.empty:
            held = rows
            continue
        last = tuple(rows.iloc[-1][["pair", "part"]])
        open_block = (rows["pair"] == last[0]) & (rows["part"] == last[1])
        crowded = None
        yield links(rows[~open_block])
        held = rows[open_block]
        if len(held) > block_rows:
            yield alone(held)
            held, crowded = held.iloc[:0], last
    yield links(held)


def fingerprint_links(prints: DataFrame, max_bits: int = 2, block_rows: int = 1 << 14) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    ``prints`` must not repeat a value. Every link joins two values at that
    distance or values of one chain of such pairs, so components are exact.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2: four quarters find no wider pairs for certain")
    quarter = [F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF)) for q in range(4)]
    parts = F.array(
        *[
            F.struct(F.lit(k).cast("bigint").alias("pair"), (quarter[a] * 65536 + quarter[b]).alias("part"))
            for k, (a, b) in enumerate(QUARTER_PAIRS)
        ]
    )
    blocks = prints.select(F.explode(parts).alias("p"), "fingerprint").select("p.pair", "p.part", "fingerprint")
    compared = cut(
        blocks.repartition("pair", "part")
        .sortWithinPartitions("pair", "part")
        .mapInPandas(lambda frames: _compare_blocks(frames, max_bits, block_rows), "a bigint, b bigint")
    )
    bit = [F.lit(1 << k if k < 63 else -(1 << 63)).cast("bigint") for k in range(64)]
    if max_bits == 2:
        around = F.array(F.col("a"), *[F.col("a").bitwiseXOR(b) for b in bit])
    else:  # one bit apart: equal once that bit is cleared
        around = F.array(*[F.xxhash64(F.lit(k), F.col("a").bitwiseAND(F.bitwise_not(b))) for k, b in enumerate(bit)])
    crowded = compared.where("b IS NULL").select("a").distinct().select("a", F.explode(around).alias("near"))
    meeting = crowded.groupBy("near").agg(F.min("a").alias("b"), F.array_agg("a").alias("all"))
    return compared.where("b IS NOT NULL").unionByName(
        meeting.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by near-equal text.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    least ``doc_id`` of the group, one row for each input row. NULL, empty and
    blank texts have fingerprint zero and group together. Repeated rows group
    with each other, an empty table gives no rows, and other columns are ignored.
    """
    prints = cut(fingerprints(docs, shingle_words))
    links = fingerprint_links(prints.select("fingerprint").distinct(), max_bits)
    labels = cut(component_labels(links))
    grouped = prints.join(labels, prints["fingerprint"] == labels["node"], "left").select(
        "doc_id", "fingerprint", F.coalesce("label", "fingerprint").alias("group")
    )
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, the one with the least ``doc_id``.

    Rows are told apart by ``doc_id`` and text together: different texts under one
    ``doc_id`` are compared like any others, and so are rows without one, which
    come last in their group.
    """
    text = F.coalesce("text", F.lit(""))
    # No part of the key is NULL, so equal rows have equal keys.
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("doc_id"),
        F.md5(text).alias("text"),
    )
    near = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = near.where("doc_id = component_id").select(F.col("doc_id").alias(ROW_KEY))
    return docs.withColumn(ROW_KEY, key).join(kept, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def text_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits apart at most."""
    return near_duplicates(load(spark, tables_dir, "documents"))
