"""How likely texts are under a language model learnt from the corpus itself.

The model is a weighted automaton. A word seen in training is a state, with an arc
for each word seen after it; a failure arc leads to the state without a history,
which has an arc for every word. Scoring a text is one traversal from left to right
that carries the state and adds up the weights on its way, log10 probabilities:

    P(w) = (c(w) + 1) / (N + V + 1)            without a history
    P(w | v) = (c(v w) + M P(w)) / (c(v) + M)  for a pair seen in training
    M / (c(v) + M)                             weight of the failure arc of v

with N training tokens, V different ones and ``PRIOR`` for M. The probabilities
after each state add up to one. The end of a text is a token, and texts start after one.

All pairs of words are kept, so the model grows with the corpus and is never in one
place. Texts are dealt into *shards*. A shard sends the hashes of its words and pairs,
with their counts in training texts, to *buckets* of hashes, which add up the counts of
all shards and send each its totals back. They make the part of the automaton that the
shard's own texts can reach.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.tables import load

#: How many occurrences of a word the probabilities without a history weigh as much as.
PRIOR = 300.0
SHARD_BYTES = 16 << 20
#: Words and pairs that a bucket gets from all shards, at most about.
BUCKET_ROWS = 4 << 20


def tokens(text: str | None) -> list[bytes]:
    """Words of a text between white space, A-Z in lower case."""
    # For bytes both steps know ASCII only, so other characters and spaces stay.
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@dataclass(frozen=True)
class Grams:
    """Words and pairs of some texts, by hash, and the texts as numbers of words."""

    stream: np.ndarray  # every text's words, each text followed by the end, 0
    words: int
    pairs: np.ndarray  # distinct pairs as first * words + second
    order: np.ndarray  # sorts the hashes of all words, then those of all pairs
    hashes: np.ndarray  # in that order
    counts: np.ndarray  # in training texts, in that order


def count_grams(texts: list[str | None], learn: list[bool]) -> Grams:
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b""] = 0  # the end of a text
    stream: list[int] = []
    lengths = []
    for text in texts:
        words = tokens(text)
        stream.extend(map(numbers.__getitem__, words))
        stream.append(0)
        lengths.append(len(words) + 1)
    ids = np.array(stream, np.int64)
    learnt = np.repeat(np.array(learn, bool), lengths)
    size = len(numbers)
    pairs, place = np.unique(np.concatenate(([0], ids[:-1])) * size + ids, return_inverse=True)
    counts = np.concatenate([np.bincount(ids[learnt], minlength=size), np.bincount(place[learnt], minlength=len(pairs))])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, size)
    first, second = hashes[pairs // size], hashes[pairs % size]
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = np.concatenate([hashes, mixed])
    order = np.argsort(hashes)
    return Grams(ids, size, pairs, order, hashes[order], counts[order])


def traverse(grams: Grams, totals: np.ndarray, n: int, v: int, prior: float = PRIOR) -> list[tuple[int, int, float, float]]:
    """``(tokens, known tokens, score without histories, score)`` of each text.

    ``totals`` are the counts of the grams in all training texts, in the order of their hashes.
    """
    counts = np.empty(len(totals), np.float64)
    counts[grams.order] = totals
    single, pair = counts[: grams.words], counts[grams.words :]
    plain = (single + 1) / (n + v + 1)
    first, second = grams.pairs // grams.words, grams.pairs % grams.words
    seen = np.flatnonzero(pair)
    first, second = first[seen], second[seen]
    weight = np.log10((pair[seen] + prior * plain[second]) / (single[first] + prior))
    arcs = dict(zip(grams.pairs[seen].tolist(), weight.tolist(), strict=True))
    failure = np.log10(prior / (single + prior)).tolist()
    alone = np.log10(plain)
    loose = alone.tolist()

    ends = np.flatnonzero(grams.stream == 0)
    starts = np.concatenate(([0], ends[:-1] + 1))
    known = np.add.reduceat((single > 0)[grams.stream].astype(np.int64), starts) if len(ends) else ends
    plain_scores = np.add.reduceat(alone[grams.stream], starts) if len(ends) else ends
    scores = []
    size, state, total, follow = grams.words, 0, 0.0, arcs.get
    for token in grams.stream.tolist():
        step = follow(state * size + token)
        total += failure[state] + loose[token] if step is None else step
        state = token
        if not token:
            scores.append(total)
            total = 0.0
    return list(zip((ends - starts + 1).tolist(), known.tolist(), plain_scores.tolist(), scores, strict=True))


def _vocabulary(texts: DataFrame) -> tuple[int, int, int]:
    """Tokens of all texts, and tokens and different tokens of those to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: set[bytes] = set()
        number = learnt = 0

        def rows() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
            sizes = [np.append(np.zeros(len(words), np.int64), n) for n in (number, learnt)]
            return pa.record_batch([pa.array([*hashes.tolist(), None], pa.int64()), *map(pa.array, sizes)], ["word", "n", "learnt"])

        for batch in batches:
            for learn, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = tokens(text.as_py())
                number += len(found) + 1
                if learn:
                    learnt += len(found) + 1
                    words.update(found)
                    words.add(b"")
                if len(words) > BUCKET_ROWS // 4:
                    yield rows()
                    words.clear()
                    number = learnt = 0
        yield rows()

    found = texts.select("learn", "text").mapInArrow(run, "word bigint, n bigint, learnt bigint")
    each = found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))
    row = each.agg(F.sum("n"), F.sum("learnt"), F.count("word")).first()
    return row[0] or 0, row[1] or 0, row[2]


def language_scores(docs: DataFrame, learn: Column, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of each text of ``docs`` (``doc_id``, ``text``), learnt from the rows where ``learn`` holds.

    Returns ``doc_id, learnt, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (without histories) and ``score``, one row for each
    input row. NULL texts count as empty and consist of their end alone; a NULL
    ``learn`` counts as false. Repeated rows are learnt from and scored each, an empty
    table gives no rows, other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    n_all, n, v = _vocabulary(texts)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    bits = (n_all // BUCKET_ROWS).bit_length()
    # The id spreads copies of one text over all shards.
    sharded = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))

    def count(table: pa.Table) -> pa.Table:
        grams = count_grams(table.column("text").to_pylist(), table.column("learn").to_pylist())
        top = grams.hashes >> np.uint64(64 - bits) if bits else np.zeros(len(grams.hashes), np.uint64)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(top)) + 1, [len(top)]))
        parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table(
            {
                "bucket": pa.array([int(top[p.start]) for p in parts], pa.int64()),
                "owner": pa.array([table.column("shard")[0].as_py()] * len(parts), pa.int64()),
                # Sorted hashes share their first bytes; side by side these take little room.
                "hashes": pa.array([grams.hashes[p].view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts], pa.binary()),
                "counts": pa.array([grams.counts[p].astype(np.int64).tobytes() for p in parts], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        planes = [np.frombuffer(h, np.uint8).reshape(8, -1).T for h in table.column("hashes").to_pylist()]
        hashes = np.concatenate([np.ascontiguousarray(p).view(np.uint64).ravel() for p in planes])
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist()])
        _, place = np.unique(hashes, return_inverse=True)
        totals = np.bincount(place, counts).astype(np.int64)[place]
        cuts = np.cumsum([len(p) for p in planes])[:-1]
        sent = pa.array([part.tobytes() for part in np.split(totals, cuts)], pa.binary())
        return pa.table({"owner": table.column("owner"), "bucket": table.column("bucket"), "totals": sent})

    def score(table: pa.Table, parts: pa.Table) -> pa.Table:
        grams = count_grams(table.column("text").to_pylist(), table.column("learn").to_pylist())
        totals = np.frombuffer(b"".join(parts.sort_by("bucket").column("totals").to_pylist()), np.int64)
        columns = list(zip(*traverse(grams, totals, n, v, prior), strict=True))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        found = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        names = ["doc_id", "learnt", "n_tokens", "n_known", "base_score", "score"]
        return pa.table([table.column("doc_id"), table.column("learn"), *found], names)

    sent = sharded.groupBy("shard").applyInArrow(count, "bucket bigint, owner bigint, hashes binary, counts binary")
    totals = sent.groupBy("bucket").applyInArrow(add_up, "owner bigint, bucket bigint, totals binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (
        sharded.groupBy("shard")
        .cogroup(totals.groupBy("owner"))
        .applyInArrow(score, f"doc_id {kind}, learnt boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    )
    return scored.select(
        "doc_id", "learnt", "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model learnt from six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = language_scores(load(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
