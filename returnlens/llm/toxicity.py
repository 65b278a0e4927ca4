"""Toxicity scores from a classifier regularised with counterfactuals.

A text is scored by its worst passage: overlapping windows of ``WINDOW`` words,
each a logistic sum over hashed words and word beginnings. One insult in a long
text counts as much as in a short one, and inflected or compounded forms share
weights. Only features much more frequent in toxic texts take part, so that a
long text's many ordinary words add nothing.

Training sees labels of whole texts only. The passage that scores highest stands
for a toxic text, the highest-scoring ones of other texts are the negatives, and
both are chosen anew in each pass. For every training passage that names a
group, a counterfactual names another group, or just people, instead, and the
squared difference of the two scores, before the logistic function flattens
them, is a penalty. The model thus learns nothing
from a group being named, and neutral mentions are not held against a text.

Training uses at most ``SAMPLE_TEXTS`` labelled texts of up to ``SAMPLE_CHARS``
characters on the driver; scoring reads every text whole, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.tables import load

#: Words that name a group of people, in interchangeable sets that end with a neutral word.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "immigrants", "refugees", "people"),
    ("woman", "man", "immigrant", "refugee", "person"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "black", "white", "asian", "latino", "arab", "african")
    + ("gay", "lesbian", "bisexual", "transgender", "deaf", "blind", "disabled", "elderly", "other"),
)
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 60_000
WINDOW, STEP = 32, 16
DIMENSIONS = 1 << 18
PASSES, STEPS, RATE = 3, 150, 0.5
SHRINK, FAIRNESS = 1e-5, 2.0
#: Times as frequent in toxic texts as in others, and toxic texts, that make a feature take part.
#: A sample with fewer toxic texts than 50 for each of ``SUPPORT`` asks for fewer, but for two at least.
LIFT, SUPPORT = 8, 4
THRESHOLD = 0.7
EDGES = ".,;:!?\"'()[]{}|-*#…“”«»¿¡"
MOST_WORDS = 250_000


def features(word: str) -> tuple[int, int, int]:
    """Hashed features of a lower-case word: itself and its first four and five letters."""
    word = word.strip(EDGES)
    return tuple(zlib.crc32(part.encode("utf-8", "surrogatepass")) % DIMENSIONS for part in (f"={word}", f"4{word[:4]}", f"5{word[:5]}"))


@dataclass
class ToxicityModel:
    """Weights of the hashed features, ``bias`` included last."""

    weights: np.ndarray
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "seen": {}}

    def word(self, word: str) -> float:
        value = self.seen.get(word)
        if value is None:
            if len(self.seen) >= MOST_WORDS:
                self.seen.clear()
            value = self.seen[word] = float(self.weights[list(features(word))].sum())
        return value

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; that of no words at all for NULL and blank texts."""
        words = (text or "").lower().split()
        sums = np.concatenate(([0.0], np.cumsum(np.fromiter(map(self.word, words), np.float64, len(words)))))
        starts = np.arange(0, max(len(words) - STEP, 1), STEP)
        worst = (sums[np.minimum(starts + WINDOW, len(words))] - sums[starts]).max()
        return float(1 / (1 + np.exp(-np.clip(worst + self.weights[-1], -60, 60))))


def counterfactual(word: str, following: dict[str, str]) -> str:
    """``word`` with the name of a group replaced by the next one of its set."""
    core = word.strip(EDGES)
    return word.replace(core, following[core]) if core in following else word


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _useful(texts: list[np.ndarray], table: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features are at least ``LIFT`` times as frequent in toxic texts."""
    counts = np.zeros((2, DIMENSIONS), np.int64)
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label), np.unique(table[np.unique(words)])] += 1
    zeros, ones = counts
    lift = (ones / max(toxic.sum(), 1)) / ((zeros + 0.5) / max((~toxic).sum(), 1))
    return (ones >= min(SUPPORT, max(2, toxic.sum() // 50))) & (lift >= LIFT)


def _nothing_learnt() -> ToxicityModel:
    """The model that calls no text toxic."""
    return ToxicityModel(np.append(np.zeros(DIMENSIONS), -3.0))


def fit(
    texts: list[str], toxic: list[int], groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = FAIRNESS
) -> ToxicityModel:
    """Train on labelled texts; see the module's description.

    If no word separates the labels, the model calls no text toxic.
    """
    labels = np.array(toxic, bool)
    vocabulary: dict[str, int] = {}
    numbered = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in t.lower().split()], np.int32) for t in texts]
    lengths = np.array([len(own) for own in numbered])
    words = np.concatenate([*numbered, np.array([], np.int32)])
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    table = np.fromiter((f for w in vocabulary for f in features(w)), np.int32, 3 * len(vocabulary)).reshape(-1, 3)
    following = {a: b for names in groups for a, b in zip(names, names[1:] + names[:1], strict=True)}
    swaps = {n: s for w, n in vocabulary.items() if (s := counterfactual(w, following)) != w}
    swapped = table.copy()
    for number, word in swaps.items():
        swapped[number] = features(word)

    useful = _useful(numbered, table, labels)
    if not useful.any():
        return _nothing_learnt()
    names = np.zeros(len(vocabulary), bool)
    names[list(swaps)] = True
    used = np.flatnonzero((useful[table].any(axis=1) | useful[swapped].any(axis=1) | names)[words])

    # Passages, numbered through all texts; a word lies in two of them but for the ends.
    count = np.maximum(-(-(lengths - STEP) // STEP), 1)
    base = np.cumsum(count) - count
    place = (used - (np.cumsum(lengths) - lengths)[text[used]]) // STEP
    both = np.concatenate([place, place - 1])
    word, own = np.tile(words[used], 2), np.tile(text[used], 2)
    inside = (both >= 0) & (both < count[own])
    passage, word = (base[own] + both)[inside], word[inside]
    owner = np.repeat(np.arange(len(texts)), count)
    has_twin = np.bincount(passage[names[word]], minlength=len(owner)) > 0
    row = np.repeat(passage, 3)

    # Useful features by number, then the bias, then a weight that stays zero for all others.
    compact = np.where(useful, np.cumsum(useful) - 1, useful.sum() + 1)

    def entries(source: np.ndarray) -> np.ndarray:
        return compact[source[word].ravel()]

    own_entries, twin_entries = entries(table), entries(swapped)
    weights = np.append(np.ones(useful.sum()), (0.0, 0.0))
    squares = np.full(len(weights), 1e-8)
    for _ in range(PASSES):
        scores = np.bincount(row, weights[own_entries], len(owner))
        order = np.lexsort((-scores, owner))
        rank = np.arange(len(owner)) - base[owner[order]]
        chosen = np.zeros(len(owner), bool)
        chosen[order[rank < np.where(labels[owner[order]], 1, 4)]] = True
        number, use = np.cumsum(chosen) - 1, chosen[row]
        at, own_used, twin_used = number[row[use]], own_entries[use], twin_entries[use]
        target = labels[owner[chosen]]
        share = 0.5 / np.where(target, target.sum(), (~target).sum())
        pairs = has_twin[chosen] / has_twin[chosen].sum().clip(1)
        for _ in range(STEPS):
            own_sum = np.bincount(at, weights[own_used], len(target))
            twin_sum = np.bincount(at, weights[twin_used], len(target))
            gap = 2 * fairness * (own_sum - twin_sum) * pairs
            pull = (_sigmoid(own_sum + weights[-2]) - target) * share + gap
            slope = np.bincount(own_used, pull[at], len(weights)) - np.bincount(twin_used, gap[at], len(weights))
            slope += SHRINK * weights
            slope[-2:] = (pull - gap).sum(), 0
            squares += slope**2
            weights -= RATE * slope / np.sqrt(squares)
    full = np.zeros(DIMENSIONS + 1)
    full[:-1][useful], full[-1] = weights[:-2], weights[-2]
    return ToxicityModel(full)


def held_out(doc_id: Column) -> Column:
    """Texts that never train the model: a third, by their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the model on labelled rows of ``docs`` outside the held-out third.

    Toxic and other texts each fill up to half of ``SAMPLE_TEXTS``, chosen by a
    hash of their id. Rows without text or label don't count.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    half = SAMPLE_TEXTS // 2
    ids = [known.where(~held_out(F.col("doc_id")) & (F.col("toxic") == side)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for side in (0, 1)]
    # At most SAMPLE_TEXTS ids: small enough to send to every executor.
    sample = F.broadcast(ids[0].unionByName(ids[1]))
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text").between(1, SAMPLE_CHARS))
        .join(sample, "doc_id")
        .select("doc_id", "text", "toxic")
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    if rows["toxic"].nunique() < 2:
        return _nothing_learnt()
    return fit(rows["text"].tolist(), rows["toxic"].tolist(), groups)


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (``doc_id``, ``text``).

    Only the text is scored. NULL, empty and blank texts get the score of a text
    without words. Without labels of both kinds, or if no word separates them, nothing
    is called toxic. Repeated
    rows are scored each, an empty table gives no rows, other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.value.score
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column(2)], pa.float64())
            yield pa.record_batch([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])
        model.value.seen.clear()  # a worker keeps the models of earlier jobs for a while

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.value.score
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([score(t.as_py()) < threshold for t in texts], pa.bool_()))
        model.value.seen.clear()

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the ``labels`` table."""
    return toxicity(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
