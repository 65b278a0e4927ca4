"""Spelling variants: words of a corpus that are one letter apart, and the usual form of each.

Near words are the pairs that a composition of automata accepts: the vocabulary's
minimised acceptor, a transducer that inserts, deletes or replaces one letter, and
the acceptor again. The transducer edits at the first letter where two words differ,
so it accepts each pair once.

The composition is cut into partitions. A pair's edit lies in one range of places;
before it both words are in the same state of the acceptor, and after it they go on
alike. Words that agree outside a range form a partition, whose acceptor holds only
what they have in the range. Each word takes part once for each range, and partitions
with more than ``LIMIT`` words or a longer range than ``LONGEST`` letters are split by
halving the range. With one place left, a partition holds no more words than there are
letters, so none stays large, however many words begin alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.tables import cut

#: A word's characters: the letters of Latin-1 and what lies between them.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS, MIN_COUNT = 5, 3
#: How many times as frequent as a word its usual form is at least.
LIFT = 2
LIMIT = 20_000
LONGEST = 100
#: Words that a task counts before it hands them on.
HELD_WORDS = 200_000

_KEYS = ["short", "lo", "hi", "left", "right"]


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = {w: n for w, n in counts.items() if len(w) >= min_letters}
            return pa.record_batch([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(lower_ascii(text.as_py() or "")))
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select("text").mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptors:
    """Minimised acceptors of word lists; equal states are one, also between lists."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._languages: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str]) -> int:
        """The start state of an acceptor of ``words``."""
        groups: dict[str, list[str]] = {}
        final = False
        for word in words:
            if word:
                groups.setdefault(word[0], []).append(word[1:])
            else:
                final = True
        arcs = {letter: self.add(tails) for letter, tails in groups.items()}
        key = (final, *sorted(arcs.items()))
        state = self._known.get(key)
        if state is None:
            state = self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return state

    def common(self, p: int, q: int) -> list[str]:
        """What both states accept."""
        found = self._languages.get((p, q))
        if found is None:
            found = [""] if self.final[p] and self.final[q] else []
            others = self.arcs[q]
            for letter, state in self.arcs[p].items():
                if letter in others:
                    found += [letter + tail for tail in self.common(state, others[letter])]
            self._languages[p, q] = found
        return found

    def replaced(self, p: int, known: dict[int, list[tuple[str, str]]]) -> list[tuple[str, str]]:
        """Pairs of words that ``p`` accepts and that differ in one letter, each pair once."""
        if p not in known:
            arcs = sorted(self.arcs[p].items())
            found = [(c + x, c + y) for c, state in arcs for x, y in self.replaced(state, known)]
            for i, (a, after_a) in enumerate(arcs):
                for b, after_b in arcs[i + 1 :]:
                    found += [(a + tail, b + tail) for tail in self.common(after_a, after_b)]
            known[p] = found
        return known[p]

    def inserted(self, p: int, q: int, at_end: bool, known: dict[tuple[int, int], list[tuple[str, str]]]) -> list[tuple[str, str]]:
        """Pairs of a word that ``p`` accepts and one of ``q`` that has one letter more."""
        if (p, q) not in known:
            longer = self.arcs[q]
            found = []
            for c, state in self.arcs[p].items():
                if c in longer:
                    found += [(c + x, c + y) for x, y in self.inserted(state, longer[c], at_end, known)]
            for b, state in longer.items():
                found += [(t, b + t) for t in self.common(p, state) if (t[0] != b if t else at_end)]
            known[p, q] = found
        return known[p, q]


def near_pairs(short: list[str], long: list[str], at_end: bool = True) -> list[tuple[str, str]]:
    """Pairs one edit apart: two of ``short``, or one of each list with a letter more in ``long``.

    All words of a list are equally long. Without ``at_end`` no letter is added to a word's end.
    """
    acceptors = Acceptors()
    first, second = acceptors.add(short), acceptors.add(long)
    return acceptors.replaced(first, {}) + acceptors.inserted(first, second, at_end, {})


def _partitioned(rows: DataFrame) -> DataFrame:
    """Rows (``word, n, short, lo, hi``) with what the word has outside its range, and inside (``part``).

    ``short`` is the length of the shorter word of a pair, ``lo`` to ``hi`` the edit's places.
    """
    tail = F.greatest(F.col("short") - F.col("hi"), F.lit(0))
    size = F.length("word")
    return rows.select(
        "n", "short", "lo", "hi",
        F.substring("word", F.lit(1), F.col("lo")).alias("left"),
        F.substring("word", size - tail + 1, tail).alias("right"),
        F.substring("word", F.col("lo") + 1, size - tail - F.col("lo")).alias("part"),
    )


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice, with the lower and the upper half of its range."""
    middle = F.expr("(lo + hi) div 2").cast("int")
    ranges = F.array(F.struct(F.col("lo").alias("lo"), middle.alias("hi")), F.struct(middle.alias("lo"), F.col("hi").alias("hi")))
    return rows.select("word", "n", "short", F.explode(ranges).alias("r")).select("word", "n", "short", "r.lo", "r.hi")


def _partitions(words: DataFrame, min_letters: int, limit: int) -> Iterator[DataFrame]:
    """Partitions of two words or more, each a row with its ``members``."""
    lengths = F.array(F.length("word"), F.length("word") - 1)
    rows = words.select("word", "n", F.explode(lengths).alias("short")).where(F.col("short") >= min_letters)
    rows = _halves(rows.select("*", F.lit(0).alias("lo"), (F.col("short") + 1).alias("hi")))
    while True:
        placed = cut(_partitioned(rows))
        sizes = placed.groupBy(*_KEYS).agg(F.count("*").alias("size")).where("size > 1")
        large = (F.col("hi") - F.col("lo") > 1) & ((F.col("size") > limit) | (F.col("hi") - F.col("lo") > LONGEST))
        sizes = cut(sizes.withColumn("large", large))
        members = F.collect_list(F.struct("part", "n"))
        yield placed.join(sizes.where("NOT large"), _KEYS).groupBy(*_KEYS).agg(members.alias("members"))
        split = sizes.where("large")
        if split.isEmpty():
            return
        rows = _halves(
            placed.join(split, _KEYS).select(F.concat("left", "part", "right").alias("word"), "n", "short", "lo", "hi")
        )


def _near_words(partitions: DataFrame) -> DataFrame:
    """For each word of a partition with near ones there: ``word, n_near`` and the most frequent, ``near, near_n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, int, str, int]] = []
            for short, lo, hi, left, right, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = {m["part"]: m["n"] for m in members}
                size = min(hi, short) - lo
                lists = [[w for w in counts if len(w) == size + more] for more in (0, 1)]
                best: dict[str, tuple[int, str]] = {}
                numbers: Counter[str] = Counter()
                for pair in near_pairs(*lists, at_end=hi > short):
                    for word, near in (pair, pair[::-1]):
                        numbers[word] += 1
                        rank = (-counts[near], near)
                        if word not in best or rank < best[word]:
                            best[word] = rank
                found += [(left + w + right, numbers[w], left + near + right, -n) for w, (n, near) in best.items()]
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "n_near", "near", "near_n"])

    return partitions.mapInArrow(run, "word string, n_near bigint, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` reached from it by following ``form``.

    A form is more frequent than its word, so that no path returns. Every round
    doubles the steps taken.
    """
    links = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut(links.join(further, "root", "left"))
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lift: int = LIFT, limit: int = LIMIT
) -> DataFrame:
    """Words of the ``text`` column with their usual form.

    Returns ``word, form, root, n, n_near, form_n`` for each word of ``min_letters``
    letters and ``min_count`` occurrences. ``form`` is the most frequent word one
    letter away (the first in order of code points, if there are several) if it
    occurs ``lift`` times as often, else NULL; ``root`` is what forms of forms lead
    to, the word itself without a form. NULL and empty texts have no words, repeated
    rows count each, an empty table gives no rows, other columns are ignored.
    """
    words = cut(word_counts(docs, min_letters, min_count))
    parts = [_near_words(p) for p in _partitions(words, min_letters, limit)]
    near = parts[0]
    for part in parts[1:]:
        near = near.unionByName(part)
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    usual = -F.col("best.order") >= lift * F.col("n")
    found = cut(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
