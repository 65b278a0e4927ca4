"""Ranges of taken offsets, lost records, and upsert tables folded into a base."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from returnlens.streaming.offsets import LostOffsetsError, merge_ranges, not_taken, offset_ranges, require_no_gaps
from returnlens.streaming.operators import _written, newest_per_key, write_batch_partition

START = dt.datetime(2024, 1, 2)


def arrived(spark, offsets):
    rows = [(p, o, START + dt.timedelta(seconds=o % 1000)) for p, o in offsets]
    return spark.createDataFrame(rows, "partition int, seq long, timestamp timestamp")


def spans(ranges):
    return sorted((r["partition"], r["first"], r["last"]) for r in ranges.collect())


def test_ranges_cross_buckets_and_ignore_copies(spark):
    offsets = [(0, o) for o in (*range(99_990, 100_010), 99_995, 200_000)] + [(1, 7)]
    assert spans(offset_ranges(arrived(spark, offsets))) == [(0, 99_990, 100_009), (0, 200_000, 200_000), (1, 7, 7)]


def test_taken_records_are_recognised_over_many_batches(spark):
    rng = random.Random(3)
    every = [(p, o) for p in (0, 1) for o in range(99_900, 100_100)]
    taken, seen = None, set()
    for _ in range(3):
        batch = rng.sample(every, 120)
        rows = arrived(spark, batch)
        if taken is not None:
            new = {(r["partition"], r["seq"]) for r in not_taken(rows, taken).collect()}
            assert new == set(batch) - seen
        seen |= set(batch)
        ranges = offset_ranges(rows)
        merged = ranges if taken is None else merge_ranges(ranges.unionByName(taken))
        taken = spark.createDataFrame(merged.collect(), merged.schema)
        assert {(p, o) for p, a, b in spans(taken) for o in range(a, b + 1)} == seen


def test_gap_is_reported_as_lost(spark):
    require_no_gaps(offset_ranges(arrived(spark, [(0, 5), (0, 6), (1, 9)])))
    with pytest.raises(LostOffsetsError, match="partition 0 offsets 7 to 8"):
        require_no_gaps(offset_ranges(arrived(spark, [(0, 5), (0, 6), (0, 9)])))


def test_folded_upserts_read_the_same_from_fewer_folders(spark, scratch):
    sink, want = f"{scratch}/rows", {}
    write = write_batch_partition(sink, ["k"], fold_every=3)
    for number in range(8):
        rows = [(f"k{(number + i) % 5}", number * 10 + i) for i in range(2)]
        want |= dict(rows)
        batch = spark.createDataFrame(rows, "k string, v long").coalesce(1)
        write(batch, number)
        if number in (3, 6):
            write(batch, number)  # a replay, with its fold
    assert {r["k"]: r["v"] for r in newest_per_key(spark, sink, ["k"]).collect()} == want
    files = _written(spark, sink).inputFiles()
    assert not any(f"batch_id={n}/" in f for f in files for n in range(6))
