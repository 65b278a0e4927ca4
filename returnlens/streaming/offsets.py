"""Offsets that a stream has taken, kept as ranges.

A topic partition's offsets are consecutive, so however many records a stream has
read, a few ranges per partition say which. They replace one state entry for every
record: copies of taken records are recognised by their offsets, and a gap between
two ranges is a record that never arrived.

A table of ranges has ``partition, first, last`` and ``last_time``, the broker time
of the record at ``last``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets that one task puts in order; a busy topic partition is spread over many.
OFFSET_BUCKET = 100_000


class LostOffsetsError(RuntimeError):
    """Records of a topic are missing between others that were read."""


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of each partition joined where they overlap or touch."""
    earlier = Window.partitionBy("partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranges.withColumn("_reached", F.max("last").over(earlier))
    begins = F.col("_reached").isNull() | (F.col("first") > F.col("_reached") + 1)
    numbered = reached.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(so_far))
    return numbered.groupBy("partition", "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("last_time", "last").alias("last_time")
    ).drop("_run")


def offset_ranges(records: DataFrame) -> DataFrame:
    """Ranges of consecutive offsets in ``records`` (``partition, seq, timestamp``), copies allowed."""
    rows = records.select("partition", "seq", "timestamp", F.floor(F.col("seq") / OFFSET_BUCKET).alias("_bucket"))
    place = F.dense_rank().over(Window.partitionBy("partition", "_bucket").orderBy("seq"))
    runs = rows.withColumn("_run", F.col("seq") - place).groupBy("partition", "_bucket", "_run")
    found = runs.agg(
        F.min("seq").alias("first"), F.max("seq").alias("last"), F.max_by("timestamp", "seq").alias("last_time")
    )
    return merge_ranges(found.drop("_bucket", "_run"))


def not_taken(records: DataFrame, taken: DataFrame) -> DataFrame:
    """``records`` whose offsets lie in no range of ``taken``.

    Ranges are first cut to the buckets of offsets that occur in ``records``, so that
    both sides meet on (partition, bucket), however long or many the ranges are.
    """
    rows = records.withColumn("_bucket", F.floor(F.col("seq") / OFFSET_BUCKET))
    start = F.col("_bucket") * OFFSET_BUCKET
    pieces = (
        rows.select("partition", "_bucket").distinct().join(taken, "partition")
        .where((F.col("first") < start + OFFSET_BUCKET) & (F.col("last") >= start))
        .select(F.col("partition").alias("_partition"), F.col("_bucket").alias("_piece"), "first", "last")
    )
    inside = (
        (F.col("partition") == F.col("_partition")) & (F.col("_bucket") == F.col("_piece"))
        & F.col("seq").between(F.col("first"), F.col("last"))
    )
    return rows.join(pieces, inside, "left_anti").drop("_bucket")


def require_no_gaps(taken: DataFrame) -> None:
    """Raise ``LostOffsetsError`` if offsets are missing between the ranges of a partition."""
    order = Window.partitionBy("partition").orderBy("first")
    gaps = taken.select("partition", "first", F.lag("last").over(order).alias("before")).where("before IS NOT NULL")
    found = gaps.orderBy("partition", "first").limit(5).collect()
    if found:
        shown = ", ".join(f"partition {g['partition']} offsets {g['before'] + 1} to {g['first'] - 1}" for g in found)
        raise LostOffsetsError(f"topic records are missing; first gaps: {shown}")
