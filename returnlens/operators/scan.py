"""Running aggregates in arrival order that survive a hot key.

A running max or count per key over arrival order is a window partitioned by
the key; when one key holds a large share of all records (a heavily traded
ticker, one issuer), that window lands in a single task. These helpers split
each key's arrival order into time buckets and scan in two levels:

1. per (key, bucket), the bucket's own aggregate: a small table;
2. per key, the running aggregate over earlier buckets (the carry-in),
   computed on that small table;
3. per (key, bucket), the running aggregate within the bucket, combined with
   the carry-in.

Step 3 partitions by (key, bucket), so a hot key is spread over as many
tasks as it has buckets, and the result is exactly the single-window one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.operators.joins import bounded_broadcast


def _bucketed(df: DataFrame, key: str, bucket: Column, dedupe: bool) -> DataFrame:
    """Tag rows with their bucket; with ``dedupe``, drop identical rows.

    Identical rows share key and bucket, so partitioning by (key, bucket)
    first lets the de-duplication and the bucket windows share one shuffle.
    """
    rows = df.withColumn("_bucket", bucket)
    if dedupe:
        rows = rows.repartition(key, "_bucket").distinct()
    return rows


def _carry_join(scanned: DataFrame, carry: DataFrame, key: str) -> DataFrame:
    """Attach each (key, bucket) carry-in; null-safe on the key so a NULL key has one too."""
    carry = bounded_broadcast(
        carry.withColumnRenamed(key, "_carry_key").withColumnRenamed("_bucket", "_carry_bucket")
    )
    cond = scanned[key].eqNullSafe(carry["_carry_key"]) & (scanned["_bucket"] == carry["_carry_bucket"])
    return scanned.join(carry, on=cond, how="left").drop("_carry_key", "_carry_bucket")


def prior_max(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    bucket: Column,
    out: str,
    dedupe: bool = False,
    cache: bool = True,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``key`` strictly earlier in ``order``.

    ``order`` must be unique within a key, and ``bucket`` must not decrease
    along it (a truncation of its leading time column); ``dedupe`` drops
    identical rows first. The bucket summaries
    are taken from the same scanned rows (first row of each bucket), which
    are persisted so the input is parsed and shuffled once for both uses;
    pass ``cache=False`` when the input is already cached.
    """
    rows = _bucketed(df, key, bucket, dedupe)
    in_bucket = Window.partitionBy(key, "_bucket")
    ordered = in_bucket.orderBy(*order)
    scanned = rows.select(
        *rows.columns,
        F.max(value).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_inner"),
        F.max(value).over(in_bucket).alias("_chunk_max"),
        F.row_number().over(ordered).alias("_rn"),
    )
    if cache:
        scanned = scanned.persist(StorageLevel.MEMORY_AND_DISK)
    chunks = scanned.where(F.col("_rn") == 1).select(key, "_bucket", "_chunk_max")
    carry_w = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(key, "_bucket", F.max("_chunk_max").over(carry_w).alias("_carry"))
    joined = _carry_join(scanned, carry, key)
    return joined.withColumn(out, F.greatest("_carry", "_inner")).drop("_bucket", "_carry", "_inner", "_chunk_max", "_rn")


def running_position(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    out: str,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row among rows of its ``key`` in ``order``.

    ``order`` must be unique within a key and ``bucket`` non-decreasing along it.
    NULL keys form one group. ``dedupe`` drops identical rows first.
    """
    rows = _bucketed(df, key, bucket, dedupe)
    in_bucket = Window.partitionBy(key, "_bucket")
    scanned = rows.select(
        *rows.columns,
        F.row_number().over(in_bucket.orderBy(*order)).alias("_inner"),
        F.count(F.lit(1)).over(in_bucket).alias("_chunk_rows"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    chunks = scanned.where(F.col("_inner") == 1).select(key, "_bucket", "_chunk_rows")
    carry_w = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        key, "_bucket", F.coalesce(F.sum("_chunk_rows").over(carry_w), F.lit(0)).alias("_carry")
    )
    joined = _carry_join(scanned, carry, key)
    return joined.withColumn(out, (F.col("_carry") + F.col("_inner")).cast("bigint")).drop(
        "_bucket", "_carry", "_inner", "_chunk_rows"
    )
