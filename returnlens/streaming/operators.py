"""Streaming building blocks: exactly-once ingest and replay-safe upserts.

Exactly once. Progress lives in the checkpoint, and every micro-batch is written to
its own ``batch_id`` folder, which a replay overwrites. The ingest recognises
re-landed copies of a record by the ranges of offsets it has taken
(``streaming.offsets``), so nothing it keeps grows with the records. Jobs
that aggregate use streaming de-duplication instead (``drop_relanded``): with no
delay its state keeps every key (set the RocksDB state store at scale, see
``use_rocksdb_state``), with a delay only keys inside the event-time window.

Upserts. Aggregates run in ``update`` mode: each micro-batch emits only the
keys it changed, and readers take the newest version of every key. Every
``FOLD_EVERY`` batches the writer folds all earlier ones into a base beside the
table. Readers then need the base and the batches after it only, so reading
doesn't slow down as batches pile up. Superseded folders are left in place for
the table's owner to delete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnlens.operators.scan import prior_max
from returnlens.sinks.writers import numbered_folders, path_exists
from returnlens.streaming.offsets import OFFSET_BUCKET, merge_ranges, not_taken, offset_ranges

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def drop_relanded(records: DataFrame, keys: Sequence[str] = ("partition", "offset"), delay: str | None = None) -> DataFrame:
    """Remove re-landed copies of records (identical rows sharing ``keys``)."""
    if delay is None:
        return records.dropDuplicates(list(keys))
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(list(keys))


# Batches between two bases of an upsert table.
FOLD_EVERY = 50


def write_batch_partition(
    sink: str, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame] | None = None, fold_every: int = FOLD_EVERY
):
    """A ``foreachBatch`` function writing each batch's rows under ``sink/batch_id=N``.

    Before every ``fold_every``-th batch the earlier ones, which are committed and
    can't be replayed any more, are folded into a base by ``keys``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            rows = _newest_batch(_written(batch.sparkSession, sink, before=batch_id), keys)
            rows.write.mode("overwrite").parquet(f"{sink}_base/before={batch_id}")
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def _written(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """Rows that may still count: the newest complete base and the batches after it.

    ``before`` leaves out that batch and later ones, with the bases made at them.
    """
    bases = [n for n in numbered_folders(spark, f"{sink}_base", "_SUCCESS") if before is None or n < before]
    if not bases and before is None:
        return spark.read.parquet(sink)
    start = bases[-1] if bases else 0
    batches = [n for n in numbered_folders(spark, sink) if n >= start and (before is None or n < before)]
    parts = [spark.read.parquet(f"{sink}_base/before={start}")] if bases else []
    if batches:
        parts.append(spark.read.option("basePath", sink).parquet(*[f"{sink}/batch_id={n}" for n in batches]))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _newest_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")


def newest_per_key(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The newest written version of every key of an upsert table."""
    rows = _written(spark, sink)
    columns = [c for c in rows.columns if c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return newest.select("_row.*")


def newest_batch_per_key(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """All rows of every key from the newest batch that wrote it."""
    return _newest_batch(_written(spark, sink), keys).drop("batch_id")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class OffsetOrderError(RuntimeError):
    """A topic partition's offsets went back to records newer than ones already taken."""


def offset_order_violations(batch: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Records of append-time partitions whose offset order contradicts their broker time.

    With broker append time, time never falls as offsets rise within a
    partition. A record newer than one at a higher offset means the offsets
    were reset (the topic was recreated) and ``seq`` no longer orders
    arrivals. Records landed late in offset order (older files arriving
    after newer ones) keep the order and pass. ``batch`` has ``partition,
    seq, timestamp, _append_time`` and is cached by the caller;
    ``progress`` has each partition's greatest offset in earlier batches
    (``max_seq``) and the broker time at it (``max_ts``).
    """
    rows = batch.where(F.col("_append_time")).select("partition", "seq", "timestamp")
    # Greatest time at lower offsets of the same partition, scanned in offset
    # buckets so one busy topic partition is spread over many tasks.
    scanned = prior_max(
        rows, key="partition", order=["seq", F.desc("timestamp")], value="timestamp",
        bucket=F.floor(F.col("seq") / F.lit(OFFSET_BUCKET)), out="_prior_ts", cache=False,
    )
    found = scanned.where(F.col("_prior_ts") > F.col("timestamp")).select("partition", "seq")
    if progress is not None:
        seq, ts = F.col("seq"), F.col("timestamp")
        across = rows.join(progress, on="partition", how="inner").where(
            ((seq > F.col("max_seq")) & (ts < F.col("max_ts"))) | ((seq < F.col("max_seq")) & (ts > F.col("max_ts")))
        )
        found = found.unionByName(across.select("partition", "seq"))
    return found


def guarded_append(sink: str, taken_dir: str):
    """A ``foreachBatch`` function appending each batch's new records under ``sink/batch_id=N``.

    Copies within the batch and of earlier batches' records are left out. The batch is
    first checked against the offsets of earlier ones (``offset_order_violations``);
    a reset stops the query with ``OffsetOrderError``. The ranges taken up to each
    batch are kept under ``taken_dir/batch_id=N``. A replayed batch rewrites its own
    folders only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.distinct().persist()
        taken = spark.read.parquet(f"{taken_dir}/batch_id={batch_id - 1}") if batch_id else None
        progress = None if taken is None else taken.groupBy("partition").agg(
            F.max("last").alias("max_seq"), F.max_by("last_time", "last").alias("max_ts")
        )
        bad = offset_order_violations(batch, progress).limit(5).collect()
        if bad:
            batch.unpersist()
            shown = ", ".join(f"partition {r['partition']} offset {r['seq']}" for r in bad)
            raise OffsetOrderError(f"topic offsets were reset; first affected records: {shown}")
        rows, ranges = batch.drop("_append_time"), offset_ranges(batch)
        if taken is not None:
            rows, ranges = not_taken(rows, taken), merge_ranges(ranges.unionByName(taken))
        rows.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        ranges.write.mode("overwrite").parquet(f"{taken_dir}/batch_id={batch_id}")
        batch.unpersist()

    return write


def taken_ranges(spark: SparkSession, taken_dir: str) -> DataFrame:
    """Ranges of offsets taken by all batches so far."""
    newest = numbered_folders(spark, taken_dir, "_SUCCESS")[-1]
    return spark.read.parquet(f"{taken_dir}/batch_id={newest}")
