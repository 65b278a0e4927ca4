"""Publishing rows as topic messages.

Each row becomes one JSON message (NULL fields written as ``null``) with a
message key. Rows are hash-partitioned by key and sorted by the given order
within each partition, so every key's messages land in one topic partition in
that order: the property the latest-value jobs rely on. The messages go to
Kafka (with the connector on the classpath) or, for landing and tests, to
Parquet files in the topic record layout.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators.numbering import row_numbers
from returnlens.sinks.writers import path_exists, write_parquet

# Folder level of a published topic: one folder for each run.
RUN = "run_id"


def encode_messages(df: DataFrame, fields: Sequence[str], key: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Binary message ``key`` and ``value`` (UTF-8 JSON of ``fields``), plus the ``keep`` columns."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(
        key.cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(keep)],
    )


def next_offsets(spark: SparkSession, sink: str, run_id: str | None, after: DataFrame | None = None) -> DataFrame:
    """First free offset of each topic ``partition`` in ``sink`` and ``after``, leaving out what ``run_id`` wrote."""
    taken = spark.createDataFrame([], "partition int, offset bigint") if after is None else after.select("partition", "offset")
    if path_exists(spark, sink):
        earlier = spark.read.schema(f"partition int, offset bigint, {RUN} string").parquet(sink)
        taken = taken.unionByName(earlier.where(~F.col(RUN).eqNullSafe(F.lit(run_id))).select("partition", "offset"))
    return taken.groupBy("partition").agg((F.max("offset") + 1).alias("next"))


def publish_topic(
    df: DataFrame,
    fields: Sequence[str],
    key: Column,
    topic: str,
    order: Sequence[str],
    partitions: int,
    sink: str | dict[str, str],
    run_id: str | None = None,
    runs: Column | None = None,
    arrived: Column | None = None,
    after: DataFrame | None = None,
) -> None:
    """Publish one message per row, keyed by ``key``, ordered by ``order`` within a key.

    ``sink`` is a folder for record files or a dict of Kafka producer options
    (``kafka.bootstrap.servers`` at least). Record files get offsets in that order and
    without gaps, after those of earlier runs and of the records ``after``. A run that is
    repeated with its ``run_id`` replaces what it wrote before, so a retry doubles
    nothing; repeat a run before later ones publish.

    To publish many runs at once, ``runs`` names the run of each row; publish only runs
    that the topic doesn't hold. ``arrived`` is the time at which messages arrive, by
    default now. Both are for record files: a broker keeps its own time.
    """
    extra = {"_run": F.lit(None) if runs is None else runs, "_arrived": F.current_timestamp() if arrived is None else arrived}
    messages = encode_messages(df.withColumns(extra), fields, key, keep=[*order, *extra])
    placed = messages.withColumn("partition", F.pmod(F.hash("key"), F.lit(partitions)).cast("int"))
    order_cols = [f"_order_{i}" for i in range(len(order))]
    if isinstance(sink, dict):
        ordered = placed.repartition(partitions, "partition").sortWithinPartitions("partition", *order_cols)
        # The partition goes along: Kafka would spread messages without a key.
        writer = ordered.select("key", "value", "partition").write.format("kafka").option("topic", topic)
        for name, value in sink.items():
            writer = writer.option(name, value)
        writer.save()
        return
    spark = df.sparkSession
    run_id = None if runs is not None else run_id or uuid.uuid4().hex
    # One row for each topic partition.
    free = F.broadcast(next_offsets(spark, sink, run_id, after))
    records = (
        # One key's messages may need many tasks.
        row_numbers(placed, "partition", order_cols, "_place")
        .join(free, "partition", "left")
        .select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            "partition",
            (F.coalesce("next", F.lit(0)) + F.col("_place")).alias("offset"),
            F.col(f"_order_{len(order) + 1}").alias("timestamp"),
            F.lit(1).alias("timestampType"),
            F.col(f"_order_{len(order)}").alias(RUN),
        )
    )
    if runs is not None:
        write_parquet(records, sink, by=[RUN])
        return
    records.drop(RUN).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{RUN}={run_id}")
