"""Streaming jobs over the topics, and their final tables.

Each ``start_*`` function starts one streaming query from a topic stream and
returns it. The query functions of ``(spark, tables_dir)`` run the matching
job over the landed record files with an ``availableNow`` trigger — process
everything present, then stop — into a fresh folder under the session's
checkpoint directory, and return the job's final table read back from its
sink. Running the same job again on the same folders resumes from the
checkpoint and changes nothing.

The state-store provider is a deployment setting: large deployments set
RocksDB (``session.LARGE_SCALE_CONF`` or ``streaming.operators.use_rocksdb_state``)
before a query's first run, since a checkpoint keeps the provider it started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnlens import schemas
from returnlens.functions.dates import utc_day
from returnlens.operators.joins import bounded_broadcast
from returnlens.operators.latest import last_non_null
from returnlens.operators.quality import classify_records
from returnlens.plans.equity import load_equity_baseline, variation
from returnlens.plans.indicator import load_indicator_baseline
from returnlens.session import fresh_dir
from returnlens.sinks.checked import OUTCOME, QUARANTINE, checked_records, read_checked
from returnlens.sources import tables
from returnlens.sources.topics import parse_records
from returnlens.streaming.offsets import require_no_gaps
from returnlens.streaming.operators import (
    drop_relanded,
    guarded_append,
    newest_batch_per_key,
    newest_per_key,
    run_available,
    taken_ranges,
    write_batch_partition,
)
from returnlens.streaming.sources import table_stream

INGEST_COLUMNS = ["partition", "seq", "timestamp", "name", "description", "date", "value", "malformed"]


# ------------------------------------------------------------------ ingest


def observations(stream: DataFrame, with_description: bool = True) -> DataFrame:
    """Parsed observations of a topic stream, malformed ones flagged; copies are still in it."""
    flagged = stream.withColumn("_append_time", F.col("timestampType") == 1)
    checked = classify_records(flagged, carry=("_append_time",))
    cols = [
        "_append_time",
        "partition",
        F.col("offset").alias("seq"),
        "timestamp",
        "name",
        *(["description"] if with_description else []),
        "date",
        "value",
        "malformed",
    ]
    return checked.select(*cols)


def start_ingest(
    stream: DataFrame, sink: str, checkpoint: str, with_description: bool = True, trigger_now: bool = True
) -> StreamingQuery:
    """Append parsed observations to a Parquet table, exactly once, stopping on reset offsets.

    Each micro-batch lands in its own ``batch_id`` folder of ``sink``
    (overwritten on replay, so the table is append-only and holds each record
    once); the ranges of offsets taken are kept beside it in ``<sink>_taken``.
    Landed files may fill a gap later, so call ``check_complete`` once
    everything has landed. Kafka streams stop on lost records by themselves.
    """
    writer = (
        observations(stream, with_description)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(guarded_append(sink, f"{sink}_taken"))
    )
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def check_complete(spark: SparkSession, sink: str) -> None:
    """Raise ``LostOffsetsError`` if records are missing between those that ``sink`` has taken."""
    require_no_gaps(taken_ranges(spark, f"{sink}_taken"))


def _ingest(spark: SparkSession, tables_dir: str, table: str, with_description: bool) -> DataFrame:
    work = fresh_dir(spark, f"{table}_ingest")
    stream = table_stream(spark, tables_dir, table)
    run_available(start_ingest(stream, f"{work}/table", f"{work}/checkpoint", with_description))
    check_complete(spark, f"{work}/table")
    out = spark.read.parquet(f"{work}/table")
    return out.select(*[c for c in INGEST_COLUMNS if with_description or c != "description"])


def quote_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the share topic into a table of parsed quote observations."""
    return _ingest(spark, tables_dir, tables.QUOTE_MESSAGES, with_description=True)


def indicator_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the indicator topic into a table of parsed series observations."""
    return _ingest(spark, tables_dir, tables.INDICATOR_MESSAGES, with_description=False)


# ----------------------------------------------------------------- returns


def _report_rows(kind: str, baseline: DataFrame):
    """foreachBatch transform: changed snapshot rows -> report rows plus tombstones.

    Every changed snapshot key is written, matched or not, so a key whose
    last ticker moves away from the baseline replaces its earlier row with an
    unmatched one, which readers drop.
    """
    key = "description" if kind == "equity" else "name"

    def transform(changed: DataFrame) -> DataFrame:
        if kind == "equity":
            base = baseline.select(
                F.col("name").alias("_base_name"),
                F.col("description").alias("_base_description"),
                F.col("max_date").try_cast("date").alias("baseline_date"),
                F.col("last_value").alias("baseline_value"),
            )
            snap = changed.select(
                F.col("description").alias("snapshot_key"),
                F.col("name").alias("_latest_name"),
                F.col("max_date").alias("latest_date"),
                F.col("last_value").alias("latest_value"),
            )
        else:
            base = baseline.select(
                F.col("name").alias("_base_name"),
                F.lit(None).cast("string").alias("_base_description"),
                F.col("max_date").try_cast("date").alias("baseline_date"),
                F.col("last_value").alias("baseline_value"),
            )
            snap = changed.select(
                F.col(key).alias("snapshot_key"),
                F.col(key).alias("_latest_name"),
                F.col("max_date").alias("latest_date"),
                F.col("last_value").alias("latest_value"),
            )
        joined = snap.join(base, F.col("_latest_name") == F.col("_base_name"), "left")
        rows = variation(joined, "standard")
        return rows.select(
            F.to_json(F.struct(F.col("snapshot_key").alias("k"))).alias("snapshot_key"),
            F.col("_base_name").alias("name"),
            F.col("_base_description").alias("description"),
            "baseline_date",
            "baseline_value",
            "latest_date",
            "latest_value",
            "formatted_date",
            "difference",
            "return_pct",
        )

    return transform


def latest_stream(records: DataFrame, kind: str) -> DataFrame:
    """Streaming issuer (``equity``) or series (``indicator``) snapshot, in update mode."""
    if kind == "equity":
        return records.groupBy("description").agg(
            F.max("date").alias("max_date"),
            last_non_null("value").alias("last_value"),
            last_non_null("name").alias("name"),
        )
    return records.groupBy("name").agg(F.max("date").alias("max_date"), last_non_null("value").alias("last_value"))


def start_returns(
    stream: DataFrame, baseline: DataFrame, kind: str, sink: str, checkpoint: str, trigger_now: bool = True
) -> StreamingQuery:
    """Keep the report rows current: per-key state in the checkpoint, changed rows per batch."""
    snapshot = latest_stream(parse_records(stream), kind)
    base = bounded_broadcast(baseline)
    writer = (
        snapshot.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_partition(sink, ["snapshot_key"], _report_rows(kind, base)))
    )
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_returns(spark: SparkSession, sink: str, kind: str) -> DataFrame:
    """Current report: the newest rows of every snapshot key, matched rows only.

    A key has several rows where baseline rows share its ticker.
    """
    rows = newest_batch_per_key(spark, sink, ["snapshot_key"]).where(F.col("name").isNotNull())
    fields = schemas.EQUITY_REPORT if kind == "equity" else schemas.INDICATOR_REPORT
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in fields.fields])


def _returns(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    table = tables.QUOTE_MESSAGES if kind == "equity" else tables.INDICATOR_MESSAGES
    baseline = load_equity_baseline(spark, tables_dir) if kind == "equity" else load_indicator_baseline(spark, tables_dir)
    work = fresh_dir(spark, f"stream_{kind}_returns")
    stream = table_stream(spark, tables_dir, table)
    run_available(start_returns(stream, baseline, kind, f"{work}/rows", f"{work}/checkpoint"))
    return read_returns(spark, f"{work}/rows", kind)


def stream_equity_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming equity report: issuer snapshot and returns kept current as quotes arrive."""
    return _returns(spark, tables_dir, "equity")


def stream_indicator_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming indicator report: series snapshot and returns kept current as points arrive."""
    return _returns(spark, tables_dir, "indicator")


# ------------------------------------------------------------ daily closes


def start_daily_close(stream: DataFrame, sink: str, checkpoint: str, trigger_now: bool = True) -> StreamingQuery:
    """Per (ticker, date) close and record count, updated as records (late ones too) arrive."""
    parsed = parse_records(stream).select("partition", "offset", "timestamp", "name", "date", "value")
    records = drop_relanded(parsed).where(F.col("name").isNotNull() & F.col("date").isNotNull())
    closes = records.groupBy("name", "date").agg(
        last_non_null("value").alias("close"), F.count(F.lit(1)).alias("records")
    )
    writer = (
        closes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_partition(sink, ["name", "date"]))
    )
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily close per ticker and quote date, including late quotes for old dates."""
    work = fresh_dir(spark, "stream_daily_close")
    stream = table_stream(spark, tables_dir, tables.QUOTE_MESSAGES)
    run_available(start_daily_close(stream, f"{work}/rows", f"{work}/checkpoint"))
    return newest_per_key(spark, f"{work}/rows", ["name", "date"]).select("name", "date", "close", "records")


# ----------------------------------------------------------------- quality


def both_topic_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = table_stream(spark, tables_dir, tables.QUOTE_MESSAGES)
    indicators = table_stream(spark, tables_dir, tables.INDICATOR_MESSAGES)
    return quotes.unionByName(indicators)


def start_quarantine(stream: DataFrame, sink: str, checkpoint: str, trigger_now: bool = True) -> StreamingQuery:
    """Forward each passing record and quarantine each failing one, once (``sinks.checked``).

    Both go to one table, whose log commits them together with the progress.
    """
    records = drop_relanded(checked_records(stream), keys=("topic", "partition", "offset"))
    writer = (
        records.writeStream.format("parquet")
        .partitionBy(OUTCOME)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming quarantine of unusable records from both topics."""
    work = fresh_dir(spark, "stream_message_quarantine")
    run_available(start_quarantine(both_topic_streams(spark, tables_dir), f"{work}/table", f"{work}/checkpoint"))
    return read_checked(spark, f"{work}/table", QUARANTINE)


def start_quality_counts(stream: DataFrame, sink: str, checkpoint: str, trigger_now: bool = True) -> StreamingQuery:
    """Per topic and arrival day counters, each record counted once across restarts."""
    checked = classify_records(stream).select("topic", "partition", "offset", "timestamp", "reason", "malformed")
    unique = drop_relanded(checked, keys=("topic", "partition", "offset"))
    counts = unique.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason") == "null_value", 1)).alias("null_values"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.count(F.when(F.col("reason") == "missing_field", 1)).alias("incomplete"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_partition(sink, ["topic", "day"]))
    )
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming data-quality counters per topic and arrival day."""
    work = fresh_dir(spark, "stream_quality_counts")
    run_available(start_quality_counts(both_topic_streams(spark, tables_dir), f"{work}/rows", f"{work}/checkpoint"))
    rows = newest_per_key(spark, f"{work}/rows", ["topic", "day"])
    return rows.select("topic", "day", "records", "null_values", "malformed", "incomplete")
