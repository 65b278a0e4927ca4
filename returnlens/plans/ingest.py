"""Producers: landed API responses and parsed records turned into topic messages.

The quote producer flattens whole-market responses into one message per
listed item; the indicator producer keeps the last 30 points of each series
response. Both publish with ``sinks.topics.publish_topic``. The queries here
return the rows that would be published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.dates import series_name, series_name_clean, trade_date
from returnlens.functions.json_fields import iso_date
from returnlens.operators.quality import classify_records
from returnlens.operators.scan import running_position
from returnlens.sources import tables
from returnlens.sources.payloads import quote_items, series_points
from returnlens.sources.topics import spread_small_scan

QUOTE_RECORD_KEY = "acciones_argentinas"
SERIES_TAIL = 30


def quote_messages_from_payloads(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat quote messages: the ``keep`` columns, then ``fetch_id, pos, key, name, date, value, description``."""
    return normalize_quotes(quote_items(payloads), keep)


def normalize_quotes(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Quote items to message fields: ticker, trade date, last price, issuer, constant record key."""
    return items.select(
        *keep,
        "fetch_id",
        "pos",
        F.lit(QUOTE_RECORD_KEY).alias("key"),
        F.col("simbolo").alias("name"),
        trade_date(F.col("fecha")).alias("date"),
        F.col("ultimoPrecio").alias("value"),
        F.col("descripcion").alias("description"),
    )


def quote_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat quote message per item listed in the landed quote responses."""
    return quote_messages_from_payloads(tables.read_table(spark, tables_dir, tables.QUOTE_PAYLOADS))


def series_messages_from_payloads(payloads: DataFrame, tail: int = SERIES_TAIL, keep: Sequence[str] = ()) -> DataFrame:
    """The last ``min(n, tail)`` points of each series response, tagged with the series name, after the ``keep`` columns."""
    points = series_points(payloads).where(F.col("pos") >= F.col("n") - tail)
    return normalize_series(points, keep)


def normalize_series(points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Series points to message fields, tagged with the series name from the URL."""
    return points.select(
        *keep,
        "fetch_id",
        "pos",
        series_name(F.col("url")).alias("name"),
        iso_date(F.col("d")).alias("date"),
        F.col("v").alias("value"),
    )


def series_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 30 points of each landed series response, as indicator messages."""
    return series_messages_from_payloads(tables.read_table(spark, tables_dir, tables.SERIES_PAYLOADS))


def series_history(payloads: DataFrame) -> DataFrame:
    """Full history per (series, date) from every response, the newest fetch winning."""
    points = series_points(payloads).select(
        series_name_clean(F.col("url")).alias("name"),
        iso_date(F.col("d")).alias("date"),
        "v",
        "fetch_id",
        "fetched_at",
        "pos",
    ).where(F.col("date").isNotNull())
    order = F.when(F.col("v").isNotNull(), F.struct("fetched_at", "fetch_id", "pos"))
    return points.groupBy("name", "date").agg(
        F.max_by("v", order).alias("value"),
        F.max_by("fetch_id", order).alias("fetch_id"),
        F.count_distinct("fetch_id").alias("fetches"),
    )


def series_history_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' full history rebuilt from landed responses, newest fetch winning."""
    return series_history(tables.read_table(spark, tables_dir, tables.SERIES_PAYLOADS))


def latest_payload_prices(payloads: DataFrame) -> DataFrame:
    """Per ticker, the price from the newest response listing it with a numeric price."""
    items = quote_items(payloads).where(F.col("simbolo").isNotNull())
    order = F.when(F.col("ultimoPrecio").isNotNull(), F.struct("fetched_at", "fetch_id", "pos"))
    picked = F.struct(
        F.col("fetch_id").alias("fetch_id"),
        F.col("ultimoPrecio").alias("value"),
        F.col("fecha").alias("fecha"),
        F.col("descripcion").alias("description"),
    )
    latest = items.groupBy("simbolo").agg(F.max_by(picked, order).alias("_p"))
    return latest.select(
        F.col("simbolo").alias("name"),
        F.col("_p.fetch_id").alias("fetch_id"),
        F.col("_p.value").alias("value"),
        trade_date(F.col("_p.fecha")).alias("trade_date"),
        F.col("_p.description").alias("description"),
    )


def payload_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market snapshot straight from landed quote responses, for when the topic is unavailable."""
    return latest_payload_prices(tables.read_table(spark, tables_dir, tables.QUOTE_PAYLOADS))


def republish_by_issuer(envelope: DataFrame, bucket: str = "hour") -> DataFrame:
    """Well-formed quote records keyed by description, numbered in arrival order per key.

    ``seq`` is computed with a bucketed prefix count (``operators.scan``) so a
    dominant issuer is numbered by many tasks, not one.
    """
    checked = classify_records(spread_small_scan(envelope)).where(
        (F.col("reason").isNull() | (F.col("reason") != "null_value")) & ~F.col("malformed")
    )
    keyed = checked.select(
        F.col("description").alias("message_key"), "topic", "timestamp", "partition", "offset",
        "name", "date", "value", "description",
    )
    numbered = running_position(
        keyed,
        key="message_key",
        order=["timestamp", "partition", "offset"],
        bucket=F.date_trunc(bucket, F.col("timestamp")),
        out="seq",
        dedupe=True,
    )
    return numbered.select("message_key", "seq", "name", "date", "value", "description")


def republish_quotes_by_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed quote records re-keyed by issuer description, in arrival order per key."""
    return republish_by_issuer(tables.read_table(spark, tables_dir, tables.QUOTE_MESSAGES))
