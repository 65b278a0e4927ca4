"""Data-quality views of the landed topics and API responses.

These run before the report jobs to catch lost or reset offsets, re-landed
copies and unusable messages or responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.dates import utc_day
from returnlens.functions.json_fields import is_array, is_object, json_type_of, large_is_json, large_items, parse_document
from returnlens.operators.quality import classify_records
from returnlens.sources import tables
from returnlens.sources.topics import spread_small_scan


def both_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the share and indicator topics together."""
    quotes = tables.read_table(spark, tables_dir, tables.QUOTE_MESSAGES)
    indicators = tables.read_table(spark, tables_dir, tables.INDICATOR_MESSAGES)
    return quotes.unionByName(indicators)


def quarantine(envelope: DataFrame) -> DataFrame:
    """Failing records of topic records, one per (topic, partition, offset), with reason and raw text.

    Records are checked before de-duplication, so only the failing ones (a
    small share) carry their raw text through the de-duplication shuffle.
    """
    checked = classify_records(spread_small_scan(envelope))
    failing = checked.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", F.when(F.col("reason") != "null_value", F.col("raw")).alias("raw")
    )
    return failing.distinct()


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records from both topics that cannot become observations, with the reason."""
    return quarantine(both_topics(spark, tables_dir))


def record_checks(envelope: DataFrame) -> DataFrame:
    """One row per record: ``topic, partition, offset, day, reason, malformed, copies``.

    Checks run before de-duplication; the record key and its check results
    are all that reach the shuffle, and ``copies`` counts the landed rows.
    """
    checked = classify_records(spread_small_scan(envelope)).select(
        "topic", "partition", "offset", utc_day(F.col("timestamp")).alias("day"), "reason", "malformed"
    )
    return checked.groupBy("topic", "partition", "offset", "day", "reason", "malformed").agg(
        F.count(F.lit(1)).alias("copies")
    )


def count_checks(checks: DataFrame) -> DataFrame:
    return checks.groupBy("topic", "day").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason") == "null_value", 1)).alias("null_values"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.count(F.when(F.col("reason") == "missing_field", 1)).alias("incomplete"),
    )


def quality_counts(envelope: DataFrame) -> DataFrame:
    """Per topic and arrival day: records, NULL values, malformed and incomplete records."""
    return count_checks(record_checks(envelope)).select(
        "topic", "day", "records", "null_values", "malformed", "incomplete"
    )


def message_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profile per topic: rows, records, re-landed copies, NULL, malformed, incomplete."""
    counts = count_checks(record_checks(both_topics(spark, tables_dir)))
    return counts.select(
        "topic",
        "day",
        F.col("rows").cast("bigint").alias("rows"),
        "records",
        (F.col("rows") - F.col("records")).cast("bigint").alias("relanded"),
        "null_values",
        "malformed",
        "incomplete",
    )


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps, re-landed copies, time range, conflicts.

    Copies of an offset are compared by two independent hashes of the whole
    row (64-bit xxHash and 32-bit Murmur3) rather than by the row itself, so
    the shuffle carries 12 bytes per row instead of the payload. Two
    different rows agree on both with probability about 2^-96.
    """
    envelope = both_topics(spark, tables_dir)
    # The hashes skip NULLs, so which columns are NULL is hashed too.
    cols = [F.col(c) for c in envelope.columns] + [F.col(c).isNull() for c in envelope.columns]
    hashed = envelope.select(
        "topic", "partition", "offset", "timestamp",
        F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"),
    )
    per_offset = hashed.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).alias("_conflict"),
    )
    audit = per_offset.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.count(F.when(F.col("_conflict"), 1)).alias("conflicting"),
    )
    return audit.select(
        "topic",
        "partition",
        F.col("rows").cast("bigint").alias("rows"),
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("relanded"),
        "first_ts",
        "last_ts",
        "conflicting",
    )


def payload_check(payloads: DataFrame, shape: str) -> DataFrame:
    """Add ``reason`` (NULL when usable) to landed responses; ``shape`` is 'quotes' or 'series'."""
    staged = payloads.withColumn("_doc", parse_document(F.col("body")))
    if shape == "quotes":
        good_shape = is_object(F.col("_doc"), F.col("body")) & json_type_of(
            F.variant_get("_doc", "$.titulos", "variant")
        ).startswith("ARRAY")
    else:
        good_shape = is_array(F.col("_doc"), F.col("body"))
    reason = (
        F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("empty"))
        .when(large_items(F.col("body"), "titulos" if shape == "quotes" else None).isNotNull(), F.lit(None))
        .when(F.col("_doc").isNull() & ~F.coalesce(large_is_json(F.col("body")), F.lit(False)), F.lit("not_json"))
        .when(~F.coalesce(good_shape, F.lit(False)), F.lit("wrong_shape"))
    )
    return staged.select(*payloads.columns, F.inline(F.array(F.struct(reason.alias("reason")))))


def failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quote or series responses that cannot feed the producers, with the reason."""
    quotes = payload_check(tables.read_table(spark, tables_dir, tables.QUOTE_PAYLOADS), "quotes").withColumn(
        "source", F.lit("quotes")
    )
    series = payload_check(tables.read_table(spark, tables_dir, tables.SERIES_PAYLOADS), "series").withColumn(
        "source", F.lit("series")
    )
    both = quotes.unionByName(series)
    return both.where(F.col("reason").isNotNull()).select("source", "fetch_id", "fetched_at", "reason")
