"""Topic records: scanning, decoding and parsing into observations.

A topic is read either from Kafka (``scan_topic`` with broker options) or from
files holding Spark's Kafka record layout (``key, value, topic, partition,
offset, timestamp, timestampType``), which is how records are landed for
batch jobs. Everything downstream takes that record-shaped DataFrame, so the
two transports share all transforms.

Arrival order is ``(timestamp, partition, offset)``. Records landed twice
carry the same ``(topic, partition, offset)`` and are identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.functions.json_fields import (
    is_number_type,
    iso_date,
    json_type_of,
    parse_document,
    utf8_text,
)


def kafka_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for a bounded or streaming Kafka read of one topic.

    ``failOnDataLoss`` stays on: a reset or deleted offset range breaks the
    arrival order every latest-value job relies on, so it must stop the job.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    options.update(extra)
    return options


def scan_topic(spark: SparkSession, source: str | dict[str, str]) -> DataFrame:
    """Bounded read of a whole topic.

    ``source`` is either a path to landed record files or a dict of Kafka
    options (see ``kafka_options``); the Kafka connector must then be on the
    classpath.
    """
    if isinstance(source, dict):
        reader = spark.read.format("kafka")
        for key, value in source.items():
            reader = reader.option(key, value)
        return reader.load()
    # Published topics are partitioned by run, which isn't part of a record.
    return spark.read.schema(schemas.ENVELOPE).parquet(source).select(*schemas.ENVELOPE.fieldNames())


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer input splits than slots.

    JSON parsing dominates the cost of every job. A small landing (one file
    with a couple of row groups) yields fewer splits than cores, so it is
    redistributed round-robin before parsing; such a shuffle is cheap because
    the input is small. Large inputs already have enough splits and are left
    untouched, so no shuffle is added at scale. Apply it to a file scan only:
    counting the partitions of a shuffled plan would run the shuffle.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def arrival() -> Column:
    """Arrival-order key: later records compare greater."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def distinct_records(envelope: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Re-landed copies are identical rows, so a plain ``distinct`` over the
    record columns removes them. It plans as a hash aggregate with map-side
    partial aggregation; ``dropDuplicates`` on the key columns would instead
    need a sort-based aggregate to carry the binary payload.
    """
    return envelope.select("topic", "partition", "offset", "timestamp", "key", "value").distinct()


def parse_records(envelope: DataFrame, with_key: bool = False, fields=None) -> DataFrame:
    """Parse record values into ``name, description, date, value`` (or the given ``fields``).

    Fields that are missing, JSON null, of the wrong JSON type or unparsable
    become NULL; a record that is not valid JSON keeps its metadata with all
    fields NULL. ``date`` must be a valid ``YYYY-MM-DD`` string.

    The document and each field are computed in their own projection, so the
    optimizer keeps every parse to a single evaluation per record instead of
    inlining it into each use.
    """
    meta = ["topic", "partition", "offset", "timestamp"]
    # Only the requested fields are extracted and typed.
    names = list(fields or ("name", "description", "date", "value")) + (["key"] if with_key else [])
    texts = envelope.select(*meta, utf8_text(F.col("value")).alias("_text"))
    docs = texts.select(*meta, parse_document(F.col("_text")).alias("_doc"))
    raw = docs.select(*meta, *[F.variant_get("_doc", f"$.{n}", "variant").alias(f"_{n}") for n in names])
    typed = {n: F.when(json_type_of(F.col(f"_{n}")) == "STRING", F.col(f"_{n}").cast("string")) for n in names}
    if "value" in typed:
        typed["value"] = F.when(is_number_type(json_type_of(F.col("_value"))), F.col("_value").cast("double"))
    if "date" in typed:
        typed["date"] = iso_date(typed["date"])
    # The parsed fields leave through a generator: filters on them cannot be
    # pushed below it, so the optimizer never inlines the parse into a filter
    # (which would evaluate it once per reference).
    parsed = F.struct(*[typed[n].alias(n) for n in names])
    return raw.select(*meta, F.inline(F.array(parsed)))


RECORD_FIELDS = ("name", "description", "date", "value")
RECORD_META = ("topic", "partition", "offset", "timestamp")
#: Records that one task compares with each other to find copies.
RECORDS_PER_TASK = 250_000


def _records(envelope: DataFrame, distinct: bool, fields, with_key: bool = False) -> DataFrame:
    records = parse_records(spread_small_scan(envelope), with_key=with_key, fields=fields)
    if not distinct:
        return records
    # Copies are identical records, so one row per (topic, partition, offset)
    # is a distinct over the record's columns. Parsing first keeps raw JSON out
    # of the shuffle, and projecting to the fields the caller needs keeps it
    # narrow. Nearly all records differ, so each task would hold all of its own;
    # dealing them by offset first lets the number of tasks follow the records.
    keep = list(RECORD_META) + list(fields or RECORD_FIELDS) + (["key"] if with_key else [])
    tasks = max(-(-envelope.count() // RECORDS_PER_TASK), envelope.sparkSession.sparkContext.defaultParallelism)
    return records.select(*keep).repartition(tasks, "partition", "offset").distinct()


def quote_records(envelope: DataFrame, distinct: bool = False, fields=None) -> DataFrame:
    """Parsed share quotes. ``distinct`` removes re-landed copies.

    Latest-value aggregates (greatest date, last-arriving value) are not
    changed by identical copies, so they skip the de-duplication shuffle;
    anything that counts records asks for ``distinct=True``, naming the
    ``fields`` it needs so only those are parsed and shuffled.
    """
    return _records(envelope, distinct, fields)


INDICATOR_FIELDS = ("name", "date", "value")


def indicator_records(envelope: DataFrame, distinct: bool = False, with_key: bool = False, fields=None) -> DataFrame:
    """Parsed indicator points: ``name, date, value`` (indicator messages carry no description)."""
    return _records(envelope, distinct, fields or INDICATOR_FIELDS, with_key=with_key)
