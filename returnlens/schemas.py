"""Explicit schemas for every table the library reads or writes.

Reads always pass a schema, so a missing or extra column in landed files
fails early instead of silently changing types (partition discovery, for
example, would read ``formatted_date`` back as an integer).
"""

from pyspark.sql import types as T

# Records of a message topic, as Spark's Kafka source exposes them.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Landed HTTP responses of the quote and series endpoints.
PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Frozen snapshot of the share portfolio, written by the first equity run.
EQUITY_BASELINE = T.StructType(
    [
        T.StructField("description", T.StringType()),
        T.StructField("max_date", T.StringType()),
        T.StructField("last_value", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
)

# Frozen snapshot of the indicator series, written by the first indicator run.
INDICATOR_BASELINE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("max_date", T.StringType()),
        T.StructField("last_value", T.DoubleType()),
        T.StructField("key", T.StringType()),
    ]
)

# Parsed quote or indicator records (indicators carry no description).
RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

EQUITY_REPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("baseline_date", T.DateType()),
        T.StructField("baseline_value", T.DoubleType()),
        T.StructField("latest_date", T.DateType()),
        T.StructField("latest_value", T.DoubleType()),
        T.StructField("formatted_date", T.StringType()),
        T.StructField("difference", T.DoubleType()),
        T.StructField("return_pct", T.DoubleType()),
    ]
)

INDICATOR_REPORT = T.StructType(
    [f for f in EQUITY_REPORT.fields if f.name != "description"]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("report", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("line", T.StringType()),
    ]
)

# Topic names of the two pipelines.
QUOTE_TOPIC = "empresas"
INDICATOR_TOPIC = "datos_fijos"
