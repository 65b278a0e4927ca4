"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens import schemas

QUOTE_MESSAGES = "quote_messages"
INDICATOR_MESSAGES = "indicator_messages"
QUOTE_PAYLOADS = "quote_payloads"
SERIES_PAYLOADS = "series_payloads"
EQUITY_BASELINE = "equity_baseline"
INDICATOR_BASELINE = "indicator_baseline"

_SCHEMAS = {
    QUOTE_MESSAGES: schemas.ENVELOPE,
    INDICATOR_MESSAGES: schemas.ENVELOPE,
    QUOTE_PAYLOADS: schemas.PAYLOADS,
    SERIES_PAYLOADS: schemas.PAYLOADS,
    EQUITY_BASELINE: schemas.EQUITY_BASELINE,
    INDICATOR_BASELINE: schemas.INDICATOR_BASELINE,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = _SCHEMAS[name]
    # Published topics are partitioned by run, which isn't part of a record.
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def scan_baseline(spark: SparkSession, path: str, kind: str = "equity") -> DataFrame:
    """Read a frozen baseline snapshot written by ``sinks.init_baseline``."""
    schema = schemas.EQUITY_BASELINE if kind == "equity" else schemas.INDICATOR_BASELINE
    return spark.read.schema(schema).parquet(path)
