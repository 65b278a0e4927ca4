"""One table for both outcomes of the record checks.

Each record is parsed once and goes to one of two partitions of the same table:
``observations`` for records that pass and ``quarantine``, with reason and raw text, for
the others. A single write commits both, so that no record is in neither or in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators.quality import classify_records
from returnlens.sinks.writers import write_parquet
from returnlens.sources.topics import spread_small_scan

OUTCOME = "outcome"
OBSERVATIONS, QUARANTINE = "observations", "quarantine"

_RECORD = "topic string, partition int, offset bigint, timestamp timestamp"
_SCHEMA = f"{_RECORD}, name string, description string, date date, value double, reason string, raw string, {OUTCOME} string"
_COLUMNS = {
    OBSERVATIONS: ["topic", "partition", "offset", "timestamp", "name", "description", "date", "value"],
    QUARANTINE: ["topic", "partition", "offset", "reason", "raw"],
}


def checked_records(envelope: DataFrame) -> DataFrame:
    """Topic records with their fields, the ``reason`` and ``raw`` text of failing ones, and the ``outcome``."""
    failing = F.col("reason").isNotNull()
    return classify_records(envelope).select(
        *_COLUMNS[OBSERVATIONS],
        "reason",
        F.when(failing & (F.col("reason") != "null_value"), F.col("raw")).alias("raw"),
        F.when(failing, F.lit(QUARANTINE)).otherwise(F.lit(OBSERVATIONS)).alias(OUTCOME),
    )


def write_checked(envelope: DataFrame, path: str) -> None:
    """Write both outcomes of ``envelope``'s records to ``path``, each record once; a repeated write replaces them."""
    write_parquet(checked_records(spread_small_scan(envelope)).distinct(), path, by=[OUTCOME])


def read_checked(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """The records of one ``outcome``, with its columns."""
    return spark.read.schema(_SCHEMA).parquet(path).where(F.col(OUTCOME) == outcome).select(*_COLUMNS[outcome])
