"""The records of both topics that the daily reports depend on.

The reports read whole topics, yet each looks at few records: the last value of every
name and date, and for every issuer or series its last value, its last name and its
greatest date. All others can go without changing any report, and compacting again
with later records gives what compacting everything would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators.latest import place_in_partition
from returnlens.plans.equity import load_quotes
from returnlens.plans.indicator import load_indicators
from returnlens.session import checkpointed

RECORD = ("topic", "partition", "offset")


def needed_records(records: DataFrame, group: str) -> DataFrame:
    """``topic, partition, offset`` of the records to keep, once each.

    ``group`` is what the topic's report has a row for: ``description`` or ``name``.
    NULL is a group too. The records themselves are reduced by a hash aggregate over
    fixed-width values; only one row per date, name and partition goes on.
    """
    known = F.col("value").isNotNull()
    order = place_in_partition()
    reduced = records.groupBy(*dict.fromkeys(["name", group]), "date", "topic", "partition").agg(
        F.max("timestamp").alias("_any_time"),
        F.max_by("offset", order).alias("_any"),
        F.max(F.when(known, F.col("timestamp"))).alias("_valued_time"),
        F.max_by("offset", F.when(known, order)).alias("_valued"),
    )
    # Written down, because both aggregates below would parse all records again.
    moments = checkpointed(reduced)

    def record(offset: str) -> Column:
        return F.struct(F.col(f"{offset}_time").alias("timestamp"), "partition", F.col(offset).alias("offset"), "topic")

    has_value, has_name, has_date = F.col("_valued").isNotNull(), F.col("name").isNotNull(), F.col("date").isNotNull()
    per_date = moments.where(has_value & has_name & has_date).groupBy("name", "date").agg(F.max(record("_valued")).alias("_kept"))
    per_group = moments.groupBy(group).agg(
        F.max(F.when(has_value, record("_valued"))).alias("_value"),
        F.max(F.when(has_name, record("_any"))).alias("_name"),
        F.max(F.when(has_date, F.struct("date", record("_any").alias("last")))).alias("_date"),
    )
    latest = per_group.select(F.explode(F.array("_value", "_name", "_date.last")).alias("_kept"))
    return per_date.select("_kept").unionByName(latest).where(F.col("_kept").isNotNull()).select(*[f"_kept.{c}" for c in RECORD]).distinct()


def compact_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of both topics to keep, with their name, date and value."""
    columns = [*RECORD, "name", "date", "value"]
    quotes, points = load_quotes(spark, tables_dir), load_indicators(spark, tables_dir)
    kept = [
        records.join(needed_records(records, group), list(RECORD), "left_semi").select(*columns).distinct()
        for records, group in ((quotes, "description"), (points, "name"))
    ]
    return kept[0].unionByName(kept[1])
