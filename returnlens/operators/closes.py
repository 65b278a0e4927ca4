"""Daily closes and close-to-close changes.

A ticker's close on a date is the value of its last-arriving record with that
date and a non-NULL value; a late record for an old date changes that date's
close only. Closes are one row per (ticker, date), so the windows below are
partitioned by ticker over at most one row per calendar day: even the most
heavily traded ticker holds only a few hundred rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.returns import pct_change
from returnlens.operators.latest import last_non_null
from returnlens.sources.topics import arrival


def daily_closes(records: DataFrame, key: str = "name", with_stats: bool = False) -> DataFrame:
    """One row per (``key``, date), both non-NULL, with ``close``.

    ``with_stats`` adds ``records`` (rows of the pair; pass de-duplicated
    records), ``first_arrival`` and ``last_arrival``.
    """
    pairs = records.where(F.col(key).isNotNull() & F.col("date").isNotNull())
    aggs = [last_non_null("value").alias("close")]
    if with_stats:
        aggs += [
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        ]
    return pairs.groupBy(key, "date").agg(*aggs)


def priced_closes(records: DataFrame, key: str = "name") -> DataFrame:
    """Close dates only: (``key``, date, close) with a non-NULL close."""
    return daily_closes(records, key).where(F.col("close").isNotNull())


def with_changes(closes: DataFrame, key: str = "name") -> DataFrame:
    """Add ``prev_close`` (close on the latest earlier close date) and ``change_pct``.

    ``change_pct`` is NULL when there is no earlier close or it is 0. Rows without a
    close may be among ``closes``; they have no change and are nobody's previous close.
    """
    w = Window.partitionBy(key).orderBy(F.col("close").isNotNull(), "date")
    prev = F.lag("close").over(w)
    return closes.withColumn("prev_close", prev).withColumn(
        "change_pct", pct_change(F.col("close"), F.col("prev_close"))
    )


def price_bars(records: DataFrame) -> DataFrame:
    """Open, high, low, close and count per (name, date) over fully priced records."""
    priced = records.where(F.col("name").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull())
    order = arrival()
    return priced.groupBy("name", "date").agg(
        F.min_by("value", order).alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", order).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )
