"""Point-in-time snapshots: the latest-value snapshot as of the end of each run date.

A run on date R sees the records that arrived before R + 1 day (UTC).
Records are first reduced to one row per (entity, arrival day): greatest
date and last non-NULL values of the day. A running window over arrival days
turns these into the snapshot at the end of each day, which holds for all run
dates until the next arrival day. The window holds one row per entity and day, so
its size follows the calendar, not the records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.dates import utc_day
from returnlens.operators.latest import last_non_null

DEFAULT_START = dt.date(2023, 1, 2)
DEFAULT_END = dt.date(2024, 12, 31)


def run_date_array(run_dates: Sequence | None = None) -> Column:
    """The run dates as an array column; every day of 2023-2024 when not given."""
    if run_dates is None:
        start = F.lit(str(DEFAULT_START)).cast("date")
        end = F.lit(str(DEFAULT_END)).cast("date")
        return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    return F.array(*[F.lit(str(d)).cast("date") for d in run_dates]).cast("array<date>")


def _run_dates_between(first: Column, end: Column, run_dates: Sequence | None) -> Column:
    """The run dates from ``first`` (all earlier ones, if NULL) until before ``end`` (all later ones, if NULL)."""
    if run_dates is not None:
        return F.filter(run_date_array(run_dates), lambda r: F.coalesce(r >= first, F.lit(True)) & F.coalesce(r < end, F.lit(True)))
    # Every day is a run date: greatest and least skip NULLs.
    first = F.greatest(F.lit(str(DEFAULT_START)).cast("date"), first)
    last = F.least(F.lit(str(DEFAULT_END)).cast("date"), F.date_sub(end, 1))
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY")))


def snapshots_by_run_date(records: DataFrame, key: str, last: Sequence[str], run_dates=None) -> DataFrame:
    """Per ``key`` and run date: ``max_date`` and the last non-NULL of each ``last`` column.

    Keys with no record before a run date have no row for it. NULL keys form
    one group.
    """
    per_day = records.groupBy(key, utc_day(F.col("timestamp")).alias("day")).agg(
        F.max("date").alias("_max_date"), *[last_non_null(c).alias(f"_{c}") for c in last]
    )
    days = Window.partitionBy(key).orderBy("day")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    snap = per_day.select(
        key,
        "day",
        F.lead("day").over(days).alias("_next"),
        F.max("_max_date").over(upto).alias("max_date"),
        *[F.last(f"_{c}", ignorenulls=True).over(upto).alias(c) for c in last],
    )
    run_date = F.explode(_run_dates_between(F.col("day"), F.col("_next"), run_dates)).alias("run_date")
    return snap.select(key, run_date, "max_date", *last)
