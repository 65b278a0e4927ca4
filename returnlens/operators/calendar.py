"""Calendar filling: carry the last known value over days without one.

For every entity and calendar day, the value is the one on the greatest date
not after the day (dates before the calendar's start count). Calendar rows and
observed points are unioned and a single window per entity carries the last
non-NULL value forward, so no range join or cross product is needed. Each
window partition holds one entity's days plus its observed dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def day_sequence(start: Column, end: Column) -> Column:
    """Array of every date from ``start`` to ``end`` inclusive (empty when end < start)."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def carry_forward(
    entities: DataFrame,
    points: DataFrame,
    key: str,
    value: str,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Fill a daily calendar per entity with the last value on or before each day.

    ``entities`` holds ``key`` and, when ``start``/``end`` are None, columns
    ``start`` and ``end`` bounding each entity's calendar. ``points`` holds
    ``key``, ``date`` and ``value`` (non-NULL). Returns ``key, day, <value>,
    value_date``: the carried value and the date it was observed on.
    """
    start = F.col("start") if start is None else start
    end = F.col("end") if end is None else end
    days = entities.select(
        F.col(key), F.explode(day_sequence(start, end)).alias("day")
    ).select(
        key,
        "day",
        F.lit(None).cast("double").alias("_v"),
        F.lit(None).cast("date").alias("_d"),
        F.lit(1).alias("_calendar"),
    )
    last_day = entities.select(key, end.alias("_end"))
    observed = (
        points.join(last_day, on=key, how="left_semi")
        .select(
            key,
            F.col("date").alias("day"),
            F.col(value).cast("double").alias("_v"),
            F.col("date").alias("_d"),
            F.lit(0).alias("_calendar"),
        )
    )
    w = Window.partitionBy(key).orderBy("day", "_calendar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.unionByName(observed).select(
        key,
        "day",
        "_calendar",
        F.last("_v", ignorenulls=True).over(w).alias(value),
        F.last("_d", ignorenulls=True).over(w).alias("value_date"),
    )
    return filled.where(F.col("_calendar") == 1).drop("_calendar")


def asof_values(lookups: DataFrame, points: DataFrame, key: str, value: str) -> DataFrame:
    """For each lookup row, the value of ``points`` at the greatest date not after its ``date``.

    ``lookups`` has ``key`` and ``date`` (plus any other columns, kept);
    ``points`` has ``key``, ``date`` and ``value``. Adds ``<value>`` and
    ``<value>_date``; both NULL when no point precedes. Lookups and points are
    unioned and scanned by one window per key, which holds that key's points
    and lookups.
    """
    extra = [c for c in lookups.columns if c not in (key, "date")]
    look = lookups.select(
        key,
        "date",
        F.struct(*[F.col(c) for c in extra]).alias("_row") if extra else F.lit(None).alias("_row"),
        F.lit(None).cast("double").alias("_v"),
        F.lit(None).cast("date").alias("_d"),
        F.lit(1).alias("_lookup"),
    )
    pts = points.join(lookups.select(key).distinct(), on=key, how="left_semi").select(
        key,
        "date",
        F.lit(None).cast(look.schema["_row"].dataType).alias("_row"),
        F.col(value).cast("double").alias("_v"),
        F.col("date").alias("_d"),
        F.lit(0).alias("_lookup"),
    )
    w = Window.partitionBy(key).orderBy(F.col("date").asc_nulls_first(), "_lookup").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = look.unionByName(pts).select(
        key,
        "date",
        "_row",
        "_lookup",
        F.last("_v", ignorenulls=True).over(w).alias(value),
        F.last("_d", ignorenulls=True).over(w).alias(f"{value}_date"),
    )
    found = scanned.where(F.col("_lookup") == 1)
    cols = [key, "date"] + [F.col(f"_row.{c}").alias(c) for c in extra]
    # A lookup with a NULL date has no preceding point.
    return found.select(
        *cols,
        F.when(F.col("date").isNotNull(), F.col(value)).alias(value),
        F.when(F.col("date").isNotNull(), F.col(f"{value}_date")).alias(f"{value}_date"),
    )
