"""Indicator job and series analytics: dollar, deposits, inflation and the rest.

Indicator records are ``name, date, value`` points of economic series. Each
publish run resends the last points of every series, and later runs may
revise a value, so "the level on a date" is the last-arriving non-NULL value
for that series and date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.dates import date_text, month_start
from returnlens.functions.returns import pct_change
from returnlens.operators.calendar import as_date, carry_forward, day_sequence
from returnlens.operators.closes import priced_closes, with_changes
from returnlens.operators.history import snapshots_by_run_date
from returnlens.operators.joins import computed_broadcast, keep_matching
from returnlens.operators.latest import first_non_null, last_non_null, latest_by_series
from returnlens.operators.report import (
    INDICATOR_COLUMNS,
    filter_series,
    join_baseline,
    label_snapshot,
    report_columns,
    with_variation,
)
from returnlens.sources import tables
from returnlens.sources.topics import arrival, indicator_records

DEFAULT_BASELINE_AS_OF = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
DEFAULT_SUMMARY_SERIES = ("usd", "plazo_fijo")
DEFAULT_START = dt.date(2023, 1, 2)
DEFAULT_END = dt.date(2024, 12, 31)


def load_indicators(spark: SparkSession, tables_dir: str, distinct: bool = False, with_key: bool = False) -> DataFrame:
    envelope = tables.read_table(spark, tables_dir, tables.INDICATOR_MESSAGES)
    return indicator_records(envelope, distinct=distinct, with_key=with_key)


def load_indicator_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.INDICATOR_BASELINE)


# ---------------------------------------------------------------- transforms


def indicator_report(snapshot: DataFrame, baseline: DataFrame, convention: str = "standard") -> DataFrame:
    """Join a series snapshot (``name, max_date, last_value``) to the baseline by name."""
    base = label_snapshot(baseline.select("name", "max_date", "last_value"), "baseline")
    latest = label_snapshot(snapshot.select("name", "max_date", "last_value"), "latest")
    return report_columns(with_variation(join_baseline(base, latest), convention), INDICATOR_COLUMNS)


def series_summary(report: DataFrame, names: Sequence[str] = DEFAULT_SUMMARY_SERIES) -> DataFrame:
    """Summed ``return_pct`` per listed series, in one pass over the report."""
    selected = filter_series(report, names)
    sums = selected.agg(
        *[F.sum(F.when(F.col("name") == n, F.col("return_pct"))).alias(f"_{i}") for i, n in enumerate(names)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("name"), F.col(f"_{i}").alias("total_return_pct")) for i, n in enumerate(names)]
    )
    return sums.select(F.inline(pairs))


def series_levels(records: DataFrame) -> DataFrame:
    """Level of each series on each date: (name, date, close) with a non-NULL value."""
    return priced_closes(records, key="name")


# ------------------------------------------------------------------- queries


def indicator_returns_report(spark: SparkSession, tables_dir: str, convention: str = "standard") -> DataFrame:
    """Daily indicator report: change and percent return of every baseline series."""
    snapshot = latest_by_series(load_indicators(spark, tables_dir))
    return indicator_report(snapshot, load_indicator_baseline(spark, tables_dir), convention)


def indicator_returns_legacy_convention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator report with the historic sign: (base - latest) / base."""
    return indicator_returns_report(spark, tables_dir, convention="legacy_indicator")


def latest_series_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact series name: greatest date and last-arriving non-NULL value."""
    return latest_by_series(load_indicators(spark, tables_dir)).select("name", "max_date", "last_value")


def first_run_time(records: DataFrame) -> dt.datetime:
    """When the first run took place: the usual time, or the midnight (UTC) after the first record if none came before."""
    first = records.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    if first is None or first < DEFAULT_BASELINE_AS_OF.timestamp() * 1_000_000:
        return DEFAULT_BASELINE_AS_OF
    day = dt.datetime.fromtimestamp(first // 1_000_000, dt.timezone.utc).replace(hour=0, minute=0, second=0)
    return day + dt.timedelta(days=1)


def indicator_baseline_init(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The baseline the first indicator run freezes: every series as of ``as_of`` (see ``first_run_time``)."""
    as_of = as_of or first_run_time(tables.read_table(spark, tables_dir, tables.INDICATOR_MESSAGES))
    records = load_indicators(spark, tables_dir, with_key=True).where(
        F.col("timestamp") < F.lit(as_of).cast("timestamp")
    )
    snapshot = records.groupBy("name").agg(
        F.max("date").alias("max_date"),
        last_non_null("value").alias("last_value"),
        last_non_null("key").alias("key"),
    )
    return snapshot.select("name", date_text(F.col("max_date")).alias("max_date"), "last_value", "key")


def indicator_series_summary(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = DEFAULT_SUMMARY_SERIES
) -> DataFrame:
    """Run summary of the indicator job: summed return of selected series."""
    return series_summary(indicator_returns_report(spark, tables_dir), names)


def series_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series points whose value a later publication changed, first and last values."""
    records = load_indicators(spark, tables_dir).where(F.col("name").isNotNull() & F.col("date").isNotNull())
    points = records.groupBy("name", "date").agg(
        first_non_null("value").alias("first_value"),
        last_non_null("value").alias("last_value"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.when(F.col("value").isNotNull(), arrival())).alias("_first"),
    )
    revised = points.where(F.col("distinct_values") >= 2)
    keys = computed_broadcast(revised.select("name", "date", "first_value"))
    changed = (
        records.join(keys, on=["name", "date"], how="inner")
        .where(F.col("value").isNotNull() & (F.col("value") != F.col("first_value")))
        .groupBy("name", "date")
        .agg(F.min(arrival()).alias("_revision"))
    )
    return revised.join(changed, on=["name", "date"], how="left").select(
        "name",
        "date",
        "first_value",
        "last_value",
        "distinct_values",
        F.col("_first.timestamp").alias("first_arrival"),
        F.col("_revision.timestamp").alias("revised_at"),
    )


def series_gap_report(spark: SparkSession, tables_dir: str, max_gap_days: int = 4) -> DataFrame:
    """Stretches between consecutive observed dates of a series longer than ``max_gap_days``."""
    dates = (
        load_indicators(spark, tables_dir)
        .where(F.col("name").isNotNull() & F.col("date").isNotNull())
        .select("name", "date")
        .distinct()
    )
    nxt = F.lead("date").over(Window.partitionBy("name").orderBy("date"))
    gaps = dates.withColumn("gap_end", nxt).withColumn("days", F.datediff("gap_end", "date"))
    return gaps.where(F.col("days") > max_gap_days).select(
        "name", F.col("date").alias("gap_start"), "gap_end", F.col("days").cast("int").alias("days")
    )


def indicator_calendar_fill(spark: SparkSession, tables_dir: str, end=None) -> DataFrame:
    """Daily calendar of every series carrying the last known level forward.

    One aggregate per (series, date), NULL groups included, gives both the
    levels and, as its greatest date, the default ``end``.
    """
    daily = (
        load_indicators(spark, tables_dir).groupBy("name", "date").agg(last_non_null("value").alias("close")).persist()
    )
    levels = daily.where(F.col("name").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull())
    stop = daily.agg(F.max("date")).scalar() if end is None else as_date(end)
    entities = levels.groupBy("name").agg(F.min("date").alias("start")).withColumn("end", stop)
    filled = carry_forward(entities, levels, key="name", value="close")
    return filled.select("name", "day", F.col("close").alias("level"), F.col("value_date").alias("level_date"))


def series_month_end_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end level of every series: the level on its last dated point of the month."""
    levels = series_levels(load_indicators(spark, tables_dir))
    return levels.groupBy("name", month_start(F.col("date")).alias("month")).agg(
        F.max("date").alias("level_date"), F.max_by("close", "date").alias("level")
    )


def baseline_daily_levels(
    records: DataFrame, baseline: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Each baseline series' carried level and return for every day in [start, end]."""
    levels = series_levels(keep_matching(records.where(F.col("name").isNotNull()), baseline, "name"))
    entities = baseline.where(F.col("name").isNotNull()).select("name").distinct()
    filled = carry_forward(entities, levels, key="name", value="close", start=as_date(start), end=as_date(end))
    # A baseline row without a name has no levels but keeps its days.
    rows = baseline.select(
        "name", F.col("last_value").alias("_base"), F.explode(day_sequence(as_date(start), as_date(end))).alias("day")
    )
    return rows.join(filled.select("name", "day", "close"), on=["name", "day"], how="left").select(
        "name",
        "day",
        F.col("close").alias("level"),
        pct_change(F.col("close"), F.col("_base")).alias("return_pct"),
    )


def indicator_daily_returns(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Return of every baseline series for each calendar day against its baseline level."""
    return baseline_daily_levels(
        load_indicators(spark, tables_dir), load_indicator_baseline(spark, tables_dir), start, end
    )


def indicator_history(records: DataFrame, baseline: DataFrame, run_dates=None, convention: str = "standard") -> DataFrame:
    """The indicator report as a run on each ``run_date`` would have produced it."""
    relevant = keep_matching(records.where(F.col("name").isNotNull()), baseline.where(F.col("name").isNotNull()), "name")
    snap = snapshots_by_run_date(relevant, "name", ("value",), run_dates)
    base = label_snapshot(baseline.select("name", "max_date", "last_value"), "baseline")
    latest = label_snapshot(snap.select("run_date", "name", "max_date", F.col("value").alias("last_value")), "latest")
    return report_columns(with_variation(join_baseline(base, latest), convention), ("run_date",) + INDICATOR_COLUMNS)


def indicator_report_history(spark: SparkSession, tables_dir: str, run_dates=None) -> DataFrame:
    """Point-in-time history of the indicator report, one set of rows per run date."""
    return indicator_history(load_indicators(spark, tables_dir), load_indicator_baseline(spark, tables_dir), run_dates)


def series_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every series from its previous dated level, on each date with a level.

    ``change_pct`` is NULL on a series' first level or after a zero level. It
    sets dollar and deposit moves beside share moves (``plans.market``).
    """
    changes = with_changes(series_levels(load_indicators(spark, tables_dir)))
    return changes.select(
        "name",
        "date",
        F.col("close").alias("level"),
        F.col("prev_close").alias("prev_level"),
        "change_pct",
    )
