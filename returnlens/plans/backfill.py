"""The daily schedule replayed over landed responses, every day in one plan.

A run on a date publishes that date's responses and reports on everything published so
far. Instead of one job for each day, messages carry the time at which their response
arrived, and the reports of all days come from running snapshots over it
(``operators.history``). So a backfill costs about as much as its last day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.dates import utc_day
from returnlens.operators.history import run_date_array
from returnlens.operators.report import portfolio_gain
from returnlens.plans.equity import DEFAULT_CAPITAL, load_equity_baseline, report_history
from returnlens.plans.indicator import DEFAULT_SUMMARY_SERIES, indicator_history, load_indicator_baseline
from returnlens.plans.ingest import quote_messages_from_payloads, series_messages_from_payloads
from returnlens.session import checkpointed
from returnlens.sources import tables

#: A message's arrival in the terms of a topic: by time, then response, then place in it.
_ARRIVAL = {"fetched_at": "timestamp", "fetch_id": "partition", "pos": "offset"}


def fetch_dates(*payloads: DataFrame) -> list:
    """The UTC dates on which responses landed, usable or not, in order."""
    days = payloads[0].select(utc_day(F.col("fetched_at")).alias("day"))
    for more in payloads[1:]:
        days = days.unionByName(more.select(utc_day(F.col("fetched_at")).alias("day")))
    # One row for each day of the schedule.
    return sorted(r["day"] for r in days.where(F.col("day").isNotNull()).distinct().collect())


def arriving_quotes(payloads: DataFrame) -> DataFrame:
    """Quote messages as records that arrived with their response."""
    return quote_messages_from_payloads(payloads, keep=("fetched_at",)).withColumnsRenamed(_ARRIVAL)


def arriving_points(payloads: DataFrame) -> DataFrame:
    """Series messages as records that arrived with their response."""
    return series_messages_from_payloads(payloads, keep=("fetched_at",)).withColumnsRenamed(_ARRIVAL)


def run_figures(
    quotes: DataFrame, points: DataFrame, equity: DataFrame, indicators: DataFrame, run_dates: Sequence, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """What each run publishes and logs, one row for each of ``run_dates``.

    ``quotes`` and ``points`` are messages with their arrival; ``equity`` and
    ``indicators`` the reports of all run dates.
    """
    runs = equity.sparkSession.range(1).select(F.explode(run_date_array(run_dates)).alias("run_date"))
    sent = [
        m.groupBy(utc_day(F.col("timestamp")).alias("run_date")).agg(F.count("*").alias(n)) for m, n in ((quotes, "quotes"), (points, "points"))
    ]
    shares = portfolio_gain(equity, capital, by=["run_date"])
    series = indicators.groupBy("run_date").agg(
        *[F.sum(F.when(F.col("name") == n, F.col("return_pct"))).alias(f"{n}_return_pct") for n in DEFAULT_SUMMARY_SERIES]
    )
    joined = runs
    for part in (*sent, shares, series):
        joined = joined.join(part, "run_date", "left")
    return joined.select(
        "run_date",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("quotes", "points", "holdings")],
        "mean_return_pct", "gain", *[f"{n}_return_pct" for n in DEFAULT_SUMMARY_SERIES],
    )


def daily_run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the daily run on every date with landed responses."""
    landed = [tables.read_table(spark, tables_dir, t) for t in (tables.QUOTE_PAYLOADS, tables.SERIES_PAYLOADS)]
    run_dates = fetch_dates(*landed)
    # Several steps read the messages; parsing the responses once is the larger part of the work.
    quotes, points = checkpointed(arriving_quotes(landed[0])), checkpointed(arriving_points(landed[1]))
    equity = report_history(quotes, load_equity_baseline(spark, tables_dir), run_dates)
    indicators = indicator_history(points, load_indicator_baseline(spark, tables_dir), run_dates)
    return run_figures(quotes, points, equity, indicators, run_dates)
