"""Equity job: latest quote per issuer against the frozen ten-share baseline.

The daily equity report keeps, per exact issuer description, the greatest
quote date, the last-arriving price and the last-arriving ticker, and matches
that ticker to the baseline's ticker. Each query here is a function of
``(spark, tables_dir)`` built from pure DataFrame transforms, which the batch
jobs (``returnlens.jobs``) and the streaming jobs reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.dates import date_text
from returnlens.functions.returns import return_pct, value_difference
from returnlens.operators.history import snapshots_by_run_date
from returnlens.operators.joins import bounded_broadcast, computed_broadcast, keep_matching
from returnlens.operators.latest import last_non_null, latest_by_issuer, latest_by_ticker, latest_snapshot
from returnlens.operators.ranking import top_k
from returnlens.operators.report import (
    EQUITY_COLUMNS,
    join_baseline,
    label_snapshot,
    portfolio_gain,
    report_columns,
    with_variation,
)
from returnlens.sources import tables
from returnlens.sources.topics import quote_records

DEFAULT_CAPITAL = 1_000_000.0
DEFAULT_BASELINE_AS_OF = dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)
PORTFOLIO_SIZE = 10


def load_quotes(spark: SparkSession, tables_dir: str, distinct: bool = False, fields=None) -> DataFrame:
    """Parsed quote records; with ``distinct``, one per record, carrying ``fields`` only."""
    return quote_records(tables.read_table(spark, tables_dir, tables.QUOTE_MESSAGES), distinct=distinct, fields=fields)


def load_equity_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.EQUITY_BASELINE)


# ---------------------------------------------------------------- transforms


def variation(joined: DataFrame, convention: str) -> DataFrame:
    """Add ``formatted_date``, ``difference`` and ``return_pct`` to a baseline/latest pair."""
    return with_variation(joined, convention)


def equity_report(snapshot: DataFrame, baseline: DataFrame, convention: str = "standard") -> DataFrame:
    """Join an issuer snapshot to the baseline by ticker and derive the returns.

    ``snapshot`` has ``description, max_date, last_value, name`` (see
    ``latest_by_issuer``). Every baseline row pairs with every snapshot row
    whose last ticker equals its ticker: an issuer renamed after the baseline
    was taken appears once per description. NULL tickers never match.
    """
    base = label_snapshot(baseline.select("name", "description", "max_date", "last_value"), "baseline")
    latest = label_snapshot(snapshot.select("name", "max_date", "last_value"), "latest")
    return report_columns(with_variation(join_baseline(base, latest), convention), EQUITY_COLUMNS)


def portfolio_summary(report: DataFrame, capital: float = DEFAULT_CAPITAL, slots: int | None = None) -> DataFrame:
    """One row: holdings, total and mean return, and gain of an equal-weight portfolio.

    The mean divides by ``slots`` when given (a fixed number of portfolio
    positions), otherwise by the number of holdings with a return.
    """
    return portfolio_gain(report, capital, slots)


def baseline_snapshot(records: DataFrame, as_of: dt.datetime | str | None = None, k: int = PORTFOLIO_SIZE) -> DataFrame:
    """The portfolio pick: the ``k`` issuers with the highest last price before ``as_of``.

    Unit price decides, not company size. Ties go to the lower ticker, then
    the lower description; NULLs sort last.
    """
    if as_of is not None:
        records = records.where(F.col("timestamp") < F.lit(as_of).cast("timestamp"))
    snapshot = latest_by_issuer(records)
    picked = top_k(snapshot, k=k, value="last_value", ties=("name", "description"))
    return picked.select(
        "description",
        date_text(F.col("max_date")).alias("max_date"),
        "last_value",
        "name",
    )


def report_by_ticker(records: DataFrame, baseline: DataFrame) -> DataFrame:
    """Baseline shares matched by ticker to each ticker's own latest quote.

    Records are first cut to the baseline's tickers with a broadcast semi
    join, so only their quotes reach the aggregation shuffle.
    """
    relevant = keep_matching(records.where(F.col("name").isNotNull()), baseline, "name")
    latest = latest_by_ticker(relevant).select(
        "name",
        F.col("max_date").alias("latest_date"),
        F.col("last_value").alias("latest_value"),
        F.col("description").alias("latest_description"),
    )
    base = baseline.select(
        "description",
        "name",
        F.col("max_date").try_cast("date").alias("baseline_date"),
        F.col("last_value").alias("baseline_value"),
    )
    joined = bounded_broadcast(base).join(latest, on="name", how="inner")
    b, lv = F.col("baseline_value"), F.col("latest_value")
    return joined.select(
        "description",
        "name",
        "baseline_date",
        "baseline_value",
        "latest_date",
        "latest_value",
        "latest_description",
        value_difference(b, lv).alias("difference"),
        return_pct(b, lv).alias("return_pct"),
    )


def missing_from_report(records: DataFrame, baseline: DataFrame) -> DataFrame:
    """Baseline rows whose ticker is no issuer's last ticker, with that ticker's activity."""
    latest_names = (
        records.groupBy("description")
        .agg(last_non_null("name").alias("name"))
        .where(F.col("name").isNotNull())
        .select("name")
        .distinct()
    )
    missing = baseline.join(latest_names, on="name", how="left_anti")
    activity = (
        keep_matching(records.where(F.col("name").isNotNull()), baseline, "name")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("records"), F.max("date").alias("last_date"))
    )
    return missing.join(activity, on="name", how="left").select(
        "description",
        "name",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "last_date",
    )


# ------------------------------------------------------------------- queries


def equity_returns_report(spark: SparkSession, tables_dir: str, convention: str = "standard") -> DataFrame:
    """Daily equity report: change and percent return of the baseline shares."""
    records = load_quotes(spark, tables_dir)
    return equity_report(latest_by_issuer(records), load_equity_baseline(spark, tables_dir), convention)


def equity_returns_legacy_convention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equity report with the historic sign and denominator (base - latest) / latest."""
    return equity_returns_report(spark, tables_dir, convention="legacy_equity")


def latest_quote_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact issuer description: latest quote date, last price and last ticker."""
    return latest_by_issuer(load_quotes(spark, tables_dir))


def latest_price_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: latest date, last price, current description and description count."""
    return latest_by_ticker(load_quotes(spark, tables_dir)).select(
        "name", "max_date", "last_value", "description", "descriptions"
    )


def top_priced_shares(spark: SparkSession, tables_dir: str, k: int = PORTFOLIO_SIZE) -> DataFrame:
    """The ``k`` tickers with the highest last price, ranked 1..k (ties by ticker)."""
    named = load_quotes(spark, tables_dir).where(F.col("name").isNotNull())
    prices = latest_snapshot(named, ["name"]).where(F.col("last_value").isNotNull())
    picked = prices.orderBy(F.col("last_value").desc(), F.col("name").asc()).limit(k)
    # At most k rows remain, so numbering them in one task is cheap.
    order = F.row_number().over(Window.orderBy(F.col("last_value").desc(), F.col("name").asc()))
    return picked.select(order.cast("int").alias("rank"), "name", "last_value")


def equity_portfolio_summary(
    spark: SparkSession, tables_dir: str, capital: float = DEFAULT_CAPITAL, slots: int | None = None
) -> DataFrame:
    """Run summary: holdings, total and mean return, and gain on ``capital``."""
    return portfolio_summary(equity_returns_report(spark, tables_dir), capital, slots)


def equity_baseline_init(spark: SparkSession, tables_dir: str, as_of=DEFAULT_BASELINE_AS_OF, k: int = PORTFOLIO_SIZE) -> DataFrame:
    """The baseline the first equity run freezes: top-``k`` issuers by price before ``as_of``."""
    return baseline_snapshot(load_quotes(spark, tables_dir), as_of, k)


def equity_returns_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equity returns with one row per baseline share, latest quote taken by ticker."""
    return report_by_ticker(load_quotes(spark, tables_dir), load_equity_baseline(spark, tables_dir))


def baseline_missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline shares that drop out of the equity report, with their quote activity."""
    records = load_quotes(spark, tables_dir, distinct=True, fields=("name", "description", "date"))
    return missing_from_report(records, load_equity_baseline(spark, tables_dir))


def report_history(records: DataFrame, baseline: DataFrame, run_dates=None, convention: str = "standard") -> DataFrame:
    """The equity report as a run on each ``run_date`` would have produced it.

    Only issuers that ever quoted a baseline ticker can match, so records are
    cut to those issuers first (NULL description included), then turned into
    per-run-date issuer snapshots (``operators.history``) and matched to the
    baseline by last ticker.
    """
    names = bounded_broadcast(baseline.where(F.col("name").isNotNull()).select("name").distinct())
    issuers = records.join(names, on="name", how="left_semi").select("description").distinct()
    issuers = computed_broadcast(issuers.withColumnRenamed("description", "_issuer"))
    relevant = records.join(issuers, on=records["description"].eqNullSafe(issuers["_issuer"]), how="left_semi")
    snap = snapshots_by_run_date(relevant, "description", ("value", "name"), run_dates)
    base = label_snapshot(
        baseline.select("name", F.col("description").alias("_base_description"), "max_date", "last_value"), "baseline"
    )
    latest = label_snapshot(snap.select("run_date", "name", "max_date", F.col("value").alias("last_value")), "latest")
    joined = join_baseline(base, latest).withColumnRenamed("_base_description", "description")
    return report_columns(with_variation(joined, convention), ("run_date",) + EQUITY_COLUMNS)


def equity_report_history(spark: SparkSession, tables_dir: str, run_dates=None) -> DataFrame:
    """Point-in-time history of the equity report, one set of rows per run date."""
    return report_history(load_quotes(spark, tables_dir), load_equity_baseline(spark, tables_dir), run_dates)
