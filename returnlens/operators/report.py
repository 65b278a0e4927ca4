"""Report assembly: label snapshots, join them to a baseline, select report columns.

These are the steps both daily jobs share. A snapshot and a baseline carry
the same column names (``max_date``, ``last_value``), so each side is renamed
to say which it is before the join; the names never swap meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.functions.dates import partition_date
from returnlens.functions.returns import return_pct, safe_ratio, value_difference
from returnlens.operators.joins import bounded_broadcast

EQUITY_COLUMNS = (
    "name", "description", "baseline_date", "baseline_value", "latest_date",
    "latest_value", "formatted_date", "difference", "return_pct",
)
INDICATOR_COLUMNS = tuple(c for c in EQUITY_COLUMNS if c != "description")


def label_snapshot(snapshot: DataFrame, role: str) -> DataFrame:
    """Rename ``max_date``/``last_value`` to ``<role>_date``/``<role>_value``.

    ``role`` is ``baseline`` or ``latest``. A baseline's text ``max_date`` is
    read as a date.
    """
    date = F.col("max_date")
    if role == "baseline":
        date = date.try_cast("date")
    return snapshot.withColumn("max_date", date).withColumnsRenamed(
        {"max_date": f"{role}_date", "last_value": f"{role}_value"}
    )


def join_baseline(baseline: DataFrame, latest: DataFrame, on: str = "name") -> DataFrame:
    """Inner equi-join of a labelled baseline and a labelled latest snapshot.

    Unmatched and NULL keys drop out; repeated keys fan out. The baseline is
    broadcast when its size is checked to fit.
    """
    return bounded_broadcast(baseline).join(latest, on=on, how="inner")


def with_variation(joined: DataFrame, convention: str = "standard") -> DataFrame:
    """Add ``formatted_date``, ``difference`` and ``return_pct`` to a joined pair."""
    base, latest = F.col("baseline_value"), F.col("latest_value")
    return joined.withColumns(
        {
            "formatted_date": partition_date(F.col("latest_date")),
            "difference": value_difference(base, latest, convention),
            "return_pct": return_pct(base, latest, convention),
        }
    )


def report_columns(variation: DataFrame, columns: Sequence[str] = EQUITY_COLUMNS) -> DataFrame:
    """Select the report's columns in report order."""
    return variation.select(*columns)


def filter_series(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose series ``name`` is one of ``names`` (exact match)."""
    return df.where(F.col("name").isin(list(names)))


def total_return(variation: DataFrame) -> DataFrame:
    """One row: the sum of ``return_pct`` (NULL on empty input)."""
    return variation.agg(F.sum("return_pct").alias("total_return_pct"))


def mean_return(pct: Column, slots: int | None = None) -> Column:
    """Aggregate: average return per holding, over ``slots`` positions when given."""
    divisor = F.lit(slots).cast("bigint") if slots is not None else F.count(pct)
    return safe_ratio(F.sum(pct), divisor)


def portfolio_gain(variation: DataFrame, capital: float, slots: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Gain of an equal-weight portfolio of ``capital``, optionally per ``by`` group."""
    pct = F.col("return_pct")
    grouped = variation.groupBy(*by)
    return grouped.agg(
        F.count(pct).alias("holdings"),
        F.sum(pct).alias("total_return_pct"),
        mean_return(pct, slots).alias("mean_return_pct"),
    ).withColumn("gain", F.lit(float(capital)) * F.col("mean_return_pct") / 100.0)
