"""Both topics as warehouse tables: prices and levels by date, tied to issuer versions.

An issuer may be renamed, merged or named back. Every change of a ticker's issuer
starts a new version of it, and each fact belongs to the version valid on its date, so
that sums by issuer follow the names of their time. Spelling variants change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens import schemas
from returnlens.operators.latest import last_non_null
from returnlens.plans.equity import load_quotes
from returnlens.plans.indicator import load_indicators, series_levels
from returnlens.plans.issuers import description_keys

FACT_COLUMNS = ("topic", "name", "date", "value", "version", "description_norm")


def issuer_versions(daily: DataFrame) -> DataFrame:
    """``version`` and ``description_norm`` valid on each date of a ticker.

    ``daily`` has one row for each ``name`` and ``date``, with that date's own
    ``description_norm`` or NULL. Dates without one follow the latest earlier date
    that has one, or the first if there is none.
    """
    by_date = Window.partitionBy("name").orderBy("date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    after = by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    own = F.col("description_norm")
    changed = own.isNotNull() & ~own.eqNullSafe(F.last(own, ignorenulls=True).over(before))
    marked = daily.withColumn("_changed", changed.cast("int"))
    return marked.select(
        *[c for c in daily.columns if c != "description_norm"],
        F.greatest(F.sum("_changed").over(upto), F.lit(1)).cast("int").alias("version"),
        F.coalesce(F.last(own, ignorenulls=True).over(upto), F.first(own, ignorenulls=True).over(after)).alias("description_norm"),
    )


def quote_facts(records: DataFrame) -> DataFrame:
    """Last price of each ticker and date, with its issuer version."""
    dated = records.where(F.col("name").isNotNull() & F.col("date").isNotNull())
    daily = dated.groupBy("name", "date").agg(last_non_null("value").alias("value"), last_non_null("description").alias("description"))
    keyed = daily.join(description_keys(daily), "description", "left").drop("description")
    return issuer_versions(keyed).where(F.col("value").isNotNull()).withColumn("topic", F.lit(schemas.QUOTE_TOPIC)).select(*FACT_COLUMNS)


def series_facts(records: DataFrame) -> DataFrame:
    """Last value of each series and date; series have a single version."""
    return series_levels(records).select(
        F.lit(schemas.INDICATOR_TOPIC).alias("topic"), "name", "date", F.col("close").alias("value"),
        F.lit(1).alias("version"), F.lit(None).cast("string").alias("description_norm"),
    )


def dimension_rows(facts: DataFrame) -> DataFrame:
    """One row for each topic, name and version, with its issuer and the first date it holds for."""
    return facts.groupBy("topic", "name", "version").agg(
        F.max("description_norm").alias("description_norm"), F.min("date").alias("first_date")
    )


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of both topics, each tied to the issuer version valid on its date."""
    return quote_facts(load_quotes(spark, tables_dir)).unionByName(series_facts(load_indicators(spark, tables_dir)))
