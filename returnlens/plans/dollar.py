"""The dollar rate that investors pay through shares quoted in two currencies.

Some shares trade in pesos and, under the same ticker with a final ``D``, in
dollars. Buying one and selling the other exchanges money at the ratio of the two
prices, which is often far from the official rate. The median over all such shares
is that rate, whatever a single thinly traded one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.returns import pct_change
from returnlens.functions.text import normalize_description
from returnlens.operators.closes import priced_closes
from returnlens.operators.joins import keep_matching
from returnlens.plans.compare import USD, series_points
from returnlens.plans.equity import load_quotes
from returnlens.plans.indicator import load_indicators
from returnlens.session import checkpointed

DOLLAR_CLASS = "D"


def dual_listings(records: DataFrame) -> DataFrame:
    """``peso`` and ``dollar`` tickers of shares quoted in both currencies.

    The dollar class adds ``D`` to the ticker, and both were quoted with the same
    issuer at some time, spelling variants aside. The names alone prove nothing.
    """
    known = records.where(F.col("name").isNotNull() & F.col("description").isNotNull()).select("name", "description").distinct()
    # A few rows for each ticker, matched with each other: written once, so that the records are read once.
    issuers = checkpointed(known.select("name", normalize_description(F.col("description")).alias("description_norm")).distinct())
    dollars = issuers.where(F.col("name").endswith(DOLLAR_CLASS)).select(
        F.expr("left(name, length(name) - 1)").alias("peso"), F.col("name").alias("dollar"), "description_norm"
    )
    pesos = issuers.withColumnRenamed("name", "peso")
    return dollars.join(pesos, ["peso", "description_norm"]).select("peso", "dollar").distinct()


def implied_rates(records: DataFrame, points: DataFrame) -> DataFrame:
    """``date, pairs, implied_rate, usd_level, premium_pct`` for each date that shows a rate."""
    pairs = checkpointed(dual_listings(records))
    sides = pairs.select(F.col("peso").alias("name"), F.col("peso").alias("pair"), F.lit(True).alias("in_pesos")).unionByName(
        pairs.select(F.col("dollar").alias("name"), F.col("peso").alias("pair"), F.lit(False).alias("in_pesos"))
    )
    prices = (
        priced_closes(keep_matching(records, sides, "name"))
        .where(F.col("close") > 0)
        .join(sides, "name")
        .groupBy("pair", "date")
        .agg(F.max(F.when(F.col("in_pesos"), F.col("close"))).alias("pesos"), F.max(F.when(~F.col("in_pesos"), F.col("close"))).alias("dollars"))
    )
    days = (
        prices.where(F.col("pesos").isNotNull() & F.col("dollars").isNotNull())
        .groupBy("date")
        .agg(F.count("*").alias("pairs"), F.median(F.col("pesos") / F.col("dollars")).alias("implied_rate"))
    )
    levels = series_points(points, USD).select("date", "level")
    # One row for each date and series point: the calendar bounds this window.
    upto = Window.orderBy("date", F.col("pairs").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = days.unionByName(levels, allowMissingColumns=True).withColumn("usd_level", F.last("level", ignorenulls=True).over(upto))
    return both.where(F.col("pairs").isNotNull()).select(
        "date", "pairs", "implied_rate", "usd_level", pct_change(F.col("implied_rate"), F.col("usd_level")).alias("premium_pct")
    )


def implied_dollar_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median dollar rate of shares quoted in pesos and dollars, and its premium over the dollar series."""
    return implied_rates(load_quotes(spark, tables_dir), load_indicators(spark, tables_dir))
