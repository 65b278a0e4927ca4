"""The principal companies of each month, by the money that their shares traded.

The frozen baseline holds the shares with the highest price of one unit, which says
nothing about a company's weight in the market. This report shows which companies
carry the market, and whether the baseline holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.dates import month_start, trade_date
from returnlens.functions.returns import safe_ratio
from returnlens.operators.calendar import asof_values
from returnlens.plans.compare import USD, series_points
from returnlens.plans.equity import PORTFOLIO_SIZE, load_equity_baseline
from returnlens.plans.indicator import load_indicators
from returnlens.plans.issuers import description_keys
from returnlens.sources import tables
from returnlens.sources.payloads import QUOTE_NUMBERS, QUOTE_TEXTS, quote_items

DOLLARS = "USD"
#: Date of items that were never traded.
NO_DATE = "0001-01-01"


def traded_money(payloads: DataFrame, points: DataFrame) -> DataFrame:
    """``name, date, description, traded``: the pesos traded in each ticker on each date.

    Responses repeat a day's running total, so the last one with all its fields counts.
    Dollars are turned into pesos at the dollar series' last level; dates before its
    first one have none, and are left out for shares traded in dollars.
    """
    items = quote_items(payloads, (*QUOTE_TEXTS, "moneda"), (*QUOTE_NUMBERS, "volumen")).select(
        F.col("simbolo").alias("name"),
        trade_date(F.col("fecha")).alias("date"),
        F.col("descripcion").alias("description"),
        (F.col("ultimoPrecio") * F.col("volumen")).alias("money"),
        F.coalesce(F.col("moneda") == DOLLARS, F.lit(False)).alias("in_dollars"),
        F.struct("fetched_at", "fetch_id", "pos").alias("_order"),
    )
    whole = items.where((F.col("date") != F.lit(NO_DATE).cast("date")) & F.col("name").isNotNull() & F.col("description").isNotNull() & F.col("money").isNotNull())
    last = whole.groupBy("name", "date").agg(F.max_by(F.struct("description", "money", "in_dollars"), "_order").alias("_last")).select("name", "date", "_last.*")
    # One lookup for each trade date.
    dates = last.where("in_dollars").select(F.lit(USD).alias("series"), "date").distinct()
    rates = asof_values(dates, series_points(points, USD), key="series", value="level").select("date", F.col("level").alias("_rate"))
    pesos = F.col("money") * F.when(F.col("in_dollars"), F.col("_rate")).otherwise(1.0)
    return last.join(rates, "date", "left").select("name", "date", "description", pesos.alias("traded")).where(F.col("traded").isNotNull())


def companies_by_month(traded: DataFrame, baseline: DataFrame, k: int = PORTFOLIO_SIZE) -> DataFrame:
    """The ``k`` companies with the most money ``traded`` in each month; spelling variants are one company."""
    held = baseline.select("name").where(F.col("name").isNotNull()).distinct().withColumn("_held", F.lit(True))
    # Tickers are summed up first, so that fewer rows meet their company and the baseline.
    tickers = traded.groupBy(month_start(F.col("date")).alias("month"), "name", "description").agg(F.sum("traded").alias("traded"))
    companies = (
        tickers.join(description_keys(tickers), "description")
        .join(held, "name", "left")
        .groupBy("month", F.col("description_norm").alias("company"))
        .agg(
            F.count_distinct("name").alias("tickers"),
            F.sum("traded").alias("traded"),
            F.coalesce(F.bool_or("_held"), F.lit(False)).alias("in_baseline"),
        )
    )
    totals = companies.groupBy("month").agg(F.sum("traded").alias("_total"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("traded").desc(), F.col("company")))
    first = companies.withColumn("rank", rank).where(F.col("rank") <= k)
    return first.join(totals, "month").select(
        "month", "rank", "company", "tickers", "traded", (safe_ratio(F.col("traded"), F.col("_total")) * 100).alias("share_pct"), "in_baseline"
    )


def principal_companies(spark: SparkSession, tables_dir: str, k: int = PORTFOLIO_SIZE) -> DataFrame:
    """The ``k`` principal companies of each month by money traded, and whether the baseline holds them."""
    payloads = tables.read_table(spark, tables_dir, tables.QUOTE_PAYLOADS)
    return companies_by_month(traded_money(payloads, load_indicators(spark, tables_dir)), load_equity_baseline(spark, tables_dir), k)
