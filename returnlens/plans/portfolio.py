"""The share portfolio rebalanced every month, beside the one that is bought and held.

Buy and hold puts equal sums into the baseline shares once; the shares that rise soon
dominate. Rebalanced to equal weights on the last day of every month, the portfolio
grows in segments: within one it follows the mean of the prices relative to those on
the last rebalancing day, and the segments compound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.operators.calendar import as_date, carry_forward, day_sequence
from returnlens.operators.closes import priced_closes
from returnlens.operators.joins import keep_matching
from returnlens.plans.compare import PRICE_FIELDS, baseline_daily_prices
from returnlens.plans.equity import load_equity_baseline, load_quotes
from returnlens.plans.indicator import DEFAULT_END, DEFAULT_START


def rebalanced_values(records: DataFrame, baseline: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``day`` and ``value`` of one unit invested at the baseline, from ``start`` or the first rebalancing to ``end``.

    Shares without a baseline price or any price above 0 are not held, and a price of
    0 counts as no price. Before its first price a share keeps its baseline value.
    """
    named = baseline.where(F.col("name").isNotNull() & (F.col("last_value") > 0))
    closes = priced_closes(keep_matching(records.where(F.col("name").isNotNull()), named, "name")).where(F.col("close") > 0)
    # Repeated baseline rows are separate holdings of the same share.
    holdings = (
        named.join(closes.select("name").distinct(), "name", "left_semi")
        .groupBy("name", "last_value")
        .agg(F.count("*").alias("weight"), F.max(F.col("max_date").try_cast("date")).alias("bought"))
    )
    first = F.last_day(holdings.agg(F.max("bought")).scalar())
    entities = holdings.select("name").distinct().select("name", F.least(as_date(start), first).alias("start"), as_date(end).alias("end"))
    carried = carry_forward(entities, closes, key="name", value="close")
    prices = holdings.join(carried, "name").select(
        "name", "last_value", "weight", "day", F.coalesce("close", "last_value").alias("price")
    )
    rebalancing = (F.col("day") == F.last_day("day")) & (F.col("day") >= first)
    bases = prices.where(rebalancing).select("name", "last_value", F.date_add("day", 1).alias("month"), F.col("price").alias("base"))
    relative = F.col("price") / F.coalesce("base", "last_value")
    growth = (
        prices.withColumn("month", F.trunc("day", "month"))
        .join(bases, ["name", "last_value", "month"], "left")
        .groupBy("day")
        .agg((F.sum(F.col("weight") * relative) / F.sum("weight")).alias("growth"))
    )
    # One row for each day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    segments = F.product(F.when(rebalancing, F.col("growth")).otherwise(1.0)).over(earlier)
    return growth.select("day", (F.coalesce(segments, F.lit(1.0)) * F.col("growth")).alias("value"))


def rebalanced_returns(records: DataFrame, baseline: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``day, rebalanced_return_pct, buy_hold_return_pct`` for every day in [``start``, ``end``]."""
    held = baseline_daily_prices(records, baseline, start, end).groupBy("day").agg(F.avg("return_pct").alias("buy_hold_return_pct"))
    values = rebalanced_values(records, baseline, start, end)
    days = baseline.sparkSession.range(1).select(F.explode(day_sequence(as_date(start), as_date(end))).alias("day"))
    return days.join(values, "day", "left").join(held, "day", "left").select(
        "day", ((F.col("value") - 1) * 100).alias("rebalanced_return_pct"), "buy_hold_return_pct"
    )


def portfolio_rebalanced_returns(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily return of the baseline shares with monthly rebalancing, and without."""
    records = load_quotes(spark, tables_dir, fields=PRICE_FIELDS)
    return rebalanced_returns(records, load_equity_baseline(spark, tables_dir), start, end)
