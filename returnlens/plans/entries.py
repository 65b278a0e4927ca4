"""Which asset did best for every month in which one could have bought.

The daily comparison starts from one frozen baseline, so its answer hangs on that one
day. Here each month is an entry of its own, with shares picked by the prices of its
first day, and is held for several periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.returns import pct_change
from returnlens.operators.calendar import as_date
from returnlens.operators.closes import priced_closes
from returnlens.plans.compare import DEPOSITS, PRICE_FIELDS, USD
from returnlens.plans.equity import PORTFOLIO_SIZE, load_quotes
from returnlens.plans.indicator import DEFAULT_END, DEFAULT_START, load_indicators

SHARES = "shares"
HOLDING_MONTHS = (1, 3, 6, 12)


def month_start_prices(closes: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``name, day, price`` on each first day of a month in [``start``, ``end``]: the last close until then."""
    # The first such day that sees a close, not before the first one asked for.
    first = F.add_months(F.trunc(F.date_sub(as_date(start), 1), "month"), 1)
    seen = F.greatest(F.add_months(F.trunc(F.date_sub("date", 1), "month"), 1), first)
    last = closes.groupBy("name", seen.alias("day")).agg(F.max_by("close", "date").alias("price"))
    following = F.lead("day").over(Window.partitionBy("name").orderBy("day"))
    until = F.least(F.coalesce(F.add_months(following, -1), as_date(end)), as_date(end))
    return last.withColumn("_until", until).where(F.col("day") <= F.col("_until")).select(
        "name", F.explode(F.sequence("day", "_until", F.expr("INTERVAL 1 MONTH"))).alias("day"), "price"
    )


def entry_returns(
    quotes: DataFrame, points: DataFrame, start=DEFAULT_START, end=DEFAULT_END, months: Sequence[int] = HOLDING_MONTHS, k: int = PORTFOLIO_SIZE
) -> DataFrame:
    """``entry, months, asset, return_pct, rank`` for each entry, holding period that ends by ``end``, and asset."""
    prices = month_start_prices(priced_closes(quotes), start, end).withColumn("asset", F.lit(SHARES))
    levels = month_start_prices(priced_closes(points.where(F.col("name").isin(USD, DEPOSITS))), start, end)
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("price").desc(), F.col("name")))
    picked = prices.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
    levels = levels.withColumn("asset", F.col("name"))

    periods = F.array(*[F.lit(int(m)) for m in dict.fromkeys(months)]).cast("array<int>")
    held = picked.unionByName(levels).select("asset", "name", F.col("day").alias("entry"), F.col("price").alias("paid"), F.explode(periods).alias("months"))
    exits = prices.unionByName(levels).withColumnRenamed("day", "exit")
    returns = (
        held.withColumn("exit", F.add_months("entry", F.col("months")))
        .join(exits, ["asset", "name", "exit"])
        .groupBy("entry", "months", "asset")
        .agg(F.avg(pct_change(F.col("price"), F.col("paid"))).alias("return_pct"))
    )
    first = F.add_months(F.trunc(F.date_sub(as_date(start), 1), "month"), 1)
    days = F.when(first <= as_date(end), F.sequence(first, as_date(end), F.expr("INTERVAL 1 MONTH")))
    grid = (
        quotes.sparkSession.range(1)
        .select(F.explode(days).alias("entry"))
        .select("entry", F.explode(periods).alias("months"))
        .where(F.add_months("entry", F.col("months")) <= as_date(end))
        .select("*", F.explode(F.array(*map(F.lit, (SHARES, USD, DEPOSITS)))).alias("asset"))
    )
    rank = F.dense_rank().over(Window.partitionBy("entry", "months").orderBy(F.col("return_pct").desc_nulls_last()))
    return grid.join(returns, ["entry", "months", "asset"], "left").select(
        "entry", "months", "asset", "return_pct", F.when(F.col("return_pct").isNotNull(), rank).cast("int").alias("rank")
    )


def entry_month_comparison(
    spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, months: Sequence[int] = HOLDING_MONTHS
) -> DataFrame:
    """Return and rank of shares, US dollars and deposits for every month of entry and holding period."""
    return entry_returns(load_quotes(spark, tables_dir, fields=PRICE_FIELDS), load_indicators(spark, tables_dir), start, end, months)
