"""Prices that mislead returns: wrong closes, and splits that look like losses or gains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.returns import pct_change
from returnlens.operators.closes import priced_closes
from returnlens.operators.joins import keep_matching
from returnlens.operators.levels import surrounding_levels
from returnlens.plans.equity import load_equity_baseline, load_quotes

PRICE_FIELDS = ("name", "date", "value")
NEIGHBOURS = 5

#: New shares for each old one in a split, or old for each new one in a reverse split.
SPLIT_FACTORS = (2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100, 200, 500, 1000)


def wrong_closes(closes: DataFrame, count: int = NEIGHBOURS, factor: float = 3) -> DataFrame:
    """Closes of 0 or less, and those ``factor`` times off the levels both before and after them.

    A close at either end of a ticker's history has only one level to be measured by.
    """
    close = F.col("close")

    def far(level: Column) -> Column:
        return (close >= level * factor) | (close <= level / factor)

    before, after = F.col("before"), F.col("after")
    off = F.coalesce(far(before), far(after)) & F.coalesce(far(after), far(before))
    return surrounding_levels(closes, count).where((close <= 0) | off).select("name", "date", "close", "before", "after")


def suspect_closes(spark: SparkSession, tables_dir: str, closes: int = NEIGHBOURS, factor: float = 3) -> DataFrame:
    """Closing prices that can't be right, with the levels of up to ``closes`` closes around them."""
    return wrong_closes(priced_closes(load_quotes(spark, tables_dir, fields=PRICE_FIELDS)), closes, factor)


def recognized_splits(closes: DataFrame, tolerance: float = 0.15, confirmed_by: int = 3) -> DataFrame:
    """``name, date, factor`` of each split: the first date at the new price, and new shares for each old one.

    From one close to the next the price must change by a usual factor (up to
    ``tolerance``), and so must the level of the closes before and from then on, of
    which there are at least ``confirmed_by``. So a wrong price isn't a split, nor
    is a fall that takes several days. Reverse splits have factors below 1.
    """
    by_date = Window.partitionBy("name").orderBy("date")
    levels = surrounding_levels(closes.where(F.col("close") > 0), NEIGHBOURS).select(
        "name",
        "date",
        (F.lag("close").over(by_date) / F.col("close")).alias("_step"),
        # What comes after the previous close starts with this one.
        (F.col("before") / F.lag("after").over(by_date)).alias("_shift"),
        F.lead("date", confirmed_by - 1).over(by_date).alias("_confirmed"),
    )
    usual = F.array(*[F.lit(float(f)) for f in SPLIT_FACTORS], *[F.lit(1.0 / f) for f in SPLIT_FACTORS])
    distance = F.transform(usual, lambda f: F.struct(F.abs(F.ln(F.col("_step") / f)).alias("off"), f.alias("factor")))
    nearest = levels.where(F.col("_confirmed").isNotNull() & F.col("_step").isNotNull()).withColumn("_nearest", F.array_min(distance))
    factor = F.col("_nearest.factor")
    most = F.log1p(F.lit(tolerance))
    return nearest.where((F.col("_nearest.off") <= most) & (F.abs(F.ln(F.col("_shift") / factor)) <= most)).select(
        "name", "date", factor.alias("factor")
    )


def returns_without_splits(records: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return of each baseline row at its ticker's latest close above 0, as quoted and with splits taken out.

    ``split_factor`` is what one share of the baseline has become by the latest date.
    Rows whose ticker has no such close have NULLs there.
    """
    named = records.where(F.col("name").isNotNull())
    closes = priced_closes(keep_matching(named, baseline, "name")).where(F.col("close") > 0)
    latest = closes.groupBy("name").agg(F.max("date").alias("latest_date"), F.max_by("close", "date").alias("latest_value"))
    splits = recognized_splits(closes).groupBy("name").agg(F.collect_list(F.struct("date", "factor")).alias("_splits"))
    since = F.filter(F.col("_splits"), lambda s: s["date"] > F.col("baseline_date"))
    rows = (
        baseline.select(
            "description", "name", F.col("max_date").try_cast("date").alias("baseline_date"), F.col("last_value").alias("baseline_value")
        )
        .join(latest, "name", "left")
        .join(splits, "name", "left")
        .withColumn("_since", F.coalesce(since, F.array().cast("array<struct<date:date,factor:double>>")))
        .withColumn("split_factor", F.aggregate("_since", F.lit(1.0), lambda product, s: product * s["factor"]))
    )
    return rows.select(
        "description",
        "name",
        "baseline_date",
        "baseline_value",
        "latest_date",
        "latest_value",
        F.size("_since").alias("splits"),
        "split_factor",
        pct_change(F.col("latest_value"), F.col("baseline_value")).alias("quoted_return_pct"),
        pct_change(F.col("latest_value") * F.col("split_factor"), F.col("baseline_value")).alias("return_pct"),
    )


def split_adjusted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of each baseline share with splits and reverse splits taken out."""
    return returns_without_splits(load_quotes(spark, tables_dir, fields=PRICE_FIELDS), load_equity_baseline(spark, tables_dir))
