"""Cheap approximate views for every landing: distinct counts, percentiles, heavy hitters.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for percentiles), which aggregate partially on the
map side, so each shuffle carries one small sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.returns import safe_ratio
from returnlens.operators.closes import priced_closes, with_changes
from returnlens.plans.equity import load_quotes

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tickers quoted per trade date."""
    records = load_quotes(spark, tables_dir, fields=("name", "date")).where(F.col("date").isNotNull())
    return records.groupBy("date").agg(
        F.approx_count_distinct("name", rsd=DISTINCT_RSD).cast("double").alias("approx_tickers")
    )


def approx_daily_change_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of close-to-close changes per date."""
    changes = with_changes(priced_closes(load_quotes(spark, tables_dir, fields=("name", "date", "value")))).where(F.col("change_pct").isNotNull())
    pct = F.percentile_approx("change_pct", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    per_day = changes.groupBy("date").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return per_day.select(
        "date", "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90")
    )


def approx_heavy_tickers(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Tickers carrying at least ``threshold`` of all named quote records.

    Counts per ticker aggregate partially before the shuffle, so the result
    is exact at the cost of a sketch; the threshold test runs on that small
    per-ticker table.
    """
    records = load_quotes(spark, tables_dir, distinct=True, fields=("name",)).where(F.col("name").isNotNull())
    # One row per ticker, read for the rows and for the total: cache it.
    per_name = records.groupBy("name").agg(F.count(F.lit(1)).cast("double").alias("approx_records")).persist()
    total = per_name.agg(F.sum("approx_records")).scalar()
    share = safe_ratio(F.col("approx_records"), total)
    return per_name.select("name", "approx_records", share.alias("approx_share")).where(
        F.col("approx_share") >= threshold
    )
