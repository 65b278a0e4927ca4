"""Market analytics over daily closes: prices, moves, risk and data freshness.

All queries start from parsed share quotes. Those that count records read
de-duplicated records (one per ``(partition, offset)``); those that only take
greatest dates or last-arriving values skip that shuffle, since identical
re-landed copies cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.dates import month_start
from returnlens.functions.returns import pct_change, safe_ratio
from returnlens.operators.closes import daily_closes, price_bars, priced_closes, with_changes
from returnlens.operators.latest import latest_snapshot
from returnlens.operators.scan import prior_max
from returnlens.plans.equity import load_quotes

# Fields a close-based query reads from each quote.
CLOSE_FIELDS = ("name", "date", "value")
from returnlens.sources.topics import arrival


def daily_close_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close per ticker and quote date, with how often and when the day was quoted."""
    records = load_quotes(spark, tables_dir, distinct=True, fields=("name", "date", "value"))
    return daily_closes(records, with_stats=True).select(
        "name", "date", "close", "records", "first_arrival", "last_arrival"
    )


def daily_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and quote count per ticker and trade date, in arrival order."""
    return price_bars(load_quotes(spark, tables_dir, distinct=True, fields=("name", "date", "value"))).select(
        "name", "date", "open", "high", "low", "close", "quotes"
    )


def close_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close dates of every ticker with the change from its previous close."""
    return with_changes(priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS)))


def drawdowns(closes: DataFrame) -> DataFrame:
    """Worst peak-to-trough fall per ticker from (name, date, close) close dates."""
    positive = closes.groupBy("name").agg(F.max("close").alias("_top")).where(F.col("_top") > 0).select("name")
    series = closes.join(positive, on="name", how="left_semi")
    upto = Window.partitionBy("name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("name")
    peak = F.max("close").over(upto)
    with_dd = series.withColumn("peak", peak).withColumn(
        "dd", F.when(F.col("peak") > 0, (F.col("peak") - F.col("close")) / F.col("peak") * 100.0)
    )
    with_max = with_dd.withColumn("max_dd", F.max("dd").over(whole))
    with_trough = with_max.withColumn(
        "trough_date", F.min(F.when(F.col("dd") == F.col("max_dd"), F.col("date"))).over(whole)
    ).withColumn(
        "trough_peak", F.max(F.when(F.col("date") == F.col("trough_date"), F.col("peak"))).over(whole)
    )
    return with_trough.groupBy("name").agg(
        F.coalesce(F.first("max_dd"), F.lit(0.0)).alias("max_drawdown_pct"),
        F.min(
            F.when((F.col("date") <= F.col("trough_date")) & (F.col("close") == F.col("trough_peak")), F.col("date"))
        ).alias("peak_date"),
        F.first("trough_date").alias("trough_date"),
    )


def max_drawdown_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst peak-to-trough fall of each ticker's daily close, with peak and trough dates."""
    return drawdowns(priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS))).select(
        "name", "max_drawdown_pct", "peak_date", "trough_date"
    )


def daily_return_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each ticker's close-to-close changes."""
    changes = with_changes(priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS)))
    return changes.groupBy("name").agg(
        F.count("change_pct").alias("n_changes"),
        F.avg("change_pct").alias("mean_change_pct"),
        F.when(F.count("change_pct") >= 2, F.stddev_samp("change_pct")).alias("stddev_change_pct"),
    )


def daily_top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` biggest gainers of each trade date, from each ticker's previous close.

    Filtering ``row_number() <= k`` lets Spark keep only the top ``k`` per date
    in each task before the shuffle (a group-limit), so the window sees at
    most ``k`` rows per date and task.
    """
    changes = with_changes(priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS))).where(F.col("change_pct").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("change_pct").desc(), F.col("name").asc())
    ranked = changes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "name", "close", "change_pct")


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end close and month-over-month return per ticker."""
    closes = priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS))
    months = closes.groupBy("name", month_start(F.col("date")).alias("month")).agg(
        F.max_by("close", "date").alias("month_close")
    )
    prev = F.lag("month_close").over(Window.partitionBy("name").orderBy("month"))
    return months.withColumn("return_pct", pct_change(F.col("month_close"), prev)).select(
        "name", "month", "month_close", "return_pct"
    )


def rolling_returns(closes: DataFrame, days: int = 30) -> DataFrame:
    """Return on each close date against the last close at least ``days`` days earlier."""
    day_num = F.unix_date(F.col("date"))
    frame = (
        Window.partitionBy("name").orderBy(day_num).rangeBetween(Window.unboundedPreceding, -days)
    )
    base = closes.withColumn("base_date", F.max("date").over(frame)).withColumn(
        "base_close", F.last("close").over(frame)
    )
    return base.withColumn(
        "return_pct", pct_change(F.col("close"), F.col("base_close"))
    ).select("name", "date", "close", "base_date", "base_close", "return_pct")


def rolling_30d_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day return of each ticker on every close date."""
    return rolling_returns(priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS)), 30)


def daily_market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade date: tickers with a close, advancers, decliners, unchanged, first quotes."""
    changes = with_changes(priced_closes(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS)))
    c = F.col("change_pct")
    return changes.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(F.when(c > 0, 1)).alias("advancers"),
        F.count(F.when(c < 0, 1)).alias("decliners"),
        F.count(F.when(c == 0, 1)).alias("unchanged"),
        F.count(F.when(F.col("prev_close").isNull(), 1)).alias("first_quotes"),
    )


def stale_tickers(spark: SparkSession, tables_dir: str, as_of=None, max_days: int = 5) -> DataFrame:
    """Tickers whose newest quote date lags ``as_of`` (default: newest date overall) by more than ``max_days``.

    One aggregate per ticker (the NULL-ticker group included) yields both the
    tickers' last dates and, as their maximum, the default ``as_of``.
    """
    # One row per ticker, read twice (rows and the default as_of): cache it so
    # the records are parsed once.
    per_name = latest_snapshot(load_quotes(spark, tables_dir, fields=CLOSE_FIELDS), ["name"], date_alias="last_date").persist()
    if as_of is None:
        reference = per_name.agg(F.max("last_date")).scalar()
    else:
        reference = F.lit(str(as_of)).cast("date")
    days = F.datediff(reference, F.col("last_date"))
    return (
        per_name.where(F.col("name").isNotNull())
        .select("name", "last_date", days.cast("int").alias("days_stale"), "last_value")
        .where(F.col("last_date").isNull() | (F.col("days_stale") > max_days))
    )


def ticker_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: records, active dates, arrival range and share of all named records."""
    records = load_quotes(spark, tables_dir, distinct=True, fields=("name", "date")).where(F.col("name").isNotNull())
    per_name = records.groupBy("name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("date").alias("active_dates"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    ).persist()  # one row per ticker, read for the rows and for the total
    total = per_name.agg(F.sum("records")).scalar()
    return per_name.withColumn("share", safe_ratio(F.col("records").cast("double"), total))


def late_quote_arrivals(spark: SparkSession, tables_dir: str, bucket: str = "hour") -> DataFrame:
    """Records dated before a newer date of the same ticker that had already arrived.

    The running "greatest date seen so far" per ticker is a prefix scan over
    arrival order, split by arrival ``bucket`` so a hot ticker is scanned by
    many tasks (see ``operators.scan``).
    """
    records = (
        load_quotes(spark, tables_dir, fields=("name", "date"))
        .select("topic", "partition", "offset", "timestamp", "name", "date")
        .where(F.col("name").isNotNull() & F.col("date").isNotNull())
    )
    # Re-landed copies are removed inside the scan, sharing its shuffle.
    scanned = prior_max(
        records,
        key="name",
        order=["timestamp", "partition", "offset"],
        value="date",
        bucket=F.date_trunc(bucket, F.col("timestamp")),
        out="prior_max_date",
        dedupe=True,
    )
    late = scanned.where(F.col("date") < F.col("prior_max_date"))
    return late.select(
        "partition",
        "offset",
        "name",
        "date",
        "prior_max_date",
        F.datediff("prior_max_date", "date").cast("int").alias("days_behind"),
    )


def dedupe_quote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quote observations with copy count, arrival span and first position."""
    records = load_quotes(spark, tables_dir, distinct=True).where(
        F.col("name").isNotNull()
        | F.col("description").isNotNull()
        | F.col("date").isNotNull()
        | F.col("value").isNotNull()
    )
    grouped = records.groupBy("name", "description", "date", "value").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.min(arrival()).alias("_first"),
    )
    return grouped.select(
        "name",
        "description",
        "date",
        "value",
        "records",
        "first_arrival",
        "last_arrival",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )
