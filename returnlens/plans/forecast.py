"""Next-trade-date close forecast per ticker, from its own drift and the dollar.

Model, fitted per ticker on its close-to-close percent changes:

    change_t = alpha + beta * usd_change_t + noise

``beta`` is the least-squares slope of the ticker's changes on same-date
dollar changes and ``alpha`` the intercept (both from one grouped aggregate of
sums, so fitting is a single shuffle-light pass). The change to expect is
``alpha + beta * usd_drift``, where ``usd_drift`` is the dollar's mean change over
its last ``usd_window`` changes. With fewer than ``min_pairs`` paired dates the
ticker's own mean change is used and ``beta`` is NULL.

Most of a price's past drift is noise, and carrying it on forecasts worse than
repeating the last close. An expected change therefore counts only as far as it
stands out: it is zero up to ``NOISE`` standard errors and shrunk beyond. For a
price without a clear trend the forecast is the last close.

Forecasts are for the first weekday after the newest date of the whole market.
Tickers without a quote in the ``ACTIVE_DAYS`` before that newest date, such as
delisted ones, are marked as not ``active``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.functions.dates import month_start
from returnlens.operators.closes import priced_closes, with_changes
from returnlens.operators.joins import computed_broadcast
from returnlens.plans.compare import USD
from returnlens.plans.equity import load_quotes
from returnlens.plans.indicator import load_indicators

MIN_PAIRS = 10
USD_WINDOW = 20
#: Standard errors of a mean change that count as noise.
NOISE = 3.0
ACTIVE_DAYS = 14


def next_weekday(day):
    """The first Monday-to-Friday date after ``day``."""
    dow = F.dayofweek(day)  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 6, F.date_add(day, 3)).when(dow == 7, F.date_add(day, 2)).otherwise(F.date_add(day, 1))


def usd_changes(indicators: DataFrame) -> DataFrame:
    """Percent change ``u`` of the dollar on each ``date`` that has one."""
    changes = with_changes(priced_closes(indicators.where(F.col("name") == USD)))
    return changes.select("date", F.col("change_pct").alias("u")).where(F.col("u").isNotNull())


def fit_figures() -> dict[str, Column]:
    """What the model learns from a ticker's changes (``change_pct``) and the dollar's (``u``), as aggregates."""
    both = F.col("change_pct").isNotNull() & F.col("u").isNotNull()
    x, y = F.when(both, F.col("u")), F.when(both, F.col("change_pct"))
    return {
        "n_pairs": F.count(F.when(both, 1)),
        "_cov": F.covar_samp(x, y),
        "_var": F.var_samp(x),
        "_mx": F.avg(x),
        "_my": F.avg(y),
        "mean_change_pct": F.avg("change_pct"),
        "_changes": F.count("change_pct"),
        "_spread": F.var_samp("change_pct"),
    }


def expected_change(usd_change: Column, min_pairs: int = MIN_PAIRS) -> tuple[Column, Column]:
    """The change to expect and the dollar's slope ``beta``, from ``fit_figures`` and the dollar's recent drift."""
    usable = (F.col("n_pairs") >= min_pairs) & (F.col("_var") > 0)
    beta = F.when(usable, F.col("_cov") / F.col("_var"))
    alpha = F.when(usable, F.col("_my") - beta * F.col("_mx"))
    usd_change = F.coalesce(usd_change, F.lit(0.0))
    trend = F.coalesce(alpha + beta * usd_change, F.col("mean_change_pct"))
    # Squared standard error of the fitted line at usd_change: the further from the mean, the less is known.
    away = F.when(usable, (usd_change - F.col("_mx")) ** 2 / ((F.col("n_pairs") - 1) * F.col("_var")))
    noise = NOISE**2 * F.col("_spread") * (1 / F.when(usable, F.col("n_pairs")).otherwise(F.col("_changes")) + F.coalesce(away, F.lit(0.0)))
    expected = F.when((F.col("_changes") >= min_pairs) & (trend * trend > noise), trend - noise / trend).otherwise(0.0)
    return expected, beta


def forecast_closes(quotes: DataFrame, indicators: DataFrame, min_pairs: int = MIN_PAIRS, usd_window: int = USD_WINDOW) -> DataFrame:
    changes = with_changes(priced_closes(quotes.where(F.col("name").isNotNull())))
    usd = usd_changes(indicators)
    drift = usd.orderBy(F.col("date").desc()).limit(usd_window).agg(F.avg("u").alias("usd_drift"))
    fit = changes.join(computed_broadcast(usd), on="date", how="left").groupBy("name").agg(
        *[figure.alias(name) for name, figure in fit_figures().items()],
        F.max_by("close", "date").alias("last_close"),
        F.max("date").alias("last_date"),
    )
    expected, beta = expected_change(drift.scalar(), min_pairs)
    newest = changes.agg(F.max("date")).scalar()
    return fit.select(
        "name",
        "last_date",
        "last_close",
        next_weekday(newest).alias("forecast_date"),
        (F.col("last_close") * (F.lit(1.0) + expected / 100.0)).alias("forecast_close"),
        expected.alias("expected_change_pct"),
        beta.alias("usd_beta"),
        "n_pairs",
        (F.datediff(newest, F.col("last_date")) <= ACTIVE_DAYS).alias("active"),
    )


def next_day_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each ticker's close on the market's next trade date."""
    quotes = load_quotes(spark, tables_dir, fields=("name", "date", "value"))
    return forecast_closes(quotes, load_indicators(spark, tables_dir))


def backtest(quotes: DataFrame, indicators: DataFrame, min_pairs: int = MIN_PAIRS, usd_window: int = USD_WINDOW) -> DataFrame:
    """Mean errors of the forecast and of repeating the last close, over all past closes by month.

    Every close above 0 that follows another one is forecast from what is dated
    before it. The model's figures run along each ticker's dates, so all forecasts come
    from one pass. Returns ``month, cases, last_close_error_pct, model_error_pct``.
    """
    closes = priced_closes(quotes.where(F.col("name").isNotNull())).where(F.col("close") > 0)
    usd = usd_changes(indicators)
    recent = Window.orderBy("date").rowsBetween(1 - usd_window, Window.currentRow)
    drifts = usd.select(F.date_add("date", 1).alias("date"), F.avg("u").over(recent).alias("drift"))
    # One row for each trade date or date after a dollar change: the calendar bounds this window.
    known = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = closes.select("date").distinct().join(usd, "date", "full").join(drifts, "date", "full")
    days = days.select("date", "u", F.last("drift", ignorenulls=True).over(known).alias("drift"))
    before = Window.partitionBy("name").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    running = with_changes(closes).join(computed_broadcast(days), "date", "left").select(
        "date", "close", "prev_close", "drift", *[figure.over(before).alias(name) for name, figure in fit_figures().items()]
    )
    expected, _ = expected_change(F.col("drift"), min_pairs)
    forecast = F.col("prev_close") * (1 + expected / 100)

    def error(guess: Column) -> Column:
        return F.avg(F.abs(guess - F.col("close")) / F.col("close") * 100)

    cases = running.where(F.col("prev_close").isNotNull())
    return cases.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count("*").alias("cases"), error(F.col("prev_close")).alias("last_close_error_pct"), error(forecast).alias("model_error_pct")
    )


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the next-day forecast was off on past dates, against repeating the last close."""
    return backtest(load_quotes(spark, tables_dir, fields=("name", "date", "value")), load_indicators(spark, tables_dir))
