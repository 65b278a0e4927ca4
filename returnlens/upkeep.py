"""Jobs around the daily reports: replaying days, repairing a topic, loading the warehouse.

Every job can be repeated: what it has published or written stays as it is, and what
is missing or has changed is made up for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.functions.dates import month_start, utc_day
from returnlens.operators.history import run_date_array
from returnlens.plans import backfill, compact, warehouse
from returnlens.plans.equity import load_equity_baseline, report_history
from returnlens.plans.indicator import indicator_history, load_indicator_baseline
from returnlens.plans.ingest import QUOTE_RECORD_KEY
from returnlens.plans.recovery import missing_quotes
from returnlens.session import checkpointed
from returnlens.sinks.checked import write_checked
from returnlens.sinks.topics import RUN, publish_topic
from returnlens.sinks.warehouse import replace_changed
from returnlens.sinks.writers import append_run_log, numbered_folders, path_exists, run_log_rows, write_parquet
from returnlens.sources import tables
from returnlens.sources.topics import indicator_records, quote_records, scan_topic

QUOTE_KEY = "acciones_arg"
QUOTE_FIELDS = ("key", "name", "date", "value", "description")
SERIES_FIELDS = ("name", "date", "value")


def _published(spark: SparkSession, sink: str) -> DataFrame:
    """Records of a published topic, none if nothing was published yet."""
    return scan_topic(spark, sink) if path_exists(spark, sink) else spark.createDataFrame([], schemas.ENVELOPE)


def _publish_days(messages: DataFrame, fields: Sequence[str], key: Column, topic: str, sink: str, days: Sequence[dt.date]) -> None:
    """Publish the messages of those ``days`` that the topic doesn't hold yet, one run for each day."""
    spark = messages.sparkSession
    done = set()
    if path_exists(spark, sink):
        # One row for each day published so far.
        done = {r[0] for r in spark.read.schema(f"{RUN} string").parquet(sink).select(RUN).distinct().collect()}
    fresh = [d for d in days if str(d) not in done]
    if not fresh:
        return
    day = utc_day(F.col("timestamp"))
    publish_topic(
        messages.where(day.isin(fresh)).withColumn("date", F.date_format("date", "yyyy-MM-dd")),
        fields=fields,
        key=key,
        topic=topic,
        order=["timestamp", "partition", "offset"],
        partitions=1,
        sink=sink,
        runs=day.cast("string"),
        arrived=F.col("timestamp"),
    )


def write_by_run_date(history: DataFrame, path: str, run_dates: Sequence | None) -> None:
    """Write report rows partitioned by ``run_date``; other dates stay.

    A date without rows gets one of NULLs, which replaces what an earlier run left there.
    """
    dates = history.sparkSession.range(1).select(F.explode(run_date_array(run_dates)).alias("run_date")).distinct()
    # The written rows start from the dates, so that each has at least one.
    write_parquet(dates.join(history, "run_date", "left").select(*history.columns), path, by=["run_date"])


def run_daily_backfill(spark: SparkSession, tables_dir: str, out_dir: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Catch up on the daily runs of ``run_dates``, by default all with landed responses.

    Publishes each day's responses to ``out_dir/topics``, writes both reports of each run
    date to ``equity`` and ``indicators`` and its figures to ``run_log``. Returns the
    figures. Days can be run singly, in date order, or all at once.
    """
    landed = [tables.read_table(spark, tables_dir, t) for t in (tables.QUOTE_PAYLOADS, tables.SERIES_PAYLOADS)]
    days = sorted(run_dates) if run_dates is not None else backfill.fetch_dates(*landed)
    sinks = [f"{out_dir}/topics/{t}" for t in (schemas.QUOTE_TOPIC, schemas.INDICATOR_TOPIC)]
    _publish_days(backfill.arriving_quotes(landed[0]), QUOTE_FIELDS, F.lit(QUOTE_KEY), schemas.QUOTE_TOPIC, sinks[0], days)
    _publish_days(backfill.arriving_points(landed[1]), SERIES_FIELDS, F.col("name"), schemas.INDICATOR_TOPIC, sinks[1], days)
    quotes, points = quote_records(_published(spark, sinks[0])), indicator_records(_published(spark, sinks[1]))
    equity = checkpointed(report_history(quotes, load_equity_baseline(spark, tables_dir), days))
    indicators = checkpointed(indicator_history(points, load_indicator_baseline(spark, tables_dir), days))
    write_by_run_date(equity, f"{out_dir}/equity", days)
    write_by_run_date(indicators, f"{out_dir}/indicators", days)
    figures = checkpointed(backfill.run_figures(quotes, points, equity, indicators, days))
    day = F.col("run_date").cast("string")
    metrics = [c for c in figures.columns if c != "run_date"]
    append_run_log(run_log_rows(figures, "daily", day, F.col("run_date"), metrics), f"{out_dir}/run_log")
    return figures


def run_quote_recovery(spark: SparkSession, tables_dir: str, topic: str, sink: str, run_id: str | None = None) -> int:
    """Publish the quotes of landed responses that neither ``topic`` nor ``sink`` holds; return their number.

    ``sink`` is where recovered messages go, the topic's own folder or one beside it. Their
    offsets follow those of both. A second call finds nothing left to publish.
    """
    held = scan_topic(spark, topic).unionByName(_published(spark, sink))
    payloads = tables.read_table(spark, tables_dir, tables.QUOTE_PAYLOADS)
    lost = checkpointed(missing_quotes(payloads, quote_records(held, fields=SERIES_FIELDS)))
    number = lost.count()
    if number:
        publish_topic(
            lost.withColumn("key", F.lit(QUOTE_RECORD_KEY)).withColumn("date", F.date_format("date", "yyyy-MM-dd")),
            fields=QUOTE_FIELDS,
            key=F.lit(QUOTE_KEY),
            topic=schemas.QUOTE_TOPIC,
            order=["first_fetched_at", "name", "date", "value"],
            partitions=1,
            sink=sink,
            run_id=run_id,
            after=held,
        )
    return number


def run_warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[int, int]:
    """Load ``out_dir/issuers`` (versions of tickers and series) and ``out_dir/facts`` (values by date).

    Facts are partitioned by topic and month. Returns how many partitions of each table
    were written: none if nothing has changed since the last load.
    """
    facts = checkpointed(warehouse.warehouse_load(spark, tables_dir))
    versions = replace_changed(warehouse.dimension_rows(facts), f"{out_dir}/issuers", by=["topic"])
    by_month = facts.withColumn("month", month_start(F.col("date")))
    return versions, replace_changed(by_month, f"{out_dir}/facts", by=["topic", "month"])


def run_record_checks(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Sort the records of both topics into observations and quarantine (``sinks.checked``)."""
    envelopes = [tables.read_table(spark, tables_dir, t) for t in (tables.QUOTE_MESSAGES, tables.INDICATOR_MESSAGES)]
    write_checked(envelopes[0].unionByName(envelopes[1]), out_dir)


def run_compaction(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write both topics with only the records that the reports depend on; return the new folder.

    It also holds the baselines, so the reports take it in place of ``tables_dir``. Each
    run writes a folder of its own, and ``compacted_tables`` names the newest whole one: a
    failed run leaves the previous records in use. Older folders may be deleted.
    """
    number = max(numbered_folders(spark, out_dir), default=0) + 1
    folder = f"{out_dir}/version={number}"
    for table in (tables.EQUITY_BASELINE, tables.INDICATOR_BASELINE):
        tables.read_table(spark, tables_dir, table).write.parquet(tables.table_path(folder, table))
    quotes = tables.read_table(spark, tables_dir, tables.QUOTE_MESSAGES)
    points = tables.read_table(spark, tables_dir, tables.INDICATOR_MESSAGES)
    needed = {
        tables.QUOTE_MESSAGES: (quotes, compact.needed_records(quote_records(quotes), "description")),
        tables.INDICATOR_MESSAGES: (points, compact.needed_records(indicator_records(points), "name")),
    }
    for table, (envelope, records) in needed.items():
        kept = envelope.join(records, list(compact.RECORD), "left_semi").dropDuplicates(list(compact.RECORD))
        kept.write.parquet(tables.table_path(folder, table))
    return folder


def compacted_tables(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest whole run of ``run_compaction``, None if there is none."""
    # The last table that a run writes.
    whole = numbered_folders(spark, out_dir, f"{tables.INDICATOR_MESSAGES}.parquet/_SUCCESS")
    return f"{out_dir}/version={whole[-1]}" if whole else None
