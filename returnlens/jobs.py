"""Daily batch jobs: read a topic, report against the baseline, write and log.

Command line::

    python -m returnlens.jobs equity --tables DIR --out DIR [--run-id ID]
    python -m returnlens.jobs indicator --tables DIR --out DIR [--run-id ID]
    python -m returnlens.jobs history --tables DIR --out DIR [--date YYYY-MM-DD]...
    python -m returnlens.jobs publish-quotes --tables DIR --out DIR [--run-id ID]
    python -m returnlens.jobs publish-series --tables DIR --out DIR [--run-id ID]
    python -m returnlens.jobs republish --tables DIR --out DIR [--run-id ID]
    python -m returnlens.jobs backfill --tables DIR --out DIR [--date YYYY-MM-DD]...
    python -m returnlens.jobs recover --tables DIR --out DIR [--run-id ID]
    python -m returnlens.jobs warehouse --tables DIR --out DIR
    python -m returnlens.jobs check --tables DIR --out DIR

``--tables`` holds the landed tables. For the two reports ``--out`` receives
``baseline/``, ``parquet/``, ``csv/`` and ``run_log/``; the first run freezes the
baseline and later runs reuse it. For the publishing jobs it is the topic's folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.functions.dates import utc_day
from returnlens.operators.latest import latest_by_issuer, latest_by_series
from returnlens.plans.equity import DEFAULT_CAPITAL, baseline_snapshot, equity_report, portfolio_summary
from returnlens.plans.indicator import DEFAULT_SUMMARY_SERIES, indicator_report, series_summary
from returnlens.sinks.writers import append_run_log, init_baseline, run_log_rows, write_csv, write_parquet
from returnlens.sources import tables
from returnlens.sources.tables import scan_baseline
from returnlens.sources.topics import indicator_records, quote_records, scan_topic


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def run_equity_job(
    spark: SparkSession,
    source: str | dict[str, str],
    out_dir: str,
    run_id: str | None = None,
    run_at: dt.datetime | None = None,
    baseline_as_of: dt.datetime | None = None,
    convention: str = "standard",
    capital: float = DEFAULT_CAPITAL,
    slots: int | None = None,
) -> DataFrame:
    """The daily equity job. Returns the report rows it wrote."""
    run_at = run_at or _now()
    run_id = run_id or run_at.strftime("%Y%m%dT%H%M%S")
    records = quote_records(scan_topic(spark, source))
    baseline_path = f"{out_dir}/baseline"
    init_baseline(baseline_snapshot(records, baseline_as_of or run_at), baseline_path)
    baseline = scan_baseline(spark, baseline_path, "equity")
    # One computation feeds every sink and the summary.
    report = equity_report(latest_by_issuer(records), baseline, convention).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet(report, f"{out_dir}/parquet", by=["formatted_date"])
    write_csv(report, f"{out_dir}/csv", by=["formatted_date"])
    summary = portfolio_summary(report, capital, slots).select("total_return_pct", "mean_return_pct", "gain")
    append_run_log(run_log_rows(summary, "equity", run_id, run_at), f"{out_dir}/run_log")
    return report


def run_indicator_job(
    spark: SparkSession,
    source: str | dict[str, str],
    out_dir: str,
    run_id: str | None = None,
    run_at: dt.datetime | None = None,
    baseline_as_of: dt.datetime | None = None,
    convention: str = "standard",
    names: Sequence[str] = DEFAULT_SUMMARY_SERIES,
) -> DataFrame:
    """The daily indicator job. Returns the report rows it wrote."""
    run_at = run_at or _now()
    run_id = run_id or run_at.strftime("%Y%m%dT%H%M%S")
    records = indicator_records(scan_topic(spark, source), with_key=True)
    baseline_path = f"{out_dir}/baseline"
    as_of = F.lit(baseline_as_of or run_at).cast("timestamp")
    first = records.where(F.col("timestamp") < as_of).groupBy("name").agg(
        F.max("date").alias("max_date"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.struct("timestamp", "partition", "offset"))).alias("last_value"),
        F.max_by("key", F.when(F.col("key").isNotNull(), F.struct("timestamp", "partition", "offset"))).alias("key"),
    ).select("name", F.date_format("max_date", "yyyy-MM-dd").alias("max_date"), "last_value", "key")
    init_baseline(first, baseline_path)
    baseline = scan_baseline(spark, baseline_path, "indicator")
    report = indicator_report(latest_by_series(records), baseline, convention).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet(report, f"{out_dir}/parquet", by=["name", "formatted_date"])
    write_csv(report, f"{out_dir}/csv", by=["name", "formatted_date"])
    totals = series_summary(report, names)
    summary = totals.groupBy().pivot("name", list(names)).agg(F.first("total_return_pct"))
    append_run_log(run_log_rows(summary, "indicator", run_id, run_at), f"{out_dir}/run_log")
    return report


def run_report_history_job(spark: SparkSession, tables_dir: str, out_dir: str, run_dates=None) -> DataFrame:
    """Write the equity report history keyed by run date.

    The table is partitioned by ``run_date`` with dynamic overwrite: rerunning
    some dates replaces only those dates' rows, and other dates stay. A date
    without rows gets one of NULLs, which replaces what an earlier run left there
    and which ``read_report_history`` leaves out.
    """
    from returnlens.plans.equity import load_equity_baseline, load_quotes, report_history
    from returnlens.upkeep import write_by_run_date

    history = report_history(load_quotes(spark, tables_dir), load_equity_baseline(spark, tables_dir), run_dates)
    write_by_run_date(history, out_dir, run_dates)
    return history


def read_report_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report rows that ``run_report_history_job`` has written so far."""
    return spark.read.parquet(out_dir).where(F.col("name").isNotNull())


def keep_unusable(landed: DataFrame, kind: str, path: str | None) -> int:
    """Count the responses that give no messages; with a ``path``, keep them there with their reason.

    The table is partitioned by the day of the fetch, so a repeated run replaces its rows.
    """
    from returnlens.plans.quality import payload_check

    unusable = payload_check(landed, kind).where(F.col("reason").isNotNull())
    if path is None:
        return unusable.count()
    unusable = unusable.withColumns({"source": F.lit(kind), "day": utc_day(F.col("fetched_at"))}).persist()
    write_parquet(unusable, path, by=["source", "day"])
    number = unusable.count()
    unusable.unpersist()
    return number


def run_quote_producer(
    spark: SparkSession, payloads: str, sink: str | dict[str, str], partitions: int = 1, run_id: str | None = None, unusable: str | None = None
) -> int:
    """Publish one message per listed quote item to topic ``empresas``; return the unusable response count.

    Unusable responses are kept in the folder ``unusable``, if it is given.

    Every message carries the key ``acciones_arg``, so all quotes share one
    topic partition, in fetch and list order.
    """
    from returnlens.plans.ingest import quote_messages_from_payloads
    from returnlens.sinks.topics import publish_topic

    landed = spark.read.schema(schemas.PAYLOADS).parquet(payloads)
    rows = quote_messages_from_payloads(landed).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    publish_topic(
        rows,
        fields=["key", "name", "date", "value", "description"],
        key=F.lit("acciones_arg"),
        topic="empresas",
        order=["fetch_id", "pos"],
        partitions=partitions,
        sink=sink,
        run_id=run_id,
    )
    return keep_unusable(landed, "quotes", unusable)


def run_series_producer(
    spark: SparkSession, payloads: str, sink: str | dict[str, str], partitions: int = 1, run_id: str | None = None, unusable: str | None = None
) -> int:
    """Publish the last 30 points of each series response to ``datos_fijos``, keyed by series name.

    Returns and keeps unusable responses as ``run_quote_producer`` does.
    """
    from returnlens.plans.ingest import series_messages_from_payloads
    from returnlens.sinks.topics import publish_topic

    landed = spark.read.schema(schemas.PAYLOADS).parquet(payloads)
    rows = series_messages_from_payloads(landed).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    publish_topic(
        rows,
        fields=["name", "date", "value"],
        key=F.col("name"),
        topic="datos_fijos",
        order=["name", "fetch_id", "pos"],
        partitions=partitions,
        sink=sink,
        run_id=run_id,
    )
    return keep_unusable(landed, "series", unusable)


def run_issuer_republish(spark: SparkSession, tables_dir: str, sink: str | dict[str, str], partitions: int = 8, run_id: str | None = None) -> None:
    """Republish parsed quotes keyed by issuer description, in arrival order per key."""
    from returnlens.plans.ingest import republish_by_issuer
    from returnlens.sinks.topics import publish_topic

    rows = republish_by_issuer(tables.read_table(spark, tables_dir, tables.QUOTE_MESSAGES)).withColumn(
        "date", F.date_format("date", "yyyy-MM-dd")
    )
    publish_topic(
        rows,
        fields=["name", "date", "value", "description"],
        key=F.col("message_key"),
        topic="empresas_por_emisor",
        order=["seq"],
        partitions=partitions,
        sink=sink,
        run_id=run_id,
    )


def main(argv: Sequence[str] | None = None) -> None:
    from returnlens import upkeep
    from returnlens.session import build_session

    parser = argparse.ArgumentParser(prog="returnlens.jobs")
    parser.add_argument("job", choices=["equity", "indicator", "history", "publish-quotes", "publish-series", "republish", "backfill", "recover", "warehouse", "check", "compact"])
    parser.add_argument("--tables", required=True, help="folder with the landed tables")
    parser.add_argument("--out", required=True, help="folder for results or for the published topic")
    parser.add_argument("--run-id", default=None, help="name of the run; repeat it to retry a run")
    parser.add_argument("--convention", default="standard", help="sign and base of returns (equity, indicator)")
    parser.add_argument("--date", action="append", help="run date of the history or backfill, repeatable; all by default")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"returnlens-{args.job}")
    run_id = args.run_id or uuid.uuid4().hex[:12]
    if args.job in ("equity", "indicator"):
        table = tables.QUOTE_MESSAGES if args.job == "equity" else tables.INDICATOR_MESSAGES
        run = run_equity_job if args.job == "equity" else run_indicator_job
        source = tables.table_path(args.tables, table)
        run(spark, source, args.out, run_id=run_id, convention=args.convention).show(truncate=False)
    elif args.job == "history":
        run_report_history_job(spark, args.tables, args.out, args.date)
    elif args.job == "publish-quotes":
        run_quote_producer(spark, tables.table_path(args.tables, tables.QUOTE_PAYLOADS), args.out, run_id=run_id)
    elif args.job == "publish-series":
        run_series_producer(spark, tables.table_path(args.tables, tables.SERIES_PAYLOADS), args.out, run_id=run_id)
    elif args.job == "backfill":
        dates = [dt.date.fromisoformat(d) for d in args.date] if args.date else None
        upkeep.run_daily_backfill(spark, args.tables, args.out, dates).orderBy("run_date").show(truncate=False)
    elif args.job == "recover":
        upkeep.run_quote_recovery(spark, args.tables, tables.table_path(args.tables, tables.QUOTE_MESSAGES), args.out, run_id)
    elif args.job == "warehouse":
        upkeep.run_warehouse_load(spark, args.tables, args.out)
    elif args.job == "check":
        upkeep.run_record_checks(spark, args.tables, args.out)
    elif args.job == "compact":
        print(upkeep.run_compaction(spark, args.tables, args.out))
    else:
        run_issuer_republish(spark, args.tables, args.out, run_id=run_id)


if __name__ == "__main__":
    main()
