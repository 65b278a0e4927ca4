"""Repeatable jobs: days replayed singly or at once, a repaired topic, warehouse loads, sorted records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from returnlens import schemas, upkeep
from returnlens.jobs import run_quote_producer, run_series_producer
from returnlens.operators.numbering import row_numbers
from returnlens.plans.backfill import daily_run_backfill
from returnlens.plans.equity import equity_portfolio_summary
from returnlens.plans.quality import failed_fetches, quarantine_bad_messages, topic_offset_audit
from returnlens.plans.recovery import missing_quotes
from returnlens.sinks.checked import OBSERVATIONS, QUARANTINE, read_checked
from returnlens.sinks.writers import read_run_log
from returnlens.sources import tables
from returnlens.sources.topics import quote_records, scan_topic
from tests.compare import normalized
from tests.conftest import tables_dir


def same(a, b):
    return normalized(map(tuple, a.collect())) == normalized(map(tuple, b.collect()))


def test_numbers_have_no_gaps(spark):
    rows = spark.range(0, 5000, 1, 9).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), (-F.col("id")).alias("o"))
    numbered = row_numbers(rows, "g", ["o"], "n").collect()
    for group in (None, 1, 2):
        found = sorted((r["n"], r["o"]) for r in numbered if r["g"] == group)
        assert [n for n, _ in found] == list(range(len(found))) and found == sorted(found, key=lambda r: r[1])


def test_published_topic_passes_its_audit(spark, scratch):
    source = tables_dir("odd")
    topic = tables.table_path(scratch, tables.QUOTE_MESSAGES)
    for run in ("monday", "tuesday"):
        run_quote_producer(spark, tables.table_path(source, tables.QUOTE_PAYLOADS), topic, partitions=3, run_id=run)
    spark.createDataFrame([], schemas.ENVELOPE).write.parquet(tables.table_path(scratch, tables.INDICATOR_MESSAGES))
    audit = topic_offset_audit(spark, scratch).collect()
    assert sum(r["records"] for r in audit) == scan_topic(spark, topic).count() > 0
    assert all(r["missing_offsets"] == r["relanded"] == r["min_offset"] == 0 for r in audit)


def test_unusable_responses_are_kept(spark, scratch):
    source = tables_dir("odd")
    runs = ((run_quote_producer, tables.QUOTE_PAYLOADS), (run_series_producer, tables.SERIES_PAYLOADS))
    numbers = [run(spark, tables.table_path(source, t), f"{scratch}/{t}", unusable=f"{scratch}/unusable") for run, t in runs * 2]
    kept = spark.read.parquet(f"{scratch}/unusable")
    assert kept.count() == sum(numbers[:2]) > 0
    assert same(kept.select("source", "fetch_id", "fetched_at", "reason"), failed_fetches(spark, source))


def test_backfill_equals_single_and_repeated_runs(spark, scratch):
    source = tables_dir("sf0.001")
    every = upkeep.run_daily_backfill(spark, source, f"{scratch}/all")
    assert same(every, daily_run_backfill(spark, source))
    days = sorted(r["run_date"] for r in every.collect())
    cuts = [days[:2], days[2:-1], days[-1:], days[1:3]]
    for part in cuts:
        figures = upkeep.run_daily_backfill(spark, source, f"{scratch}/parts", part)
        assert same(figures, every.where(F.col("run_date").isin(part)))
    for name in ("equity", "indicators"):
        assert same(spark.read.parquet(f"{scratch}/all/{name}"), spark.read.parquet(f"{scratch}/parts/{name}"))
    topics = [scan_topic(spark, f"{scratch}/{run}/topics/{schemas.INDICATOR_TOPIC}") for run in ("all", "parts")]
    assert same(*[t.select("partition", "offset", "timestamp", F.col("value").cast("string")) for t in topics])
    assert read_run_log(spark, f"{scratch}/parts/run_log").count() == 7 * len(days)


def test_last_figures_are_those_of_the_daily_report(spark, scratch):
    source = tables_dir("odd")
    figures = upkeep.run_daily_backfill(spark, source, f"{scratch}/all").orderBy(F.desc("run_date")).first()
    scan_topic(spark, f"{scratch}/all/topics/{schemas.QUOTE_TOPIC}").write.parquet(tables.table_path(scratch, tables.QUOTE_MESSAGES))
    tables.read_table(spark, source, tables.EQUITY_BASELINE).write.parquet(tables.table_path(scratch, tables.EQUITY_BASELINE))
    summary = equity_portfolio_summary(spark, scratch).first()
    assert normalized([(figures["holdings"], figures["gain"])]) == normalized([(summary["holdings"], summary["gain"])])


def test_recovered_quotes_are_published_once(spark, scratch):
    source = tables_dir("odd")
    topic = tables.table_path(source, tables.QUOTE_MESSAGES)
    number = upkeep.run_quote_recovery(spark, source, topic, f"{scratch}/recovered")
    assert number > 0 and upkeep.run_quote_recovery(spark, source, topic, f"{scratch}/recovered") == 0
    recovered = scan_topic(spark, f"{scratch}/recovered")
    both = scan_topic(spark, topic).unionByName(recovered)
    assert recovered.count() == number
    assert missing_quotes(tables.read_table(spark, source, tables.QUOTE_PAYLOADS), quote_records(both)).count() == 0
    assert recovered.agg(F.min("offset")).first()[0] > scan_topic(spark, topic).where("partition = 0").agg(F.max("offset")).first()[0]


def test_warehouse_loads_change_only_what_differs(spark, scratch):
    source = tables_dir("sf0.001")
    for table in (tables.QUOTE_MESSAGES, tables.INDICATOR_MESSAGES):
        tables.read_table(spark, source, table).write.parquet(tables.table_path(scratch, table))
    versions, months = upkeep.run_warehouse_load(spark, scratch, f"{scratch}/dw")
    assert versions == 2 and months > 20
    assert upkeep.run_warehouse_load(spark, scratch, f"{scratch}/dw") == (0, 0)
    # A made-up late correction of one price.
    late = quote_records(tables.read_table(spark, scratch, tables.QUOTE_MESSAGES)).where("value > 0 AND date IS NOT NULL AND name IS NOT NULL").first()
    value = f'{{"name": "{late["name"]}", "date": "{late["date"]}", "value": 123456.5}}'.encode()
    row = (b"k", value, schemas.QUOTE_TOPIC, 0, 10**9, dt.datetime(2030, 1, 1), 1)
    spark.createDataFrame([row], schemas.ENVELOPE).write.mode("append").parquet(tables.table_path(scratch, tables.QUOTE_MESSAGES))
    assert upkeep.run_warehouse_load(spark, scratch, f"{scratch}/dw")[1] == 1
    facts, issuers = spark.read.parquet(f"{scratch}/dw/facts"), spark.read.parquet(f"{scratch}/dw/issuers")
    assert facts.where("value = 123456.5").count() == 1
    keys = ["topic", "name", "version"]
    assert issuers.select(*keys).distinct().count() == issuers.count()
    assert facts.join(issuers, keys).count() == facts.count() == facts.select("topic", "name", "date").distinct().count()


def test_every_record_is_observed_or_quarantined(spark, scratch):
    source = tables_dir("odd")
    for _ in range(2):
        upkeep.run_record_checks(spark, source, f"{scratch}/checked")
    passed, failed = (read_checked(spark, f"{scratch}/checked", o) for o in (OBSERVATIONS, QUARANTINE))
    assert same(failed, quarantine_bad_messages(spark, source)) and failed.count() > 0
    audit = topic_offset_audit(spark, source)
    assert passed.count() + failed.count() == audit.agg(F.sum("records")).first()[0]
    assert passed.where("name IS NULL OR date IS NULL OR value IS NULL").count() == 0
