"""Daily jobs and sinks: write-once baselines, dynamic overwrite, run log, CSV layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.jobs import run_equity_job, run_indicator_job
from returnlens.sinks.writers import init_baseline, read_run_log, write_csv, write_parquet
from returnlens.sources.tables import scan_baseline, table_path
from tests.conftest import tables_dir


def test_equity_job_twice_keeps_baseline(spark, scratch):
    folder = tables_dir("sf0.01")
    source = table_path(folder, "quote_messages")
    first_run = dt.datetime(2023, 1, 4, tzinfo=dt.timezone.utc)
    report = run_equity_job(spark, source, scratch, run_id="r1", run_at=first_run)
    baseline_before = sorted(scan_baseline(spark, f"{scratch}/baseline").collect(), key=str)
    assert len(baseline_before) == 10
    run_equity_job(spark, source, scratch, run_id="r2", run_at=dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert sorted(scan_baseline(spark, f"{scratch}/baseline").collect(), key=str) == baseline_before
    written = spark.read.schema(schemas.EQUITY_REPORT).parquet(f"{scratch}/parquet")
    assert written.count() == report.count()
    log = read_run_log(spark, f"{scratch}/run_log")
    assert sorted(r["run_id"] for r in log.select("run_id").distinct().collect()) == ["r1", "r2"]
    assert log.where(F.col("run_id") == "r1").count() == 3
    # Rerunning r2 replaces its rows instead of adding a second copy.
    run_equity_job(spark, source, scratch, run_id="r2", run_at=dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert read_run_log(spark, f"{scratch}/run_log").where(F.col("run_id") == "r2").count() == 3


def test_indicator_job_writes_two_level_partitions(spark, scratch):
    folder = tables_dir("sf0.01")
    source = table_path(folder, "indicator_messages")
    run_indicator_job(spark, source, scratch, run_id="r1", run_at=dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc))
    names = sorted(os.listdir(f"{scratch}/parquet"))
    assert any(n.startswith("name=usd") for n in names)
    usd = os.listdir(f"{scratch}/parquet/name=usd")
    assert all(n.startswith("formatted_date=") for n in usd if not n.startswith("."))
    log = read_run_log(spark, f"{scratch}/run_log").collect()
    assert sorted(r["metric"] for r in log) == ["plazo_fijo", "usd"]


def test_dynamic_overwrite_keeps_other_days(spark, scratch):
    def day(d, v):
        return spark.createDataFrame([(d, v)], "formatted_date string, v double")

    write_parquet(day("20240101", 1.0), scratch, by=["formatted_date"])
    write_parquet(day("20240102", 2.0), scratch, by=["formatted_date"])
    write_parquet(day("20240102", 3.0), scratch, by=["formatted_date"])
    rows = sorted(tuple(r) for r in spark.read.schema("v double, formatted_date string").parquet(scratch).collect())
    assert rows == [(1.0, "20240101"), (3.0, "20240102")]
    write_parquet(day("20240102", 4.0), scratch, by=["formatted_date"], overwrite="static")
    rows = [tuple(r) for r in spark.read.schema("v double, formatted_date string").parquet(scratch).collect()]
    assert rows == [(4.0, "20240102")]


def test_baseline_written_once_and_retried_after_failure(spark, scratch):
    path = f"{scratch}/baseline"
    os.makedirs(path)  # an interrupted write: folder without _SUCCESS
    first = spark.createDataFrame([("Alfa", "2024-01-01", 1.0, "A")], schemas.EQUITY_BASELINE)
    assert init_baseline(first, path) is True
    second = spark.createDataFrame([("Beta", "2024-02-01", 2.0, "B")], schemas.EQUITY_BASELINE)
    assert init_baseline(second, path) is False
    assert [r["name"] for r in scan_baseline(spark, path).collect()] == ["A"]


def test_csv_round_trip_with_quotes(spark, scratch):
    # Made-up issuer name with a comma, quotes and accents.
    text = 'Compañía "Río", S.A.'
    df = spark.createDataFrame([(text, 1.5, "20240209")], "description string, v double, formatted_date string")
    write_csv(df, scratch, by=["formatted_date"])
    back = spark.read.schema("description string, v double").option("header", "false").csv(f"{scratch}/formatted_date=20240209")
    assert back.first()["description"] == text


def test_run_log_lines_use_two_decimals(spark):
    from returnlens.sinks.writers import run_log_rows

    summary = spark.createDataFrame([(20.8122689, 2.675, None)], "total_return_pct double, mean_return_pct double, gain double")
    rows = {r["metric"]: r for r in run_log_rows(summary, "equity", "r1", dt.datetime(2024, 2, 9, 18, 0)).collect()}
    assert rows["total_return_pct"]["line"] == "equity total_return_pct: 20.81"
    assert rows["mean_return_pct"]["line"] == "equity mean_return_pct: 2.68"
    assert rows["gain"]["line"] == "equity gain: NULL" and rows["gain"]["value"] is None
    assert {r["run_id"] for r in rows.values()} == {"r1"}


def test_kafka_source_needs_the_connector(spark):
    import pytest

    from returnlens.sources.topics import kafka_options, scan_topic

    with pytest.raises(Exception) as failure:
        scan_topic(spark, kafka_options("localhost:9", "empresas")).schema
    assert "kafka" in str(failure.value).lower()
