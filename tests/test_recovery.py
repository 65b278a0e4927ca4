"""Repeated and retried runs, tables in several files, and rows that must not get lost."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.functions.json_fields import iso_date, parse_document
from returnlens.jobs import read_report_history, run_quote_producer, run_report_history_job
from returnlens.plans.equity import equity_returns_report
from returnlens.plans.indicator import indicator_daily_returns
from returnlens.plans.market import daily_close_prices
from returnlens.plans.quality import topic_offset_audit
from returnlens.sources import payloads, tables
from returnlens.sources.topics import quote_records, scan_topic
from returnlens.streaming import jobs as streaming
from tests.conftest import tables_dir


def landed(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(tables.table_path(folder, name))


def quotes(*records):
    """Made-up share quotes: ``(offset, name, date, price, issuer)``."""
    start = dt.datetime(2024, 1, 1, 12)
    return [
        (b"k", f'{{"name":"{n}","date":"{d}","value":{v},"description":"{i}"}}'.encode(), "empresas", 0, o, start + dt.timedelta(minutes=o), 1)
        for o, n, d, v, i in records
    ]


@pytest.mark.parametrize("name", ["stream_daily_close", "quote_stream_ingest", "stream_message_quarantine"])
def test_streams_read_tables_in_several_files(spark, scratch, name):
    folder = tables_dir("sf0.001")
    for table in (tables.QUOTE_MESSAGES, tables.INDICATOR_MESSAGES):
        tables.read_table(spark, folder, table).repartition(4).write.parquet(tables.table_path(scratch, table))
    run = getattr(streaming, name)
    single, several = run(spark, folder), run(spark, scratch)
    assert several.count() == single.count() > 0
    assert several.exceptAll(single).count() == 0


def test_stream_keeps_every_baseline_row_of_a_ticker(spark, scratch):
    landed(spark, scratch, tables.QUOTE_MESSAGES, quotes((1, "A", "2024-01-02", 5.0, "Alfa"), (2, "A", "2024-01-03", 6.0, "Alfa New")), schemas.ENVELOPE)
    base = [("Alfa", "2023-01-02", 1.0, "A"), ("Alfa New", "2023-01-02", 2.0, "A")]
    landed(spark, scratch, tables.EQUITY_BASELINE, base, schemas.EQUITY_BASELINE)
    batch, stream = equity_returns_report(spark, scratch), streaming.stream_equity_returns(spark, scratch)
    assert batch.count() == stream.count() == 4
    assert stream.select(*batch.columns).exceptAll(batch).count() == 0


def test_runs_continue_offsets_and_retries_replace(spark, scratch):
    source = tables.table_path(tables_dir("sf0.001"), tables.QUOTE_PAYLOADS)
    for run_id in ("monday", "tuesday", "tuesday"):
        run_quote_producer(spark, source, f"{scratch}/{tables.QUOTE_MESSAGES}.parquet", run_id=run_id)
    topic = scan_topic(spark, f"{scratch}/{tables.QUOTE_MESSAGES}.parquet")
    assert topic.columns == schemas.ENVELOPE.fieldNames()
    each = payloads.scan_quote_payloads(spark, source).count()
    assert topic.select("partition", "offset").distinct().count() == topic.count() == 2 * each
    closes = streaming.stream_daily_close(spark, scratch)
    want = quote_records(topic).where("name IS NOT NULL AND date IS NOT NULL").count()
    assert closes.agg(F.sum("records")).first()[0] == want
    assert daily_close_prices(spark, scratch).count() == closes.count()


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a": 1}', True), (' [1, {"b": "]"}] \n', True), ("null", True), ("7", True), ('"x"', True),
        ('{"a": 1} {"b": 1}', False), ('{"a": 1}}', False), ('{"a": 1}],[2', False), ('{"a": 1}],"b":[2', False),
        ('{"a": 1}, {"b": 2}', False), ('1,"b":2', False), ("401 Unauthorized", False), ("1 2", False), ("true x", False),
        ("", False), (" ", False), ('{"a": ', False), (None, False),
    ],
)
def test_only_one_whole_json_value_is_parsed(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_document(F.col("t")).isNotNull().alias("ok")).first()
    assert row["ok"] is valid


def test_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "t string").select(iso_date(F.col("t"))).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 1, 2), None]


def test_bodies_too_large_to_parse_whole_keep_their_items(spark, monkeypatch):
    folder = tables_dir("odd")
    small = payloads.scan_quote_payloads(spark, tables.table_path(folder, tables.QUOTE_PAYLOADS))
    series = payloads.scan_series_payloads(spark, tables.table_path(folder, tables.SERIES_PAYLOADS))
    before = [df.collect() for df in (small, series)]
    # Whole bodies don't parse any more, as if all were above the limit.
    monkeypatch.setattr("returnlens.functions.json_fields.LARGE_TEXT_BYTES", 200)
    for module in ("returnlens.sources.payloads", "returnlens.plans.quality"):
        monkeypatch.setattr(f"{module}.parse_document", lambda text: F.when(F.octet_length(text) <= 200, parse_document(text)))
    large = payloads.scan_quote_payloads(spark, tables.table_path(folder, tables.QUOTE_PAYLOADS))
    assert sorted(map(str, large.collect())) == sorted(map(str, before[0])) and before[0]
    large = payloads.scan_series_payloads(spark, tables.table_path(folder, tables.SERIES_PAYLOADS))
    assert sorted(map(str, large.collect())) == sorted(map(str, before[1]))


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"titulos": [{"simbolo": "A", "ultimoPrecio": 1}]}', None), ('{"titulos": [{"simbolo": "A"}]} trailing', "not_json"),
        ('{"titulos": [{"simbolo": "A"}]}]', "not_json"), ('{"titulos": [{"simbolo": "A"}, {"simb', "not_json"),
        ("{'titulos': []}", "not_json"), ('{"titulos": 3}', "wrong_shape"), ('{"other": []}', "wrong_shape"), ("[]", "wrong_shape"),
    ],
)
def test_a_body_gets_the_same_verdict_at_any_size(spark, monkeypatch, body, reason):
    from returnlens.plans import quality

    row = spark.createDataFrame([(1, "u", dt.datetime(2024, 1, 1), body)], schemas.PAYLOADS)
    assert quality.payload_check(row, "quotes").first()["reason"] == reason
    items = payloads.quote_items(row).count()
    # As if the body were too large to parse whole.
    monkeypatch.setattr("returnlens.functions.json_fields.LARGE_TEXT_BYTES", 1)
    for module in ("returnlens.sources.payloads", "returnlens.plans.quality"):
        monkeypatch.setattr(f"{module}.parse_document", lambda text: F.try_parse_json(F.when(F.lit(False), text)))
    assert quality.payload_check(row, "quotes").first()["reason"] == reason
    assert payloads.quote_items(row).count() == items == (reason is None)


def test_baseline_series_without_a_name_keeps_its_days(spark, scratch):
    folder = tables_dir("sf0.001")
    tables.read_table(spark, folder, tables.INDICATOR_MESSAGES).write.parquet(tables.table_path(scratch, tables.INDICATOR_MESSAGES))
    landed(spark, scratch, tables.INDICATOR_BASELINE, [("usd", "2023-01-03", 1.0, None), (None, "2023-01-03", 2.0, None)], schemas.INDICATOR_BASELINE)
    rows = indicator_daily_returns(spark, scratch, "2024-01-01", "2024-01-10")
    assert rows.count() == 20 and rows.where("name IS NULL AND level IS NULL").count() == 10


def test_null_in_another_column_is_a_conflict(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    rows = [(b"x", None, "empresas", 0, 1, at, 1), (None, b"x", "empresas", 0, 1, at, 1)]
    landed(spark, scratch, tables.QUOTE_MESSAGES, rows, schemas.ENVELOPE)
    landed(spark, scratch, tables.INDICATOR_MESSAGES, [], schemas.ENVELOPE)
    assert topic_offset_audit(spark, scratch).first()["conflicting"] == 1


def test_history_date_without_rows_replaces_earlier_ones(spark, scratch):
    landed(spark, scratch, tables.EQUITY_BASELINE, [("Alfa", "2023-01-02", 1.0, "A")], schemas.EQUITY_BASELINE)
    dates, out = ["2024-01-01", "2024-01-05"], f"{scratch}/history"
    for ticker, left in (("A", 2), ("B", 0)):
        landed(spark, scratch, tables.QUOTE_MESSAGES, quotes((1, ticker, "2024-01-01", 5.0, "Alfa")), schemas.ENVELOPE)
        spark.catalog.clearCache()
        run_report_history_job(spark, scratch, out, dates)
        assert read_report_history(spark, out).count() == left
