"""Producers: landed responses become topic messages that parse back unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from returnlens.jobs import run_issuer_republish, run_quote_producer, run_series_producer
from returnlens.plans.ingest import quote_payload_ingest, republish_quotes_by_issuer, series_payload_ingest
from returnlens.sources.tables import table_path
from returnlens.sources.topics import indicator_records, quote_records, scan_topic
from tests.conftest import tables_dir


def test_quote_messages_round_trip(spark, scratch):
    folder = tables_dir("odd")
    failed = run_quote_producer(spark, table_path(folder, "quote_payloads"), f"{scratch}/topic")
    envelope = scan_topic(spark, f"{scratch}/topic")
    assert {r["topic"] for r in envelope.select("topic").distinct().collect()} == {"empresas"}
    assert {bytes(r["key"]) for r in envelope.select("key").distinct().collect()} == {b"acciones_arg"}
    got = quote_records(envelope).select("name", "date", "value", "description")
    want = quote_payload_ingest(spark, folder).select("name", "date", "value", "description")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    # Offsets follow fetch and list order within the single partition.
    ordered = [r["name"] for r in quote_records(envelope).orderBy("offset").select("name").collect()]
    expected = [r["name"] for r in quote_payload_ingest(spark, folder).orderBy("fetch_id", "pos").collect()]
    assert ordered == expected
    assert failed >= 0


def test_series_messages_keyed_by_name(spark, scratch):
    folder = tables_dir("odd")
    run_series_producer(spark, table_path(folder, "series_payloads"), f"{scratch}/topic", partitions=4)
    envelope = scan_topic(spark, f"{scratch}/topic")
    keys = envelope.select(F.col("key").cast("string").alias("k"), "partition").distinct()
    assert keys.groupBy("k").count().where("count > 1").count() == 0
    got = indicator_records(envelope).select("name", "date", "value")
    want = series_payload_ingest(spark, folder).select("name", "date", "value")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_republish_keeps_order_per_issuer(spark, scratch):
    folder = tables_dir("odd")
    run_issuer_republish(spark, folder, f"{scratch}/topic", partitions=4)
    envelope = scan_topic(spark, f"{scratch}/topic")
    parsed = quote_records(envelope).withColumn("k", F.col("description"))
    want = republish_quotes_by_issuer(spark, folder)
    assert parsed.count() == want.count()
    # Within a key, topic offsets follow seq.
    got_order = {}
    for r in parsed.orderBy("partition", "offset").select("k", "name", "date", "value").collect():
        got_order.setdefault(r["k"], []).append((r["name"], r["date"], r["value"]))
    want_order = {}
    for r in want.orderBy("message_key", "seq").collect():
        want_order.setdefault(r["message_key"], []).append((r["name"], r["date"], r["value"]))
    assert got_order == want_order
