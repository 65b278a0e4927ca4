"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from returnlens.plans.equity import equity_returns_report, load_equity_baseline
from returnlens.plans.market import daily_close_prices
from returnlens.plans.quality import quality_counts, quarantine
from returnlens.sinks.checked import OBSERVATIONS, QUARANTINE, read_checked
from returnlens.sources import tables
from returnlens.sources.topics import quote_records
from returnlens.streaming.jobs import (
    read_returns,
    start_daily_close,
    start_ingest,
    start_quality_counts,
    start_quarantine,
    start_returns,
)
from returnlens.streaming.operators import newest_per_key, run_available
from returnlens.streaming.sources import topic_stream
from tests.conftest import tables_dir

PARTS = 4


def land_in_parts(source: str, folder: str, parts: int = PARTS) -> list[str]:
    """Split a record file into ``parts`` files by offset, copies kept, in a staging folder."""
    table = pq.read_table(source)
    order = table.sort_by([("offset", "ascending")])
    size = -(-order.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(order.slice(i * size, size), name)
        names.append(name)
    return names


def run_in_two_stops(start, staged: list[str], landing: str):
    """Land the first half, run to completion, land the rest, run again on the same checkpoint."""
    os.makedirs(landing, exist_ok=True)
    half = len(staged) // 2
    for batch in (staged[:half], staged[half:]):
        for path in batch:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        run_available(start())


@pytest.fixture(scope="module")
def staged_quotes(tmp_path_factory):
    folder = tables_dir("odd")
    staging = str(tmp_path_factory.mktemp("staged"))
    return folder, land_in_parts(tables.table_path(folder, tables.QUOTE_MESSAGES), staging)


def test_ingest_exactly_once_across_restarts(spark, scratch, staged_quotes):
    folder, staged = staged_quotes
    landing = f"{scratch}/landing"

    def start():
        stream = topic_stream(spark, landing, max_files_per_trigger=1)
        return start_ingest(stream, f"{scratch}/table", f"{scratch}/ck")

    run_in_two_stops(start, staged, landing)
    # A third run over the same files adds nothing.
    run_available(start())
    got = spark.read.parquet(f"{scratch}/table")
    want = quote_records(tables.read_table(spark, folder, tables.QUOTE_MESSAGES), distinct=True)
    assert got.count() == want.count()
    assert got.select("partition", "seq").distinct().count() == got.count()
    keyed = got.select("partition", F.col("seq").alias("offset"), "name", "date", "value")
    assert keyed.exceptAll(want.select("partition", "offset", "name", "date", "value")).count() == 0


def test_returns_after_restart_equal_batch(spark, scratch, staged_quotes):
    folder, staged = staged_quotes
    landing = f"{scratch}/landing"
    baseline = load_equity_baseline(spark, folder)

    def start():
        return start_returns(topic_stream(spark, landing, max_files_per_trigger=1), baseline, "equity",
                             f"{scratch}/rows", f"{scratch}/ck")

    run_in_two_stops(start, staged, landing)
    got = read_returns(spark, f"{scratch}/rows", "equity")
    want = equity_returns_report(spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_daily_close_after_restart_equals_batch(spark, scratch, staged_quotes):
    folder, staged = staged_quotes
    landing = f"{scratch}/landing"

    def start():
        return start_daily_close(topic_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/rows", f"{scratch}/ck")

    run_in_two_stops(start, staged, landing)
    got = newest_per_key(spark, f"{scratch}/rows", ["name", "date"]).select("name", "date", "close", "records")
    want = daily_close_prices(spark, folder).select("name", "date", "close", "records")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_quarantine_and_counts_after_restart_equal_batch(spark, scratch, staged_quotes):
    folder, staged = staged_quotes
    landing = f"{scratch}/landing"

    def start_q():
        return start_quarantine(topic_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/q", f"{scratch}/ckq")

    def start_c():
        return start_quality_counts(topic_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/c", f"{scratch}/ckc")

    os.makedirs(landing, exist_ok=True)
    half = len(staged) // 2
    for batch in (staged[:half], staged[half:]):
        for path in batch:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        run_available(start_q())
        run_available(start_c())
    records = tables.read_table(spark, folder, tables.QUOTE_MESSAGES)
    got_q = read_checked(spark, f"{scratch}/q", QUARANTINE)
    want_q = quarantine(records)
    assert got_q.count() == want_q.count() and got_q.exceptAll(want_q).count() == 0
    passed = read_checked(spark, f"{scratch}/q", OBSERVATIONS).select("partition", "offset", "name", "date", "value")
    want_p = quote_records(records, distinct=True).select("partition", "offset", "name", "date", "value").dropna()
    assert passed.count() == want_p.count() and passed.exceptAll(want_p).count() == 0
    got_c = newest_per_key(spark, f"{scratch}/c", ["topic", "day"]).select(
        "topic", "day", "records", "null_values", "malformed", "incomplete"
    )
    want_c = quality_counts(records)
    assert got_c.count() == want_c.count() and got_c.exceptAll(want_c).count() == 0


def test_ingest_stops_on_reset_offsets(spark, scratch, staged_quotes):
    import pyarrow as pa

    from returnlens.streaming.operators import OffsetOrderError

    _, staged = staged_quotes
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def start():
        return start_ingest(topic_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/table", f"{scratch}/ck")

    os.link(staged[0], os.path.join(landing, "part-000.parquet"))
    run_available(start())
    # Made-up reset: the first offsets come back carrying records newer than any taken.
    first = pq.read_table(staged[0]).slice(0, 50)
    later = pa.compute.add(first.column("timestamp"), pa.scalar(3650 * 86400 * 10**6, pa.duration("us")))
    reset = first.set_column(first.schema.get_field_index("timestamp"), "timestamp", later.cast(first.schema.field("timestamp").type))
    reset = reset.set_column(
        reset.schema.get_field_index("value"), "value", pa.array([b'{"name": "X"}'] * reset.num_rows, pa.binary())
    )
    pq.write_table(reset, os.path.join(landing, "part-reset.parquet"))
    with pytest.raises(Exception) as failure:
        run_available(start())
    assert "reset" in str(failure.value) or isinstance(failure.value, OffsetOrderError)
