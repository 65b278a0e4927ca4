"""Properties: results do not depend on row order, partitioning or re-landed copies."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from returnlens import schemas
from returnlens.operators.latest import latest_by_issuer, latest_by_series
from returnlens.plans.equity import equity_report
from returnlens.sources.topics import kafka_options, quote_records

NAMES = ["AAA", "BBB", "CCC", None]
DESCRIPTIONS = ["Alfa", "Beta", None]

# Made-up quote messages: tickers, issuers, dates and prices drawn at random.
message = st.fixed_dictionaries(
    {
        "name": st.sampled_from(NAMES),
        "description": st.sampled_from(DESCRIPTIONS),
        "date": st.sampled_from(["2024-01-02", "2024-01-03", "2024-01-04", None]),
        "value": st.one_of(st.none(), st.floats(min_value=0, max_value=1000, allow_nan=False)),
    }
)


def envelope(spark, messages, order, copies, partitions):
    base = dt.datetime(2024, 1, 5, 12, 0)
    rows = [
        (b"k", json.dumps(m).encode(), "empresas", 0, i, base + dt.timedelta(seconds=i // 2), 1)
        for i, m in enumerate(messages)
    ]
    rows = rows + [rows[i % len(rows)] for i in range(copies)]
    rows = [rows[i] for i in order(len(rows))]
    return spark.createDataFrame(rows, schemas.ENVELOPE).repartition(partitions)


@settings(max_examples=8, deadline=None)
@given(
    messages=st.lists(message, min_size=1, max_size=25),
    seed=st.integers(min_value=0, max_value=1000),
    copies=st.integers(min_value=0, max_value=5),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_snapshots_ignore_order_partitioning_and_copies(spark, messages, seed, copies, partitions):
    import random

    def shuffled(n):
        idx = list(range(n))
        random.Random(seed).shuffle(idx)
        return idx

    plain = quote_records(envelope(spark, messages, lambda n: range(n), 0, 1))
    mixed = quote_records(envelope(spark, messages, shuffled, copies, partitions))
    for build in (latest_by_issuer, latest_by_series):
        assert sorted(build(plain).collect(), key=str) == sorted(build(mixed).collect(), key=str)
    baseline = spark.createDataFrame(
        [("Alfa", "2024-01-01", 10.0, "AAA"), ("Beta", "2024-01-01", 0.0, "BBB")], schemas.EQUITY_BASELINE
    )
    a = equity_report(latest_by_issuer(plain), baseline).collect()
    b = equity_report(latest_by_issuer(mixed), baseline).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_kafka_options_keep_data_loss_checks():
    options = kafka_options("broker:9092", "empresas")
    assert options["subscribe"] == "empresas"
    assert options["failOnDataLoss"] == "true"
    assert options["startingOffsets"] == "earliest"
