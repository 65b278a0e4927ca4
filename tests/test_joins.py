"""How often queries read their quotes; all prices are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.plans import dollar, equity

RECORD = "name string, description string, date date, value double, timestamp timestamp, partition int, offset bigint"
DAYS = [dt.date(2023, 1, 2) + dt.timedelta(n) for n in range(6)]


def records(spark, prices):
    """One record for each (name, description, date, value), and a count of the records read from them."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    rows = [(*p, dt.datetime(2023, 1, 2, 12) + dt.timedelta(n), 0, n) for n, p in enumerate(prices)]
    table = spark.createDataFrame(rows, RECORD)
    # Like parsed fields, the name leaves through a generator, so it is computed once for each row read.
    names = F.inline(F.array(F.struct(counted.asNondeterministic()("name").alias("name"))))
    return table.select(*table.columns[1:], names), read, len(rows)


@pytest.fixture
def points(spark):
    return records(spark, [("usd", None, day, 100.0 + 7 * n * n) for n, day in enumerate(DAYS)])[0]


def test_dollar_rate_reads_quotes_twice(spark, points):
    prices = [(name, text, day, price) for day in DAYS for name, text, price in (("A", "Río", 900.0), ("AD", "RÍO ", 3.0), ("BD", "Río", 1.0))]
    quotes, read, size = records(spark, prices)
    got = dollar.implied_rates(quotes, points).orderBy("date").collect()
    assert [(r["date"], r["pairs"], r["implied_rate"], r["usd_level"]) for r in got] == [
        (day, 1, 300.0, 100.0 + 7 * n * n) for n, day in enumerate(DAYS)
    ]
    assert read.value <= 2 * size


@pytest.mark.parametrize("run_dates", [None, ["2023-01-01", "2023-01-03", "2023-03-01"]])
def test_report_history_reads_quotes_twice(spark, run_dates):
    quotes, read, size = records(spark, [("A", "a", DAYS[0], 10.0), ("Z", "z", DAYS[0], 1.0), ("A", "a", DAYS[2], 12.0)])
    baseline = spark.createDataFrame([("a", "2023-01-01", 8.0, "A")], schemas.EQUITY_BASELINE)
    got = {str(r["run_date"]): r["latest_value"] for r in equity.report_history(quotes, baseline, run_dates).collect()}
    assert len(got) == (2 if run_dates else 730) and "2023-01-01" not in got
    assert (got["2023-01-03"], got["2023-03-01"]) == (10.0, 12.0)
    assert read.value <= 2 * size
