"""Column expressions: dates, URLs, returns and text normalisation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from returnlens.functions.dates import partition_date, series_name, series_name_clean, trade_date
from returnlens.functions.returns import pct_change, return_pct, value_difference
from returnlens.functions.text import normalize_description, normalize_text


def test_trade_date_keeps_local_day(spark):
    df = spark.createDataFrame(
        [("2024-02-09T23:30:00-03:00",), ("2024-02-09T17:00:02.157",), ("0001-01-01T00:00:00",), ("x",), (None,)],
        "fecha string",
    )
    got = [r[0] for r in df.select(trade_date(F.col("fecha"))).collect()]
    assert got == [dt.date(2024, 2, 9), dt.date(2024, 2, 9), dt.date(1, 1, 1), None, None]


def test_series_names(spark):
    urls = ["https://api.example/v1/usd", "https://api.example/v1/usd/", "https://api.example/v1/usd?formato=json"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(series_name(F.col("url"))).collect()] == ["usd", "", "usd?formato=json"]
    assert [r[0] for r in df.select(series_name_clean(F.col("url"))).collect()] == ["usd", "usd", "usd"]


def test_partition_date(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 9),)], "d date")
    assert df.select(partition_date(F.col("d"))).first()[0] == "20240209"


@pytest.mark.parametrize(
    "convention, difference, pct",
    [("standard", 25.0, 25.0), ("legacy_equity", -25.0, -20.0), ("legacy_indicator", -25.0, -25.0)],
)
def test_conventions(spark, convention, difference, pct):
    df = spark.createDataFrame([(100.0, 125.0)], "b double, l double")
    row = df.select(
        value_difference(F.col("b"), F.col("l"), convention), return_pct(F.col("b"), F.col("l"), convention)
    ).first()
    assert row[0] == difference and row[1] == pytest.approx(pct)


def test_zero_and_null_denominators(spark):
    df = spark.createDataFrame([(0.0, 5.0), (None, 5.0), (5.0, None)], "b double, l double")
    assert [r[0] for r in df.select(pct_change(F.col("l"), F.col("b"))).collect()] == [None, None, None]
    assert df.select(return_pct(F.col("l"), F.col("b"), "legacy_equity")).collect()[0][0] is None


def test_unknown_convention():
    with pytest.raises(ValueError):
        return_pct(F.lit(1.0), F.lit(2.0), "other")


def test_normalize_description(spark):
    # Made-up issuer spellings: composed and decomposed accents, case, spacing.
    variants = ["Río Claro S.A.", "  RÍO   claro s.a. ", "Rio Claro S.A.", None]
    df = spark.createDataFrame([(v,) for v in variants], "d string")
    got = [r[0] for r in df.select(normalize_description(F.col("d"))).collect()]
    assert got[0] == got[1] == "río claro s.a."
    assert got[2] == "rio claro s.a."
    assert got[3] is None
    assert normalize_text("Straße") == "strasse"


def test_tail_per_series_keeps_min_n_30(spark):
    from returnlens.operators.series import tail_per_series, union_series

    sizes = {"a": 5, "b": 20, "c": 29, "d": 30, "e": 40}
    rows = [(name, i) for name, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "name string, seq long")
    kept = {r["name"]: r["count"] for r in tail_per_series(df, 30).groupBy("name").count().collect()}
    assert kept == {"a": 5, "b": 20, "c": 29, "d": 30, "e": 30}
    assert tail_per_series(df, 30).where("name = 'e'").agg(F.min("seq")).first()[0] == 10
    both = union_series(df, spark.createDataFrame([("z", 1, 2.5)], "name string, seq long, value double"))
    assert both.count() == len(rows) + 1 and "value" in both.columns


def test_utc_day_ignores_session_time_zone(spark):
    from returnlens.functions.dates import utc_day

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
        df = spark.createDataFrame(
            [(dt.datetime(2024, 2, 10, 1, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
        )
        assert df.select(utc_day(F.col("ts"))).first()[0] == dt.date(2024, 2, 10)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2024, 2, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
