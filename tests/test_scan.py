"""Bucketed prefix scans against a single-window brute force, with a hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.operators.scan import prior_max, running_position


def build(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(3000):
        # One key holds half the rows; NULL keys are a group of their own.
        key = "hot" if i % 2 == 0 else rng.choice(["a", "b", "c", None])
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append((key, ts, i, rng.randint(0, 500)))
    return spark.createDataFrame(rows, "k string, ts timestamp, seq long, v int")


def test_prior_max_matches_window(spark):
    df = build(spark).where(F.col("k").isNotNull())
    got = prior_max(df, "k", ["ts", "seq"], "v", F.date_trunc("day", F.col("ts")), "pm")
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("pm", F.max("v").over(w))
    assert sorted(got.select("seq", "pm").collect()) == sorted(want.select("seq", "pm").collect())


def test_running_position_matches_row_number(spark):
    df = build(spark)
    got = running_position(df, "k", ["ts", "seq"], F.date_trunc("day", F.col("ts")), "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("ts", "seq")))
    assert sorted(got.select("seq", "pos").collect()) == sorted(want.select("seq", "pos").collect())
