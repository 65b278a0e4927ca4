"""Compacted topics give the reports what the whole topics give."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from returnlens.plans.compact import compact_topics
from returnlens.plans.equity import equity_returns_report
from returnlens.plans.indicator import indicator_returns_report
from returnlens.sources import tables
from returnlens.upkeep import run_compaction
from tests.compare import normalized
from tests.conftest import tables_dir

TOPICS = (tables.QUOTE_MESSAGES, tables.INDICATOR_MESSAGES)
BASELINES = (tables.EQUITY_BASELINE, tables.INDICATOR_BASELINE)


def rows(df):
    return normalized(map(tuple, df.collect()))


def test_compacting_again_with_later_records(spark, scratch):
    source = tables_dir("odd")
    early = F.col("timestamp") < F.lit("2024-01-01").cast("timestamp")
    for table in BASELINES + TOPICS:
        whole = tables.read_table(spark, source, table)
        (whole.where(early) if table in TOPICS else whole).write.parquet(tables.table_path(f"{scratch}/early", table))
    first = run_compaction(spark, f"{scratch}/early", f"{scratch}/first")
    for topic in TOPICS:
        later = tables.read_table(spark, source, topic).where(~early)
        tables.read_table(spark, first, topic).unionByName(later).write.parquet(tables.table_path(f"{scratch}/both", topic))
    assert rows(compact_topics(spark, f"{scratch}/both")) == rows(compact_topics(spark, source))
