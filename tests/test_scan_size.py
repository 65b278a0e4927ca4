"""Finding copies among many records."""

from __future__ import annotations

import datetime as dt

from returnlens import schemas
from returnlens.sources import topics


def test_tasks_follow_the_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(topics, "RECORDS_PER_TASK", 5, raising=False)
    at = dt.datetime(2023, 1, 2)
    rows = [(None, b'{"name": "A"}', "t", n % 2, n, at, 0) for n in range(200)]
    found = topics.quote_records(spark.createDataFrame(rows * 2, schemas.ENVELOPE), distinct=True, fields=("name",))
    assert found.count() == 200 and found.rdd.getNumPartitions() == 80
