"""Ordering and top-k selection of snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_value(snapshot: DataFrame, value: str = "last_value", ties: Sequence[str] = ("name", "description")) -> DataFrame:
    """Order by ``value`` descending (NULLs last), ties by ``ties`` ascending (NULLs last)."""
    keys = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties if c in snapshot.columns]
    return snapshot.orderBy(*keys)


def top_k(snapshot: DataFrame, k: int = 10, value: str = "last_value", ties: Sequence[str] = ("name", "description")) -> DataFrame:
    """The ``k`` rows with the highest ``value``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``k`` and only those reach the final merge, so no
    full sort or single-partition window is needed.
    """
    return sort_by_value(snapshot, value, ties).limit(k)
