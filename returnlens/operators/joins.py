"""Baseline joins with a checked broadcast.

A baseline is small by construction (a top-k pick, or one row per series), but
it is still data read at run time. ``bounded_broadcast`` counts at most
``max_rows + 1`` rows of it; only when the count fits is the broadcast hint
added, otherwise the join is left to the planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.session import checkpointed

# Largest baseline, in rows, that is broadcast without further thought.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def computed_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``bounded_broadcast`` for a table that is itself computed from many records.

    The rows are written before the join, so their records are parsed once, and not
    beside those of the join.
    """
    return bounded_broadcast(checkpointed(df), max_rows)


def keep_matching(records: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``records`` whose ``on`` value appears in ``keys`` (left semi join).

    Used to cut a large record table down to the baseline's entities before
    aggregating, when the aggregate is per entity.
    """
    return records.join(bounded_broadcast(keys.select(on).distinct()), on=on, how="left_semi")
