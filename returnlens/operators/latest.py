"""Latest value per entity: greatest date and last-arriving non-NULL values.

"Latest" follows arrival order, not dates: a revision that arrives later wins
even when it is dated earlier, and the greatest date and the last value may
come from different records. Each column is chosen on its own, ignoring
records where that column is NULL.

All aggregates here are insensitive to identical re-landed copies, so the
inputs need no de-duplication. They aggregate partially on the map side, so a
hot entity collapses to one row per task before the shuffle.

Spark sorts its input for aggregates that hold text or structs. ``last_values``
avoids that for whole topics: it first reduces the records by hashing, holding
only fixed-width values, and picks the last texts among the few rows left.
Streams take ``last_non_null``, since they allow one aggregate only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from returnlens.sources.topics import arrival

#: One more than the greatest offset fits below this factor, and any time in microseconds above it.
OFFSETS = "10000000000000000000"


def last_non_null(column: str, order: Column | None = None) -> Column:
    """Value of ``column`` on the last-arriving row where it is not NULL."""
    order = arrival() if order is None else order
    value = F.col(column)
    return F.max_by(value, F.when(value.isNotNull(), order))


def first_non_null(column: str, order: Column | None = None) -> Column:
    """Value of ``column`` on the first-arriving row where it is not NULL."""
    order = arrival() if order is None else order
    value = F.col(column)
    return F.min_by(value, F.when(value.isNotNull(), order))


def place_in_partition() -> Column:
    """Arrival order within a topic partition as one fixed-width number: time, then offset."""
    time = F.coalesce(F.unix_micros("timestamp"), F.lit(-(2**63))).cast("decimal(19,0)")
    offset = (F.coalesce("offset", F.lit(-1)).cast("decimal(20,0)") + 1).cast("decimal(20,0)")
    return (time * F.lit(OFFSETS).cast("decimal(20,0)") + offset).cast("decimal(38,0)")


def last_values(records: DataFrame, by: Sequence[str], last: Sequence[str], distinct: str | None = None) -> DataFrame:
    """One row per ``by`` group: ``date`` (the greatest) and the last non-NULL of each ``last`` column.

    ``distinct`` names a text column of ``last`` whose different non-NULL values
    are counted in ``n_distinct``. NULL group keys form one group. Columns
    of ``last`` may not be in ``by``.
    """
    texts = [c for c in last if isinstance(records.schema[c].dataType, StringType)]
    numbers = [c for c in last if c not in texts]
    placed = records.select(*by, *last, "date", "partition", "timestamp", place_in_partition().alias("_place"))
    # Texts are group keys here, so that the aggregate holds fixed-width values only.
    aggs = [F.max("date").alias("_date"), F.max("timestamp").alias("_time"), F.max("_place").alias("_place")]
    for c in numbers:
        known = F.col(c).isNotNull()
        aggs += [
            F.max_by(c, F.when(known, F.col("_place"))).alias(f"_last_{c}"),
            F.max(F.when(known, F.col("timestamp"))).alias(f"_time_{c}"),
            F.max(F.when(known, F.col("_place"))).alias(f"_place_{c}"),
        ]
    reduced = placed.groupBy(*by, *texts, "partition").agg(*aggs)

    picked = [F.max("_date").alias("date")]
    for c in last:
        value, suffix = (F.col(c), "") if c in texts else (F.col(f"_last_{c}"), f"_{c}")
        order = F.struct(F.col(f"_time{suffix}"), F.col("partition"), F.col(f"_place{suffix}"))
        picked.append(F.max_by(value, F.when(value.isNotNull(), order)).alias(c))
    if distinct:
        picked.append(F.count_distinct(distinct).alias("n_distinct"))
    return reduced.groupBy(*by).agg(*picked)


def latest_snapshot(
    records: DataFrame,
    by: Sequence[str],
    last: Sequence[str] = ("value",),
    date_alias: str = "max_date",
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """One row per ``by`` group: ``max(date)`` plus the last non-NULL of ``last``.

    NULL group keys form one group, as in SQL ``GROUP BY``.
    """
    aliases = aliases or {}
    columns = [F.col(c).alias(aliases.get(c, f"last_{c}")) for c in last]
    return last_values(records, by, last).select(*by, F.col("date").alias(date_alias), *columns)


def latest_by_issuer(records: DataFrame) -> DataFrame:
    """Issuer snapshot: per exact description, ``max_date``, ``last_value``, ``name``.

    Tickers sharing a description merge into one row named after the last
    ticker to arrive; a renamed issuer yields a row per description.
    """
    return latest_snapshot(
        records,
        ["description"],
        last=("value", "name"),
        aliases={"value": "last_value", "name": "name"},
    ).select("description", "max_date", "last_value", "name")


def latest_by_series(records: DataFrame) -> DataFrame:
    """Series snapshot: per exact name, ``max_date`` and ``last_value``."""
    return latest_snapshot(records, ["name"], last=("value",), aliases={"value": "last_value"})


def latest_by_ticker(records: DataFrame) -> DataFrame:
    """Per non-NULL ticker: ``max_date``, ``last_value``, ``description``, ``descriptions``.

    ``descriptions`` counts the distinct exact descriptions seen with the
    ticker, which exposes renamed issuers.
    """
    named = records.where(F.col("name").isNotNull())
    return last_values(named, ["name"], ["value", "description"], distinct="description").select(
        "name",
        F.col("date").alias("max_date"),
        F.col("value").alias("last_value"),
        "description",
        F.col("n_distinct").alias("descriptions"),
    )
