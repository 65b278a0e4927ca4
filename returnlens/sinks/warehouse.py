"""Loading a whole table again and rewriting only what changed.

Partitions are compared by their number of rows and a sum of row hashes, so equal ones
are neither sorted nor written. A repeated load writes nothing, and a late correction
replaces one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.sinks.writers import path_exists, write_parquet


def _fingerprints(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and two sums of row hashes for each partition; hashes skip NULLs, so which are NULL is hashed too."""
    cells = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return df.groupBy(*by).agg(
        F.count("*").alias("_rows"),
        F.sum(F.xxhash64(*cells).cast("decimal(38,0)")).alias("_sum"),
        F.sum(F.hash(*cells).cast("bigint")).alias("_check"),
    )


def replace_changed(df: DataFrame, path: str, by: Sequence[str]) -> int:
    """Bring the table at ``path``, partitioned by ``by`` (never NULL), to the rows of ``df``.

    Returns the number of partitions written. Raises ``ValueError`` before it writes
    anything if the table has a partition that ``df`` lacks: topics only grow, so a load
    without it has read too little.
    """
    fresh = _fingerprints(df, by)
    if not path_exists(df.sparkSession, path):
        write_parquet(df, path, by)
        return fresh.count()
    held = _fingerprints(df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns), by)
    figures = ["_rows", "_sum", "_check"]
    same = F.lit(True)
    for name in figures:
        same = same & fresh[name].eqNullSafe(held[name])
    joined = fresh.join(held, [fresh[c] == held[c] for c in by], "full").where(~same)
    # At most one row for each partition of the table.
    rows = joined.select(*[fresh[c].alias(c) for c in by], *[held[c].alias(f"_held_{c}") for c in by]).collect()
    lost = [r for r in rows if r[by[0]] is None]
    if lost:
        raise ValueError(f"{path} holds {len(lost)} partitions that the load lacks, such as {lost[0].asDict()}")
    if rows:
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name in by)
        changed = df.sparkSession.createDataFrame([{c: r[c] for c in by} for r in rows], kinds)
        write_parquet(df.join(F.broadcast(changed), list(by), "left_semi").select(*df.columns), path, by)
    return len(rows)
