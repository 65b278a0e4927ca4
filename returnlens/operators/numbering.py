"""Row numbers within groups that no single task can hold.

A window over a group puts it into one task. Here rows are sorted over all tasks by
group and order instead. Each task then needs to know only how many rows of a group lie
in earlier tasks: a table with one row for each task and each group that begins in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnlens.session import checkpointed


def row_numbers(rows: DataFrame, by: str, order: Sequence[str], out: str) -> DataFrame:
    """``rows`` with their number ``out`` (from 0, without gaps) within ``by`` in ``order``, NULL first.

    A NULL group is a group. Rows equal in ``order`` are numbered in any order. The
    sorted rows are checkpointed, so that a lost executor can't change a number.
    """
    ascending = [F.col(c).asc_nulls_first() for c in (by, *order)]
    # Reading the sorted copy keeps its partitions, so a row's place in them is fixed.
    placed = checkpointed(rows.repartitionByRange(*ascending).sortWithinPartitions(*ascending)).withColumn(
        "_at", F.monotonically_increasing_id()
    )
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    starts = placed.groupBy(by, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.col(by).alias("_group"),
        F.col("_part").alias("_in"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    found = placed.join(starts, (F.col("_part") == F.col("_in")) & F.col(by).eqNullSafe(F.col("_group")))
    return found.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(out))
