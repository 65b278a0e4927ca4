"""The price level around a close: medians of its ticker's neighbouring closes.

One bad price moves a median of a few closes little, so the level before and after a
date tells a wrong price, which the later ones undo, from a lasting change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def median_of(numbers: Column) -> Column:
    """Median of an array of a few numbers without NULLs, the mean of the middle two if even; NULL if empty."""
    ordered = F.array_sort(numbers)
    size = F.size(numbers)
    middle = [F.get(ordered, F.floor(place).cast("int")) for place in ((size - 1) / 2, size / 2)]
    return F.when(size % 2 == 1, middle[1]).when(size > 0, middle[0] / 2 + middle[1] / 2)


def surrounding_levels(closes: DataFrame, count: int) -> DataFrame:
    """Add ``before`` and ``after``: medians of up to ``count`` closes above 0 on earlier and later dates.

    ``closes`` has one row for each ``name`` and ``date``, with a non-NULL ``close``.
    Windows hold one ticker's dates.
    """
    priced = F.when(F.col("close") > 0, F.col("close"))
    upto = Window.partitionBy("name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Closes above 0 are numbered; others share the number of the one before them.
    numbered = closes.withColumn("_number", F.count(priced).over(upto))
    by_number = Window.partitionBy("name").orderBy("_number")
    # A frame of ``count`` numbers up to its own holds the close itself, if that is above 0.
    earlier = F.when(F.col("close") > 0, F.collect_list(priced).over(by_number.rangeBetween(-count, -1))).otherwise(
        F.collect_list(priced).over(by_number.rangeBetween(1 - count, 0))
    )
    later = F.collect_list(priced).over(by_number.rangeBetween(1, count))
    return (
        numbered.withColumn("_earlier", earlier)
        .withColumn("_later", later)
        .select(*closes.columns, median_of(F.col("_earlier")).alias("before"), median_of(F.col("_later")).alias("after"))
    )
