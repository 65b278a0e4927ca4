"""Series-level operators: tails per series and unions of several series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def tail_per_series(obs: DataFrame, n: int = 30, by: Sequence[str] = ("name",), order: str = "seq") -> DataFrame:
    """The last ``n`` rows of each ``by`` group by ``order`` (all of them when fewer).

    Filtering ``row_number() <= n`` lets Spark keep at most ``n`` rows per
    group in each task before the shuffle (a group limit), so a long series
    never reaches the window whole.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return obs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def union_series(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of several series tables by column name; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
