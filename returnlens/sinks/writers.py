"""Result, baseline and run-log writers.

Results are partitioned by the latest quote date (and by series name for
indicators) and written with dynamic partition overwrite: a run replaces the
partitions it writes and keeps every other day, so reruns are idempotent and
history accumulates. Baselines are written once: a later run only writes one
if no *complete* baseline (one with Spark's ``_SUCCESS`` marker) exists, so an
interrupted first write is retried instead of trusted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def has_complete_output(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def numbered_folders(spark: SparkSession, folder: str, marker: str | None = None) -> list[int]:
    """Numbers N of the ``name=N`` folders in ``folder``, ascending; with ``marker`` only those that hold that file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(n.split("=")[1]) for n in names if "=" in n and (marker is None or path_exists(spark, f"{folder}/{n}/{marker}")))


def write_parquet(df: DataFrame, path: str, by: Sequence[str], overwrite: str = "dynamic") -> None:
    """Write ``df`` partitioned by ``by``; ``dynamic`` replaces only the partitions written."""
    (
        df.write.partitionBy(*by)
        .mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str, by: Sequence[str], overwrite: str = "dynamic") -> None:
    """The same rows and partitions as headerless CSV (quoted, UTF-8)."""
    (
        df.write.partitionBy(*by)
        .mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .option("header", "false")
        .option("escapeQuotes", "true")
        .csv(path)
    )


def init_baseline(snapshot: DataFrame, path: str) -> bool:
    """Freeze ``snapshot`` at ``path`` unless a complete baseline is already there.

    Returns True when this call wrote the baseline. A folder without the
    ``_SUCCESS`` marker (an interrupted write) is overwritten.
    """
    spark = snapshot.sparkSession
    if has_complete_output(spark, path):
        return False
    # Unlike coalesce, this leaves the aggregation before it spread over all tasks.
    snapshot.repartition(1).write.mode("overwrite").parquet(path)
    return True


def run_log_rows(
    summary: DataFrame, report: str, run_id: str | Column, run_at: dt.datetime | Column, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Turn a run's summary row into one log row per metric, with a printable line.

    A summary of several runs names the columns of their id and time, and its ``metrics``.
    Figures are printed with two decimals through a decimal cast, which rounds
    half away from zero and prints NULL as ``NULL``.
    """
    metrics = summary.columns if metrics is None else metrics
    long = summary.select(
        (run_id if isinstance(run_id, Column) else F.lit(run_id)).alias("run_id"),
        (run_at if isinstance(run_at, Column) else F.lit(run_at)).cast("timestamp").alias("run_at"),
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        )
    )
    figure = F.coalesce(F.col("value").cast("decimal(38,2)").cast("string"), F.lit("NULL"))
    return long.select(
        "run_id",
        "run_at",
        F.lit(report).alias("report"),
        "metric",
        "value",
        F.concat(F.lit(report), F.lit(" "), F.col("metric"), F.lit(": "), figure).alias("line"),
    )


def append_run_log(rows: DataFrame, path: str) -> None:
    """Add a run's log rows to the history, partitioned by ``run_id``.

    A retried run with the same ``run_id`` replaces its own rows instead of
    adding a second copy; other runs are kept.
    """
    write_parquet(rows.select(*[f.name for f in schemas.RUN_LOG.fields]), path, by=["run_id"])


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RUN_LOG).parquet(path)
