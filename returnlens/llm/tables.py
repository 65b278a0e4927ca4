"""Reading the text tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.session import checkpoint_root
from returnlens.sources.tables import table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``tables_dir``, a file or a folder of part files."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared checkpoint folder afterwards.

    The copy survives the loss of executors, and Spark removes it when nothing
    refers to it any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
