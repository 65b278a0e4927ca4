"""Streaming reads of topic records.

A topic is read from Kafka (``kafka_stream``) or from a folder that landed
record files arrive in (``topic_stream``). Both yield the same record layout,
so every streaming job works with either transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens import schemas
from returnlens.sources.tables import table_path


def topic_stream(
    spark: SparkSession, directory: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed record files from ``directory`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the landed table ``name``, a folder of part files or a single file.

    Spark streams folders only, so a single file is picked from its parent.
    """
    path = table_path(tables_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return topic_stream(spark, path)
    return topic_stream(spark, tables_dir, hadoop_path.getName())


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a topic from Kafka; see ``sources.topics.kafka_options`` (``failOnDataLoss`` on)."""
    reader = spark.readStream.format("kafka")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
