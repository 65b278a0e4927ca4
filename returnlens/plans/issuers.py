"""Issuer identity: renames, share classes and spelling variants.

Descriptions are compared after normalisation (NFC, case-folded, white space
collapsed; see ``functions.text``). Records are first reduced to one row per
raw (ticker, description) pair, and normalisation runs on that small table, so
the Python step sees a few rows per ticker instead of every record. Joins with
the normalised keys are left to adaptive execution, which broadcasts them
when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.functions.text import normalize_description
from returnlens.operators.components import connected_components
from returnlens.plans.equity import load_quotes


def description_keys(descriptions: DataFrame) -> DataFrame:
    """Map each distinct raw description to its normalised form (``description_norm``)."""
    distinct = descriptions.select("description").where(F.col("description").isNotNull()).distinct()
    return distinct.withColumn("description_norm", normalize_description(F.col("description")))


def name_description_pairs(records: DataFrame) -> DataFrame:
    """Per raw (name, description) pair: records, first and last non-NULL date."""
    return records.groupBy("name", "description").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def normalized_pairs(records: DataFrame) -> DataFrame:
    """Raw pairs with a non-NULL description, tagged with ``description_norm``."""
    pairs = name_description_pairs(records.where(F.col("description").isNotNull()))
    keys = description_keys(pairs)
    return pairs.join(keys, on="description", how="inner")


def issuer_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers seen under two or more normalised descriptions, with when each was used."""
    records = load_quotes(spark, tables_dir, distinct=True, fields=("name", "description", "date"))
    pairs = normalized_pairs(records.where(F.col("name").isNotNull()))
    per_norm = pairs.groupBy("name", "description_norm").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("records").alias("records"),
    )
    renamed = per_norm.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("name")
    return per_norm.join(renamed, on="name", how="left_semi").select(
        "name", "description_norm", "first_date", "last_date", F.col("records").cast("bigint").alias("records")
    )


def shared_description_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised descriptions carried by two or more tickers, with the sorted tickers."""
    records = load_quotes(spark, tables_dir).where(F.col("name").isNotNull() & F.col("description").isNotNull())
    pairs = records.select("name", "description").distinct()
    keyed = pairs.join(description_keys(pairs), on="description", how="inner")
    grouped = keyed.groupBy("description_norm").agg(F.sort_array(F.collect_set("name")).alias("tickers"))
    return grouped.select(
        "description_norm", "tickers", F.size("tickers").cast("bigint").alias("n_tickers")
    ).where(F.col("n_tickers") >= 2)


def issuer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of each normalised description that has two or more of them."""
    records = load_quotes(spark, tables_dir, distinct=True, fields=("description",)).where(
        F.col("description").isNotNull()
    )
    per_variant = records.groupBy("description").agg(F.count(F.lit(1)).alias("records"))
    keyed = per_variant.join(description_keys(per_variant), on="description", how="inner")
    multi = (
        keyed.groupBy("description_norm").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    )
    return keyed.join(multi.select("description_norm"), on="description_norm", how="left_semi").select(
        "description_norm", F.col("description").alias("variant"), "records"
    )


def issuer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group tickers connected through shared normalised descriptions.

    Edges link a ticker to each normalised description it was quoted with;
    groups are the connected components, labelled by their least ticker.
    """
    records = load_quotes(spark, tables_dir).where(F.col("name").isNotNull())
    pairs = records.select("name", "description").distinct()
    # Small (one row per ticker and spelling) and used three times: keep it.
    keyed = pairs.join(description_keys(pairs), on="description", how="left").persist()
    names = keyed.select("name").distinct()
    edges = keyed.where(F.col("description_norm").isNotNull()).select(
        F.col("name").alias("left"), F.col("description_norm").alias("right")
    ).distinct()
    labels = connected_components(names.select(F.col("name").alias("node")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    descs = (
        edges.join(labels.withColumnRenamed("node", "left"), on="left", how="inner")
        .groupBy("label")
        .agg(F.count_distinct("right").alias("descriptions"))
    )
    return (
        labels.join(sizes, on="label", how="inner")
        .join(descs, on="label", how="left")
        .select(
            F.col("node").alias("name"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce(F.col("descriptions"), F.lit(0)).cast("bigint").alias("descriptions"),
        )
    )
