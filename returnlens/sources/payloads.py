"""Landed API responses: whole-market quote lists and series histories.

Each response row holds one JSON body. Bodies are parsed into VARIANT once,
and their arrays exploded with positions, so every listed item becomes a row
that Spark can partition and shuffle like any other record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens import schemas

from returnlens.functions.json_fields import is_array, is_number_type, is_object, json_type_of, large_items, parse_document

# Item fields by their JSON type.
QUOTE_TEXTS = ("simbolo", "fecha", "descripcion")
QUOTE_NUMBERS = ("ultimoPrecio",)


def explode_items(df: DataFrame, items: Column, keep: list[str]) -> DataFrame:
    """One row per element of the array ``items``, with its 0-based ``pos`` and the ``keep`` columns."""
    return df.select(*keep, F.posexplode(items).alias("pos", "_item"))


def quote_items(payloads: DataFrame, texts: Sequence[str] = QUOTE_TEXTS, numbers: Sequence[str] = QUOTE_NUMBERS) -> DataFrame:
    """One row per element of ``titulos`` in usable quote bodies, repeats kept.

    Columns: ``fetch_id, fetched_at, pos`` (0-based) and the raw item fields:
    ``texts`` (strings, NULL unless JSON strings) and ``numbers`` (doubles, NULL
    unless JSON numbers).
    """
    docs = payloads.select("fetch_id", "fetched_at", "body", parse_document(F.col("body")).alias("_doc"))
    # Unusable bodies get no item array and so explode to no rows; no filter on
    # the parsed document, which the optimizer would inline and parse twice.
    usable = docs.select(
        "fetch_id",
        "fetched_at",
        F.coalesce(
            F.when(is_object(F.col("_doc"), F.col("body")), F.try_variant_get("_doc", "$.titulos", "array<variant>")),
            large_items(F.col("body"), "titulos"),
        ).alias("_items"),
    )
    items = explode_items(usable, F.col("_items"), ["fetch_id", "fetched_at"])
    raw = items.select(
        "fetch_id", "fetched_at", "pos",
        *[F.variant_get("_item", f"$.{n}", "variant").alias(f"_{n}") for n in (*texts, *numbers)],
    )
    typed = [
        F.when(json_type_of(F.col(f"_{n}")) == "STRING", F.col(f"_{n}").cast("string")).alias(n)
        for n in texts
    ]
    typed += [F.when(is_number_type(json_type_of(F.col(f"_{n}"))), F.col(f"_{n}").cast("double")).alias(n) for n in numbers]
    return raw.select("fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"), F.inline(F.array(F.struct(*typed))))


def series_points(payloads: DataFrame) -> DataFrame:
    """One row per element of usable (array) series bodies.

    Columns: ``fetch_id, fetched_at, url, pos`` (0-based), ``n`` (array
    length), ``d`` (string or NULL) and ``v`` (double, NULL unless a number).
    """
    docs = payloads.select("fetch_id", "fetched_at", "url", "body", parse_document(F.col("body")).alias("_doc"))
    usable = docs.select(
        "fetch_id",
        "fetched_at",
        "url",
        F.coalesce(
            F.when(is_array(F.col("_doc"), F.col("body")), F.try_variant_get("_doc", "$", "array<variant>")),
            large_items(F.col("body")),
        ).alias("_items"),
    )
    items = explode_items(usable.withColumn("n", F.size("_items")), F.col("_items"), ["fetch_id", "fetched_at", "url", "n"])
    raw = items.select(
        "fetch_id", "fetched_at", "url", "n", "pos",
        F.variant_get("_item", "$.d", "variant").alias("_d"),
        F.variant_get("_item", "$.v", "variant").alias("_v"),
    )
    v_type = json_type_of(F.col("_v"))
    numeric = v_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | v_type.startswith("DECIMAL")
    fields = F.struct(
        F.when(json_type_of(F.col("_d")) == "STRING", F.col("_d").cast("string")).alias("d"),
        F.when(numeric, F.col("_v").cast("double")).alias("v"),
    )
    return raw.select(
        "fetch_id", "fetched_at", "url", F.col("n").cast("int").alias("n"), F.col("pos").cast("int").alias("pos"),
        F.inline(F.array(fields)),
    )


def scan_quote_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed whole-market quote responses at ``path``, one row per listed item."""
    return quote_items(spark.read.schema(schemas.PAYLOADS).parquet(path))


def scan_series_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed series responses at ``path``, one row per point."""
    return series_points(spark.read.schema(schemas.PAYLOADS).parquet(path))
