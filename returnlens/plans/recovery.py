"""Quotes that landed responses hold and the share topic lost.

After a topic was recreated or lost records, the responses that once fed it are still
there. Comparing ticker, date and price shows what is missing; publishing that again
(``jobs.run_quote_recovery``) closes the gap and nothing is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.plans.compare import PRICE_FIELDS
from returnlens.plans.equity import load_quotes
from returnlens.plans.ingest import quote_messages_from_payloads
from returnlens.sources import tables

_QUOTE = ["name", "date", "value"]


def missing_quotes(payloads: DataFrame, topic: DataFrame) -> DataFrame:
    """Distinct quotes of ``payloads`` that no record of ``topic`` (``name, date, value``) equals.

    Returns ``name, date, value, description, fetches, first_fetched_at, reason``;
    the reason is ``no_quote`` if the topic has no record of that ticker and date at all,
    else ``other_value``. Quotes without ticker, date or price are not looked for.
    """
    messages = quote_messages_from_payloads(payloads, keep=("fetched_at",)).dropna(subset=_QUOTE)
    described = F.when(F.col("description").isNotNull(), F.struct("fetched_at", "fetch_id", "pos"))
    # A response may list a quote twice, so its parts are grouped before they are counted.
    quotes = messages.groupBy(*_QUOTE).agg(
        F.max_by("description", described).alias("description"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    held = topic.where(F.col("name").isNotNull() & F.col("date").isNotNull()).select(*_QUOTE).distinct()
    dated = held.select("name", "date").distinct().withColumn("dated", F.lit(True))
    return (
        quotes.join(held, _QUOTE, "left_anti")
        .join(dated, ["name", "date"], "left")
        .select(
            *_QUOTE, "description", "fetches", "first_fetched_at",
            F.when(F.col("dated"), F.lit("other_value")).otherwise(F.lit("no_quote")).alias("reason"),
        )
    )


def recover_missing_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of landed responses that the share topic does not hold."""
    payloads = tables.read_table(spark, tables_dir, tables.QUOTE_PAYLOADS)
    return missing_quotes(payloads, load_quotes(spark, tables_dir, fields=PRICE_FIELDS))
