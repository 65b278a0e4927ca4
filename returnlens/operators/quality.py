"""Record checks: why a topic record cannot become an observation.

Checks run in order and the first failure is the record's ``reason``:

- ``null_value``: the value bytes are NULL;
- ``not_json``: not one complete UTF-8 JSON value;
- ``not_object``: JSON, but not an object;
- ``bad_type``: ``name``, ``date`` or ``description`` present but not a
  string, or ``value`` present but not a number (JSON null is allowed);
- ``missing_field``: ``name``, ``date`` or ``value`` absent or null;
- ``bad_date``: ``date`` is not a valid ``YYYY-MM-DD`` date.

Passing records have a NULL reason. ``malformed`` records are those failing
``not_json``, ``not_object`` or ``bad_type``; ``incomplete`` ones fail only
``missing_field``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.functions.json_fields import (
    _stripped,
    is_number_type,
    iso_date,
    json_type_of,
    parse_document,
    utf8_text,
)

MALFORMED_REASONS = ("not_json", "not_object", "bad_type")
TEXT_FIELDS = ("name", "date", "description")


def _absent(type_name: Column) -> Column:
    return type_name.isNull() | (type_name == "VOID")


def classify_records(envelope: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Record metadata, parsed fields, ``reason``, ``malformed`` and ``raw`` text.

    Like ``sources.topics.parse_records``, the parse is staged so it runs
    once per record, and the results leave through a generator so filters on
    them are not pushed into the parse. ``carry`` names extra envelope
    columns to keep.
    """
    meta = ["topic", "partition", "offset", "timestamp", *carry]
    texts = envelope.select(
        *meta, F.col("value").isNull().alias("_null"), utf8_text(F.col("value")).alias("_text"),
        F.col("value").cast("string").alias("_raw"),
    )
    docs = texts.select(
        *meta, "_null", "_raw", parse_document(F.col("_text")).alias("_doc"),
        _stripped(F.col("_text")).startswith("{").alias("_brace"),
    )
    fields = ["name", "date", "description", "value"]
    raw = docs.select(
        *meta, "_null", "_raw", "_brace", F.col("_doc").isNotNull().alias("_json"),
        *[F.variant_get("_doc", f"$.{n}", "variant").alias(f"_{n}") for n in fields],
    )
    kinds = raw.select(
        *meta, "_null", "_raw", "_brace", "_json",
        *[F.col(f"_{n}") for n in fields],
        *[json_type_of(F.col(f"_{n}")).alias(f"_t_{n}") for n in fields],
    )
    t = {n: F.col(f"_t_{n}") for n in fields}
    bad_type = F.lit(False)
    for n in TEXT_FIELDS:
        bad_type = bad_type | (~_absent(t[n]) & (t[n] != "STRING"))
    bad_type = bad_type | (~_absent(t["value"]) & ~is_number_type(t["value"]))
    missing = _absent(t["name"]) | _absent(t["date"]) | _absent(t["value"])
    name = F.when(t["name"] == "STRING", F.col("_name").cast("string"))
    description = F.when(t["description"] == "STRING", F.col("_description").cast("string"))
    date_text = F.when(t["date"] == "STRING", F.col("_date").cast("string"))
    date = iso_date(date_text)
    value = F.when(is_number_type(t["value"]), F.col("_value").cast("double"))
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(~F.col("_json"), F.lit("not_json"))
        .when(~F.col("_brace"), F.lit("not_object"))
        .when(bad_type, F.lit("bad_type"))
        .when(missing, F.lit("missing_field"))
        .when(date.isNull(), F.lit("bad_date"))
    )
    result = F.struct(
        name.alias("name"),
        description.alias("description"),
        date.alias("date"),
        value.alias("value"),
        reason.alias("reason"),
        F.col("_raw").alias("raw"),
    )
    checked = kinds.select(*meta, F.inline(F.array(result)))
    return checked.withColumn("malformed", F.coalesce(F.col("reason").isin(*MALFORMED_REASONS), F.lit(False)))
