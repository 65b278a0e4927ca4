"""Strict JSON parsing of topic messages and API responses.

Messages are parsed into Spark's VARIANT type with ``try_parse_json``, which
rejects anything that is not one valid JSON document (bare ``NaN`` tokens,
duplicate keys, truncated text). Each field is then taken only when its JSON
type is the expected one: a price quoted as a string, or a ticker written as a
number, becomes NULL instead of being coerced the way ``from_json`` would.
Everything stays a built-in expression, so parsing runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types, as reported by ``schema_of_variant``, that count as numbers.
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")

# Marks the end of a parsed text; no message or response holds it.
_END = "end of text 5d41402abc4b2a76"

# Characters JSON treats as insignificant white space.
_JSON_SPACE = " \t\n\r"


def utf8_text(binary: Column) -> Column:
    """Message bytes as text; NULL when the bytes are not valid UTF-8."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_SPACE))


def parse_document(text: Column) -> Column:
    """Parse text holding exactly one JSON value into a VARIANT, else NULL.

    ``try_parse_json`` stops after the first complete value, so a remainder such
    as that of ``{"a": 1} x`` would pass. The text is parsed as the first of two
    array elements instead, the second being ``_END``: whatever follows the value
    breaks the array, adds an element or ends it before ``_END``.
    """
    closed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    listed = F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>")
    # A lambda's argument is computed once, however often it is used.
    return F.transform(
        F.array(listed), lambda items: F.when((F.size(items) == 2) & (F.try_variant_get(items[1], "$", "string") == _END), items[0])
    )[0]


# Parsed values can't exceed 128 MiB; larger texts are split into items first.
LARGE_TEXT_BYTES = 100 * 1024 * 1024
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def large_items(text: Column, field: str | None = None, limit: int | None = None) -> Column:
    """Items of a JSON array too large to parse whole, each as a VARIANT; NULL for smaller texts.

    The array is the text itself or, in an object, its ``field``. As with smaller texts
    the whole must be one valid JSON value: one bad item makes all NULL.
    """
    large = F.when(F.octet_length(text) > (LARGE_TEXT_BYTES if limit is None else limit), text)
    items = F.from_json(large, f"`{field}` array<string>", _STRICT)[field] if field else F.from_json(large, "array<string>", _STRICT)
    parsed = F.transform(items, F.try_parse_json)
    return F.when(large_is_json(text, limit) & ~F.exists(parsed, F.isnull), parsed)


def large_is_json(text: Column, limit: int | None = None) -> Column:
    """Whether a text too large to parse whole is one JSON value; NULL for smaller texts."""
    large = F.when(F.octet_length(text) > (LARGE_TEXT_BYTES if limit is None else limit), text)
    listed = F.from_json(F.concat(F.lit("["), large, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.when(large.isNotNull(), F.coalesce((F.size(listed) == 2) & (listed[1] == _END), F.lit(False)))


def json_type(doc: Column, path: str) -> Column:
    """JSON type name of the value at ``path``.

    SQL NULL when the path is absent, ``'VOID'`` for a JSON null, otherwise
    ``'STRING'``, ``'BIGINT'``, ``'DOUBLE'``, ``'DECIMAL(p,s)'``,
    ``'OBJECT<...>'``, ``'ARRAY<...>'`` or ``'BOOLEAN'``.
    """
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def json_type_of(value: Column) -> Column:
    """JSON type name of a VARIANT value (see ``json_type``)."""
    return F.schema_of_variant(value)


def is_number_type(type_name: Column) -> Column:
    return type_name.isin(*_INTEGRAL_TYPES, *_FLOAT_TYPES) | type_name.startswith("DECIMAL")


def is_object(doc: Column, text: Column) -> Column:
    """True when ``doc`` (parsed from ``text``) is a JSON object.

    Looks at the first significant character of the text rather than the
    parsed value's schema, which would walk the whole document.
    """
    return doc.isNotNull() & _stripped(text).startswith("{")


def is_array(doc: Column, text: Column) -> Column:
    """True when ``doc`` (parsed from ``text``) is a JSON array."""
    return doc.isNotNull() & _stripped(text).startswith("[")


def string_field(doc: Column, path: str) -> Column:
    """The string at ``path``; NULL when absent, null or not a JSON string."""
    return F.when(json_type(doc, path) == "STRING", F.variant_get(doc, path, "string"))


def number_field(doc: Column, path: str) -> Column:
    """The number at ``path`` as a double; NULL when absent, null or not a number."""
    return F.when(is_number_type(json_type(doc, path)), F.variant_get(doc, path, "double"))


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` string as a date; NULL for any other shape or an invalid day."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
