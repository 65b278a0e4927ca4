"""Column expressions used across the library."""

from returnlens.functions.dates import partition_date, series_name, trade_date
from returnlens.functions.json_fields import iso_date, number_field, parse_document, string_field
from returnlens.functions.returns import pct_change, return_pct, safe_ratio, value_difference

__all__ = [
    "iso_date",
    "number_field",
    "parse_document",
    "partition_date",
    "pct_change",
    "return_pct",
    "safe_ratio",
    "series_name",
    "string_field",
    "trade_date",
    "value_difference",
]
