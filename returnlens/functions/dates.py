"""Date helpers for quote times, URLs and output partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnlens.functions.json_fields import iso_date


def trade_date(fecha: Column) -> Column:
    """The date part of a local trade time such as ``2024-02-09T17:00:02-03:00``.

    The text before the first ``T`` is taken as is, with no time-zone shift:
    going through a timestamp would move late-evening quotes to the next day in
    a UTC session. NULL when that text is not a valid ``YYYY-MM-DD`` date.
    """
    return iso_date(F.substring_index(fecha, "T", 1))


def partition_date(day: Column) -> Column:
    """A date as ``yyyyMMdd`` text, the layout of the result partitions."""
    return F.date_format(day, "yyyyMMdd")


def date_text(day: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text, the layout of baseline files."""
    return F.date_format(day, "yyyy-MM-dd")


def series_name(url: Column) -> Column:
    """The URL text after its last ``/``, verbatim (a trailing ``/`` gives '')."""
    return F.substring_index(url, "/", -1)


def series_name_clean(url: Column) -> Column:
    """The last non-empty path segment of a URL, without any query string."""
    path = F.substring_index(url, "?", 1)
    trimmed = F.regexp_replace(path, "/+$", "")
    return F.substring_index(trimmed, "/", -1)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
