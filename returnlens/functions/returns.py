"""Return arithmetic: absolute change and percent return against a baseline.

Three conventions are supported. ``standard`` is the usual one. The two legacy
conventions reproduce reports written by earlier versions of the jobs, so old
outputs can be reconciled with new ones:

=====================  ===============  ======================  ==================
convention             difference       return_pct              base 100, now 125
=====================  ===============  ======================  ==================
``standard``           latest - base    (latest - base) / base  +25
``legacy_equity``      base - latest    (base - latest) / latest  -20
``legacy_indicator``   base - latest    (base - latest) / base  -25
=====================  ===============  ======================  ==================

Division uses ``try_divide`` and a zero guard, so a zero or NULL denominator
gives NULL instead of an error (ANSI mode) or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONVENTIONS = ("standard", "legacy_equity", "legacy_indicator")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, F.try_divide(numerator, denominator))


def pct_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100, NULL when old is 0 or an operand is NULL."""
    return safe_ratio(new - old, old) * 100.0


def value_difference(base: Column, latest: Column, convention: str = "standard") -> Column:
    _check(convention)
    return latest - base if convention == "standard" else base - latest


def return_pct(base: Column, latest: Column, convention: str = "standard") -> Column:
    _check(convention)
    diff = value_difference(base, latest, convention)
    denominator = latest if convention == "legacy_equity" else base
    return safe_ratio(diff, denominator) * 100.0


def _check(convention: str) -> None:
    if convention not in CONVENTIONS:
        raise ValueError(f"unknown convention {convention!r}; expected one of {CONVENTIONS}")
