"""Normalisation of issuer descriptions.

Issuer names arrive with case, spacing and accent-composition variants
(``"Río"`` written with a combining accent, trailing blanks, upper case).
``normalize_description`` maps them to one key: Unicode NFC, case-folded,
surrounding white space removed and inner runs collapsed to one space.

Spark has no NFC normalisation built in, so the key is computed by a
vectorised pandas UDF. Callers apply it to *distinct* descriptions (a few per
ticker), never per record, so Python stays off the hot path.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the library to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@F.pandas_udf(T.StringType())
def _normalize_series(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_text, na_action="ignore")


def normalize_description(text: Column) -> Column:
    """Normalised issuer description (see module docstring)."""
    return _normalize_series(text)
