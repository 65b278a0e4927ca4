"""Rows of an embedding table that can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, label`` of vectors without NULL or non-finite components that aren't zero.

    A ``vec_id`` that occurs more than once counts once, with its least row.
    """
    one = vectors.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("v")).select("vec_id", "v.*")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return one.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    """Embeddings of equal length as rows in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
