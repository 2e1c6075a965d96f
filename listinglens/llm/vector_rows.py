"""Vectors as rows that Python tasks can stack."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def labelled_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector``, one row per id.

    The vector is null if it is missing, or holds a null or non-finite
    component.  Of rows that repeat an id, the one with the smallest label and
    vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    return rows.select("id", F.struct("label", F.when(finite, F.col("vector")).alias("vector")).alias("row")) \
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def stack(vectors: pd.Series, width: int) -> np.ndarray:
    """A matrix with one vector per row, filled up with zeros where vectors are shorter."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out
