"""Listing vectors: combining per-field encoder outputs, and their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.vectors import is_usable, unit_mean, vector_verdict
from ..schemas import DEFAULT_DIMENSION, VECTOR_FIELDS


def distinct_vector_outputs(vector_outputs: DataFrame) -> DataFrame:
    """Encoder outputs with re-embedded copies removed (one row per msg_offset).

    Re-embedded copies are identical rows, so a whole-row ``distinct``
    removes them with a hash aggregation.
    """
    return vector_outputs.distinct()


def embed_listings(vector_outputs: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """One listing vector per message: unit-length mean of its usable field vectors.

    A field vector is usable when it is present, has ``dim`` finite
    entries and is not all zero.  Returns ``object_id, vector, fields,
    image_used``; ``vector`` is null when no field is usable.
    """
    combined = unit_mean(vector_outputs.select("msg_offset", *VECTOR_FIELDS), VECTOR_FIELDS, dim)
    return combined.select(
        F.col("msg_offset").alias("object_id"),
        "vector",
        F.col("fields").cast("int").alias("fields"),
        is_usable(F.col("image_vec"), dim).alias("image_used"),
    )


def vector_quality_report(vector_outputs: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Per field: how many encoder outputs are missing, mis-sized, non-finite, zero or usable."""
    rows = distinct_vector_outputs(vector_outputs)
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), vector_verdict(F.col(c), dim).alias("verdict"))
        for c in VECTOR_FIELDS])).alias("v")).select("v.*")

    def count_of(verdict):
        return F.sum(F.when(F.col("verdict") == verdict, 1).otherwise(0)).cast("long").alias(
            "usable" if verdict == "ok" else verdict)

    return stacked.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        count_of("missing"), count_of("wrong_dimension"), count_of("not_finite"),
        count_of("zero"), count_of("ok"),
    )
