"""Vector expressions evaluated inside the JVM with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def vector_verdict(vec: Column, dim: int) -> Column:
    """'missing', 'wrong_dimension', 'not_finite', 'zero' or 'ok'."""
    finite = F.forall(vec, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    nonzero = F.exists(vec, lambda x: x != 0)
    return (
        F.when(vec.isNull(), F.lit("missing"))
        .when(F.size(vec) != dim, F.lit("wrong_dimension"))
        .when(~finite, F.lit("not_finite"))
        .when(~nonzero, F.lit("zero"))
        .otherwise(F.lit("ok"))
    )


def is_usable(vec: Column, dim: int) -> Column:
    """True when the vector can be scored: right length, finite, not all zero."""
    return F.coalesce(vector_verdict(vec, dim) == "ok", F.lit(False))


def norm(vec: Column) -> Column:
    """Euclidean norm in double precision."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_mean(df: DataFrame, inputs: list[str], dim: int, out: str = "vector",
              count_out: str = "fields") -> DataFrame:
    """Add the equal-weight mean of the usable ``inputs`` vectors, scaled to unit length.

    ``out`` is a float vector, null when no input is usable or the mean is
    zero; ``count_out`` counts the usable inputs.  Sums and the norm are
    computed in double precision.  Usability is evaluated once per input
    column before the element-wise sums, which keeps the interpreted
    lambda work per row small.
    """
    flags = [f"_usable_{i}" for i in range(len(inputs))]
    df = df.select("*", *[is_usable(F.col(c), dim).alias(f) for c, f in zip(inputs, flags)])
    zeros = F.array_repeat(F.lit(0.0), dim)
    total = None
    for c, f in zip(inputs, flags):
        term = F.when(F.col(f), F.transform(F.col(c), lambda x: x.cast("double"))).otherwise(zeros)
        total = term if total is None else F.zip_with(total, term, lambda a, b: a + b)
    count = sum((F.when(F.col(f), 1).otherwise(0) for f in flags), F.lit(0))
    df = df.select("*", count.alias(count_out), total.alias("_sum")).drop(*flags)
    length = norm(F.col("_sum"))
    vector = F.when((F.col(count_out) > 0) & (length > 0),
                    F.transform(F.col("_sum"), lambda x: ((x / F.col(count_out)) / (length / F.col(count_out))).cast("float")))
    return df.withColumn(out, vector).drop("_sum")
