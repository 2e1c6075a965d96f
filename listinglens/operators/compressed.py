"""Index vectors as short codes, for a first search pass that reads little.

Each component of a unit vector becomes one of 16 levels, two components to a byte.
The levels follow the distribution of that component over the whole index.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.vectors import norm
from ..schemas import DEFAULT_DIMENSION
from ..session import ship_package
from . import search

LEVELS = 16
FIRST_PASS = 100
# Levels lie closer where values are dense, but not in proportion: that would leave rare, large values too coarse.
_SHARES = [NormalDist().cdf(3 ** 0.5 * NormalDist().inv_cdf(i / LEVELS)) for i in range(1, LEVELS)]


def fit_codebook(objects: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """``component, bounds, levels``: between which bounds a value takes which level.

    A level is the mean of the values it stands for.  One row per component, however many objects there are.
    """
    units = _units(objects)
    found = units.agg(*[F.percentile_approx(F.get("vector", i), _SHARES).alias(f"c{i}") for i in range(dim)]).first()
    bounds = [sorted(column or [0.0] * (LEVELS - 1)) for column in found]
    levels = units.select(F.posexplode("vector").alias("component", "value")).withColumn("bounds", _constant(bounds, F.col("component"))) \
        .groupBy("component", "bounds", F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("level")).agg(F.avg("value").alias("mean"))
    # A level that no value takes stands for the bound beside it.
    means = F.map_from_entries(F.collect_list(F.struct("level", "mean")))
    return levels.groupBy("component", "bounds").agg(means.alias("means")).select("component", "bounds", F.transform(
        F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda i: F.coalesce(
            F.try_element_at("means", i), F.get("bounds", F.least(i, F.lit(LEVELS - 2))))).alias("levels"))


def _constant(rows: list[list[float]], at):
    return F.get(F.array(*[F.array(*map(F.lit, row)) for row in rows]), at)


def _units(objects: DataFrame) -> DataFrame:
    vector = F.transform("vector", lambda x: x.cast("double"))
    return objects.where(F.col("vector").isNotNull()).select("object_id", F.transform(vector, lambda x: x / norm(F.col("vector"))).alias("vector"))


def compress(objects: DataFrame, codebook: DataFrame) -> DataFrame:
    """``object_id, code`` of every object with a vector; half a byte for each component."""
    ship_package(objects.sparkSession)
    bounds = [row.bounds for row in codebook.orderBy("component").collect()]

    @pandas_udf("binary")
    def encode(vectors: pd.Series) -> pd.Series:
        values = np.array(vectors.tolist()).reshape(len(vectors), -1)
        levels = np.array([np.searchsorted(b, column) for b, column in zip(bounds, values.T)], np.uint8).reshape(-1, len(values)).T
        return pd.Series([row.tobytes() for row in levels[:, ::2] << 4 | levels[:, 1::2]], dtype=object)

    return _units(objects).select("object_id", encode("vector").alias("code"))


def restore(codes: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add ``restored``, the vector that a code stands for."""
    ship_package(codes.sparkSession)
    levels = np.array([row.levels for row in codebook.orderBy("component").collect()], np.float32)

    @pandas_udf("array<float>")
    def decode(found: pd.Series) -> pd.Series:
        pairs = np.frombuffer(b"".join(found), np.uint8).reshape(len(found), -1)
        numbers = np.stack([pairs >> 4, pairs & 15], axis=2).reshape(len(found), -1)
        return pd.Series(list(levels[np.arange(len(levels)), numbers]), dtype=object)

    return codes.withColumn("restored", decode("code"))


def write_codes(objects: DataFrame, path: str) -> None:
    """Store codebook and codes beside each other."""
    fit_codebook(objects).coalesce(1).write.mode("overwrite").parquet(f"{path}/codebook")
    compress(objects, objects.sparkSession.read.parquet(f"{path}/codebook")).write.mode("overwrite").parquet(f"{path}/codes")


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """``object_id, code, restored`` of every stored code."""
    return restore(spark.read.parquet(f"{path}/codes"), spark.read.parquet(f"{path}/codebook"))


def first_pass(codes: DataFrame, probes: DataFrame, first: int = FIRST_PASS) -> DataFrame:
    """``probe_id, object_id`` of the ``first`` best objects by restored vectors alone."""
    objects = codes.select("object_id", F.lit("").alias("estate_id"), F.col("restored").alias("vector"))
    found = search.score_pairs(objects, search.usable_probes(probes), first, 0.0)
    return search.rank_hits(found, first).select("probe_id", "object_id")


def search_codes(codes: DataFrame, objects: DataFrame, probes: DataFrame, k: int = search.TOP_K,
                 floor: float = search.TOP_K_FLOOR, first: int = FIRST_PASS) -> DataFrame:
    """The k best objects: all are compared by code, and only the ``first`` of them exactly."""
    chosen = first_pass(codes, probes, first)
    exact = chosen.join(search.searchable_objects(objects), "object_id") \
        .join(search.usable_probes(probes).withColumnRenamed("vector", "probe"), "probe_id")
    dot = F.aggregate(F.zip_with("vector", "probe", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    scored = exact.withColumn("certainty", (1 + dot / norm(F.col("vector")) / norm(F.col("probe"))) / 2)
    return search.rank_hits(scored.where(F.col("certainty") >= floor), k).select("probe_id", "rank", "object_id", "estate_id", "certainty")
