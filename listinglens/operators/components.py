"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import run_folder

# A node with more than this share of all edges is crowded: there are at most two per share.
CROWDED_SHARE = 1 / 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another one.

    ``edges`` holds ``a`` and ``b``, both long or both string; the result has
    ``node`` and ``component`` of that type.  Repeated edges and edges of a
    node to itself change nothing; an edge with a null end is ignored.

    Each round links a node's larger neighbours to its smallest one, then its
    smaller ones, so the rounds grow with the logarithm of the longest path.
    Every round is written to a table, which cuts the lineage.
    """
    pairs = _written(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, _state(pairs)
    while now != before and now[0]:
        wide = _written(_link_larger(pairs, now[0]))
        pairs = _written(_link_smaller(wide, now[0]))
        before, now = now, _state(pairs)
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _written(pairs: DataFrame) -> DataFrame:
    path = run_folder(pairs.sparkSession, "components")
    pairs.write.parquet(path)
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path)


def _state(pairs: DataFrame):
    """Number of edges and a checksum; both stay the same once every node points to its smallest."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _with_least(rows: DataFrame, edges: int) -> DataFrame:
    """Add ``m``, the smaller of ``u`` and its smallest neighbour, to every row.

    Minima of crowded nodes, a few thousand at most, are broadcast, so the
    edges of such a node never meet in one task.
    """
    least = rows.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("degree"))
    crowded = F.col("degree") > max(1.0, edges * CROWDED_SHARE)
    marked = rows.join(F.broadcast(least.where(crowded).select("u", F.col("m").alias("near"))), "u", "left")
    ordinary = marked.where("near is null").drop("near").join(least.where(~crowded).select("u", "m"), "u")
    return ordinary.unionByName(marked.where("near is not null").withColumnRenamed("near", "m"))


def _link_larger(pairs: DataFrame, edges: int) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both, edges).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(pairs: DataFrame, edges: int) -> DataFrame:
    linked = _with_least(pairs, edges)
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v") \
        .unionByName(linked.select("u", F.col("m").alias("v"))).distinct()
