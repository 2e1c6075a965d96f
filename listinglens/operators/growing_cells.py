"""Cells of an index that keeps growing: new objects join cells, full cells split.

Unlike cells trained once (:mod:`~listinglens.operators.cells`), these are never
retrained.  A batch of objects joins the cells with the nearest centres, and only
cells that it overfills are cut anew; all other objects keep their cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.vectors import norm
from ..schemas import DEFAULT_DIMENSION
from ..session import read_if_present, run_folder, ship_package
from . import search

FULL = 100
# More objects than these of one overfull cell are cut in separate tasks.
CUT_TOGETHER = 20_000
TURNS = 10
LEAST_VISITED, VISITED_SHARE = 10, 0.25

_MEMBER = "object_id long, estate_id string, vector array<double>, cell_id long"
_CELL = "cell_id long, total array<double>, members long, born long"


def cut(vectors: np.ndarray, full: int = FULL) -> np.ndarray:
    """Part number of each vector.  Vectors are cut in two until no part is over ``full``.

    A cut starts across the direction of most variance and turns towards the line
    between both means.  Each side keeps a quarter at least, so parts don't get tiny.
    """
    part, todo, done = np.zeros(len(vectors), int), [np.arange(len(vectors))], 0
    while todo:
        rows = todo.pop()
        if len(rows) <= full:
            part[rows], done = done, done + 1
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        at = len(rows) // 2
        for _ in range(TURNS):
            order = np.argsort(centred @ direction, kind="stable")
            low, high = centred[order[:at]].mean(axis=0), centred[order[at:]].mean(axis=0)
            direction = high - low
            below = int((centred @ direction < (low + high) @ direction / 2).sum())
            at = min(max(below, math.ceil(len(rows) / 4)), len(rows) * 3 // 4)
        order = rows[np.argsort(centred @ direction, kind="stable")]
        todo += [order[:at], order[at:]]
    return part


class GrowingCells:
    """Objects with their cells, stored in batches under ``path``.

    A batch writes its own objects and those that changed cell, and the list of all
    cells.  Writing a batch again replaces it, as long as no later one was written.
    """

    def __init__(self, path: str, full: int = FULL, dim: int = DEFAULT_DIMENSION):
        self.path, self.full, self.dim = path.rstrip("/"), full, dim

    def cells(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """``cell_id``, ``total`` (sum of its vectors), ``members`` and the batch it was ``born`` in."""
        written = read_if_present(spark, f"{self.path}/cells", _CELL + ", batch long")
        if written is None:
            return spark.createDataFrame([], _CELL)
        earlier = written if batch_id is None else written.where(F.col("batch") < batch_id)
        last = earlier.agg(F.max("batch")).first()[0]
        return earlier.where(F.col("batch") == F.lit(last)).drop("batch")

    def members(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """``object_id, estate_id, vector, cell_id`` of every object.

        A cell born in some batch has its members written from that batch on; older rows
        with its number belong to the cell that it was cut from.
        """
        rows = read_if_present(spark, f"{self.path}/members", _MEMBER + ", batch long")
        if rows is None:
            return spark.createDataFrame([], _MEMBER)
        rows = rows if batch_id is None else rows.where(F.col("batch") < batch_id)
        return rows.join(self.cells(spark, batch_id).select("cell_id", "born"), "cell_id") \
            .where(F.col("batch") >= F.col("born")).select("object_id", "estate_id", "vector", "cell_id")

    def append(self, objects: DataFrame, batch_id: int) -> None:
        """Add a batch of index objects; those without a vector are left out."""
        spark = objects.sparkSession
        ship_package(spark)
        known = self.cells(spark, batch_id)
        arrived = self._written(self._joined(_unit_objects(objects), known), "arrived")
        sums = self._sums(arrived)
        grown = known.unionByName(sums.withColumn("born", F.lit(batch_id).cast("long"))).groupBy("cell_id").agg(
            self._total(), F.sum("members").alias("members"), F.min("born").alias("born"))
        grown = self._written(grown, "grown")
        over = grown.where((F.col("members") > self.full) | (F.col("cell_id") < 0))
        crowd = self.members(spark, batch_id).unionByName(arrived).join(over.select("cell_id", "members"), "cell_id")
        chunk = F.pmod(F.xxhash64("object_id"), F.ceil(F.col("members") / CUT_TOGETHER)).alias("chunk")
        full = self.full

        def regroup(group: pd.DataFrame) -> pd.DataFrame:
            part = pd.Series(cut(np.vstack(group["vector"]), full), group.index)
            # A part is named by its first object, which lies in no other cell.
            return group[["object_id", "estate_id", "vector"]].assign(cell_id=group["object_id"].groupby(part).transform("min"))

        moved = self._written(crowd.select("*", chunk).groupBy("cell_id", "chunk").applyInPandas(regroup, _MEMBER), "moved")
        replaced = over.select("cell_id")
        arrived.join(replaced, "cell_id", "left_anti").unionByName(moved).write.mode("overwrite").parquet(f"{self.path}/members/batch={batch_id}")
        grown.join(replaced, "cell_id", "left_anti").unionByName(self._sums(moved).withColumn("born", F.lit(batch_id).cast("long"))) \
            .write.mode("overwrite").parquet(f"{self.path}/cells/batch={batch_id}")

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        path = run_folder(rows.sparkSession, name)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _total(self, column: str = "total") -> Column:
        return F.array(*[F.sum(F.get(column, i)) for i in range(self.dim)]).alias("total")

    def _sums(self, members: DataFrame) -> DataFrame:
        return members.groupBy("cell_id").agg(self._total("vector"), F.count("*").alias("members"))

    def _joined(self, objects: DataFrame, cells: DataFrame) -> DataFrame:
        """Objects with the cell of the nearest centre; -1 while there are no cells."""
        if cells.isEmpty():
            return objects.withColumn("cell_id", F.lit(-1).cast("long"))
        nearest = search.rank_hits(search.score_pairs(
            _centres(cells), objects.select(F.col("object_id").alias("probe_id"), "vector"), 1, 0.0), 1)
        return objects.join(nearest.select(F.col("probe_id").alias("object_id"), F.col("object_id").alias("cell_id")), "object_id") \
            .select("object_id", "estate_id", "vector", "cell_id")

    def search(self, probes: DataFrame, k: int = search.TOP_K, floor: float = search.TOP_K_FLOOR) -> DataFrame:
        """The k best objects of the quarter of cells (ten at least) whose centres are nearest to each probe."""
        spark = probes.sparkSession
        cells = self.cells(spark)
        visited = max(LEAST_VISITED, math.ceil(cells.count() * VISITED_SHARE))
        usable = search.usable_probes(probes, self.dim)
        near = search.rank_hits(search.score_pairs(_centres(cells), usable, visited, 0.0), visited)
        visits = usable.join(near.select("probe_id", F.col("object_id").alias("cell_id")), "probe_id")
        found = search.score_pairs(self.members(spark), visits, k, floor, group_key="cell_id")
        return search.rank_hits(found, k).select("probe_id", "rank", "object_id", "estate_id", "certainty")


def _unit_objects(objects: DataFrame) -> DataFrame:
    vector = F.transform("vector", lambda x: x.cast("double"))
    return objects.where(F.col("vector").isNotNull()).select(
        "object_id", "estate_id", F.transform(vector, lambda x: x / norm(F.col("vector"))).alias("vector"))


def _centres(cells: DataFrame) -> DataFrame:
    """Cells as objects to search; the direction of the sum is that of the mean."""
    return cells.where(F.exists("total", lambda x: x != 0)).select(
        F.col("cell_id").alias("object_id"), F.col("cell_id").cast("string").alias("estate_id"), F.col("total").alias("vector"))
