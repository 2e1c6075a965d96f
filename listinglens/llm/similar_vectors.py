"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least ``c`` have a squared distance of at most
``2 - 2c``.  Vectors are rotated and their coordinates dealt to a few blocks.
Each block gets a share of that distance in proportion to the variance it holds.
The shares add up to the whole, so two similar vectors stay within the share of
at least one block.  The steps:

1. Collapse equal vectors.
2. For each block, cut its leading coordinate into cells a few times as wide as
   the block's distance allows, and put each vector into its cell.  It also visits
   the cell below if it is near enough to the border.
3. Inside a cell, compare the block's coordinates, and confirm what lies within
   its share by the cosine of the whole vectors.  The first block that admits a
   pair counts it.
4. Add up the links of each vector, and join connected vectors.

Crowded cells are cut into tiles, and each two tiles meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from ..operators.components import connected_components
from .tables import python_ready, stored
from .vector_rows import labelled_vectors, stack

BLOCKS = 4
CELL_WIDTH = 3
TILE = 2048
# The rotation is fitted on so many vectors.  Any rotation gives the same result.
FITTED_ON = 4096
# Coordinates are rounded to whole steps, so that every task finds the same distances.
STEPS = 1 << 15


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Returns one row per id: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable, its own included) and
    ``kept`` (whether that is its own).

    Vectors without a label, null, empty or zero vectors, and vectors with a null or
    non-finite component are linked with nothing; so are vectors of different
    lengths.  Rows that repeat an id count once, and rows without an id are left out.
    Other columns are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    python_ready(spark)
    rows = labelled_vectors(vectors, id_col, vector_col, label_col).where("id is not null")
    usable = F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    classes = stored(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    near = stored(_near(classes, 2 - 2 * cosine, cosine), "near-vectors")
    links = near.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = connected_components(near.select(F.col("rep").alias("a"), F.col("peer").alias("b"))) \
        .select(F.col("node").alias("rep"), "component")
    found = classes.join(links, "rep", "left").join(joined, "rep", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component"))
    placed = rows.where(usable).join(found, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return placed.unionByName(alone).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def _near(classes: DataFrame, distance: float, cosine: float) -> DataFrame:
    """``rep``, ``links`` and a ``peer`` that it is connected with, for each task that finds links of ``rep``."""
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = classes.orderBy(F.xxhash64("rep")).limit(FITTED_ON).select("vector").toPandas()
    space = _Subspaces(_unit(stack(sample["vector"], width)), distance)
    sized = classes.withColumn("width", F.size("vector"))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, block, cell, visits in space.cells(_unit(stack(batch["vector"], width))):
                yield batch.iloc[rows].assign(block=block, cell=cell, visits=visits)

    schema = StructType([*sized.schema]).add("block", "integer").add("cell", "long").add("visits", "boolean")
    entries = stored(sized.mapInPandas(cells, schema), "vector-cells")
    cell = ["label", "width", "block", "cell"]
    tiles = entries.groupBy(*cell).agg(F.count("*").alias("size")).where("size > 1") \
        .select(*cell, F.ceil(F.col("size") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int")
    dealt = entries.join(tiles, cell).withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    return dealt.groupBy(*cell, "low", "high").applyInPandas(
        lambda group: _links(group, space, width, cosine), "rep long, links long, peer long")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(sum(column * column for column in vectors.T))[:, None]


class _Subspaces:
    """Blocks of rotated coordinates, and the squared distance that each allows."""

    def __init__(self, sample: np.ndarray, distance: float):
        width = sample.shape[1]
        variance, axes = np.linalg.eigh(sample.T @ sample / max(len(sample), 1))
        ranked = np.argsort(-variance)
        blocks = [ranked[b::BLOCKS] for b in range(min(BLOCKS, width))]
        self.rotation = axes[:, np.concatenate(blocks)]
        ends = np.cumsum([len(b) for b in blocks])
        self.columns = [slice(end - len(b), end) for b, end in zip(blocks, ends)]
        held = np.array([variance[b].clip(1e-6).sum() for b in blocks])
        # Rounding moves two coordinates apart by one step at most.
        whole = (math.sqrt(distance) * STEPS + math.sqrt(width)) ** 2
        self.allowed = np.ceil(whole * held / held.sum())

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        # Adding column by column gives the same sums in every task, unlike a matrix product.
        return np.rint(sum(column[:, None] * axis for column, axis in zip(vectors.T, self.rotation)) * STEPS)

    def cells(self, vectors: np.ndarray) -> Iterator[tuple]:
        """Row numbers with their block and cell, and whether they only visit it."""
        points = self.coordinates(vectors)
        for block, columns in enumerate(self.columns):
            leading, reach = points[:, columns.start], math.isqrt(int(self.allowed[block]))
            home = leading // (CELL_WIDTH * reach)
            yield np.arange(len(points)), block, home.astype(int), False
            low = np.flatnonzero(leading - home * CELL_WIDTH * reach <= reach)
            yield low, block, home[low].astype(int) - 1, True

    def admits(self, block: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of points lie within the block's share; exact, as all numbers are whole."""
        a, b = left[:, self.columns[block]], right[:, self.columns[block]]
        return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T) <= self.allowed[block]


def _links(group: pd.DataFrame, space: _Subspaces, width: int, cosine: float) -> pd.DataFrame:
    """Links inside one cell, between two of its tiles or within one."""
    vectors = _unit(stack(group["vector"], width))
    points, block = space.coordinates(vectors), group["block"].iat[0]
    visits, tile, place = group["visits"].to_numpy(), group["tile"].to_numpy(), np.arange(len(group))
    two_tiles = group["low"].iat[0] != group["high"].iat[0]
    linked = np.zeros((len(group), len(group)), bool)
    for at in range(0, len(group), 256):
        some = slice(at, at + 256)
        # Two visitors meet in their own cell.
        near = space.admits(block, points[some], points) & (place[some, None] < place) & ~(visits[some, None] & visits)
        if two_tiles:
            near &= tile[some, None] != tile
        for earlier in range(block if near.any() else 0):
            near &= ~space.admits(earlier, points[some], points)
        if near.any():
            linked[some] = near & (vectors[some] @ vectors.T >= cosine)
    linked |= linked.T
    rows, copies, reps = np.flatnonzero(linked.any(axis=1)), group["copies"].to_numpy(), group["rep"].to_numpy()
    return pd.DataFrame({"rep": reps[rows], "links": np.array([copies[linked[row]].sum() for row in rows], int),
                         "peer": reps[_peers(linked, rows)]})


def _peers(linked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, the first row that it is connected with."""
    peer = np.full(len(linked), -1)
    for row in rows:
        reached = np.array([row]) if peer[row] < 0 else rows[:0]
        while len(reached):
            peer[reached] = row
            reached = np.flatnonzero(linked[reached].any(axis=0) & (peer < 0))
    return peer[rows]
