"""Hard negatives by the threshold algorithm over sorted component lists.

A hard negative of an anchor and one of its positives has another label but
scores nearly as high as the positive.  Candidates lie in blocks.  In a block,
each component has a list of the candidates in the order of that component.
Anchors read the lists from the end that their sign points to, all lists at the
same depth, and score whatever they meet.  What they haven't met can't score
above the threshold, the sum over all components of the anchor's value times the
last one read.  An anchor stops once the threshold falls strictly below the
lowest score that it still keeps in each of its windows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from .tables import python_ready, stored
from .vector_rows import labelled_vectors, stack

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
BLOCK, CHUNK = 16_384, 16_384
# Anchors that read together inside a task, and the depths at which they stop to compare.
TOGETHER, FIRST_DEPTH = 512, 16

_MET = "anchor_id long, positive_id long, positive_score long, id long, score long"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The hardest negatives of every anchor and positive.

    Components become ``floor(256 * x)``, and the score of two rows is their
    integer inner product.  Higher scores come first, ties by smaller id.  The
    positives of an anchor are its first five other rows of the same label.  For
    each, the first three rows of other labels count whose score is 50 to 95 % of
    the positive's.  Where there are fewer, all count.

    ``anchors`` holds the ids to search for, in a column named as ``id_col``.
    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.

    Rows without an id, label or vector take no part, nor do those with a null or
    non-finite component.  Missing components of shorter vectors count as 0.  Rows that
    repeat an id count once.  Scores must stay below 2^53.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    python_ready(vectors.sparkSession)
    usable = labelled_vectors(vectors, id_col, vector_col, label_col).where(
        "id is not null and label is not null and vector is not null")
    rows = stored(usable.select("id", "label", F.transform(
        "vector", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")), "scored-vectors")
    wanted = stored(rows.join(anchors.select(F.col(id_col).alias("id")), "id", "left_semi"), "anchors")
    everything = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score")))
    positives = stored(_first(_met(rows, wanted.withColumn("windows", everything), True, POSITIVES), POSITIVES, "anchor_id")
                       .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Only positives with a score of 0 or more have a window that isn't empty.
    windows = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("windows"))
    negatives = _first(_met(rows, wanted.join(windows, "id"), False, NEGATIVES), NEGATIVES, "anchor_id", "positive_id")
    return negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                            "positive_score", F.col("score").alias("negative_score"))


def _first(met: DataFrame, k: int, *group: str) -> DataFrame:
    """The first ``k`` rows of each group; every block has brought at most that many."""
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _met(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of every block for each window of each anchor.

    Every block meets every chunk of anchors in a task of its own.
    """
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, chunks = math.ceil(count / BLOCK) or 1, math.ceil(anchors.count() / CHUNK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", dealt(blocks).alias("block"), each(chunks).alias("chunk"))
    right = anchors.select("*", dealt(chunks).alias("chunk"), each(blocks).alias("block"))

    def search(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asking.empty:
            return pd.DataFrame(columns=_names(_MET))
        lists = _Lists(candidates, width)
        return pd.concat([_search(lists, asking.iloc[at:at + TOGETHER], width, same_label, k)
                          for at in range(0, len(asking), TOGETHER)])

    return left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInPandas(search, _MET)


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(",")]


class _Lists:
    """The sorted lists of a block, read from both ends.

    ``steps`` holds, for growing depths, the candidates that some list shows for the
    first time, and the components last read from the top and the bottom.
    """

    def __init__(self, candidates: pd.DataFrame, width: int):
        self.ids, self.labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
        self.values = stack(candidates["vector"], width)
        order, self.steps = np.argsort(self.values, axis=0, kind="stable"), []
        unseen, columns, done, depth = np.ones(len(order), bool), np.arange(width), 0, FIRST_DEPTH
        while done < len(order) and unseen.any():
            depth = min(depth, len(order))
            shown = np.zeros(len(order), bool)
            shown[order[done:depth]] = True
            shown[order[len(order) - depth:len(order) - done]] = True
            self.steps.append((np.flatnonzero(shown & unseen), self.values[order[-depth], columns],
                               self.values[order[depth - 1], columns]))
            unseen &= ~shown
            done, depth = depth, depth * 2
        if unseen.any():  # vectors without components stand in no list
            self.steps.append((np.flatnonzero(unseen), np.zeros(width), np.zeros(width)))


def _search(lists: _Lists, asking: pd.DataFrame, width: int, same_label: bool, k: int) -> pd.DataFrame:
    """The first ``k`` candidates of each window of the anchors, as far as this block has them."""
    vectors, ids, labels = stack(asking["vector"], width), asking["id"].to_numpy(), asking["label"].to_numpy()
    windows = [(row, w["positive_id"], w["positive_score"]) for row, found in enumerate(asking["windows"]) for w in found]
    owner = np.array([w[0] for w in windows])
    # Scores are whole numbers, so the bounds of a window are too.
    low = np.array([-np.inf if w[2] is None else -(-LOWEST * w[2] // 100) for w in windows])
    high = np.array([np.inf if w[2] is None else HIGHEST * w[2] // 100 for w in windows])
    kept = [[] for _ in windows]
    open_windows = np.arange(len(windows))
    for shown, top, bottom in lists.steps:
        active = np.unique(owner[open_windows])
        scores = vectors[active] @ lists.values[shown].T
        fits = (labels[active][:, None] == lists.labels[shown]) == same_label
        fits &= ids[active][:, None] != lists.ids[shown]
        threshold = np.maximum(vectors * top, vectors * bottom).sum(axis=1)
        still_open = []
        for w in open_windows:
            at = np.searchsorted(active, owner[w])
            inside = np.flatnonzero(fits[at] & (scores[at] >= low[w]) & (scores[at] <= high[w]))
            if len(inside) > k:
                # Ties with the kth stay until ids decide.
                inside = inside[scores[at][inside] >= -np.partition(-scores[at][inside], k - 1)[k - 1]]
            kept[w] = sorted(kept[w] + [(-scores[at][i], lists.ids[shown[i]]) for i in inside])[:k]
            least = -kept[w][-1][0] if len(kept[w]) == k else -np.inf
            if threshold[owner[w]] >= max(least, low[w]):
                still_open.append(w)
        open_windows = np.array(still_open, int)
        if not len(open_windows):
            break
    return pd.DataFrame([(ids[row], positive, score, found, int(-order)) for (row, positive, score), best in zip(windows, kept)
                         for order, found in best], columns=_names(_MET)).astype(
        {"positive_id": "Int64", "positive_score": "Int64"})
