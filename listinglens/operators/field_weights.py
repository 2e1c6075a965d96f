"""How much each embedded field counts for users, learned from what they pick.

A user who picks a hit chose it among all hits shown.  The weights make the picks as
likely as possible, where a hit's chance grows with the weighted sum of the
similarities between the probe and the hit's fields.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ..functions.vectors import is_usable, norm
from ..schemas import DEFAULT_DIMENSION
from ..session import run_folder
from . import search
from .embedding import distinct_vector_outputs

FIELDS = ["title", "price", "description", "estate_id", "image"]
# Newton steps end below this change; far fewer steps than the most allowed are usual.
TOLERANCE, MOST_STEPS = 1e-9, 100


def choices(hits: DataFrame, picks: DataFrame, probes: DataFrame, vector_outputs: DataFrame,
            dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Every hit of probes with picks: ``probe_id, rank``, its ``picks``, and the similarity ``s_<field>`` of each field.

    ``hits`` are ranked search results.  Picks without a position or beyond the last hit
    don't count; repeated ones do.  Unusable field vectors have similarity 0.
    """
    picked = picks.where(F.col("position").isNotNull()).groupBy("probe_id", (F.col("position") + 1).alias("rank")) \
        .agg(F.count("*").alias("picks"))
    shown = hits.select("probe_id", "rank", "object_id").join(picked, ["probe_id", "rank"], "left").fillna(0, ["picks"])
    answered = shown.where("picks > 0").select("probe_id").distinct()
    fields = distinct_vector_outputs(vector_outputs).select(F.col("msg_offset").alias("object_id"), *[f"{f}_vec" for f in FIELDS])
    rows = shown.join(answered, "probe_id").join(fields, "object_id", "left") \
        .join(search.usable_probes(probes, dim).withColumnRenamed("vector", "probe"), "probe_id")

    def similarity(field: str):
        vector = F.col(f"{field}_vec")
        dot = F.aggregate(F.zip_with(vector, "probe", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
        return F.when(is_usable(vector, dim), dot / norm(vector) / norm(F.col("probe"))).otherwise(0.0).alias(f"s_{field}")

    return rows.select("probe_id", "rank", "picks", *map(similarity, FIELDS))


def learn_weights(rows: DataFrame) -> tuple[np.ndarray, int]:
    """The weights of :data:`FIELDS` that explain ``rows`` (see :func:`choices`) best, and the number of picks.

    They maximise the log probability of all picks minus half the sum of squared
    weights, which has one maximum.  Each Newton step is one job that returns sums.
    """
    path = run_folder(rows.sparkSession, "choices")
    rows.repartition("probe_id").write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    weights = np.zeros(len(FIELDS))
    value, slope, bend, picks = _sums(rows, weights)
    for _ in range(MOST_STEPS if picks else 0):
        step = np.linalg.solve(bend, slope)
        # A step that overshoots is halved; near the maximum none is.
        while (found := _sums(rows, weights + step))[0] < value - 1e-12 * abs(value):
            step /= 2
        weights, (value, slope, bend, _) = weights + step, found
        if np.abs(step).max() < TOLERANCE:
            break
    return weights, picks


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Value, gradient, negated curvature and number of picks at ``weights``."""
    n, names = len(FIELDS), [f"s_{f}" for f in FIELDS]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    score = sum((F.col(name) * float(w) for name, w in zip(names, weights)), F.lit(0.0))
    likely, picks = F.exp("score"), F.col("picks")
    probe = rows.withColumn("score", score).groupBy("probe_id").agg(
        F.sum("picks").alias("n"), F.sum(likely).alias("all"), F.sum(picks * F.col("score")).alias("chosen"),
        *[F.sum(picks * F.col(s)).alias(f"c{i}") for i, s in enumerate(names)],
        *[(F.sum(likely * F.col(s)) / F.sum(likely)).alias(f"m{i}") for i, s in enumerate(names)],
        *[(F.sum(likely * F.col(names[i]) * F.col(names[j])) / F.sum(likely)).alias(f"q{i}_{j}") for i, j in pairs])
    total = probe.agg(
        F.sum("n").alias("n"), F.sum(F.col("chosen") - F.col("n") * F.log("all")).alias("value"),
        *[F.sum(F.col(f"c{i}") - F.col("n") * F.col(f"m{i}")).alias(f"g{i}") for i in range(n)],
        *[F.sum(F.col("n") * (F.col(f"q{i}_{j}") - F.col(f"m{i}") * F.col(f"m{j}"))).alias(f"h{i}_{j}") for i, j in pairs]).first()
    if not total.n:
        return 0.0, np.zeros(n), np.eye(n), 0
    bend = np.eye(n)
    for i, j in pairs:
        bend[i, j] += total[f"h{i}_{j}"]
        bend[j, i] = bend[i, j]
    return total.value - weights @ weights / 2, np.array([total[f"g{i}"] for i in range(n)]) - weights, bend, total.n


def compare_weights(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Mean place of the picked hits of held-out probes, by learned and by equal weights.

    One probe in ``folds`` is held out from the training.  Returns ``weights`` ('learned'
    or 'equal'), ``picks`` and ``mean_place`` (1 is best; a smaller one is better).
    """
    held_out = F.pmod(F.xxhash64("probe_id"), F.lit(folds)) == 0
    learned, _ = learn_weights(rows.where(~held_out))
    place = lambda weights: F.rank().over(search.Window.partitionBy("probe_id").orderBy(
        sum((F.col(f"s_{f}") * float(w) for f, w in zip(FIELDS, weights)), F.lit(0.0)).desc()))
    ranked = rows.where(held_out).select("picks", place(learned).alias("learned"), place(np.ones(len(FIELDS))).alias("equal"))
    return ranked.unpivot("picks", ["learned", "equal"], "weights", "place").groupBy("weights").agg(
        F.sum("picks").alias("picks"), (F.sum(F.col("picks") * F.col("place")) / F.sum("picks")).alias("mean_place"))
