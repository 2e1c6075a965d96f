"""Picture search: probe validation, exact top-k and threshold search, hits.

Scoring is a blocked matrix product.  Index objects are hashed into
blocks of bounded size and probes into chunks of bounded size; each
(block, chunk) pair meets in one task of a co-grouped shuffle, where
NumPy scores the whole block against the chunk and only the best pairs
per probe leave the task.  No probe-object pair is ever materialised as
a row, no side is collected to the driver, and the work spreads over
blocks x chunks tasks however many probes arrive.  A final window over
each probe's few candidates fixes the global rank.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ..functions.vectors import norm, vector_verdict
from ..schemas import DEFAULT_DIMENSION
from ..session import ship_package

# Defaults of the interactive search and of the example search.
TOP_K = 10
TOP_K_FLOOR = 0.6
THRESHOLD_FLOOR = 0.5
DEFAULT_LIMIT = 25

OBJECTS_PER_BLOCK = 50_000
PROBES_PER_CHUNK = 2_000
# Every chunk of probes gets a copy of the objects.  Where a probe keeps few hits, chunks
# can be larger, and smaller blocks make up for the memory.
LARGE_CHUNKS = {"objects_per_block": 32_000, "probes_per_chunk": 16_000}
# Counting keeps one number per probe; equal sides then move the fewest copies.
COUNTED_PER_SIDE = 26_000
# Probes and objects scored at once inside a task.
_SCORE_ROWS, _SCORE_OBJECTS = 512, 4096
_EXACT_PAIRS = 100_000  # pairs scored exactly at once

HIT_SCHEMA = "probe_id long, object_id long, estate_id string, certainty double"
COUNT_SCHEMA = "probe_id long, above long"


def validate_probe_vectors(probes: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Verdict per probe vector and its norm (null unless of right length and finite)."""
    verdict = vector_verdict(F.col("vector"), dim)
    return probes.select(
        "probe_id", verdict.alias("verdict"),
        F.when(verdict.isin("ok", "zero"), norm(F.col("vector"))).alias("norm"))


def usable_probes(probes: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """``probe_id, vector`` of probes whose vector may be scored."""
    return probes.where(vector_verdict(F.col("vector"), dim) == "ok").select("probe_id", "vector")


def searchable_objects(index: DataFrame) -> DataFrame:
    """``object_id, estate_id, vector`` of index objects that have a vector."""
    return index.where(F.col("vector").isNotNull()).select("object_id", "estate_id", "vector")


# --- blocked scoring -----------------------------------------------------------

def _stack(vectors: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # einsum without BLAS gives bit-identical scores for identical vectors,
    # so ties between republished copies of a listing stay exact ties.
    return np.einsum("ij,ij->i", a, b, optimize=False)


def _certainties(p: np.ndarray, o: np.ndarray) -> np.ndarray:
    """Exact certainty of each row of ``p`` with the same row of ``o``."""
    return (1.0 + _dots(p, o) / (np.sqrt(_dots(p, p)) * np.sqrt(_dots(o, o)))) / 2.0


def _certainties_of(p: np.ndarray, o: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact certainty of each pair of a row of ``p`` and a row of ``o``, some pairs at a time."""
    cuts = range(0, max(1, len(rows)), _EXACT_PAIRS)
    return np.concatenate([_certainties(p[rows[at:at + _EXACT_PAIRS]], o[cols[at:at + _EXACT_PAIRS]]) for at in cuts])


def _where(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true entries; much faster on flat arrays."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision, for a quick first look at many pairs."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (vectors / np.sqrt(_dots(vectors, vectors))[:, None]).astype(np.float32)


def _slack(dim: int) -> float:
    """More than a cosine of :func:`_directions` can be off."""
    return (dim + 8) * 2.0 ** -22


def _tiles(count: int):
    """Ranges of objects, small at first: the best of these spare most others a closer look."""
    start, size = 0, 64
    while start < count:
        yield start, min(start + size, count)
        start, size = start + size, min(2 * size, _SCORE_OBJECTS)


def _top_pairs(objects: pd.DataFrame, probes: pd.DataFrame, k: int | None, floor: float,
               exclude_same_estate: bool, as_of: bool = False) -> pd.DataFrame:
    """Best pairs per probe of one block: certainty >= floor, at most k per probe.

    Quick cosines in single precision rule out pairs that are surely below the floor or
    the k best so far; all others are scored exactly.
    """
    out = [pd.DataFrame({"probe_id": pd.Series(dtype="int64"), "object_id": pd.Series(dtype="int64"),
                         "estate_id": pd.Series(dtype="object"), "certainty": pd.Series(dtype="float64")})]
    if objects.empty or probes.empty:
        return out[0]
    o = _stack(objects["vector"])
    quick, slack = _directions(o), _slack(o.shape[1])
    object_ids, probe_ids = objects["object_id"].to_numpy(np.int64), probes["probe_id"].to_numpy(np.int64)
    estates = objects["estate_id"].to_numpy(object)
    owners = [estates, probes["estate_id"].to_numpy(object)] if exclude_same_estate else [estates]
    # Rank of the estate ids (code-point order equals UTF-8 byte order).
    ranks, _ = pd.factorize(np.concatenate(owners), sort=True)
    estate_rank, probe_rank = ranks[:len(o)], ranks[len(o):]
    arrived = objects["published_at"].to_numpy() if as_of else None
    asked = probes["submitted_at"].to_numpy() if as_of else None
    for start in range(0, len(probes), _SCORE_ROWS):
        p = _stack(probes["vector"].iloc[start:start + _SCORE_ROWS])
        sought, bar = _directions(p), np.full(len(p), 2.0 * floor - 1.0 - slack)
        rows, cols, cert = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for low, high in _tiles(len(o)):
            r, c = _where(sought @ quick[low:high].T >= bar.astype(np.float32)[:, None])
            c += low
            if exclude_same_estate:
                other = estate_rank[c] != probe_rank[start + r]
                r, c = r[other], c[other]
            if as_of:
                there = arrived[c] <= asked[start + r]
                r, c = r[there], c[there]
            exact = _certainties_of(p, o, r, c)
            keep = exact >= floor
            rows, cols, cert = (np.concatenate(both) for both in ((rows, r[keep]), (cols, c[keep]), (cert, exact[keep])))
            if k is not None:
                order = np.lexsort((object_ids[cols], estate_rank[cols], -cert, rows))
                place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                last = order[place == k - 1]
                bar[rows[last]] = np.maximum(bar[rows[last]], 2.0 * cert[last] - 1.0 - slack)
                order = order[place < k]
                rows, cols, cert = rows[order], cols[order], cert[order]
        out.append(pd.DataFrame({"probe_id": probe_ids[start + rows], "object_id": object_ids[cols],
                                 "estate_id": estates[cols], "certainty": cert}))
    return pd.concat(out[1:], ignore_index=True)


def _count_above(objects: pd.DataFrame, probes: pd.DataFrame, floor: float) -> pd.DataFrame:
    """Number of objects of one block at or above the floor, per probe."""
    probe_ids = probes["probe_id"].to_numpy(np.int64)
    counts = np.zeros(len(probe_ids), dtype=np.int64)
    if objects.empty or probes.empty:
        return pd.DataFrame({"probe_id": probe_ids, "above": counts})
    o = _stack(objects["vector"])
    quick, slack, bar = _directions(o), _slack(o.shape[1]), 2.0 * floor - 1.0
    for start in range(0, len(probes), _SCORE_ROWS):
        p = _stack(probes["vector"].iloc[start:start + _SCORE_ROWS])
        sought = _directions(p)
        for low, high in _tiles(len(o)):
            cosines = sought @ quick[low:high].T
            counts[start:start + len(p)] += (cosines > bar + slack).sum(axis=1)
            r, c = _where(np.abs(cosines - bar) <= slack)
            np.add.at(counts, start + r[_certainties_of(p, o, r, c + low) >= floor], 1)
    return pd.DataFrame({"probe_id": probe_ids, "above": counts})


def _blocked(objects: DataFrame, probes: DataFrame, objects_per_block: int,
             probes_per_chunk: int, group_key: str | None = None):
    """Give objects and probes matching (block, chunk) keys.

    Without ``group_key`` every probe meets every object: objects are
    hashed into ``B`` blocks and copied to each of ``Q`` probe chunks,
    probes are hashed into chunks and copied to each block.  With
    ``group_key`` (a cell id present on both sides) probes meet only the
    objects of their cells; a cell larger than one block is split into
    sub-blocks by hash, so a hot cell spreads over many tasks, and its
    objects are copied only as often as its own probes fill chunks.
    """
    if group_key is not None:
        return _blocked_by_key(objects, probes, objects_per_block, probes_per_chunk, group_key)
    n_probes = probes.count()
    q = max(1, math.ceil(n_probes / probes_per_chunk))
    chunk_of_probe = F.pmod(F.xxhash64("probe_id"), F.lit(q)).cast("int")
    chunks = F.explode(F.sequence(F.lit(0), F.lit(q - 1))).alias("chunk")
    n_objects = objects.count()
    b = max(1, math.ceil(n_objects / objects_per_block))
    objs = objects.select("*", F.pmod(F.xxhash64("object_id"), F.lit(b)).cast("int").alias("blk"), chunks)
    prbs = probes.select("*", chunk_of_probe.alias("chunk"),
                         F.explode(F.sequence(F.lit(0), F.lit(b - 1))).alias("blk"))
    return objs, prbs, ["blk", "chunk"]


def _blocked_by_key(objects: DataFrame, probes: DataFrame, objects_per_block: int,
                    probes_per_chunk: int, group_key: str):
    def parts(rows: DataFrame, per_part: int, name: str) -> DataFrame:
        return rows.groupBy(group_key).agg(F.ceil(F.count(F.lit(1)) / per_part).cast("int").alias(name))

    # The inner join leaves out cells that no probe visits.
    sizes = parts(objects, objects_per_block, "_blocks").join(
        parts(probes, probes_per_chunk, "_chunks"), group_key)

    def part_of(id_col: str, count: str):
        return F.pmod(F.xxhash64(id_col), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    objs = objects.join(sizes, group_key).select(
        "*", part_of("object_id", "_blocks").alias("blk"), every("_chunks").alias("chunk"))
    prbs = probes.join(sizes, group_key).select(
        "*", part_of("probe_id", "_chunks").alias("chunk"), every("_blocks").alias("blk"))
    return objs.drop("_blocks", "_chunks"), prbs.drop("_blocks", "_chunks"), [group_key, "blk", "chunk"]


def _fresh(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(c) for c in cols])


def score_pairs(objects: DataFrame, probes: DataFrame, k: int | None, floor: float,
                exclude_same_estate: bool = False, group_key: str | None = None,
                objects_per_block: int = OBJECTS_PER_BLOCK,
                probes_per_chunk: int = PROBES_PER_CHUNK, as_of: bool = False) -> DataFrame:
    """Candidate pairs: per probe and block, the k best objects at or above the floor.

    ``objects`` holds ``object_id, estate_id, vector`` and ``probes``
    ``probe_id, vector`` (plus ``estate_id`` when pairs of the same
    listing are excluded, and ``group_key`` when search is limited to
    cells).  ``k=None`` keeps every pair at or above the floor.  With
    ``as_of``, a probe meets only objects whose ``published_at`` is not
    after its ``submitted_at``.
    """
    ship_package(objects.sparkSession)
    object_cols = ["object_id", "estate_id", "vector"] + (["published_at"] if as_of else [])
    probe_cols = ["probe_id", "vector"] + (["estate_id"] if exclude_same_estate else []) \
        + (["submitted_at"] if as_of else [])
    extra = [group_key] if group_key else []
    # Fresh aliases keep the two sides apart when both derive from one table
    # (as in the self-search of near duplicates).
    objs, prbs, keys = _blocked(_fresh(objects, object_cols + extra),
                                _fresh(probes, probe_cols + extra),
                                objects_per_block, probes_per_chunk, group_key)

    def kernel(o: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        return _top_pairs(o, p, k, floor, exclude_same_estate, as_of)

    return objs.groupBy(*keys).cogroup(prbs.groupBy(*keys)).applyInPandas(kernel, HIT_SCHEMA)


def count_above_floor(objects: DataFrame, probes: DataFrame, floor: float,
                      objects_per_block: int = COUNTED_PER_SIDE,
                      probes_per_chunk: int = COUNTED_PER_SIDE) -> DataFrame:
    """``probe_id, above``: how many objects each probe scores at or above the floor."""
    ship_package(objects.sparkSession)
    objs, prbs, keys = _blocked(objects.select("object_id", "vector"),
                                probes.select("probe_id", "vector"),
                                objects_per_block, probes_per_chunk)
    objs = objs.drop("object_id")

    def kernel(o: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        return _count_above(o, p, floor)

    partial = objs.groupBy(*keys).cogroup(prbs.groupBy(*keys)).applyInPandas(kernel, COUNT_SCHEMA)
    return partial.groupBy("probe_id").agg(F.sum("above").cast("long").alias("above"))


def rank_hits(pairs: DataFrame, k: int | None, id_col: str = "probe_id",
              order_cols=("estate_id", "object_id")) -> DataFrame:
    """Global rank per probe from candidate pairs: certainty desc, then ``order_cols``.

    Each probe holds at most k candidates per block, so the window sorts a
    bounded number of rows per probe; Spark pushes the rank limit below
    the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy(id_col).orderBy(F.col("certainty").desc(), *[F.col(c) for c in order_cols])
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def search_top_k(index: DataFrame, probes: DataFrame, k: int = TOP_K, floor: float = TOP_K_FLOOR,
                 dim: int = DEFAULT_DIMENSION, **blocking) -> DataFrame:
    """For every usable probe, the k most similar objects with certainty >= floor.

    certainty = (1 + cosine) / 2 in double precision; ties rank by
    estate_id, then object_id.  Probes with unusable vectors get no rows.
    """
    if k is not None and k <= TOP_K:
        blocking = LARGE_CHUNKS | blocking
    pairs = score_pairs(searchable_objects(index), usable_probes(probes, dim), k, floor, **blocking)
    return rank_hits(pairs, k).select("probe_id", "rank", "object_id", "estate_id", "certainty")


def search_as_of(index: DataFrame, arrivals: DataFrame, probes: DataFrame, k: int = TOP_K,
                 floor: float = TOP_K_FLOOR, dim: int = DEFAULT_DIMENSION, **blocking) -> DataFrame:
    """``search_top_k`` over the objects that had arrived when each probe was submitted.

    ``arrivals`` holds ``object_id, published_at``, ``probes`` also ``submitted_at``.
    """
    def micros(name: str):
        return F.unix_micros(F.col(name).cast("timestamp")).alias(name)

    usable = probes.where(vector_verdict(F.col("vector"), dim) == "ok") \
        .select("probe_id", "vector", micros("submitted_at"))
    objects = searchable_objects(index).join(arrivals.select("object_id", micros("published_at")), "object_id")
    pairs = score_pairs(objects, usable, k, floor, as_of=True, **blocking)
    return rank_hits(pairs, k).select("probe_id", "rank", "object_id", "estate_id", "certainty")


def count_arrived(arrivals: DataFrame, probes: DataFrame) -> DataFrame:
    """``probe_id, indexed``: how many objects had arrived when each probe was submitted.

    Arrivals are counted per instant, then added up within each minute; only
    the totals per minute meet in one ordered sum.
    """
    instants = arrivals.groupBy(F.col("published_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    events = instants.withColumn("probe_id", F.lit(None).cast("long")).unionByName(
        probes.select(F.col("submitted_at").alias("at"), F.lit(0).cast("long").alias("n"), "probe_id")) \
        .withColumn("minute", F.date_trunc("minute", "at"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("minute").agg(F.sum("n").alias("total")) \
        .select("minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    # A range frame counts arrivals of the probe's own instant too.
    so_far = Window.partitionBy("minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("within", F.sum("n").over(so_far)).where("probe_id is not null") \
        .join(before, "minute").select("probe_id", (F.col("before") + F.col("within")).alias("indexed"))


def search_threshold(index: DataFrame, probes: DataFrame, floor: float = THRESHOLD_FLOOR,
                     limit: int | None = DEFAULT_LIMIT, dim: int = DEFAULT_DIMENSION,
                     **blocking) -> DataFrame:
    """Every object at or above the floor per probe, best first, at most ``limit``."""
    pairs = score_pairs(searchable_objects(index), usable_probes(probes, dim), limit, floor, **blocking)
    return rank_hits(pairs, limit).select("probe_id", "rank", "object_id", "estate_id", "certainty")


def hydrate_hits(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Hits with their object's title, price and cover picture (no description)."""
    payload = index.select("object_id", "title", "price", "image")
    return hits.join(payload, "object_id").select(
        "probe_id", "rank", "object_id", "estate_id", "title", "price", "certainty", "image")


def select_hits(picks: DataFrame, hydrated: DataFrame) -> DataFrame:
    """Each pick (a 0-based position in its probe's result) resolved to its hit."""
    chosen = picks.where(F.col("position").isNotNull()).withColumn("rank", F.col("position") + 1)
    return chosen.join(hydrated.select("probe_id", "rank", "estate_id", "title", "price", "certainty",
                                       "object_id"),
                       ["probe_id", "rank"])


def probe_hit_counts(probes: DataFrame, index: DataFrame, k: int = TOP_K, floor: float = TOP_K_FLOOR,
                     dim: int = DEFAULT_DIMENSION, hits: DataFrame | None = None) -> DataFrame:
    """Per probe: verdict, number of hits, objects at or above the floor, best certainty."""
    verdicts = validate_probe_vectors(probes, dim).select("probe_id", "verdict")
    if hits is None:
        hits = search_top_k(index, probes, k, floor, dim)
    per_probe = hits.groupBy("probe_id").agg(
        F.count(F.lit(1)).cast("int").alias("hits"), F.max("certainty").alias("best"))
    above = count_above_floor(searchable_objects(index), usable_probes(probes, dim), floor)
    return (verdicts.join(per_probe, "probe_id", "left").join(above, "probe_id", "left")
            .select("probe_id", "verdict", F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("above", F.lit(0)).cast("long").alias("above_floor"), "best"))


def listing_hit_exposure(hits: DataFrame, selections: DataFrame) -> DataFrame:
    """Per listing shown in a top-k result: times shown, probes, picks, best rank."""
    shown = hits.groupBy("estate_id").agg(
        F.count(F.lit(1)).alias("shown"), F.count_distinct("probe_id").alias("probes"),
        F.min("rank").alias("best_rank"))
    picks = selections.groupBy("estate_id").agg(F.count(F.lit(1)).alias("picks"))
    return shown.join(picks, "estate_id", "left").select(
        "estate_id", "shown", "probes", F.coalesce("picks", F.lit(0)).cast("long").alias("picks"),
        "best_rank")


def near_duplicate_listings(index: DataFrame, k: int = TOP_K, floor: float = TOP_K_FLOOR,
                            **blocking) -> DataFrame:
    """For each listing, the k most similar other listings at or above the floor.

    Each listing is represented by its newest object with a vector.  The
    same blocked scoring runs the listings against themselves, leaving out
    pairs of the same listing id inside the task.  Both sides are as large,
    so blocks and chunks are too: that moves the fewest copies.
    """
    blocking = {"probes_per_chunk": blocking.get("objects_per_block", OBJECTS_PER_BLOCK)} | blocking
    reps = (searchable_objects(index).groupBy("estate_id")
            .agg(F.max_by(F.struct("object_id", "vector"), F.col("object_id")).alias("r"))
            .select("estate_id", "r.object_id", "r.vector"))
    probes = reps.select(F.col("object_id").alias("probe_id"), "vector", "estate_id")
    pairs = score_pairs(reps, probes, k, floor, exclude_same_estate=True, **blocking)
    # A listing has one representative, so pairs are ranked by its id and only the best get names.
    ranked = rank_hits(pairs.withColumnRenamed("estate_id", "neighbour_id"), k, order_cols=("neighbour_id",))
    names = reps.select(F.col("object_id").alias("probe_id"), "estate_id")
    return ranked.join(names, "probe_id").select("estate_id", "rank", "neighbour_id", "certainty")


def session_activity(probes: DataFrame, hits: DataFrame, picks: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Per search session: probes sent, usable probes, hits shown, picks and distinct listings picked.

    ``picks`` are resolved picks (``select_hits`` rows).  Every input is
    reduced to one row per probe before the per-session aggregation, so a
    very busy session costs partial aggregates, not a gathered group.
    """
    per_probe = probes.select("probe_id", "session_id",
                              (vector_verdict(F.col("vector"), dim) == "ok").alias("usable"))
    shown = hits.groupBy("probe_id").agg(F.count(F.lit(1)).alias("hits"))
    chosen = picks.groupBy("probe_id").agg(F.count(F.lit(1)).alias("picks"))
    joined = per_probe.join(shown, "probe_id", "left").join(chosen, "probe_id", "left")
    listings = picks.join(probes.select("probe_id", "session_id"), "probe_id").groupBy("session_id").agg(
        F.count_distinct("estate_id").alias("listings_picked"))
    per_session = joined.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(F.col("usable"), 1)).alias("usable_probes"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.sum("picks"), F.lit(0)).cast("long").alias("picks"))
    return per_session.join(listings, "session_id", "left").select(
        "session_id", "probes", "usable_probes", "hits", "picks",
        F.coalesce("listings_picked", F.lit(0)).cast("long").alias("listings_picked"))
