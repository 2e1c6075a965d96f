"""Near-duplicate texts by SetSketch registers.

Two texts are linked when their sets of distinct 5-word shingles have a
Jaccard similarity of at least 0.75.  The steps:

1. Sketch every text (``set_sketch``) and collapse texts with equal sets.
2. Band the registers: texts that agree in all registers of a band share a
   bucket.  With 40 bands of 5 registers, a pair at the threshold misses
   every bucket with a chance of about 2 in 100,000.
3. Link each text to the most central text of its buckets.  This joins
   most of a group at a cost that is linear in its size, however large.
4. Other pairs that share a bucket and are still in different components are
   compared in blocks of bounded size.  Inside a task, sketches rule out
   pairs by likelihood and the full sets confirm the rest; only links
   leave the task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..operators.components import connected_components
from .set_sketch import hash_parameters, likely_similarity, sketch
from .shingles import shingle_sets
from .tables import python_ready, stored

WIDTH = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 40, 5
BLOCK = 400


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of linked texts for every document.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (smallest doc_id reachable over links,
    its own included) and ``kept`` (whether the document is that one).

    Null, empty and blank texts have no shingles, are linked with nothing
    and are kept.  A row without an id has a null component and is kept.
    Rows that repeat an id count as one document.  An empty table gives an
    empty result; other columns of the input are ignored.
    """
    python_ready(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketched = stored(source.mapInPandas(
        _sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = sketched.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    # Bands follow from the set, so any member of a class has those of its representative.
    members = stored(_shared_buckets(sketched.join(
        classes, (sketched.set_key == classes.set_key) & (sketched.doc_id == classes.rep))
        .select("rep", "bands").dropDuplicates(["rep"])), "buckets")
    links = _links(source, members)
    joined = connected_components(links).select(F.col("node").alias("rep"), "component")
    placed = classes.join(joined, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("found"))
    return sketched.join(placed, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies left: the one with the smallest id.

    All columns stay.  Of rows that repeat an id one stays; rows without an
    id all stay.
    """
    dropped = near_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    identified = docs.where(F.col(id_col).isNotNull())
    return identified.join(dropped, identified[id_col] == dropped["_dropped"], "left_anti") \
        .dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors, shifts = hash_parameters(BANDS * ROWS)
    for batch in batches:
        sizes, keys, bands = [], [], []
        for found in shingle_sets(batch["text"].tolist(), WIDTH):
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            registers = sketch(found, factors, shifts).tobytes()
            bands.append([_key(i, registers[i * ROWS:(i + 1) * ROWS]) for i in range(BANDS)] if len(found) else [])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": keys, "bands": bands})


def _key(band: int, registers: bytes) -> int:
    """A band's registers and its number as one long; distinct for distinct input."""
    return int.from_bytes(registers, "big") << 8 | band


def _shared_buckets(reps: DataFrame) -> DataFrame:
    """``rep``, ``bucket``, ``size`` of every bucket that holds at least two texts."""
    placed = reps.select("rep", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return placed.join(shared, "bucket").select("rep", "bucket", "size")


def _links(source: DataFrame, members: DataFrame) -> DataFrame:
    """Links that connect every component of similar texts, as columns ``a`` and ``b``."""
    weights = members.groupBy("rep").agg(F.sum("size").alias("weight"))
    sets = stored(source.join(weights.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                  .mapInPandas(_full_sets, "rep long, shingles binary, registers binary")
                  .groupBy("rep").agg(F.min_by(F.struct("shingles", "registers"), F.length("shingles")).alias("set")), "sets")
    central = members.join(weights, "rep").groupBy("bucket").agg(
        F.max_by("rep", F.struct("weight", -F.col("rep"))).alias("hub"))
    spokes = stored(members.join(central, "bucket").select("rep", "hub").where("rep <> hub").distinct(), "spokes")
    near_hub = spokes.join(sets, "rep").select("rep", "hub", F.col("set").alias("left_set")) \
        .join(sets.select(F.col("rep").alias("hub"), F.col("set").alias("right_set")), "hub")
    first = stored(near_hub.select("rep", "hub", "left_set.*", F.col("right_set.shingles").alias("other"),
                                   F.col("right_set.registers").alias("other_registers"))
                   .mapInPandas(_confirmed, "a long, b long"), "links")
    parts = connected_components(first).select(F.col("node").alias("rep"), "component")
    # Every text was compared with the hubs of its buckets, so only pairs of other texts are open.
    others = members.join(central, "bucket").where("rep <> hub").join(parts, "rep", "left") \
        .select("bucket", "rep", F.coalesce("component", "rep").alias("component"))
    still_open = others.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("rep").alias("first")).where("lo < hi")
    kin = stored(others.join(still_open, "bucket").select("bucket", "rep", "component", "first"), "kin")
    rest = _in_blocks(stored(_pools(kin), "pools"), sets).groupBy("pool", "left_block", "right_block") \
        .applyInPandas(_block_links, "a long, b long")
    return first.unionByName(stored(rest, "block-links"))


def _pools(kin: DataFrame) -> DataFrame:
    """``pool``, ``rep``, ``component``: sets of texts that hold every pair sharing an open bucket.

    A family is all texts that open buckets connect, similar or not.  Small
    families are one pool, so that each text moves once.  Boilerplate can
    connect any number of texts; there, every bucket is a pool, and a text
    moves once for each of its buckets instead of once for every block.
    """
    families = connected_components(kin.select(F.col("rep").alias("a"), F.col("first").alias("b"))) \
        .select(F.col("node").alias("rep"), F.col("component").alias("family"))
    placed = kin.join(families, "rep")
    moves = lambda size: F.col(size) * F.ceil(F.col(size) / BLOCK)
    whole = placed.select("family", "rep").distinct().groupBy("family").agg(F.count("*").alias("texts"))
    split = placed.groupBy("family", "bucket").agg(F.count("*").alias("texts")) \
        .groupBy("family").agg(F.sum(moves("texts")).alias("by_bucket"))
    choice = whole.join(split, "family").select("family", (moves("texts") <= F.col("by_bucket")).alias("together"))
    return placed.join(choice, "family").select(
        F.when(F.col("together"), F.xxhash64("family")).otherwise(F.col("bucket")).alias("pool"), "rep", "component").distinct()


def _in_blocks(pools: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of each pool dealt to every pair of blocks that its own block takes part in."""
    blocks = pools.groupBy("pool").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("n_blocks")).cast("int")
    return pools.join(blocks, "pool").withColumn("block", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))) \
        .join(sets, "rep").select(
            "pool", F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"),
            "block", "rep", "component", "set.shingles", "set.registers")


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors, shifts = hash_parameters(BANDS * ROWS)
    for batch in batches:
        found = list(shingle_sets(batch["text"].tolist(), WIDTH))
        yield pd.DataFrame({"rep": batch["doc_id"], "shingles": [s.tobytes() for s in found],
                            "registers": [sketch(s, factors, shifts).tobytes() for s in found]})


def _similar(left: np.ndarray, right: np.ndarray) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= SIMILARITY_PERCENT * (len(left) + len(right) - shared)


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), BANDS * ROWS)


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose sketches allow the similarity and whose full sets have it."""
    for batch in batches:
        left = [np.frombuffer(s, np.uint64) for s in batch["shingles"]]
        right = [np.frombuffer(s, np.uint64) for s in batch["other"]]
        keep = np.zeros(len(batch), bool)
        if len(batch):
            keep = likely_similarity(_registers(batch["registers"]), _registers(batch["other_registers"]),
                                     np.array([len(s) for s in left]), np.array([len(s) for s in right]),
                                     SIMILARITY_PERCENT / 100)
            keep &= np.array([bool(k) and _similar(x, y) for k, x, y in zip(keep, left, right)])
        yield pd.DataFrame({"a": batch["rep"][keep], "b": batch["hub"][keep]})


def _block_links(group: pd.DataFrame) -> pd.DataFrame:
    """One link for each two components of a pair of blocks that similar texts connect."""
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    registers = _registers(group["registers"])
    reps, blocks = group["rep"].to_numpy(), group["block"].to_numpy()
    parts = group["component"].to_numpy().copy()
    one_block = group["left_block"].iat[0] == group["right_block"].iat[0]
    found = []
    for i in range(len(group)):
        others = np.flatnonzero(parts != parts[i])
        others = others[others > i] if one_block else others[(blocks[others] != blocks[i]) & (others > i)]
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= SIMILARITY_PERCENT * np.maximum(sizes[others], sizes[i])
        others = others[fits]
        if not len(others):
            continue
        mine = np.broadcast_to(registers[i], (len(others), registers.shape[1]))
        plausible = likely_similarity(mine, registers[others], np.full(len(others), sizes[i]), sizes[others],
                                      SIMILARITY_PERCENT / 100)
        for j in others[plausible]:
            if parts[j] != parts[i] and _similar(sets[i], sets[j]):
                found.append((reps[i], reps[j]))
                parts[parts == parts[j]] = parts[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
