"""Shards by a hierarchical weighted hash tree.

A tree has regions, racks and shards with weights.  A row descends it
level by level: every child of a node draws ``-ln(u) / weight`` from a hash
of the row's key and the child's name, and the least draw wins.  A child's
draw depends on nothing but the key, its name and its weight, so a changed
weight moves rows only into or out of the subtree whose weight changed,
and shares follow the weights.

``grown`` adds a shard as a region of its own.  Rows then move into that
shard and nowhere else.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

Tree = dict[str, dict[str, dict[int, float]]]

SHARDS_A_RACK, RACKS_A_REGION = 2, 2
ROWS_A_RUN = 5000


def even_tree(shards: int) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, two to a rack and two racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_A_RACK
        region = rack // RACKS_A_REGION
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return float(node) if not isinstance(node, dict) else sum(_weight(child) for child in node.values())


def _descend(key: Column, node: dict, path: str) -> Column:
    """The shard that a key reaches below a node."""
    children = {name: child for name, child in node.items() if _weight(child) > 0}

    def below(name):
        child = children[name]
        return _descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))

    if len(children) == 1:
        return below(next(iter(children)))
    names = list(children)
    draws = []
    for i, name in enumerate(names):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(unit) / F.lit(_weight(children[name]))).alias("draw"), F.lit(i).alias("child")))
    chosen = F.least(*draws)["child"]
    branch = None
    for i, name in enumerate(names):
        branch = F.when(chosen == i, below(name)) if branch is None else branch.when(chosen == i, below(name))
    return branch


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key.  Null keys share one shard."""
    return _descend(key, tree, "").cast("int")


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id") -> DataFrame:
    """Every row with its ``shard`` and its ``slot``, its place from 0 without gaps in the shard.

    All input columns stay, except that columns named ``shard`` or ``slot``
    are replaced.  Rows with equal ids share a shard and get slots of their
    own; rows with a null id share one shard.  An empty table gives an empty
    result.  Slots are numbered in short runs with an offset each, so no
    task holds a whole shard.
    """
    # Runs of about ROWS_A_RUN rows in each shard.
    shards = sum(len(s) for racks in tree.values() for s in racks.values())
    runs = max(1, ceil(docs.count() / (ROWS_A_RUN * shards)))
    key = F.col(id_col)
    run = F.pmod(F.xxhash64(F.lit("run"), key), F.lit(runs)).cast("int")
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(key, tree)).withColumn("_run", run)
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_run").count() \
        .select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    in_run = Window.partitionBy("shard", "_run").orderBy(id_col)
    return placed.withColumn("_place", F.row_number().over(in_run)).join(offsets, ["shard", "_run"]) \
        .withColumn("slot", (F.col("_offset") + F.col("_place") - 1).cast("long")).drop("_run", "_place", "_offset")
