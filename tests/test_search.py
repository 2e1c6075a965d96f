"""Vectors, exact search and its laws, checked against brute force."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from listinglens.functions.vectors import unit_mean
from listinglens.operators import search
from listinglens.plans import common

OBJ_SCHEMA = "object_id long, estate_id string, vector array<float>"
PROBE_SCHEMA = "probe_id long, vector array<float>"


def test_unit_mean_of_usable_fields(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 0.0], [0.0, 1.0], None), (2, [0.0, 0.0], [float("nan"), 1.0], [1.0]), (3, [3.0, 4.0], None, None)],
        "k long, a array<float>, b array<float>, c array<float>")
    out = {r.k: r for r in unit_mean(df, ["a", "b", "c"], 2).collect()}
    assert out[1].fields == 2 and np.allclose(out[1].vector, [math.sqrt(0.5)] * 2, atol=1e-6)
    assert out[2].fields == 0 and out[2].vector is None
    assert np.allclose(out[3].vector, [0.6, 0.8], atol=1e-6)


def _index(spark, rows):
    return spark.createDataFrame(rows, OBJ_SCHEMA)


def test_certainty_and_floor(spark):
    index = _index(spark, [(1, "a", [1.0, 0.0]), (2, "b", [3.0, 4.0]), (3, "c", [0.0, 1.0]), (4, "d", [-1.0, 0.0])])
    probes = spark.createDataFrame([(0, [1.0, 0.0])], PROBE_SCHEMA)
    at_06 = search.search_top_k(index, probes, k=10, floor=0.6, dim=2).orderBy("rank").collect()
    assert [(r.object_id, round(r.certainty, 9)) for r in at_06] == [(1, 1.0), (2, 0.8)]
    at_05 = search.search_threshold(index, probes, floor=0.5, dim=2).orderBy("rank").collect()
    assert [r.object_id for r in at_05] == [1, 2, 3]


def test_unusable_probes_get_no_hits(spark):
    index = _index(spark, [(1, "a", [1.0, 0.0])])
    probes = spark.createDataFrame([(0, None), (1, [0.0, 0.0]), (2, [float("nan"), 1.0]), (3, [1.0, 0.0, 0.0])],
                                   PROBE_SCHEMA)
    assert search.search_top_k(index, probes, floor=0.0, dim=2).count() == 0
    verdicts = {r.probe_id: r.verdict for r in search.validate_probe_vectors(probes, 2).collect()}
    assert verdicts == {0: "missing", 1: "zero", 2: "not_finite", 3: "wrong_dimension"}


def test_ties_rank_by_estate_then_object(spark):
    index = _index(spark, [(5, "b", [1.0, 0.0]), (4, "b", [1.0, 0.0]), (9, "a", [2.0, 0.0])])
    probes = spark.createDataFrame([(0, [1.0, 0.0])], PROBE_SCHEMA)
    got = [(r.rank, r.object_id) for r in search.search_top_k(index, probes, dim=2).orderBy("rank").collect()]
    assert got == [(1, 9), (2, 4), (3, 5)]


def _brute_force(index_rows, probe_rows, k, floor):
    out = {}
    for pid, pv in probe_rows:
        p = np.asarray(pv, dtype=np.float64)
        scored = []
        for oid, eid, ov in index_rows:
            o = np.asarray(ov, dtype=np.float64)
            cert = (1 + p @ o / (np.linalg.norm(p) * np.linalg.norm(o))) / 2
            if cert >= floor:
                scored.append((-cert, eid, oid, cert))
        scored.sort()
        out[pid] = [(oid, cert) for _, _, oid, cert in scored[:k]]
    return out


@pytest.fixture(scope="module")
def sf_index(spark, sf001):
    return common.index(spark, sf001)


def test_top_k_matches_brute_force_with_any_blocking(spark, sf001, sf_index):
    probes = common.probes(spark, sf001)
    objs = [(r.object_id, r.estate_id, r.vector) for r in search.searchable_objects(sf_index).collect()]
    prbs = [(r.probe_id, r.vector) for r in search.usable_probes(probes).collect()]
    expected = _brute_force(objs, prbs, 10, 0.6)
    for blocking in ({}, {"objects_per_block": 37, "probes_per_chunk": 4}):
        hits = search.search_top_k(sf_index, probes, **blocking).collect()
        got = {}
        for r in sorted(hits, key=lambda r: (r.probe_id, r.rank)):
            got.setdefault(r.probe_id, []).append((r.object_id, r.certainty))
        assert set(got) == {p for p, v in expected.items() if v}
        for pid, rows in got.items():
            assert [o for o, _ in rows] == [o for o, _ in expected[pid]]
            assert np.allclose([c for _, c in rows], [c for _, c in expected[pid]], atol=1e-12)


def test_search_laws(spark, sf001, sf_index):
    probes = common.probes(spark, sf001)
    top10 = {(r.probe_id, r.rank): r.object_id for r in search.search_top_k(sf_index, probes).collect()}
    top11 = {(r.probe_id, r.rank): r.object_id for r in search.search_top_k(sf_index, probes, k=11).collect()}
    assert all(top11[key] == obj for key, obj in top10.items())
    higher = search.search_top_k(sf_index, probes, floor=0.65).select("probe_id", "object_id").collect()
    lower = set(tuple(r) for r in search.search_top_k(sf_index, probes, floor=0.6, k=10_000)
                .select("probe_id", "object_id").collect())
    assert set(tuple(r) for r in higher) <= lower
    scaled = probes.withColumn("vector", F.transform("vector", lambda x: x * F.lit(3.5)))
    again = {(r.probe_id, r.rank): r.object_id for r in search.search_top_k(sf_index, scaled).collect()}
    assert again == top10


def test_scoring_does_not_read_pictures(spark, sf001, sf_index):
    plan = search.search_top_k(sf_index, common.probes(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "ReadSchema" in line:
            assert "image:" not in line and "description" not in line


def test_near_duplicates_exclude_same_listing(spark, sf_index):
    near = search.near_duplicate_listings(sf_index)
    assert near.where(F.col("estate_id") == F.col("neighbour_id")).count() == 0
    assert near.where(F.col("certainty") < 0.6).count() == 0
    assert near.groupBy("estate_id").count().where("count > 10").count() == 0


def test_threshold_and_counts_match_brute_force(spark, sf001, sf_index):
    probes = common.probes(spark, sf001)
    objs = [(r.object_id, r.estate_id, r.vector) for r in search.searchable_objects(sf_index).collect()]
    prbs = [(r.probe_id, r.vector) for r in search.usable_probes(probes).collect()]
    everything = _brute_force(objs, prbs, len(objs), 0.5)
    unlimited = search.search_threshold(sf_index, probes, limit=None)
    assert unlimited.count() == sum(len(v) for v in everything.values())
    limited = search.search_threshold(sf_index, probes).groupBy("probe_id").count().collect()
    assert {r.probe_id: r["count"] for r in limited} == {p: min(25, len(v)) for p, v in everything.items() if v}
    above = _brute_force(objs, prbs, len(objs), 0.6)
    counts = {r.probe_id: r.above_floor for r in search.probe_hit_counts(probes, sf_index).collect()}
    assert all(counts[p] == len(v) for p, v in above.items())


def test_near_duplicates_match_brute_force(spark, sf_index):
    reps = {}
    for r in search.searchable_objects(sf_index).collect():
        if r.estate_id not in reps or r.object_id > reps[r.estate_id][0]:
            reps[r.estate_id] = (r.object_id, r.vector)
    expected = {}
    for eid, (_, v) in reps.items():
        p = np.asarray(v, dtype=np.float64)
        scored = []
        for other, (_, w) in reps.items():
            if other == eid:
                continue
            o = np.asarray(w, dtype=np.float64)
            cert = (1 + p @ o / (np.linalg.norm(p) * np.linalg.norm(o))) / 2
            if cert >= 0.6:
                scored.append((-cert, other))
        scored.sort()
        if scored:
            expected[eid] = [o for _, o in scored[:10]]
    got = {}
    for r in sorted(search.near_duplicate_listings(sf_index).collect(), key=lambda r: (r.estate_id, r.rank)):
        got.setdefault(r.estate_id, []).append(r.neighbour_id)
    assert got == expected


def _made_up_block(objects, probes):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(objects, 24)).astype(np.float32)
    vectors[-objects // 10:] = vectors[:objects // 10]  # repeated vectors tie
    block = pd.DataFrame({"object_id": np.arange(objects)[::-1], "estate_id": [f"HN{i % 9000}" for i in range(objects)],
                          "vector": list(vectors)})
    return block, pd.DataFrame({"probe_id": np.arange(probes), "estate_id": block["estate_id"][:probes],
                                "vector": list(vectors[:probes])})


def test_few_pairs_are_scored_exactly(monkeypatch):
    block, probes = _made_up_block(20_000, 50)
    scored, exact = [], search._certainties_of
    monkeypatch.setattr(search, "_certainties_of", lambda p, o, r, c: scored.append(len(r)) or exact(p, o, r, c))
    found = search._top_pairs(block, probes, 10, 0.6, exclude_same_estate=True)
    assert sum(scored) < 0.02 * 20_000 * 50
    o = np.vstack(block["vector"]).astype(float)
    o /= np.linalg.norm(o, axis=1)[:, None]
    for probe, hits in found.groupby("probe_id"):
        rows = block[["object_id", "estate_id"]].assign(certainty=((1 + o @ o[probe]) / 2).round(12))
        rows = rows[(rows["estate_id"] != probes["estate_id"][probe]) & (rows["certainty"] >= 0.6)]
        best = rows.sort_values(["certainty", "estate_id", "object_id"], ascending=[False, True, True])[:10]
        assert hits["object_id"].tolist() == best["object_id"].tolist()


def test_scoring_a_full_block_takes_little_memory():
    block, probes = _made_up_block(search.OBJECTS_PER_BLOCK, 512)
    tracemalloc.start()
    search._top_pairs(block, probes, 10, 0.6, exclude_same_estate=False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6


def test_thousands_of_probes_share_one_copy_of_the_objects(spark, monkeypatch):
    index = spark.range(40).select(F.col("id").alias("object_id"), F.lit("a").alias("estate_id"),
                                   F.array(F.lit(1.0), F.col("id") / 10).cast("array<float>").alias("vector"))
    probes = spark.range(5_000).select(F.col("id").alias("probe_id"), F.expr("array(1f, 0f)").alias("vector"))
    moved, blocked = [], search._blocked
    monkeypatch.setattr(search, "_blocked", lambda *args: moved.append(blocked(*args)) or moved[-1])
    counts = search.probe_hit_counts(probes, index, dim=2).select("verdict", "hits", "above_floor", "best").distinct().collect()
    assert [objects.count() for objects, _, _ in moved] == [40, 40]
    assert [tuple(r) for r in counts] == [("ok", 10, 40, 1.0)]


def test_large_chunks_take_no_more_memory_than_large_blocks():
    def peak(score, objects, probes):
        block, sought = _made_up_block(max(objects, probes), probes)
        tracemalloc.start()
        score(block[:objects], sought)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    def top(block, sought):
        return search._top_pairs(block, sought, search.TOP_K, 0.6, exclude_same_estate=False)

    def count(block, sought):
        return search._count_above(block, sought, 0.6)

    usual = search.OBJECTS_PER_BLOCK, search.PROBES_PER_CHUNK
    assert peak(top, *search.LARGE_CHUNKS.values()) <= peak(top, *usual)
    assert peak(count, search.COUNTED_PER_SIDE, search.COUNTED_PER_SIDE) <= peak(count, *usual)


def test_the_nearest_centre_is_found_without_scoring_most(monkeypatch):
    centres, objects = _made_up_block(5_000, 200)
    scored, exact = [], search._certainties_of
    monkeypatch.setattr(search, "_certainties_of", lambda p, o, r, c: scored.append(len(r)) or exact(p, o, r, c))
    found = search._top_pairs(centres, objects, 1, 0.0, exclude_same_estate=False)
    assert sum(scored) < 0.05 * 5_000 * 200
    assert len(found) == 200 and np.allclose(found["certainty"], 1.0)


def test_searching_as_of_a_time_takes_little_memory():
    block, probes = _made_up_block(search.OBJECTS_PER_BLOCK, 512)
    block, probes = block.assign(published_at=block["object_id"]), probes.assign(submitted_at=25_000)
    tracemalloc.start()
    found = search._top_pairs(block, probes, 10, 0.6, exclude_same_estate=False, as_of=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
    assert len(found) == 5120 and found["object_id"].max() <= 25_000
