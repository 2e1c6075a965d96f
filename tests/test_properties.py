"""Property checks with generated inputs (Hypothesis)."""

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from listinglens.operators import crawl, search

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

vectors = st.lists(st.floats(-1, 1, allow_nan=False, width=32), min_size=3, max_size=3).filter(
    lambda v: any(abs(x) > 1e-3 for x in v))


@SETTINGS
@given(objects=st.lists(vectors, min_size=1, max_size=30), probe=vectors,
       k=st.integers(1, 5), floor=st.floats(0.0, 1.0), scale=st.floats(0.1, 10.0))
def test_search_laws(spark, objects, probe, k, floor, scale):
    index = spark.createDataFrame([(i, f"HN{i % 7}", v) for i, v in enumerate(objects)],
                                  "object_id long, estate_id string, vector array<float>")
    probes = spark.createDataFrame([(0, probe)], "probe_id long, vector array<float>")

    def run(kk, fl, pr=probes):
        return [r.object_id for r in search.search_top_k(index, pr, k=kk, floor=fl, dim=3).orderBy("rank").collect()]

    top_k = run(k, floor)
    assert run(k + 1, floor)[:k] == top_k
    assert set(run(100, min(1.0, floor + 0.1))) <= set(run(100, floor))
    scaled = probes.withColumn("vector", F.transform("vector", lambda x: x * F.lit(scale)))
    assert run(k, floor, scaled) == top_k
    # brute force
    p = np.asarray(probe, dtype=np.float64)
    scored = sorted((-(1 + p @ np.asarray(v, np.float64) / (np.linalg.norm(p) * np.linalg.norm(np.asarray(v, np.float64)))) / 2,
                     f"HN{i % 7}", i) for i, v in enumerate(objects))
    expected = [i for c, _, i in scored if -c >= floor][:k]
    assert top_k == expected


names = st.sampled_from(["Tầng", "Giờ", "Hướng", "a"])
values = st.text(alphabet="xyz 1:", max_size=5)


@SETTINGS
@given(pairs=st.lists(st.tuples(names, values), max_size=6))
def test_attribute_map_keeps_last_value(spark, pairs):
    texts = [f"{k}:\u00a0{v}" for k, v in pairs]
    df = spark.createDataFrame([(texts,)], "attr_texts array<string>")
    got = df.select(crawl._attribute_map(F.col("attr_texts")).alias("m")).first().m
    expected = {}
    for t in texts:
        parts = t.split(":\u00a0")
        expected[parts[0]] = parts[1]
    assert got == expected
