"""Searches of an index that keeps growing."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from listinglens.operators import index as index_ops, search
from listinglens.plans import common, search_jobs


def test_each_probe_sees_the_objects_published_until_then(spark, sf001):
    got = {}
    for row in search_jobs.search_growing_index(spark, sf001, batches=3).collect():
        got.setdefault(row.probe_id, []).append((row["rank"], row.object_id, row.certainty, row.indexed))
    times = {r.msg_offset: r.published_at for r in common.ok_messages(spark, sf001).select("msg_offset", "published_at").collect()}
    objects = common.index(spark, sf001).select("object_id", "estate_id", "vector").collect()
    scored = [o for o in objects if o.vector is not None]
    vectors = np.array([o.vector for o in scored], dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    submitted = {r.probe_id: r.submitted_at for r in common.probes(spark, sf001).collect()}
    usable = search.usable_probes(common.probes(spark, sf001)).collect()
    expected_probes = 0
    for probe in usable:
        asked = submitted[probe.probe_id]
        p = np.array(probe.vector, dtype=float)
        certainty = (1 + vectors @ (p / np.linalg.norm(p))) / 2
        best = sorted((-round(c, 9), o.estate_id, o.object_id) for c, o in zip(certainty, scored)
                      if c >= 0.6 and times[o.object_id] <= asked)[:10]
        rows = sorted(got.get(probe.probe_id, []))
        assert [r[1] for r in rows] == [b[2] for b in best]
        assert all(r[3] == sum(t <= asked for t in times.values()) for r in rows[:1])
        expected_probes += bool(best)
    assert len(got) == expected_probes > 0


def test_the_split_into_batches_does_not_matter(spark, odd):
    one, many = (search_jobs.search_growing_index(spark, odd, batches=n) for n in (1, 5))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_arrivals_are_counted_across_minutes_and_at_the_same_instant(spark):
    start = datetime(2026, 3, 1, 12, 0, 30)
    seconds = [0, 0, 10, 40, 300]
    arrivals = spark.createDataFrame([(i, start + timedelta(seconds=s)) for i, s in enumerate(seconds)],
                                     "object_id long, published_at timestamp")
    asked = [-1, 0, 39, 40, 299, 9000]
    probes = spark.createDataFrame([(i, start + timedelta(seconds=s)) for i, s in enumerate(asked)],
                                   "probe_id long, submitted_at timestamp")
    got = {r.probe_id: r.indexed for r in search.count_arrived(arrivals, probes).collect()}
    assert got == {i: sum(s <= a for s in seconds) for i, a in enumerate(asked)}


def test_a_replayed_batch_adds_nothing(spark, tmp_dir):
    index_ops.create_index(spark, tmp_dir, index_ops.index_spec("stand-in", 2))
    batch = spark.createDataFrame([(n, "HN1", "t", "p", "d", [], False, None, [1.0, 0.0]) for n in range(3)],
                                  index_ops.INDEX_SCHEMA)
    for batch_id in (0, 0, 1):
        index_ops.append_batch(batch, tmp_dir, batch_id)
    assert index_ops.current_index(spark, tmp_dir).where(F.col("vector").isNotNull()).count() == 3
