"""One index through creation, appends, searches and rebuilds."""

from listinglens.operators import index as index_ops, search

PROBES = [(1, [1.0, 0.0])]


def _objects(spark, ids):
    rows = [(i, f"HN{i}", "t", "1", "d", ["u"], False, None, [1.0, float(i)]) for i in ids]
    return spark.createDataFrame(rows, index_ops.INDEX_SCHEMA)


def _found(spark, path):
    probes = spark.createDataFrame(PROBES, "probe_id long, vector array<float>")
    hits = search.search_top_k(index_ops.current_index(spark, path), probes, k=10, floor=0.0, dim=2)
    return [r.object_id for r in hits.orderBy("rank").collect()]


def test_create_append_search_rebuild_append(spark, tmp_dir):
    path, spec = f"{tmp_dir}/index", index_ops.index_spec("encoder", 2)
    index_ops.create_index(spark, path, spec)
    assert _found(spark, path) == []
    index_ops.append_batch(_objects(spark, [1, 2]), path, 0)
    assert _found(spark, path) == [1, 2]
    index_ops.append_batch(_objects(spark, [3]), path, 1)
    index_ops.append_batch(_objects(spark, [3]), path, 1)  # replayed
    assert _found(spark, path) == [1, 2, 3]
    assert index_ops.create_index(spark, path, spec).count() == 3
    index_ops.rebuild_index(spark, _objects(spark, range(1, 6)), path, spec)
    assert _found(spark, path) == [1, 2, 3, 4, 5]
    index_ops.append_batch(_objects(spark, [5, 6]), path, 2)  # 5 came with the rebuild
    index_ops.append_batch(_objects(spark, []), path, 3)
    assert _found(spark, path) == [1, 2, 3, 4, 5, 6]
