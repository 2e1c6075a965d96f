"""Approximate search, result documents and exports."""

import os

import numpy as np
import pyarrow as pa

from listinglens.operators import results, search


def test_results_round_trip(spark, tmp_dir):
    hits = spark.createDataFrame(
        [(1, 2, "b", "$2", bytearray(os.urandom(100))), (1, 1, "a", "$1", None), (2, 1, "c", "3", bytearray(b"x"))],
        "probe_id long, rank int, title string, price string, image binary")
    docs = results.write_results(hits, f"{tmp_dir}/docs").collect()
    assert {r.probe_id: r.hits for r in docs} == {1: 2, 2: 1}
    assert all("\n" not in r.body for r in docs)
    back, rejects = results.read_results(spark, f"{tmp_dir}/docs")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, hits.collect()))
    assert rejects.count() == 0


def test_export_names_and_files(spark, tmp_dir):
    # Made-up hits: a path-like title and two hits sharing one name.
    hits = spark.createDataFrame(
        [(1, 1, "Studio", "$1,200", bytearray(b"p1")), (1, 2, "../x", "$5", bytearray(b"p2")),
         (2, 1, "Studio", "$1,200", bytearray(b"p3"))],
        "probe_id long, rank int, title string, price string, image binary")
    out = results.export_hit_images(hits, f"{tmp_dir}/export").collect()
    names = {(r.probe_id, r.rank): (r.file_name, r.caption) for r in out}
    assert names[(1, 1)] == ("Studio-1,200-1-1.png", "Studio - $1,200")
    assert names[(1, 2)][0] == ".._x-5.png"
    written = sorted(os.listdir(f"{tmp_dir}/export/pictures"))
    assert written == sorted(n for n, _ in names.values())


def test_export_names_are_distinct_and_short(spark, tmp_dir):
    # Made-up titles: one equals the name that a clash gives to another, one is too long for a file name.
    rows = [(1, 1, "A", "1"), (1, 2, "A", "1"), (1, 3, "A", "1-1-1"), (1, 4, "Nhà phố " * 90, "5"), (1, 5, None, None), (1, 6, "B", "2")]
    hits = spark.createDataFrame([(*r, bytearray(b"p")) for r in rows], "probe_id long, rank int, title string, price string, image binary")
    names = {r["rank"]: r.file_name for r in results.export_hit_images(hits, f"{tmp_dir}/export").collect()}
    assert names[6] == "B-2.png" and names[1] == "A-1-1-1.png"
    assert sorted(os.listdir(f"{tmp_dir}/export/pictures")) == sorted(set(names.values())) and len(names) == 6
