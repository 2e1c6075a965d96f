"""The live index ends in the same rows whatever arrives first.  All messages are made up for the tests."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from listinglens.operators import  messages
from listinglens.schemas import FEED_MESSAGE, VECTOR_FIELDS
from listinglens.sinks.picture_table import PictureTable
from listinglens.streaming import live_index

PNG = b"\x89PNG\r\n\x1a\n"
VECTORS = "msg_offset long, model string, " + ", ".join(f"{f} array<float>" for f in VECTOR_FIELDS)
FETCHES = "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, content binary, error string"


def message(offset, listing, url):
    value = json.dumps({"id": listing, "title": f"t{offset}", "image_urls": [url]}).encode() if listing else b"{}"
    return offset, 0, None, value, None


def vector(offset, first):
    return offset, "m", [first] + [1.0] * 23, None, None, None, None


def fetch(number, url, day, body):
    return number, url, datetime.datetime(2026, 3, day), 200, None, body, None


FEED = [message(1, "A", "u1"), message(2, "B", "u2"), message(3, "A", "u3"), message(4, None, "u1"),
        message(5, "C", "u1"), message(6, "a", "u9"), message(3, "A", "u3")]
EMBEDDED = [vector(1, 1.0), vector(3, 2.0), vector(2, float("nan")), vector(5, 3.0), vector(3, 2.0), vector(4, 1.0)]
# u1 gets a picture late, u2 loses its picture, u3 gets a newer one.
TRIED = [fetch(1, "u1", 1, b"<html>"), fetch(2, "u1", 9, PNG + b"1"), fetch(3, "u2", 1, PNG), fetch(4, "u2", 2, None),
         fetch(5, "u3", 5, PNG + b"new"), fetch(6, "u3", 4, PNG + b"old")]


def landed(rows, step, of, backwards):
    rows = rows[::-1] if backwards else rows
    return rows[step::of]


def test_vectors_and_most_messages_are_worked_out_once(spark):
    feed, vectors, downloads = (spark.createDataFrame([], s) for s in (FEED_MESSAGE, VECTORS, live_index.ATTEMPT_SCHEMA))
    rules = "PropagateEmptyRelation", "ConvertToLocalRelation"
    spark.conf.set("spark.sql.optimizer.excludedRules", ",".join(f"org.apache.spark.sql.catalyst.optimizer.{r}" for r in rules))
    try:
        plan = live_index.listing_updates(feed, vectors, downloads)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    filters = [line for line in plan.splitlines() if " Filter " in line]
    assert "zip_with" in plan and not [line for line in filters if "zip_with" in line]
    # Only the join on the cover's address looks into messages to leave out those without one.
    assert len([line for line in filters if "from_json" in line]) == 1


def test_parts_of_messages_that_are_no_listings_leave_nothing(spark, tmp_dir):
    feed = spark.createDataFrame([message(7, "A", "u1"), message(8, "B", None), message(9, None, "u1")], FEED_MESSAGE)
    vectors = spark.createDataFrame([vector(8, 1.0), vector(9, 1.0), vector(7, float("nan"))], VECTORS)
    downloads = spark.createDataFrame([("u1", 1, None, "png", None, 0), (None, 2, None, "png", None, 0)], live_index.ATTEMPT_SCHEMA)
    index = live_index.LiveIndex(tmp_dir, buckets=2)
    index.merge(live_index.listing_updates(feed, vectors, downloads), 0)
    assert sorted((r.estate_id, r.object_id, r.vector is not None, r.cover and r.cover.fetch_id) for r in index.rows(spark).collect()) == [
        ("A", 7, False, 1), ("B", 8, True, None)]


def update(estate, number, title=None, values=None):
    listing = (title, None, None, None) if title else None
    return estate, number, listing, values, None


def parts(spark, *rows):
    schema = live_index.OBJECT_SCHEMA.replace(", bucket int", "")
    return spark.createDataFrame(list(rows), schema)


def test_repeated_and_stopped_batches_change_nothing(spark, tmp_dir):
    index = live_index.LiveIndex(tmp_dir, buckets=2)
    rows = lambda: sorted((r.estate_id, r.object_id, r.listing and r.listing.title, r.vector) for r in index.rows(spark).collect())
    index.merge(parts(spark, update("A", 1, "one"), update("B", 1, "b"), update("C", 4, values=[1.0])), 0)
    index.merge(parts(spark, update("A", 2, "two"), update("A", 1, values=[9.0])), 1)
    expected = [("A", 2, "two", None), ("B", 1, "b", None), ("C", 4, None, [1.0])]
    assert rows() == expected
    index.merge(parts(spark, update("A", 2, "two"), update("A", 1, values=[9.0])), 1)
    assert rows() == expected
    # Stopped after the merged rows were complete: the next try only puts them in place.
    parts(spark, update("C", 4, "four", [1.0]), *[update(e, 1, e) for e in "AB"]).write.parquet(f"{tmp_dir}/staged-2/rows")
    spark.range(1).write.parquet(f"{tmp_dir}/staged-2/complete")
    index.merge(parts(spark, update("never", 1, "read")), 2)
    assert ("C", 4, "four", [1.0]) in rows() and "never" not in {r[0] for r in rows()}


def buckets_read(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"\d+", part) for part in re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)]


def test_batches_read_only_their_buckets(spark, tmp_dir):
    urls = [f"u{i}" for i in range(200)]
    table = PictureTable(f"{tmp_dir}/pictures", buckets=16)
    table.write(spark.createDataFrame([(u, bytearray(PNG)) for u in urls], "url string, content binary"))
    found = table.near(spark.createDataFrame([("u5",), (None,), ("u5",)], "url string"))
    assert found.where("url = 'u5'").count() == 1 and 0 < found.count() < 40
    assert "bucket" in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:60]
    assert table.near(spark.createDataFrame([], "url string")).count() == 0
    index = live_index.LiveIndex(f"{tmp_dir}/index", buckets=16)
    index.merge(parts(spark, *[update(u, 1, u) for u in urls]), 0)
    some = index.rows(spark, [3])
    assert buckets_read(some)[0][-1] == "3" and {r.bucket for r in some.select(F.col("bucket")).collect()} == {3}
