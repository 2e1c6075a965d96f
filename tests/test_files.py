"""Listing files, ordering and numbering."""

import json

from pyspark.sql import functions as F

from listinglens.functions.positions import number_rows
from listinglens.operators import publishing
from listinglens.schemas import LISTING
from listinglens.sources.listing_files import read_listings_json

# Made-up listings for the round trips: quotes, commas, newlines, outer spaces and Vietnamese text.
LISTINGS = [
    (' Căn hộ "đẹp", gần hồ ', "$1,200", ["https://x/1.jpg"], {"Tầng": "3", "Giờ": "8"}, "Dòng 1\nDòng 2", "HN2"),
    ("Studio", None, [], {}, "", "HN10"),
    ("a,b", "Liên hệ", None, None, None, "hn1"),
    ("Studio", None, [], {}, "", "HN10"),
]


def _listings(spark):
    return spark.createDataFrame(LISTINGS, LISTING)


def test_json_array_file(spark, tmp_dir):
    path = f"{tmp_dir}/array.json"
    docs = [{"title": "x", "id": "HN1", "extra": 1}, {}, {"title": "y", "id": "HN2"}]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(docs, f, indent=2, ensure_ascii=False)
    back = read_listings_json(spark, path, array=True).orderBy("src_pos").collect()
    assert [(r.src_pos, r.id, r.title) for r in back] == [(0, "HN1", "x"), (1, None, None), (2, "HN2", "y")]


def test_sort_is_binary_and_stable(spark):
    df = spark.createDataFrame([("HN2", 1, 0), ("HN10", 1, 1), ("hn1", 1, 2), ("HN1", 1, 3), ("HN10", 0, 5),
                                (None, 0, 0)], "id string, page_no int, link_pos int")
    out = publishing.sort_listings(df.repartition(3)).orderBy("pos").collect()
    assert [(r.pos, r.id, r.page_no) for r in out] == [
        (0, "HN1", 1), (1, "HN10", 0), (2, "HN10", 1), (3, "HN2", 1), (4, "hn1", 1)]


def test_number_rows_is_contiguous(spark):
    df = spark.range(0, 1000, 1, 7).select(F.col("id").alias("v"))
    out = number_rows(df, "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1000))
    assert all(r.pos == r.v for r in out)


def test_published_value_decodes_to_listing(spark):
    df = _listings(spark).withColumn("page_no", F.lit(1)).withColumn("link_pos", F.monotonically_increasing_id())
    msgs = publishing.publish_listings(df)
    back = msgs.select("seq", F.from_json(F.col("value").cast("string"), LISTING).alias("l")).orderBy("seq")
    ids = [r.l.id for r in back.collect()]
    assert ids == sorted(ids)
    first = json.loads(bytes(msgs.orderBy("seq").first().value).decode("utf-8"))
    assert list(first) == ["title", "price", "image_urls", "property_info", "description", "id"]
