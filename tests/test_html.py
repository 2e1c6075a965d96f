"""Page extraction: the element tree, link lists and detail fields."""

import pytest
from pyspark.sql import functions as F
from listinglens.operators import crawl

BASE = "https://listings.example"

INDEX_PAGE = """
<ul class="ulpro wide">
  <li><a href="/a.html">A</a><a href="/ignored.html">more</a></li>
  <li><div><a href="/b.html">B</a></div></li>
  <li><a href="/a.html">A again</a></li>
  <li>no link</li>
</ul>
"""

DETAIL_PAGE = """
<h1> Căn hộ <b>view hồ</b></h1>
<div class="proleft">Mã: <span>HN10</span></div>
<div class="proright">Giá: <span>$1,200</span><span>/tháng</span></div>
<div class="property-gallery-preview property-box-image-inner"><img src="/1.jpg"><img src="/2.jpg"></div>
<ul class="ultech"><li>Tầng:&nbsp;2</li><li>Giờ:&nbsp;8:&nbsp;30</li><li>Tầng:&nbsp;3</li></ul>
<div class="dbox">ignored<div> Rộng <div>thoáng</div></div><div>&nbsp;</div><div>Gần hồ</div></div>
"""


def test_index_items(spark):
    pages = spark.createDataFrame([(1, "u", True, bytearray(INDEX_PAGE.encode()))],
                                  "page_no int, url string, ok boolean, content binary")
    items = crawl.index_items(pages)
    links, rejects = crawl.extract_links(items, BASE)
    got = [(r.link_pos, r.url) for r in links.orderBy("link_pos").collect()]
    assert got == [(0, BASE + "/a.html"), (1, BASE + "/b.html"), (2, BASE + "/a.html")]
    assert [r.link_pos for r in rejects.collect()] == [3]


def test_page_without_list_gives_no_links(spark):
    pages = spark.createDataFrame([(1, "u", True, bytearray(b"<ul class='menu'><li><a href='/x'>x</a></li></ul>"))],
                                  "page_no int, url string, ok boolean, content binary")
    links, rejects = crawl.extract_links(crawl.index_items(pages), BASE)
    assert links.count() == 0 and rejects.count() == 0


def _detail_rows(spark, pages):
    df = spark.createDataFrame([(f"u{i}", "detail", True, bytearray(p.encode())) for i, p in enumerate(pages)],
                               "url string, kind string, ok boolean, content binary")
    return crawl.extract_detail_fields(df.withColumnRenamed("content", "content"))


def test_detail_page_round_trip(spark):
    fields = _detail_rows(spark, [DETAIL_PAGE])
    listings, rejects = crawl.assemble_listings(fields, BASE)
    row = listings.collect()[0]
    assert rejects.count() == 0
    assert row.title == " Căn hộ view hồ"
    assert row.price == "$1,200"
    assert row.id == "HN10"
    assert row.image_urls == [BASE + "/1.jpg", BASE + "/2.jpg"]
    assert row.property_info == {"Tầng": "3", "Giờ": "8"}
    assert row.description == "Rộng thoáng\nthoáng\n\nGần hồ"


def test_rejects_and_empty_containers(spark):
    no_h1 = DETAIL_PAGE.replace("<h1>", "<h2>").replace("</h1>", "</h2>")
    no_src = DETAIL_PAGE.replace('<img src="/2.jpg">', "<img>")
    plain_space = DETAIL_PAGE.replace("Tầng:&nbsp;2", "Tầng: 2")
    empty = ("<h1>t</h1><div class='proleft'><span>HN1</span></div><div class='proright'><span>p</span></div>"
             "<div class='property-gallery-preview property-box-image-inner'></div>"
             "<ul class='ultech'></ul><div class='dbox'></div>")
    fields = _detail_rows(spark, [no_h1, no_src, plain_space, empty])
    listings, rejects = crawl.assemble_listings(fields, BASE)
    reasons = {r.url: r.reason for r in rejects.collect()}
    assert reasons == {"u0": "missing element", "u1": "image without src", "u2": "attribute without separator"}
    row = listings.collect()[0]
    assert (row.image_urls, row.property_info, row.description) == ([], {}, "")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_counts_are_consistent(spark, data_root, scale):
    import os

    from listinglens.plans import crawl_jobs

    folder = os.path.join(data_root, scale)
    listings = crawl_jobs.crawl_listing_files(spark, folder)
    rejects = crawl_jobs.crawl_rejects(spark, folder)
    fanout = crawl_jobs.crawl_link_fanout(spark, folder)
    totals = fanout.agg(F.sum("links"), F.sum("listings"), F.sum("rejects")).first()
    assert totals[1] == listings.count()
    # every link is either a listing or a detail-level reject
    detail_rejects = rejects.where(F.col("stage").isin("detail_fetch", "extract")).count()
    assert totals[0] == totals[1] + detail_rejects
    assert listings.select("page_no", "link_pos").distinct().count() == listings.count()
