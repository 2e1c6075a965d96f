"""Crawls from seeds and topics with several partitions."""

from pyspark.sql import functions as F

from listinglens.plans import crawl_jobs
from listinglens.sinks.transport import message_number

LISTING = ("page_no", "link_pos", "url", "title", "price", "image_urls", "description", "id")


def test_a_crawl_from_seeds_finds_the_listings_of_the_fetch_log(spark, sf001):
    got = crawl_jobs.live_crawl(spark, sf001)
    listings = crawl_jobs.crawl_listing_files(spark, sf001)
    assert got.count() == got.select("url", "kind").distinct().count() > 0
    found = got.where("estate_id is not null")
    assert found.agg(F.sum("links")).first()[0] == listings.count()
    assert found.select("url", "estate_id").exceptAll(listings.select("url", F.col("id")).distinct()).isEmpty()


def _messages(spark, offsets):
    # Made-up messages in two partitions, one of them without any content.
    return spark.createDataFrame([(o % 2, o, None, b"{}" if o else None, None) for o in offsets],
                                 "topic_partition int, msg_offset long, msg_key binary, value binary, published_at timestamp")


def test_equal_offsets_of_two_partitions_are_two_messages(spark):
    rows = spark.range(5).crossJoin(spark.range(3).toDF("p"))
    assert rows.select(message_number(F.col("p"), F.col("id"))).distinct().count() == 15
