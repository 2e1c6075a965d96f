"""A crawl that is stopped goes on where it was, and requests nothing twice."""

import pytest

from listinglens.operators import crawl
from listinglens.plans.resumable_crawl import ResumableCrawl
from listinglens.sources.fetching import replayed_answers


def test_waits_double(spark, tmp_dir):
    import time

    web = spark.createDataFrame([], "page_id long, url string, status int, content binary, error string, fetched_at timestamp")
    failing = lambda urls: replayed_answers(urls, web).selectExpr("url", "page_id", "503 status", "content", "error", "fetched_at")
    crawler, waits = ResumableCrawl(spark, tmp_dir, failing, first_wait=5.0), []
    seeds = spark.createDataFrame([("https://rent.example/next-page-1.html",)], "url string")
    for _ in range(2):
        before = time.time()
        crawler.run(seeds, most_rounds=1)
        waits.append(crawler.open_urls().first().retry_at - before)
    assert 5 <= waits[0] and waits[1] >= 10
    assert crawler.run(seeds, most_rounds=1) and crawler.summary().first().requests == 3
