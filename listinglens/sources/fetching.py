"""Live fetching of pages and pictures, for crawls that run against the web.

The stored fetch logs (``crawled_pages``, ``picture_fetches``) are the
normal input of the jobs; this module answers the same URLs by calling a
fetcher inside tasks.  The caller should write the result as a table
before using it, because a second action would fetch again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

FETCH_SCHEMA = "url string, status int, content binary, error string, fetched_at timestamp"

Fetcher = Callable[[str], tuple]


def http_fetcher(headers: dict | None = None, cookie: str | None = None, timeout: float = 20.0) -> Fetcher:
    """A fetcher using the standard library: ``url -> (status, body, error)``.

    ``headers`` and ``cookie`` go with every request.  Bodies are read
    whole; network failures give a null status.
    """
    sent = dict(headers or {}) | ({"Cookie": cookie} if cookie else {})

    def fetch(url: str) -> tuple:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url, headers=sent)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read(), None
        except urllib.error.HTTPError as err:
            return err.code, None, f"{err.code} {err.reason}"
        except Exception as err:
            return None, None, type(err).__name__

    return fetch


def fetch_urls(urls: DataFrame, fetcher: Fetcher, partitions: int | None = None) -> DataFrame:
    """Fetch every row's ``url`` with ``fetcher``: ``url, status, content, error, fetched_at``.

    URLs are spread over ``partitions`` tasks one by one, as a crawl often
    has a single host; a lower number of tasks is gentler to that host.
    A fetcher that raises gives a row with the error and a null status.
    """
    from ..session import ship_package

    ship_package(urls.sparkSession)
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                try:
                    status, body, error = fetcher(url)
                except Exception as failure:
                    status, body, error = None, None, type(failure).__name__
                rows.append((url, status, body, error, pd.Timestamp.now(tz="UTC")))
            found = pd.DataFrame(rows, columns=["url", "status", "content", "error", "fetched_at"])
            yield found.astype({"status": "Int32"})

    return urls.select("url").repartition(n, "url").mapInPandas(run, FETCH_SCHEMA)


def stored_answers(urls: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Answers to every row's ``url`` from a stored fetch log, as ``fetch_urls`` returns them.

    A URL is answered with its latest fetch (``fetched_at``, then
    ``page_id``), one that the log lacks with status 404.  The latest fetch
    is found without the bodies; only bodies of the asked URLs are joined.
    """
    latest = fetch_log.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    asked = urls.select("url").join(latest, "url", "left")
    bodies = fetch_log.select("page_id", "status", "content", "error", "fetched_at")
    known = F.col("page_id").isNotNull()
    return asked.join(bodies, "page_id", "left").select(
        "url", F.when(known, F.col("status")).otherwise(404).cast("int").alias("status"), "content",
        F.when(known, F.col("error")).otherwise("404 Not Found").alias("error"),
        F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"))


def replayed_answers(urls: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Answers from a stored fetch log in the order in which they were given.

    ``urls`` holds ``url`` and ``attempt``.  The nth attempt gets the nth fetch of its
    URL (by ``fetched_at``, then ``page_id``), or the last one if there are fewer, and
    the ``page_id`` of that fetch.  A URL that the log lacks gets status 404.
    """
    asked = urls.select("url", "attempt")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = fetch_log.join(asked.select("url"), "url", "left_semi").select("url", "page_id", "fetched_at") \
        .select("url", "page_id", F.row_number().over(order).alias("nth"), F.count("*").over(Window.partitionBy("url")).alias("fetches"))
    chosen = asked.join(fetches, "url", "left").where(
        F.col("nth").isNull() | (F.col("nth") == F.least("attempt", "fetches"))).select("url", "page_id")
    bodies = fetch_log.select("page_id", "status", "content", "error", "fetched_at")
    known = F.col("page_id").isNotNull()
    return chosen.join(bodies, "page_id", "left").select(
        "url", "page_id", F.when(known, F.col("status")).otherwise(404).cast("int").alias("status"), "content",
        F.when(known, F.col("error")).otherwise("404 Not Found").alias("error"),
        F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"))
