"""A crawl that survives stops: what is still to request is stored, and so is every answer."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import crawl
from ..session import read_if_present, session_conf
from .live_crawl import LOG_COLUMNS, PAGES_PER_BATCH, SITE_BASE_URL

MOST_REQUESTS = 3
FIRST_WAIT_SECONDS = 60.0
# A stop loses the answers of one round at most.
REQUESTS_PER_ROUND = 1_000_000

_OPEN = "url string, kind string, requests int, retry_at double"
_LOG = ("page_id long, url string, kind string, status int, content binary, error string, fetched_at timestamp, "
        "attempt int, round long")


class ResumableCrawl:
    """The state of one crawl in ``folder``.

    ``open/round=<n>`` holds the URLs still to request before round n with the time from
    which each may be requested, and ``log/round=<n>`` the answers of that round, with the
    columns of a fetch log and the ``attempt``.  A table counts once its mark in ``complete``
    is written, so a round that was stopped midway is done again from the same state.

    ``fetch`` takes ``url`` and ``attempt`` (from 1) and returns ``url, page_id, status,
    content, error, fetched_at``.  Network errors (no status) and statuses from 500 are
    tried again, up to ``most_requests`` times, after waits that double.
    """

    def __init__(self, spark: SparkSession, folder: str, fetch: Callable[[DataFrame], DataFrame],
                 most_requests: int = MOST_REQUESTS, first_wait: float = FIRST_WAIT_SECONDS,
                 per_round: int = REQUESTS_PER_ROUND):
        self.spark, self.folder, self.fetch = spark, folder.rstrip("/"), fetch
        self.most_requests, self.first_wait, self.per_round = most_requests, first_wait, per_round

    def run(self, seeds: DataFrame, most_rounds: int | None = None) -> bool:
        """Go on from the stored state, or from the seed ``url`` values where there is none.

        Returns whether the crawl is finished; ``most_rounds`` stops it earlier.
        """
        if self._last("open") is None:
            start = seeds.where(F.col("url").isNotNull()).select("url").distinct()
            self._write(start.select("url", F.lit("index").alias("kind"), F.lit(0).alias("requests"), F.lit(0.0).alias("retry_at")), "open", 0)
        done = 0
        while (wait := self.seconds_to_next()) is not None:
            if done == most_rounds:
                return False
            time.sleep(wait)
            self._round(self._last("open"))
            done += 1
        return True

    def open_urls(self) -> DataFrame:
        """URLs still to request, how often each was requested, and when it may be again."""
        return self.spark.read.schema(_OPEN).parquet(f"{self.folder}/open/round={self._last('open')}")

    def log(self) -> DataFrame:
        """All answers so far."""
        found = read_if_present(self.spark, f"{self.folder}/log", _LOG)
        last = self._last("log")
        if found is None or last is None:
            return self.spark.createDataFrame([], _LOG)
        return found.where(F.col("round") <= last)

    def summary(self) -> DataFrame:
        """One row per requested URL: its kind, number of requests, and the status and page_id of the last answer."""
        return self.log().groupBy("url").agg(
            F.min("kind").alias("kind"), F.count("*").cast("int").alias("requests"),
            F.max_by(F.struct("status", "page_id"), "attempt").alias("last")).select("url", "kind", "requests", "last.*")

    def seconds_to_next(self) -> float | None:
        """Seconds until a URL may be requested; None if none is left."""
        first = self.open_urls().agg(F.min("retry_at")).first()[0]
        return None if first is None else max(0.0, first - time.time())

    def _round(self, number: int) -> None:
        waiting = self.open_urls()
        if self._last("log") != number:
            due = waiting.where(F.col("retry_at") <= time.time())
            # If too many are due, some are drawn, and the rest stays open for the next rounds.
            shares = max(1, math.ceil(due.count() / self.per_round))
            asked = due.where(F.pmod(F.xxhash64("url", F.lit(number)), F.lit(shares)) == 0)
            answers = self.fetch(asked.select("url", (F.col("requests") + 1).alias("attempt")))
            self._write(answers.join(asked.select("url", "kind", (F.col("requests") + 1).alias("attempt")), "url")
                        .select(*LOG_COLUMNS, "attempt"), "log", number)
        answered = self.log().where(F.col("round") == number)
        failed = F.col("status").isNull() | (F.col("status") >= 500)
        again = answered.where(failed & (F.col("attempt") < self.most_requests)).select(
            "url", "kind", F.col("attempt").alias("requests"),
            (F.lit(time.time()) + self.first_wait * F.pow(F.lit(2.0), F.col("attempt") - 1)).alias("retry_at"))
        rest = waiting.join(answered.select("url"), "url", "left_anti")
        known = self.log().select("url").unionByName(waiting.select("url"))
        found = self._links(answered.where("kind = 'index' and status = 200")).join(known, "url", "left_anti").select(
            "url", F.lit("detail").alias("kind"), F.lit(0).alias("requests"), F.lit(0.0).alias("retry_at"))
        with session_conf(self.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": PAGES_PER_BATCH}):
            self._write(rest.unionByName(again).unionByName(found), "open", number + 1)

    def _links(self, pages: DataFrame) -> DataFrame:
        links, _ = crawl.extract_links(crawl.index_items(crawl.seed_pages(crawl.latest_fetches(pages))), SITE_BASE_URL)
        return links.where(F.col("url").isNotNull()).select("url").distinct()

    def _write(self, rows: DataFrame, name: str, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/round={number}")
        self.spark.createDataFrame([(name, number)], "name string, number long").coalesce(1) \
            .write.mode("append").parquet(f"{self.folder}/complete")

    def _last(self, name: str) -> int | None:
        """Number of the last complete table of that name."""
        marks = read_if_present(self.spark, f"{self.folder}/complete", "name string, number long")
        return None if marks is None else marks.where(F.col("name") == name).agg(F.max("number")).first()[0]
