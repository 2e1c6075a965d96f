"""Crawl and publish jobs over a folder of tables: each takes ``(spark, data_dir)``.

The crawl runs once per application and keeps its outputs in one run
folder under the work root: ``listings`` (Parquet, the table of record
with page and link positions), ``json`` (JSON Lines), ``csv`` and
``rejects``.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import crawl, publishing
from ..schemas import LISTING_FIELDS
from ..session import read_table, run_folder, session_conf
from ..sinks import files
from ..sinks.transport import FileTransport
from ..sources.fetching import replayed_answers, stored_answers
from ..sources.listing_files import read_listings_json
from . import common
from .live_crawl import PAGES_PER_BATCH, SITE_BASE_URL, crawl_from_seeds, write_crawl
from .resumable_crawl import ResumableCrawl

_CRAWLS: dict[tuple, str] = {}


def run_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Crawl the fetch log in ``data_dir`` and write all outputs; returns the run folder."""
    key = (spark.sparkContext.applicationId, data_dir)
    if out_dir is None and key in _CRAWLS:
        return _CRAWLS[key]
    folder = out_dir or run_folder(spark, "crawl")
    write_crawl(spark, read_table(spark, data_dir, "crawled_pages"), folder)
    if out_dir is None:
        _CRAWLS[key] = folder
    return folder


def crawl_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted listings of the crawl, one row per link occurrence."""
    return spark.read.parquet(f"{run_crawl(spark, data_dir)}/listings")


def crawl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{run_crawl(spark, data_dir)}/rejects")


def crawl_link_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{run_crawl(spark, data_dir)}/fanout")


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = crawl.latest_fetches(read_table(spark, data_dir, "crawled_pages"))
    return latest.select("url", "page_id", "status", "content", "error", "ok")


def _parsed(pages: DataFrame) -> DataFrame:
    """What was read from ``pages``, written once: workers get few page bodies at a time, and each is parsed once."""
    spark = pages.sparkSession
    path = run_folder(spark, "parsed")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": PAGES_PER_BATCH}):
        pages.write.parquet(path)
    return spark.read.schema(pages.schema).parquet(path)


def extract_links(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Links of the index pages; items without a usable link go to ``rejects_path``."""
    latest = crawl.latest_fetches(read_table(spark, data_dir, "crawled_pages"))
    links, rejects = crawl.extract_links(_parsed(crawl.index_items(crawl.seed_pages(latest))), SITE_BASE_URL)
    common.keep_rejects(spark, rejects, rejects_path)
    return links


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = crawl.latest_fetches(read_table(spark, data_dir, "crawled_pages"))
    return _parsed(crawl.extract_detail_fields(latest))


def assemble_listings(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Listings of the detail pages; pages that give none go to ``rejects_path``."""
    latest = crawl.latest_fetches(read_table(spark, data_dir, "crawled_pages"))
    listings, rejects = crawl.assemble_listings(_parsed(crawl.extract_detail_fields(latest)), SITE_BASE_URL)
    common.keep_rejects(spark, rejects, rejects_path)
    return listings


def write_listings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines files of the crawl, read back with the listing schema."""
    return read_listings_json(spark, f"{run_crawl(spark, data_dir)}/json").select(*LISTING_FIELDS)


def write_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV files of the crawl, read back as text."""
    return files.read_listings_csv(spark, f"{run_crawl(spark, data_dir)}/csv")


def sort_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    ordered = publishing.sort_listings(crawl_listing_files(spark, data_dir))
    return ordered.select("pos", "id", "page_no", "link_pos")


def publish_listings(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """The crawl's listings sent to a file transport at ``topic_path``, as read back from it."""
    transport = FileTransport(topic_path or run_folder(spark, "topic"))
    batch = uuid.uuid4().hex[:12]
    transport.send(publishing.publish_listings(crawl_listing_files(spark, data_dir)), batch)
    return transport.read(spark, batch)


def publish_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole publish job: saved JSON listings, sorted by id, sent to a file transport."""
    saved = read_listings_json(spark, f"{run_crawl(spark, data_dir)}/json")
    messages = publishing.publish_listings(saved, tie_cols=("src_pos",))
    transport = FileTransport(run_folder(spark, "topic"))
    transport.send(messages)
    return transport.read(spark).select("seq", "key", "value", F.col("key").cast("string").alias("id"))


def crawl_refetch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched successfully more than once, and whether their body changed."""
    return crawl.refetch_drift(read_table(spark, data_dir, "crawled_pages"))


def live_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl again from the seed addresses alone, with the stored fetch log answering for the web."""
    web = read_table(spark, data_dir, "crawled_pages")
    seeds = web.where((F.col("kind") == "index") & F.col("url").rlike(crawl.SEED_URL_PATTERN)).select("url")
    return crawl_from_seeds(seeds, partial(stored_answers, fetch_log=web), run_folder(spark, "live-crawl"))


def resumable_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl from the seed addresses, stop after the first requests, and go on from what was stored.

    The stored fetch log answers for the web, each request with the next of its answers.
    """
    web = read_table(spark, data_dir, "crawled_pages")
    seeds = web.where((F.col("kind") == "index") & F.col("url").rlike(crawl.SEED_URL_PATTERN)).select("url")
    folder, fetch = run_folder(spark, "resumable-crawl"), partial(replayed_answers, fetch_log=web)
    ResumableCrawl(spark, folder, fetch, first_wait=0.1).run(seeds, most_rounds=1)
    resumed = ResumableCrawl(spark, folder, fetch, first_wait=0.1)
    resumed.run(seeds)
    return resumed.summary()
