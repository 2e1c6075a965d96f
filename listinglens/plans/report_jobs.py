"""Reports over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports, state
from ..session import read_table
from . import common, crawl_jobs


def rental_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical rent by district and by bedrooms, from every listing's current state."""
    return reports.rental_price_report(state.summarise(common.ok_messages(spark, data_dir)))


def audit_listing_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each listing got from crawl to feed, index and picture store."""
    return reports.audit_listing_stages(
        crawl_jobs.crawl_listing_files(spark, data_dir), common.decoded_feed(spark, data_dir),
        common.index(spark, data_dir), common.picture_outcomes(spark, data_dir),
        read_table(spark, data_dir, "gallery_objects"))
