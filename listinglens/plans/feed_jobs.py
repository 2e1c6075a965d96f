"""Feed and index jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import embedding, images, index as index_ops, messages
from ..session import read_table, run_folder
from . import common


def dedupe_landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.dedupe_landed_messages(common.feed(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Every message with its decode status; rejected ones are kept raw in ``rejects_path``."""
    folder = run_folder(spark, "decoded-feed")
    raw = F.when(F.col("status") != messages.STATUS_OK, F.col("value"))
    common.decoded_feed(spark, data_dir).withColumn("value", raw).drop("property_info", "msg_key").write.parquet(folder)
    decoded = spark.read.parquet(folder)
    common.keep_rejects(spark, messages.feed_rejects(decoded), rejects_path)
    return decoded.select(
        "msg_offset", "status", "title", "price", "image_urls", "description", "id")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.feed_rejects(common.decoded_feed(spark, data_dir))


def feed_key_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.feed_key_consistency(common.decoded_feed(spark, data_dir))


def listing_publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = messages.distinct_messages(common.feed(spark, data_dir))
    return messages.listing_publish_history(feed, common.decoded_feed(spark, data_dir))


def fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.pictures(spark, data_dir)


def picture_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.picture_fetch_health(read_table(spark, data_dir, "picture_fetches"))


def resolve_probe_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.resolve_probe_pictures(common.probes(spark, data_dir), common.picture_outcomes(spark, data_dir))


def attach_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = common.ok_messages(spark, data_dir).select("msg_offset", "id", "image_urls")
    return images.attach_cover(ok, common.pictures(spark, data_dir)).select(
        "msg_offset", "id", "cover_url", "has_image", "image")


def embed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = embedding.distinct_vector_outputs(read_table(spark, data_dir, "vector_outputs"))
    ok = common.ok_messages(spark, data_dir).select(F.col("msg_offset").alias("object_id"))
    return embedding.embed_listings(vectors).join(ok, "object_id", "left_semi")


def vector_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding.vector_quality_report(read_table(spark, data_dir, "vector_outputs"))


def rebuild_index_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole feed into a new index version; every call builds one."""
    return common.index(spark, data_dir, rebuild=True)


def scan_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_ops.scan_index(common.index(spark, data_dir))


def index_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_ops.index_duplicate_objects(common.index(spark, data_dir))


def index_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_ops.index_feed_reconcile(common.ok_messages(spark, data_dir), common.index(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery whose price differs from the listing's previous delivery."""
    return messages.listing_price_changes(common.ok_messages(spark, data_dir))
