"""An index with one current object per listing, completed as its parts arrive.

Messages, vectors and picture downloads are three streams that arrive in any order.
Joins of the streams pair a message with its vector and with every download of its
cover, whichever comes first.  Each micro-batch merges what is new into the objects it
concerns, so an object is searchable from its message on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.binary import picture_format
from ..operators import messages
from ..operators.embedding import embed_listings
from ..operators.images import cover_url
from ..schemas import DEFAULT_DIMENSION
from ..session import read_if_present
from ..sinks.picture_files import remove_folder, shared_uri
from ..sinks.picture_table import url_bucket
from .seen_offsets import use_large_state

BUCKETS = 32
ATTEMPT_SCHEMA = "url string, fetch_id long, fetched_at timestamp, format string, content binary, bucket int"
# ``listing`` is null while only a vector or download of a newer message has been merged.
OBJECT_SCHEMA = ("estate_id string, object_id long, listing struct<title: string, price: string, description: string, "
                 "image_urls: array<string>>, vector array<float>, "
                 "cover struct<fetched_at: timestamp, fetch_id: long, format: string>, bucket int")
_PARTS = ["estate_id", "object_id", "listing", "vector", "cover"]


def store_downloads(fetches: DataFrame, path: str, checkpoint: str, **trigger) -> object:
    """Keep every download attempt of a stream by URL, with its body where that is a picture."""
    form = picture_format(F.col("content"))
    rows = fetches.select("url", "fetch_id", "fetched_at", form.alias("format"),
                          F.when(form.isNotNull(), F.col("content")).alias("content"), url_bucket("url").alias("bucket"))
    return rows.writeStream.format("parquet").partitionBy("bucket").option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def listing_updates(feed: DataFrame, vector_outputs: DataFrame, downloads: DataFrame, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Everything the three streams tell about objects, one row per message, vector or download.

    ``downloads`` is the stream of attempts kept by :func:`store_downloads`.  The joins
    remember ids, vectors and attempts, but neither texts nor pictures.  Messages that are
    no listings give rows without ``estate_id``, which :meth:`LiveIndex.merge` leaves out.
    """
    # No filters here: Spark would decode messages and combine vectors once more to apply them.
    decoded = messages.decode_messages(feed)
    known = decoded.select(F.col("id").alias("estate_id"), F.col("msg_offset").alias("object_id"))
    covers = decoded.select(F.col("id").alias("estate_id"), F.col("msg_offset").alias("object_id"), cover_url(F.col("image_urls")).alias("url"))
    listings = decoded.select(F.col("id").alias("estate_id"), F.col("msg_offset").alias("object_id"),
                              F.struct("title", "price", "description", "image_urls").alias("listing"))
    vectors = embed_listings(vector_outputs, dim).select("object_id", "vector")
    attempts = downloads.select("url", F.struct("fetched_at", "fetch_id", "format").alias("cover"))
    parts = [listings, known.join(vectors, "object_id"), covers.join(attempts, "url")]
    return parts[0].unionByName(parts[1], allowMissingColumns=True) \
        .unionByName(parts[2].drop("url"), allowMissingColumns=True).select(*_PARTS)


def merge_parts(rows: DataFrame) -> DataFrame:
    """One row per listing: the parts of its newest message, and its cover's latest download.

    Merging rows again, in any order or grouping, changes nothing.
    """
    objects = rows.groupBy("estate_id", "object_id").agg(*[F.max(part).alias(part) for part in _PARTS[2:]])
    newest = rows.where(F.col("listing").isNotNull()).groupBy("estate_id").agg(F.max("object_id").alias("newest"))
    # Parts of a still newer message are kept until that message is merged.
    return objects.join(newest, "estate_id", "left").where(
        F.col("newest").isNull() | (F.col("object_id") >= F.col("newest"))).select(*_PARTS)


class LiveIndex:
    """Current objects in one folder per bucket of listing ids; batches replace only their buckets."""

    def __init__(self, path: str, buckets: int = BUCKETS):
        self.path, self.buckets = path.rstrip("/"), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("estate_id"), F.lit(self.buckets)).cast("int")

    def rows(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """Stored parts, of all or the given buckets."""
        found = read_if_present(spark, f"{self.path}/objects", OBJECT_SCHEMA)
        if found is None:
            return spark.createDataFrame([], OBJECT_SCHEMA)
        return found if buckets is None else found.where(F.col("bucket").isin(buckets))

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch.  A batch that was stopped midway or comes again ends in the same rows.

        The merged buckets are complete in a folder of their own before they replace the old ones.
        """
        spark = updates.sparkSession
        staged = f"{self.path}/staged-{batch_id}"
        if read_if_present(spark, f"{staged}/complete", "id long") is None:
            new = updates.where(F.col("estate_id").isNotNull()).withColumn("bucket", self._bucket()).persist()
            try:
                touched = [r.bucket for r in new.select("bucket").distinct().collect()]
                if not touched:
                    return
                merge_parts(self.rows(spark, touched).select(*_PARTS).unionByName(new.select(*_PARTS))) \
                    .write.mode("overwrite").parquet(f"{staged}/rows")
            finally:
                new.unpersist()
            spark.range(1).write.mode("overwrite").parquet(f"{staged}/complete")
        spark.read.parquet(f"{staged}/rows").withColumn("bucket", self._bucket()).repartition("bucket") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.path}/objects")
        uri = shared_uri(spark, staged)
        remove_folder(spark, f"{uri}/complete")
        remove_folder(spark, uri)

    def current(self, spark: SparkSession, downloads: str) -> DataFrame:
        """The index as it stands, with covers from the attempts kept in ``downloads``."""
        objects = self.rows(spark).where(F.col("listing").isNotNull())
        bodies = read_if_present(spark, downloads, ATTEMPT_SCHEMA)
        if bodies is None:
            bodies = spark.createDataFrame([], ATTEMPT_SCHEMA)
        covers = bodies.where(F.col("content").isNotNull()).groupBy("fetch_id").agg(F.max("content").alias("image"))
        return objects.withColumn("fetch_id", F.when(F.col("cover.format").isNotNull(), F.col("cover.fetch_id"))) \
            .join(covers, "fetch_id", "left").select(
                "estate_id", "object_id", "listing.*", F.col("image").isNotNull().alias("has_image"), "image", "vector")


def live_index_stream(feed: DataFrame, vector_outputs: DataFrame, downloads: DataFrame, index: LiveIndex,
                      checkpoint: str, **trigger) -> object:
    """Keep ``index`` up to date from the three streams."""
    use_large_state(feed.sparkSession)
    return listing_updates(feed, vector_outputs, downloads).writeStream.foreachBatch(index.merge) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
