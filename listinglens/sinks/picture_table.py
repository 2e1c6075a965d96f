"""Pictures kept by URL, so that a batch reads only those it may need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 32


def url_bucket(url: Column | str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(buckets)).cast("int")


class PictureTable:
    """A Parquet table of pictures in one folder per bucket of URLs."""

    def __init__(self, path: str, buckets: int = BUCKETS):
        self.path, self.buckets = path.rstrip("/"), buckets

    def write(self, pictures: DataFrame) -> None:
        """Store ``pictures`` (``url`` and any other columns); large buckets take several files."""
        pictures.withColumn("bucket", url_bucket("url", self.buckets)).hint("rebalance", "bucket") \
            .write.partitionBy("bucket").parquet(self.path)

    def near(self, urls: DataFrame) -> DataFrame:
        """Pictures of the buckets that hold the ``url`` values of ``urls``; no other bucket is read.

        At most one number per bucket goes through the driver.
        """
        needed = [r.bucket for r in urls.where("url is not null").select(url_bucket("url", self.buckets).alias("bucket")).distinct().collect()]
        return urls.sparkSession.read.parquet(self.path).where(F.col("bucket").isin(needed)).drop("bucket")
