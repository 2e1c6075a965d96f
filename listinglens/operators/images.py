"""Pictures: fetch outcomes, formats, transcoding and listing covers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.binary import picture_format


# Turns picture bytes into those of a target format, "jpeg" or "png"; raises for unreadable ones.
Codec = Callable[[bytes, str], bytes]


def latest_attempts(fetches: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per distinct url from its latest attempt (fetched_at, then fetch_id).

    Adds ``format`` (picture signature of the body), ``attempts`` and
    ``earlier_picture`` (an earlier attempt had a picture body).  The
    aggregation is partial per task, so a URL tried many times never
    gathers its attempts in one place.  Bodies are left out of the shuffle
    unless ``with_content`` asks for them.
    """
    tried = fetches.select(
        "url", "fetch_id", "fetched_at", "http_status", "content",
        picture_format(F.col("content")).alias("format"))
    order = F.struct("fetched_at", "fetch_id")
    body = ["content"] if with_content else []
    latest = tried.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "http_status", "format", *body), order).alias("_l"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("format").isNull(), 1).otherwise(0)).alias("failed_attempts"),
    )
    return latest.select(
        "url", "_l.fetch_id", "_l.http_status", "_l.format",
        *[F.when(F.col("_l.format").isNotNull(), F.col(f"_l.{c}")).alias(c) for c in body],
        "attempts", "failed_attempts",
    )


def fetch_images(fetches: DataFrame) -> DataFrame:
    """Picture bytes per URL from its latest attempt; null unless the body is a picture."""
    return latest_attempts(fetches, with_content=True).select("url", "fetch_id", "format", "content", "attempts")


def picture_fetch_health(fetches: DataFrame) -> DataFrame:
    """Per outcome of the latest attempt: URLs, retried URLs and recovered URLs."""
    latest = latest_attempts(fetches)
    outcome = (F.when(F.col("format").isNotNull(), F.col("format"))
               .when(F.col("http_status").isNull(), F.lit("timeout"))
               .when(F.col("http_status") == 200, F.lit("html_ok"))
               .otherwise(F.lit("http_error")))
    # The latest attempt holds a picture, so any failed attempt came earlier.
    recovered = F.col("format").isNotNull() & (F.col("failed_attempts") > 0)
    return latest.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum(F.when(F.col("attempts") > 1, 1).otherwise(0)).cast("long").alias("retried"),
        F.sum(F.when(recovered, 1).otherwise(0)).cast("long").alias("recovered"),
    )


def resolve_probe_pictures(probes: DataFrame, pictures: DataFrame) -> DataFrame:
    """Each probe's picture source ('upload', 'url' or 'none') and its format."""
    by_url = pictures.select(F.col("url").alias("image_url"), F.col("format").alias("_url_format"))
    source = (F.when(F.col("content").isNotNull(), F.lit("upload"))
              .when(F.col("image_url").isNotNull(), F.lit("url"))
              .otherwise(F.lit("none")))
    fmt = (F.when(F.col("content").isNotNull(), picture_format(F.col("content")))
           .when(F.col("image_url").isNotNull(), F.col("_url_format")))
    return (probes.select("probe_id", "image_url", "content")
            .join(by_url, "image_url", "left")
            .select("probe_id", source.alias("source"), fmt.alias("format"))
            .withColumn("usable", F.col("format").isNotNull()))


# --- transcoding -------------------------------------------------------------

def pillow_codec() -> Codec:
    """A codec that uses Pillow; fails where Pillow isn't installed.

    Alpha and palette pictures are flattened to RGB for JPEG.
    """
    import PIL.Image

    def convert(body: bytes, target: str) -> bytes:
        import io

        picture, saved = PIL.Image.open(io.BytesIO(body)), io.BytesIO()
        if target == "jpeg" and picture.mode not in ("RGB", "L"):
            picture = picture.convert("RGB")
        picture.save(saved, format=target.upper())
        return saved.getvalue()

    return convert


def transcode_images(df: DataFrame, column: str, target: str = "jpeg", as_base64: bool = False,
                     out: str | None = None, codec: Codec | None = None) -> DataFrame:
    """Re-encode the picture bytes in ``column`` as JPEG or PNG with ``codec``.

    Pictures that the codec can't read become null.  Without a codec, bytes
    are kept as fetched.  ``as_base64`` returns one-line base64 text instead
    of bytes.
    """
    converted = _converter(codec, target)(F.col(column)) if codec else F.col(column)
    if as_base64:
        from ..functions.binary import base64_line
        converted = base64_line(converted)
    return df.withColumn(out or column, converted)


def _converter(codec: Codec, target: str):
    @pandas_udf("binary")
    def convert(bodies: pd.Series) -> pd.Series:
        def one(body):
            try:
                return None if body is None else codec(bytes(body), target)
            except Exception:
                return None
        return bodies.map(one)

    return convert


def cover_url(image_urls: Column) -> Column:
    """The first image URL, null for a null or empty list."""
    return F.get(image_urls, 0)


def attach_cover(listings: DataFrame, pictures: DataFrame, codec: Codec | None = None) -> DataFrame:
    """Add ``cover_url``, ``has_image`` and ``image`` (the cover, as JPEG with a codec) to listings.

    Only the first URL is looked up; a listing whose cover is missing or
    failed keeps its row with a null image.  The join on the cover URL is
    a plain equi-join: adaptive execution splits a hot cover URL (one
    listing republished in a loop) across tasks.
    """
    covers = pictures.select(F.col("url").alias("cover_url"), F.col("content").alias("image"))
    with_url = listings.withColumn("cover_url", cover_url(F.col("image_urls")))
    joined = with_url.join(covers, "cover_url", "left")
    joined = joined.withColumn("has_image", F.col("image").isNotNull())
    return transcode_images(joined, "image", "jpeg", codec=codec)
