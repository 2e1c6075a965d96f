"""Encoders that turn listing texts and pictures into vectors.

An encoder provides two Arrow-batched pandas UDFs: one for text and one
for picture bytes, both returning ``array<float>`` of a fixed dimension
(null for null input).  ``HashingEncoder`` is a deterministic stand-in
for a joint text-and-image model: it hashes character trigrams (text) or
byte trigrams (pictures) into signed buckets and scales the result to
unit length.  A real model plugs in by providing the same two UDFs; it
is loaded once per task and fed whole batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from ..schemas import DEFAULT_DIMENSION
from .images import transcode_images


def _hashed(tokens, dim: int) -> list[float] | None:
    import zlib

    vec = np.zeros(dim, dtype=np.float64)
    for tok in tokens:
        h = zlib.crc32(tok)
        vec[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
    n = np.linalg.norm(vec)
    return (vec / n).astype(np.float32).tolist() if n > 0 else None


class HashingEncoder:
    """Deterministic stand-in encoder (feature hashing of trigrams)."""

    def __init__(self, dim: int = DEFAULT_DIMENSION, name: str = "hashing-trigram"):
        self.dim = dim
        self.name = name

    def text_udf(self):
        dim = self.dim

        @pandas_udf("array<float>")
        def encode_text(texts: pd.Series) -> pd.Series:
            def one(t):
                if t is None:
                    return None
                b = f"  {t} ".encode("utf-8")
                return _hashed((b[i:i + 3] for i in range(len(b) - 2)), dim)
            return texts.map(one)

        return encode_text

    def image_udf(self):
        dim = self.dim

        @pandas_udf("array<float>")
        def encode_image(blobs: pd.Series) -> pd.Series:
            def one(b):
                if b is None:
                    return None
                b = bytes(b)
                return _hashed((b[i:i + 3] for i in range(0, max(len(b) - 2, 0))), dim)
            return blobs.map(one)

        return encode_image


def encode_listing_fields(listings: DataFrame, encoder: HashingEncoder) -> DataFrame:
    """Per-field vectors of listings with covers: the shape of the encoder output log.

    ``listings`` holds ``msg_offset, title, price, description, id`` and
    ``image`` (cover bytes).  Pictures are converted to JPEG first, as the
    encoder expects.
    """
    from ..session import ship_package

    ship_package(listings.sparkSession)
    text = encoder.text_udf()
    image = encoder.image_udf()
    jpeg = transcode_images(listings, "image", "jpeg")
    return jpeg.select(
        "msg_offset", F.lit(encoder.name).alias("model"),
        text(F.col("title")).alias("title_vec"), text(F.col("price")).alias("price_vec"),
        text(F.col("description")).alias("description_vec"), text(F.col("id")).alias("estate_id_vec"),
        image(F.col("image")).alias("image_vec"))


def embed_probes(probes: DataFrame, pictures: DataFrame, encoder: HashingEncoder) -> DataFrame:
    """Vectors of probe pictures: the upload, else the fetched URL picture, as JPEG."""
    from ..session import ship_package

    ship_package(probes.sparkSession)
    by_url = pictures.select(F.col("url").alias("image_url"), F.col("content").alias("_fetched"))
    resolved = probes.select("probe_id", "image_url", "content").join(by_url, "image_url", "left").select(
        "probe_id", F.coalesce("content", "_fetched").alias("picture"))
    jpeg = transcode_images(resolved, "picture", "jpeg")
    return jpeg.select("probe_id", F.lit(encoder.name).alias("model"),
                       encoder.image_udf()(F.col("picture")).alias("vector"))
