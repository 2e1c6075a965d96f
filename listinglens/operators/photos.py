"""Photos that different listings share, and listings that offer the same flat.

Photos are decoded by Spark's image reader and reduced to the mean brightness of
8 by 8 cells, which hardly changes with format, size or compression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..functions.binary import picture_format
from ..functions.pictures import is_complete
from ..session import run_folder, session_conf, ship_package
from ..sinks.picture_files import remove_folder, shared_uri, write_picture_files
from .components import connected_components

SIDE = 8
# Largest difference between matching cells, of 255, at which two photos count as the same.
MAX_DISTANCE = 10.0
# The join goes by the cells that tell most photos apart, cut into ranges a few distances wide.
# Some more of these cells are compared before whole photos are.
JOIN_CELLS, RANGE_WIDTH, COMPARED_CELLS = 8, 4, 16
# Photos that the choice of these cells looks at.
CHOICE_PHOTOS = 10_000
# Photo files are small, so a task reads many; decoded photos are large, so a worker gets few at once.
_READING = {"spark.sql.files.openCostInBytes": 128 * 1024, "spark.sql.execution.arrow.maxRecordsPerBatch": 256}


def photo_brightness(photos: DataFrame) -> DataFrame:
    """``photo_id, estate_id, cells`` of every readable photo of at least 8 by 8 pixels.

    ``photos`` holds ``photo_id, estate_id, content``.  A photo is readable if its
    body is a whole PNG, JPEG or GIF; of several frames the first counts.  Null, empty
    and cut-off bodies and other content are left out.  ``cells`` lists the mean
    brightness (0 to 255) of 64 cells, row by row, whatever the transparency.

    The image reader reads files, so the bodies are written to the work folder, one
    file each, and removed once the result is written.
    """
    spark = photos.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "photos")
    whole = photos.where(picture_format(F.col("content")).isin("png", "jpeg", "gif") & is_complete("content"))
    files, result = shared_uri(spark, f"{folder}/files"), f"{folder}/cells"
    written = write_picture_files(whole.select(F.col("photo_id").cast("string").alias("name"), "content"), files, "name")
    if written:
        pictures = spark.read.format("image").option("dropInvalid", True).load(files)
        named = pictures.where((F.col("image.width") >= SIDE) & (F.col("image.height") >= SIDE)).select(
            F.regexp_extract("image.origin", "/(-?[0-9]+)$", 1).cast("long").alias("photo_id"),
            "image.width", "image.height", "image.nChannels", "image.data")
        cells = named.mapInPandas(_cells, "photo_id long, cells array<double>")
    else:
        cells = spark.createDataFrame([], "photo_id long, cells array<double>")
    with session_conf(spark, _READING):
        cells.join(photos.select("photo_id", "estate_id"), "photo_id").write.parquet(result)
    remove_folder(spark, files)
    return spark.read.parquet(result)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        means = []
        for picture in batch.itertuples(index=False):
            width, height = picture.width, picture.height
            pixels = np.frombuffer(picture.data, np.uint8).reshape(height, width, picture.nChannels)
            # Channels come as blue, green, red and transparency, or as grey alone.
            light = pixels[:, :, :3] @ [0.114, 0.587, 0.299] if picture.nChannels > 1 else pixels[:, :, 0].astype(float)
            cell = (np.arange(height) * SIDE // height)[:, None] * SIDE + np.arange(width) * SIDE // width
            means.append(np.bincount(cell.ravel(), light.ravel()) / np.bincount(cell.ravel()))
        yield pd.DataFrame({"photo_id": batch["photo_id"], "cells": means})


def _classes(brightness: DataFrame) -> DataFrame:
    """Photos that are equal in all cells, by the smallest ``photo_id`` among them."""
    return brightness.groupBy("cells").agg(F.min("photo_id").alias("rep"))


def _telling_cells(classes: DataFrame, count: int = COMPARED_CELLS) -> list[int]:
    """Cells that vary most between photos and follow least from each other.

    Neighbouring cells are much alike, so each next one is that with the most variance
    left once the earlier ones are known.  The choice looks at 10,000 photos at most; it
    changes how fast similar photos are found, not which.
    """
    some = classes.orderBy(F.xxhash64("rep")).limit(CHOICE_PHOTOS).select("cells").collect()
    left = np.cov(np.array([r.cells for r in some]).T) if len(some) > 1 else np.zeros((SIDE * SIDE, SIDE * SIDE))
    chosen: list[int] = []
    for _ in range(count):
        variance = np.diag(left).copy()
        variance[chosen] = -1.0
        best = int(variance.argmax())
        chosen.append(best)
        if variance[best] > 1e-6:
            left = left - np.outer(left[:, best], left[best]) / left[best, best]
    return chosen


def _similar(classes: DataFrame, distance: float) -> DataFrame:
    """``rep, other_rep, distance`` of every two classes at most ``distance`` apart.

    Classes meet if they lie in the same range of each of a few cells.  One side also
    enters the neighbouring ranges that it comes near to, so every similar pair meets
    exactly once.  Only some cells travel; whole photos are fetched for pairs alike in these.
    """
    chosen, width = _telling_cells(classes), distance * RANGE_WIDTH
    names = [f"range_{i}" for i in chosen[:JOIN_CELLS]]

    def in_ranges(margin: float) -> DataFrame:
        rows = classes.select("rep", F.array(*[F.get("cells", i) for i in chosen]).alias("some"))
        for at, name in enumerate(names):
            low, high = (F.floor((F.get("some", at) + by) / width) for by in (-margin, margin))
            rows = rows.withColumn(name, F.explode(F.sequence(low, high)))
        return rows.withColumn("some", F.col("some").cast("array<float>"))

    right = in_ranges(distance).withColumnsRenamed({"rep": "other_rep", "some": "other_some"})
    met = in_ranges(0.0).join(right, names).where("rep < other_rep")
    for at in range(len(chosen)):
        # The margin is wider than what the shorter numbers lose.
        met = met.where(F.abs(F.get("some", at) - F.get("other_some", at)) <= distance + 0.01)
    others = classes.select(F.col("rep").alias("other_rep"), F.col("cells").alias("other_cells"))
    apart = F.array_max(F.zip_with("cells", "other_cells", lambda a, b: F.abs(a - b)))
    return met.select("rep", "other_rep").join(classes, "rep").join(others, "other_rep") \
        .select("rep", "other_rep", apart.alias("distance")).where(F.col("distance") <= distance)


def find_reused_photos(brightness: DataFrame, distance: float = MAX_DISTANCE) -> DataFrame:
    """Pairs of photos of different listings whose cells differ by at most ``distance``.

    Returns ``photo_id`` (the smaller one), ``other_photo_id``, the ``estate_id`` of
    each, and their ``distance``.  Equal photos are compared with others only once.
    """
    classes = _classes(brightness)
    pairs = _similar(classes, distance).unionByName(
        classes.select("rep", F.col("rep").alias("other_rep"), F.lit(0.0).alias("distance")))
    members = brightness.join(classes, "cells").select("rep", F.struct("photo_id", "estate_id").alias("photo"))
    others = members.select(F.col("rep").alias("other_rep"), F.col("photo").alias("other"))
    met = pairs.join(members, "rep").join(others, "other_rep").where(
        (F.col("photo.estate_id") != F.col("other.estate_id"))
        & ((F.col("rep") != F.col("other_rep")) | (F.col("photo.photo_id") < F.col("other.photo_id"))))
    first, second = F.least("photo", "other"), F.greatest("photo", "other")
    return met.select(first["photo_id"].alias("photo_id"), second["photo_id"].alias("other_photo_id"),
                      first["estate_id"].alias("estate_id"), second["estate_id"].alias("other_estate_id"), "distance")


def group_same_flats(photos: DataFrame, brightness: DataFrame, listings: DataFrame, distance: float = MAX_DISTANCE) -> DataFrame:
    """Listings that share photos, directly or through other listings, as one flat.

    Returns, for every ``estate_id`` of ``photos``, its ``flat_id`` (the smallest
    ``estate_id`` of the flat), the number of ``offers`` of the flat, and the current
    ``price`` from ``listings`` (``id, price``), null if it isn't there.

    Listings with equal photos are linked to the first of them only, so a photo that
    thousands share costs thousands of links, not all their pairs.
    """
    classes = _classes(brightness)
    owners = brightness.join(classes, "cells").select("rep", "estate_id").distinct()
    first = owners.groupBy("rep").agg(F.min("estate_id").alias("a"))
    same = owners.join(first, "rep").select("a", F.col("estate_id").alias("b"))
    similar = _similar(classes, distance).join(first, "rep").select("a", F.col("other_rep").alias("rep")) \
        .join(first.withColumnRenamed("a", "b"), "rep").select("a", "b")
    flats = connected_components(same.unionByName(similar))
    placed = photos.select("estate_id").distinct().join(flats.withColumnRenamed("node", "estate_id"), "estate_id", "left") \
        .select("estate_id", F.coalesce("component", "estate_id").alias("flat_id"))
    offers = placed.groupBy("flat_id").agg(F.count("*").alias("offers"))
    prices = listings.select(F.col("id").alias("estate_id"), "price")
    return placed.join(offers, "flat_id").join(prices, "estate_id", "left").select("estate_id", "flat_id", "offers", "price")
