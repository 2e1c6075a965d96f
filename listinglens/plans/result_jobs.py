"""Result files, exports, the interactive session and approximate search jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cells, encoder as encoders, gallery, images, results, search
from ..session import materialise, run_folder
from . import common

_CELLS: dict[tuple, tuple] = {}


def _threshold_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = search.search_threshold(common.index(spark, data_dir), common.probes(spark, data_dir))
    return search.hydrate_hits(hits, common.index(spark, data_dir))


def _saved_results(spark: SparkSession, data_dir: str) -> str:
    key = ("results", data_dir)

    def build():
        folder = run_folder(spark, "results")
        results.write_results(_threshold_hits(spark, data_dir), f"{folder}/documents")
        return spark.createDataFrame([(folder,)], "folder string")

    return materialise(spark, key, build).first()[0]


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each probe's threshold hits as one nested JSON document."""
    return results.write_results(_threshold_hits(spark, data_dir), run_folder(spark, "results"))


def read_results(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Hits of the saved result documents; documents without hits go to ``rejects_path``."""
    hits, rejects = results.read_results(spark, f"{_saved_results(spark, data_dir)}/documents")
    common.keep_rejects(spark, rejects, rejects_path)
    return hits


def export_hit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    with_image = common.hydrated_hits(spark, data_dir).where(F.col("image").isNotNull())
    return results.export_hit_images(with_image, run_folder(spark, "export")).select(
        "probe_id", "rank", "price_text", "caption", "file_name")


def threshold_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example search: hits at 0.5 (limit 25) saved, read back, exported per probe."""
    folder = run_folder(spark, "threshold-export")
    results.write_results(_threshold_hits(spark, data_dir), f"{folder}/documents")
    hits, _ = results.read_results(spark, f"{folder}/documents")
    exported = results.export_hit_images(hits, f"{folder}/export", scope=("probe_id",),
                                         subfolder_col="probe_id")
    return exported.select("probe_id", "rank", "title", "price", "has_image", "caption", "file_name")


def picture_search_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pick's hit with the stored pictures of its listing (exact id, slots 0-2)."""
    picked = common.picked_hits(spark, data_dir)
    delivered = common.ok_messages(spark, data_dir).join(
        picked.select(F.col("estate_id").alias("id")), "id", "left_semi")
    slots = gallery.select_gallery(delivered, common.picture_outcomes(spark, data_dir))
    store = gallery.newest_slots(slots).select(
        "estate_id", "slot", gallery.object_key(F.col("estate_id"), F.col("slot")).alias("object_key"))
    return picked.join(store, "estate_id").select(
        "pick_id", "probe_id", "rank", "estate_id", "title", "price", "certainty", "slot", "object_key")


def _trained(spark: SparkSession, data_dir: str):
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _CELLS:
        points = search.searchable_objects(common.index(spark, data_dir))
        _, table = cells.train_cells(points)
        # Assign with the centroids exactly as stored (float32), so a reader of
        # the stored centroids gets the same cells.
        centroids = np.vstack([np.asarray(c, dtype=np.float32) for c in table.centroid]).astype(np.float64)
        # Stored with the index version, beside its spec ('_' folders are not index data).
        folder = f"{common.index_version(spark, data_dir)}/_cells"
        cells.centroids_frame(spark, table).write.parquet(f"{folder}/centroids")
        assigned = cells.assign_cells(points, centroids)
        assigned.write.parquet(f"{folder}/objects")
        _CELLS[key] = (centroids, folder)
    centroids, folder = _CELLS[key]
    return centroids, spark.read.parquet(f"{folder}/centroids"), spark.read.parquet(f"{folder}/objects")


def train_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trained(spark, data_dir)[1]


def assign_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids, _, objects = _trained(spark, data_dir)
    probes = cells.assign_cells(search.usable_probes(common.probes(spark, data_dir)), centroids)
    return objects.select(F.lit("object").alias("kind"), F.col("object_id").alias("id"), "cell_id",
                          "similarity").unionByName(
        probes.select(F.lit("probe").alias("kind"), F.col("probe_id").alias("id"), "cell_id", "similarity"))


def search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids, _, objects = _trained(spark, data_dir)
    return cells.search_approx(objects, common.probes(spark, data_dir), np.asarray(centroids))


def approx_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.approx_recall(common.top_k_hits(spark, data_dir), search_approx(spark, data_dir))


def transcode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pictures as JPEG bytes and one-line base64 text."""
    pics = common.pictures(spark, data_dir).where(F.col("content").isNotNull())
    jpeg = images.transcode_images(pics, "content", "jpeg", out="jpeg")
    return images.transcode_images(jpeg, "jpeg", "jpeg", as_base64=True, out="base64").select(
        "url", "format", "jpeg", "base64")


def encode_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-field vectors of every delivered listing from the stand-in encoder."""
    ok = common.ok_messages(spark, data_dir).select("msg_offset", "id", "title", "price", "description",
                                                    "image_urls")
    covered = images.attach_cover(ok, common.pictures(spark, data_dir))
    return encoders.encode_listing_fields(covered, encoders.HashingEncoder())


def embed_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.embed_probes(common.probes(spark, data_dir), common.pictures(spark, data_dir),
                                 encoders.HashingEncoder())

