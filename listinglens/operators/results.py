"""Search results as saved documents, and captioned picture exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.binary import base64_bytes, base64_line
from ..functions.text import safe_path_part
from ..sinks.picture_files import write_picture_files
from .images import transcode_images

# File systems take names of up to 255 bytes; this leaves room for a suffix.
MAX_NAME_BYTES = 200

RESULT_SCHEMA = ("probe_id long, data struct<Get: struct<Estate: "
                 "array<struct<image: string, title: string, price: string>>>>")


def result_documents(hits: DataFrame) -> DataFrame:
    """One document per probe with hits: ``probe_id, data``.

    ``hits`` holds ``probe_id, rank, title, price, image``; the document
    lists the hits in rank order with base64 pictures on one line.  Each
    probe's list is bounded by the search limit.
    """
    entries = hits.select("probe_id", F.struct(
        "rank", base64_line(F.col("image")).alias("image"), "title", "price").alias("e"))
    grouped = entries.groupBy("probe_id").agg(F.sort_array(F.collect_list("e")).alias("es"))
    estate = F.transform("es", lambda e: F.struct(e["image"].alias("image"), e["title"].alias("title"),
                                                  e["price"].alias("price")))
    data = F.struct(F.struct(estate.alias("Estate")).alias("Get")).alias("data")
    return grouped.select("probe_id", data)


def _body():
    return F.to_json(F.struct("data"), {"ignoreNullFields": "false"}).alias("body")


def write_results(hits: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Save one JSON document per probe (JSON Lines) and return the documents as saved."""
    result_documents(hits).write.mode(mode).option("ignoreNullFields", "false").json(path)
    saved = hits.sparkSession.read.schema(RESULT_SCHEMA).json(path)
    return saved.select("probe_id", F.size("data.Get.Estate").alias("hits"), _body())


def read_results(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(hits, rejects)`` from saved documents.

    One hit row per element of ``data.Get.Estate`` in saved order (rank
    from 1) with the picture decoded from base64; documents without that
    array are rejects.
    """
    docs = spark.read.schema(RESULT_SCHEMA).json(path)
    has_hits = F.col("data.Get.Estate").isNotNull()
    hits = docs.where(has_hits).select("probe_id", F.posexplode("data.Get.Estate").alias("pos", "e")).select(
        "probe_id", (F.col("pos") + 1).cast("int").alias("rank"), "e.title", "e.price",
        base64_bytes(F.col("e.image")).alias("image"))
    rejects = docs.where(~has_hits).select("probe_id", F.lit("document without data.Get.Estate").alias("reason"))
    return hits, rejects


def export_names(hits: DataFrame, clash_suffix=("probe_id", "rank"), scope=()) -> DataFrame:
    """Captions and safe, distinct file names of exported hit pictures.

    ``price_text`` is the price without '$'; the caption is ``title - $price_text``
    and the name ``title-price_text.png`` with path separators replaced.
    The ``clash_suffix`` values are appended where several rows (within ``scope``)
    have a name, where a name equals one that got a suffix, and where it was too
    long and had to be cut.  Uses are counted in groups, not in a window, so a name
    shared by many rows never lands in one task.
    """
    price_text = F.replace(F.col("price"), F.lit("$"), F.lit(""))
    stem = safe_path_part(F.concat_ws("", F.col("title"), F.lit("-"), price_text))
    too_long = F.octet_length(stem) > MAX_NAME_BYTES
    suffix = F.concat(*[F.concat(F.lit("-"), F.col(c).cast("string")) for c in clash_suffix])
    named = hits.withColumns({
        "price_text": price_text, "caption": F.concat_ws("", F.col("title"), F.lit(" - $"), price_text),
        "_stem": F.when(too_long, F.substring(stem, 1, MAX_NAME_BYTES // 4)).otherwise(stem), "_cut": too_long})
    key = [*scope, "_stem"]
    uses = named.groupBy(*key).agg((F.count("*") > 1).alias("_shared"))
    marked = named.join(uses, key).withColumn("_clash", F.col("_shared") | F.col("_cut"))
    taken = marked.where("_clash").select(*scope, F.concat("_stem", suffix).alias("_stem"), F.lit(True).alias("_taken")).distinct()
    clash = F.col("_clash") | F.col("_taken").isNotNull()
    return marked.join(taken, key, "left").withColumn(
        "file_name", F.concat("_stem", F.when(clash, suffix).otherwise(F.lit("")), F.lit(".png"))) \
        .drop("_stem", "_cut", "_shared", "_clash", "_taken")


def export_hit_images(hits: DataFrame, folder: str, scope=(), subfolder_col: str | None = None) -> DataFrame:
    """Write one PNG per hit with a picture, and a manifest of names and captions.

    Pictures go to ``folder/pictures`` (or one subfolder per
    ``subfolder_col`` value); the manifest (Parquet, ``folder/manifest``)
    holds every row with its caption and file name, and is returned.
    """
    named = export_names(hits, scope=scope) if not scope else export_names(
        hits, clash_suffix=("rank",), scope=scope)
    pictures = transcode_images(named.withColumnRenamed("image", "content"), "content", "png")
    pictures.withColumn("has_image", F.col("content").isNotNull()).drop("content") \
        .write.mode("errorifexists").parquet(f"{folder}/manifest")
    if subfolder_col:
        pictures = pictures.withColumn("file_name", F.concat_ws("/", F.col(subfolder_col).cast("string"), "file_name"))
    write_picture_files(pictures, f"{folder}/pictures")
    return hits.sparkSession.read.parquet(f"{folder}/manifest")
