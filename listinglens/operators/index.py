"""The vector index: building objects from the feed, appending, scanning, auditing."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import DEFAULT_DIMENSION, INDEX_COLUMNS, VECTOR_FIELDS
from ..session import read_if_present
from .embedding import distinct_vector_outputs, embed_listings
from .images import attach_cover
from .messages import STATUS_OK

# Text fields of a listing that the encoder embeds, and the picture field.
EMBEDDED_TEXT_FIELDS = ["title", "price", "description", "estate_id"]
EMBEDDED_IMAGE_FIELDS = ["image"]


def index_objects(ok_messages: DataFrame, vector_outputs: DataFrame, pictures: DataFrame,
                  dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Index objects for decoded 'ok' messages (one per msg_offset).

    ``object_id`` is the message offset, ``estate_id`` the listing id; the
    cover picture comes from the first image URL and the vector is the
    unit mean of the message's usable encoder outputs.
    """
    listings = ok_messages.where(F.col("status") == STATUS_OK).select(
        "msg_offset", "id", "title", "price", "description", "image_urls")
    covered = attach_cover(listings, pictures)
    vectors = embed_listings(distinct_vector_outputs(vector_outputs), dim).select(
        F.col("object_id").alias("msg_offset"), "vector")
    objects = covered.join(vectors, "msg_offset", "left")
    return objects.select(
        F.col("msg_offset").alias("object_id"), F.col("id").alias("estate_id"),
        "title", "price", "description", "image_urls", "has_image", "image", "vector")


def index_spec(encoder: str, dim: int = DEFAULT_DIMENSION) -> dict:
    """Description of an index: embedded fields, encoder name and dimension."""
    return {"text_fields": EMBEDDED_TEXT_FIELDS, "image_fields": EMBEDDED_IMAGE_FIELDS,
            "vector_fields": VECTOR_FIELDS, "encoder": encoder, "dimension": dim,
            "columns": INDEX_COLUMNS}


def write_index_spec(spark: SparkSession, index_path: str, spec: dict) -> None:
    """Store the spec beside the index data (folders starting with '_' are not data)."""
    spark.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1) \
        .write.mode("overwrite").text(f"{index_path}/_spec")


def read_index_spec(spark: SparkSession, index_path: str) -> dict:
    return json.loads(spark.read.text(f"{index_path}/_spec").first()[0])


INDEX_SCHEMA = ("object_id long, estate_id string, title string, price string, description string, "
                "image_urls array<string>, has_image boolean, image binary, vector array<float>")
_POINTER_SCHEMA = "switched_at long, path string"


# Batch id of the objects that a version starts with; appended batches count from 0.
_FIRST_OBJECTS = -1


def encoder_of(vector_outputs: DataFrame) -> str:
    """Name of the encoder that made the vectors."""
    return vector_outputs.agg(F.max("model")).first()[0] or "unknown"


def create_index(spark: SparkSession, index_path: str, spec: dict, replace: bool = False) -> DataFrame:
    """Create an empty index with its spec; an existing index is kept unless ``replace``.

    Replacing makes a new empty version and switches the pointer, so the
    old objects stay readable until then and nothing is deleted.
    """
    if not replace and read_if_present(spark, f"{index_path}/_pointers", _POINTER_SCHEMA) is not None:
        return current_index(spark, index_path)
    return rebuild_index(spark, spark.createDataFrame([], INDEX_SCHEMA), index_path, spec)


def rebuild_index(spark: SparkSession, objects: DataFrame, index_path: str, spec: dict) -> DataFrame:
    """Replace the index at ``index_path`` with ``objects``, atomically.

    The new index is written, clustered by ``object_id``, to a fresh
    version folder with its spec;
    only after that completes is a pointer row ``(switched_at, path)``
    appended to ``_pointers``.  Readers take the newest pointer, so they
    see either the old or the new index in full, and no file is ever
    overwritten in place.  Batches appended later join the new version.
    """
    import time
    import uuid

    version = f"{index_path}/v-{uuid.uuid4().hex[:12]}"
    # Range-partitioned and sorted by object_id: every file and row group
    # covers a narrow id range, so reading a range of ids skips the rest of
    # the table through Parquet statistics.
    objects.select(*INDEX_COLUMNS).repartitionByRange("object_id").sortWithinPartitions("object_id") \
        .write.mode("errorifexists").parquet(f"{version}/batch={_FIRST_OBJECTS}")
    write_index_spec(spark, version, spec)
    spark.createDataFrame([(time.time_ns(), version)], _POINTER_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{index_path}/_pointers")
    return read_version(spark, version)


def append_batch(objects: DataFrame, index_path: str, batch_id: int, ids: tuple | None = None) -> None:
    """Append one batch of objects to the current index.

    ``ids`` gives the smallest and largest ``object_id`` of the batch, where the
    caller knows them; otherwise the batch is computed once more to find them.

    Writing a batch id again replaces that batch.  Objects that the index
    already holds from elsewhere, such as a rebuild from the whole feed,
    are not added again.
    """
    spark = objects.sparkSession
    version = current_version(spark, index_path)
    low, high = ids or objects.agg(F.min("object_id"), F.max("object_id")).first()
    held = version_batches(spark, version).where(
        (F.col("batch") != batch_id) & F.col("object_id").between(low, high)).select("object_id")
    objects.select(*INDEX_COLUMNS).join(held, "object_id", "left_anti") \
        .write.mode("overwrite").parquet(f"{version}/batch={batch_id}")


def current_version(spark: SparkSession, index_path: str) -> str:
    """Folder of the index version that the newest pointer names."""
    pointers = spark.read.schema(_POINTER_SCHEMA).parquet(f"{index_path}/_pointers")
    return pointers.agg(F.max_by("path", "switched_at")).first()[0]


def version_batches(spark: SparkSession, version: str) -> DataFrame:
    """Objects of one index version with the ``batch`` that brought them."""
    return spark.read.schema(INDEX_SCHEMA + ", batch long").parquet(version)


def read_version(spark: SparkSession, version: str) -> DataFrame:
    return version_batches(spark, version).select(*INDEX_COLUMNS)


def current_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index as it stands: its current version with all appended batches."""
    return read_version(spark, current_version(spark, index_path))


def scan_index(index: DataFrame, columns=("title",), limit: int | None = 25) -> DataFrame:
    """The objects with the lowest object_id, with the chosen columns.

    ``limit=None`` returns every object.  With a limit, Spark plans a
    top-k (``TakeOrderedAndProject``), so no full sort is needed.
    """
    out = index.select("object_id", *columns).orderBy("object_id")
    return out.limit(limit) if limit is not None else out


def index_duplicate_objects(index: DataFrame) -> DataFrame:
    """Listing ids held by more than one object, with how their texts vary."""
    return index.groupBy("estate_id").agg(
        F.count(F.lit(1)).alias("objects"),
        F.max("object_id").alias("newest_object"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("price").alias("prices"),
        F.sum(F.when(F.col("vector").isNull(), 1).otherwise(0)).cast("long").alias("vectorless"),
    ).where(F.col("objects") > 1)


def index_feed_reconcile(ok_messages: DataFrame, index: DataFrame) -> DataFrame:
    """Messages against objects: 'both', 'message_only' or 'object_only' per offset."""
    msgs = ok_messages.where(F.col("status") == STATUS_OK).select(
        F.col("msg_offset"), F.lit(True).alias("_m"))
    objs = index.select(F.col("object_id").alias("msg_offset"),
                        F.col("vector").isNull().alias("_vl"), F.lit(True).alias("_o"))
    both = msgs.join(objs, "msg_offset", "full")
    state = (F.when(F.col("_m") & F.col("_o"), F.lit("both"))
             .when(F.col("_m"), F.lit("message_only")).otherwise(F.lit("object_only")))
    return both.select("msg_offset", state.alias("state"),
                       F.coalesce(F.col("_vl"), F.lit(False)).alias("vectorless"))
