"""Shared inputs of the jobs, read from a folder of Parquet tables.

Derived tables that many jobs need (the vector index, the top-k hits)
are written once per application under the work root and read back, as
a deployment keeps them as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import images, index as index_ops, messages, search
from ..schemas import DEFAULT_DIMENSION
from ..session import materialise, read_table, run_folder


def keep_rejects(spark: SparkSession, rejects: DataFrame, path: str | None) -> None:
    """Write the rows that a job can't use to ``path``, or to a new folder under the work root."""
    rejects.write.mode("errorifexists").parquet(path or run_folder(spark, "rejects"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed message with its decode status and fields."""
    return messages.decode_messages(messages.distinct_messages(feed(spark, data_dir)))


def ok_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.ok_listings(feed(spark, data_dir))


def pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest picture outcome per URL of the fetch log."""
    return images.fetch_images(read_table(spark, data_dir, "picture_fetches"))


def picture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``pictures``, without the bodies: ``format`` tells where a picture exists."""
    return images.latest_attempts(read_table(spark, data_dir, "picture_fetches"))


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_requests")


def selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_selections")


def build_index(spark: SparkSession, data_dir: str, dim: int = DEFAULT_DIMENSION) -> DataFrame:
    """Index objects derived from the whole feed (not yet written)."""
    return index_ops.index_objects(ok_messages(spark, data_dir),
                                   read_table(spark, data_dir, "vector_outputs"),
                                   pictures(spark, data_dir), dim)


_INDEXES: dict[tuple, str] = {}


def encoder_name(spark: SparkSession, data_dir: str) -> str:
    """Name of the encoder whose outputs the index combines."""
    return index_ops.encoder_of(read_table(spark, data_dir, "vector_outputs"))


def index(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The vector index of the feed in ``data_dir``.

    It is built at first use in an application, and again with ``rebuild``.

    The index is written through :func:`rebuild_index` (a new version,
    its spec, then the pointer switch) into a folder under the work root.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if rebuild or key not in _INDEXES:
        path = run_folder(spark, "index")
        index_ops.rebuild_index(spark, build_index(spark, data_dir), path,
                                index_ops.index_spec(encoder_name(spark, data_dir), DEFAULT_DIMENSION))
        # Later calls read this version until the next rebuild.
        _INDEXES[key] = index_ops.current_version(spark, path)
    return index_ops.read_version(spark, _INDEXES[key])


def index_version(spark: SparkSession, data_dir: str) -> str:
    """Folder of the current index version (its spec and cells live beside the data)."""
    index(spark, data_dir)
    return _INDEXES[(spark.sparkContext.applicationId, data_dir)]


def top_k_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactive search hits (k 10, floor 0.6) of every probe, written once per index version."""
    return materialise(spark, ("hits", data_dir, index_version(spark, data_dir)),
                       lambda: search.search_top_k(index(spark, data_dir), probes(spark, data_dir)))


def hydrated_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.hydrate_hits(top_k_hits(spark, data_dir), index(spark, data_dir))


def picked_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pick of hit_selections resolved to its top-k hit."""
    return search.select_hits(selections(spark, data_dir), hydrated_hits(spark, data_dir))
