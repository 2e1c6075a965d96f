"""Search jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import compressed, field_weights, growing_cells, index as index_ops, search
from ..session import read_table, run_folder
from . import common


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 objects at certainty >= 0.6 for every probe."""
    return common.top_k_hits(spark, data_dir)


def search_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """All objects at certainty >= 0.5 per probe, best 25."""
    return search.search_threshold(common.index(spark, data_dir), common.probes(spark, data_dir))


def validate_probe_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.validate_probe_vectors(common.probes(spark, data_dir))


def hydrate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.hydrated_hits(spark, data_dir)


def select_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    picked = search.select_hits(common.selections(spark, data_dir), common.hydrated_hits(spark, data_dir))
    return picked.select("pick_id", "probe_id", "position", "estate_id", "title", "price")


def probe_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.probe_hit_counts(common.probes(spark, data_dir), common.index(spark, data_dir),
                                   hits=common.top_k_hits(spark, data_dir))


def listing_hit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = common.top_k_hits(spark, data_dir)
    picked = search.select_hits(common.selections(spark, data_dir), common.hydrated_hits(spark, data_dir))
    return search.listing_hit_exposure(hits, picked)


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.near_duplicate_listings(common.index(spark, data_dir))


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 hits of every probe with the listing's title and price."""
    hits = common.hydrated_hits(spark, data_dir)
    return hits.select("probe_id", "rank", "estate_id", "title", "price",
                       F.round("certainty", 6).alias("certainty"))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search session: probes, usable probes, top-10 hits shown, picks and listings picked."""
    picked = search.select_hits(common.selections(spark, data_dir), common.hydrated_hits(spark, data_dir))
    return search.session_activity(common.probes(spark, data_dir), common.top_k_hits(spark, data_dir), picked)


def search_growing_index(spark: SparkSession, data_dir: str, batches: int = 4, k: int = search.TOP_K,
                         floor: float = search.TOP_K_FLOOR) -> DataFrame:
    """Answer every probe from the index as it stood when the probe was submitted.

    The index starts empty and takes the feed in ``batches`` spans of publishing
    time.  After each append the probes of that span are searched, so every
    probe is scored once; within the span, objects published after a probe
    don't count for it.
    """
    folder = run_folder(spark, "growing-index")
    index_path, probes = f"{folder}/index", common.probes(spark, data_dir)
    index_ops.create_index(spark, index_path, index_ops.index_spec(common.encoder_name(spark, data_dir)))
    messages = common.ok_messages(spark, data_dir)
    shares = [i / batches for i in range(1, batches)]
    cuts = messages.agg(F.percentile_approx(F.unix_micros("published_at"), shares or [0.5])).first()[0] or []
    cuts = sorted(set(cuts)) if shares else []

    def span(time: str):
        """Number of the span that holds a time: how many cuts lie before it."""
        return sum((F.when(F.unix_micros(time) > cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")

    arrivals = messages.select(F.col("msg_offset").alias("object_id"), "published_at", span("published_at").alias("span"))
    common.build_index(spark, data_dir).join(arrivals, "object_id").write.partitionBy("span").parquet(f"{folder}/arriving")
    arriving = spark.read.parquet(f"{folder}/arriving")
    for number in range(len(cuts) + 1):
        index_ops.append_batch(arriving.where(F.col("span") == number), index_path, number)
        search.search_as_of(index_ops.current_index(spark, index_path), arriving,
                            probes.where(span("submitted_at") == number), k, floor) \
            .write.parquet(f"{folder}/hits/span={number}")
    hits = spark.read.parquet(f"{folder}/hits").drop("span")
    return hits.join(search.count_arrived(arriving, probes), "probe_id").select(
        "probe_id", "rank", "object_id", "estate_id", "certainty", "indexed")


def grown_cells(spark: SparkSession, data_dir: str, batches: int = 10) -> growing_cells.GrowingCells:
    """Cells of the whole index, appended in ``batches`` in order of object_id."""
    cells = growing_cells.GrowingCells(run_folder(spark, "growing-cells"))
    objects = search.searchable_objects(common.index(spark, data_dir))
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(objects.agg(F.percentile_approx("object_id", shares)).first()[0] or []))
    for number, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        arriving = objects if low is None else objects.where(F.col("object_id") > low)
        cells.append(arriving if high is None else arriving.where(F.col("object_id") <= high), number)
    return cells


def grow_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell of every object after the index has grown batch by batch."""
    return grown_cells(spark, data_dir).members(spark).select("object_id", "cell_id")


def compress_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all index vectors, stored with the index, and the vectors they stand for."""
    # Folders starting with '_' are not index data.
    folder = f"{common.index_version(spark, data_dir)}/_codes"
    compressed.write_codes(common.index(spark, data_dir), folder)
    return compressed.read_codes(spark, folder)


def field_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users picked, and how similar each field of each hit shown was to their picture."""
    return field_weights.choices(common.top_k_hits(spark, data_dir), common.selections(spark, data_dir),
                                 common.probes(spark, data_dir), read_table(spark, data_dir, "vector_outputs"))


def learn_field_weights(spark: SparkSession, data_dir: str, comparison_path: str | None = None) -> DataFrame:
    """Weight of each embedded field by users' picks.

    A comparison with equal weights on held-out picks is kept in ``comparison_path``.
    The search itself goes on with equal weights.
    """
    rows = field_choices(spark, data_dir)
    weights, picks = field_weights.learn_weights(rows)
    field_weights.compare_weights(rows).write.parquet(comparison_path or run_folder(spark, "weight-comparison"))
    return spark.createDataFrame([(f, float(w), picks) for f, w in zip(field_weights.FIELDS, weights)],
                                 "field string, weight double, picks long")
