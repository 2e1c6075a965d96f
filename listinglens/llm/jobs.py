"""The corpus operations over a folder of tables.

Every job takes ``(spark, data_dir)`` and reads ``documents`` and, where it
needs them, ``labels``, ``benchmark`` and ``embeddings`` from Parquet tables of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import read_table
from . import (benchmark_leaks, chat_format, disclosure, domain_mix, exact_copies, hash_tree, license_scan, near_copies,
               quality, similar_vectors, toxicity)
from .samples import fold, labelled_sample

SHARDS = 16
TOXIC_FROM, GOOD_FROM = 0.3, 0.5
TOXIC_FOLDS, TOXIC_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
MIX_SAMPLE = 5_000


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    tree = hash_tree.even_tree(SHARDS)
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return hash_tree.assign_shards(rows, tree).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        hash_tree.shard_of(F.col("doc_id"), hash_tree.grown(tree)).alias("grown_shard"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and disclosing terms in every document."""
    found = disclosure.sanitise(read_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, disclosure.KINDS[:4]),
                        F.sha2(disclosure.span_list(base), 256).alias("base_sha256"),
                        disclosure.span_list(F.col("found")).alias("spans"), count("term"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of reviewed documents with their language as domain."""
    sample = labelled_sample(docs, labels, "quality", MIX_SAMPLE).select("doc_id", "text")
    languages = docs.select("doc_id", F.col("lang").alias("domain"))
    return sample.join(languages, "doc_id")


def domain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and copies of every document for an evened mix of domains."""
    docs = read_table(spark, data_dir, "documents")
    return domain_mix.mix_domains(docs, labelled_domains(docs, read_table(spark, data_dir, "labels")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether the document stays."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that hasn't seen the labels of the held-out fold."""
    return toxicity.train_toxicity(docs, labels.where(fold("doc_id", TOXIC_FOLDS) != TOXIC_HELD_OUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it lies in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", TOXIC_FOLDS) == TOXIC_HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that hasn't seen the held-out fold's labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = quality.train_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the newest document, with the largest id, stays."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"), keep="largest")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and read check values back."""
    records = chat_format.turn_records(conversations)
    return chat_format.format_digests(chat_format.format_records(records, "conv_id", "record"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings that are nearly the same and have one label."""
    return similar_vectors.similar_vectors(read_table(spark, data_dir, "embeddings"))
