"""From raw documents to sharded training documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as a table before the next stage reads it, so a lost executor costs
the tasks of one stage.  All stages but the last return the columns of
``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglens.llm import benchmark_leaks, domain_mix, hash_tree, jobs, near_copies, toxicity
from listinglens.llm.tables import stored
from listinglens.session import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model, jobs.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once or more, so that small domains gain weight."""
    labelled = jobs.labelled_domains(docs, read_table(spark, data_dir, "labels"))
    return domain_mix.mixed(docs, domain_mix.mix_domains(docs, labelled))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot."""
    return hash_tree.assign_shards(docs, hash_tree.even_tree(jobs.SHARDS))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("domain mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
