"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``limit`` labelled documents as ``doc_id``, ``text`` and ``label`` (0 or 1).

    The documents with the least id hashes are taken, so the sample is the
    same on every run and follows neither order nor source.  Rows without
    an id or label are left out.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(limit)
    # A pair of numbers for each of at most `limit` documents: small enough for every task.
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select(F.col("_id").alias("doc_id"), "text", "label")


def fold(id_col: str, parts: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts
