"""Exact duplicates by 128-bit content hash, with the bytes compared.

Uses DataFrame functions only.  Texts are grouped by their hash and the
text itself, so equal hashes of different texts stay apart.  The grouping
aggregates inside each task first: thousands of copies of one text leave a
task as a single row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored

# DuckDB: groups of equal texts in which the largest id stays.
EQUAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text",
                 hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``keep`` names the id that stays, ``smallest`` or ``largest``.  Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    A null text equals an empty one.  Ids are ignored where they are null;
    rows without an id stay only if no row of their group has one.  Rows
    that repeat an id and text count each and share their decision.  An
    empty table gives an empty result; other columns are ignored.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")) \
        .withColumn("hash", hashed(F.col("text")))
    texts = rows.groupBy("hash", "text").agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(texts.groupBy("hash").agg(
        F.count("*").alias("texts"), F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size")),
        "text-groups")
    light = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    result = light.join(groups.where("texts = 1"), "hash")
    collided = groups.where("texts > 1").select("hash")
    if not collided.isEmpty():
        # Different texts share a hash: these rows are matched by their text as well.
        apart = rows.join(collided, "hash", "left_semi")
        own = apart.groupBy("hash", "text").agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        result = result.select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(
            apart.join(own, ["hash", "text"]).select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "text_sha256")
