"""Contiguous row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are written once with their place in their own
partition; the (small) table of per-split counts gets running offsets,
which are joined back.  Counts and rows come from that one table, because
adaptive execution may split the same plan differently when it runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import run_folder


def number_rows(df: DataFrame, out: str, split_cols: list | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in the DataFrame's current order.

    The order is partition order, then row order within a partition (for
    a sorted DataFrame that is the sort order).  ``split_cols`` name
    columns that order the splits instead of the partition index, such
    as the source file and block of a scan.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    split_key = split_cols or [F.shiftright(F.col("_mid"), 33).alias("_split")]
    tagged = tagged.select("*", *[c if not isinstance(c, str) else F.col(c).alias(f"_s_{c}")
                                  for c in split_key])
    path = run_folder(df.sparkSession, "numbered")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    key_names = [c for c in tagged.columns if c.startswith("_s_") or c == "_split"]
    splits = tagged.groupBy(*key_names).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy(*key_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(offsets.select(*key_names, "_offset", "_first"), key_names)
    return joined.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long")) \
        .drop("_mid", "_offset", "_first", *key_names)
