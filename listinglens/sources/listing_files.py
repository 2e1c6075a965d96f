"""Reading saved listing files: one JSON array, or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.positions import number_rows
from ..schemas import LISTING, LISTING_FIELDS


def read_listings_json(spark: SparkSession, path: str, array: bool = False) -> DataFrame:
    """Listings with the fixed listing schema and their file position ``src_pos``.

    ``array=True`` reads files that each hold one JSON array (the array
    elements become rows); otherwise JSON Lines.  Unknown fields are
    dropped and an empty object gives a row of nulls.  ``src_pos`` numbers
    rows in file order (file path, then position in the file).
    """
    reader = spark.read.schema(LISTING).option("encoding", "UTF-8")
    if array:
        reader = reader.option("multiLine", "true")
    df = reader.json(path).select(
        *LISTING_FIELDS, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"))
    numbered = number_rows(df, "src_pos", split_cols=["_file", "_block"])
    return numbered.select("src_pos", *LISTING_FIELDS)
