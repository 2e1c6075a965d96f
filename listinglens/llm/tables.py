"""Intermediate tables of the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, session_conf, ship_package

# Rows per Arrow batch wherever whole texts go to Python: texts may be megabytes long.
TEXT_BATCH = 512


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the
    derivation of the table.  Plans with Python steps over texts run here
    in small Arrow batches.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": TEXT_BATCH}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make this package importable in the Python workers."""
    ship_package(spark)
