"""Loading the input tables of a run from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan, so
    callers select only what they need.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
