"""Labelled truth orders used to score extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import TRUTH


def read_truth(labels: DataFrame) -> DataFrame:
    """Truth orders with their declared schema.

    Items keep their order, case and repeats.  A customer of ``Unknown`` and
    a NULL date mean "not labelled" and stay as they are; label bookkeeping
    columns are dropped.
    """
    return labels.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRUTH.fields]
    )


def load_truth(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load truth from Parquet or JSON Lines files, typed by the truth schema."""
    reader = spark.read
    if fmt == "json":
        return read_truth(reader.schema(TRUTH).json(path))
    return read_truth(reader.format(fmt).load(path))


# Reference SQL (DuckDB) for read_truth over the ``po_labels`` table.
TRUTH_ORDERS_SQL = """
SELECT source, po_number, customer, delivery_date, line_items FROM po_labels
"""
