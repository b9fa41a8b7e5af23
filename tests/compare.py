"""Helpers to compare a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("po_files", "po_records", "po_labels", "po_predictions", "entity_spans")


def _norm(value):
    if isinstance(value, Row):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return repr(row)


def spark_rows(df: DataFrame) -> list:
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, folder: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((_norm(tuple(r)) for r in rows), key=_key)


def same(actual: list, expected: list) -> str | None:
    """``None`` when equal, else a short description of the first difference."""
    if actual == expected:
        return None
    missing = [r for r in expected if r not in set(actual)][:3]
    extra = [r for r in actual if r not in set(expected)][:3]
    return f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
