"""How certain extraction scores are, given how few documents are labelled.

Documents are drawn anew with replacement, thousands of times, and each draw is scored.
Documents with equal counts are interchangeable, so a draw only needs to know how many
of each kind it holds: no document is read more than once.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.evaluation import METRIC_FIELDS, POOLED_FIELDS

DRAWS = 10_000
CELLS_AT_ONCE = 1 << 22
MIDDLE = 0.95
COUNTS = ("tp", "fp", "fn")


def f1(counts: np.ndarray) -> np.ndarray:
    """F1 of rows of ``tp, fp, fn``; 0 where there is nothing to judge."""
    tp, fp, fn = np.moveaxis(counts, -1, 0)
    whole = 2 * tp + fp + fn
    return np.divide(2 * tp, whole, out=np.zeros(whole.shape), where=whole > 0)


def redrawn(kinds: np.ndarray, times: np.ndarray, seed: int, draws: int = DRAWS) -> np.ndarray:
    """F1 of ``draws`` draws of as many documents as there are, sorted."""
    rng = np.random.default_rng(seed)
    at_once = max(1, CELLS_AT_ONCE // len(kinds))
    sizes = [min(at_once, draws - at) for at in range(0, draws, at_once)]
    share = times / times.sum()
    return np.sort(np.concatenate([f1(rng.multinomial(times.sum(), share, n) @ kinds.astype(float)) for n in sizes]))


def metric_intervals(versions: DataFrame, observations: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``model_version, field, f1, low, high``: six rows for each version.

    ``versions`` has ``source, model_version`` of every scored document;
    ``observations`` has ``source, field, tp, fp, fn``.  ``low`` and ``high`` enclose the
    middle 95 % of all draws.  The same input gives the same rows.
    """
    pooled = observations.filter(F.col("field").isin(*POOLED_FIELDS)).withColumn("field", F.lit("overall"))
    own = observations.filter(F.col("field").isin(*METRIC_FIELDS)).unionByName(pooled)
    each = own.groupBy("source", "field").agg(*(F.sum(c).alias(c) for c in COUNTS))
    # Documents with nothing to judge in a field are drawn as well.
    fields = F.array(*map(F.lit, (*METRIC_FIELDS, "overall")))
    kinds = (
        versions.withColumn("field", F.explode(fields))
        .join(each, ["source", "field"], "left")
        .fillna(0, list(COUNTS))
        .groupBy("model_version", "field", *COUNTS)
        .agg(F.count("*").alias("times"))
    )

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(COUNTS))
        counts, times = rows[list(COUNTS)].to_numpy(np.int64), rows["times"].to_numpy(np.int64)
        version, field = rows["model_version"].iloc[0], rows["field"].iloc[0]
        found = redrawn(counts, times, crc32(f"{version}/{field}".encode()), draws)
        low, high = np.quantile(found, [(1 - MIDDLE) / 2, (1 + MIDDLE) / 2], method="inverted_cdf")
        return pd.DataFrame([(version, field, float(f1(times @ counts)), low, high)])

    schema = "model_version string, field string, f1 double, low double, high double"
    return kinds.groupBy("model_version", "field").applyInPandas(settle, schema)
