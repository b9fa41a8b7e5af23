"""Drawing a share of rows by hash, the same ones at every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINE = 1 << 53


def drawn(value: Column | str, share: float) -> Column:
    """True for about ``share`` of all distinct values, however small the share."""
    return F.pmod(F.xxhash64(value), F.lit(FINE)) < F.lit(int(FINE * min(share, 1.0)))
