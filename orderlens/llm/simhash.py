"""SimHash near-duplicates, found by meeting in the middle.

Two fingerprints that differ in at most ``2r`` bits have a common variant
within ``r`` bits of both.  So every fingerprint emits all its variants
within ``r`` bits, and equal variants meet after one shuffle.  All
fingerprints meeting at a variant lie within ``2r`` bits of one another, so
linking each to the next in order joins them without forming all pairs, and
no variant can gather more fingerprints than a ball holds (2,081 for r = 2).

Few fingerprints need that many variants.  Of the two 32-bit halves of a linked
pair, one differs in at most ``r`` bits, so the halves meet first, again in the
middle, at variants within ``ceil(r / 2)`` bits.  Where few fingerprints meet, they
are compared at once.  Only those that meet many others emit their whole ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

SEED = 42
CHUNK = 1 << 15
FEW = 64


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)), np.uint64, len(stops)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fp``: one signed 64-bit fingerprint per row."""

    @F.pandas_udf("long")
    def fp(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col), fp(F.col(text_col)).alias("fp"))


def _masks(bits: range, radius: int) -> np.ndarray:
    """Signed 64-bit masks with at most ``radius`` of the given bits set."""
    masks = [sum(1 << b for b in c) for k in range(radius + 1) for c in combinations(bits, k)]
    return np.array(masks, np.uint64).view(np.int64)


def half_meetings(prints: DataFrame, radius: int, few: int) -> DataFrame:
    """``fp, n, before`` wherever halves of fingerprints come within ``radius`` bits.

    ``n`` fingerprints meet there; ``before`` holds up to ``few - 1`` of those before ``fp``.
    """
    near = -(-radius // 2)
    low, high = _masks(range(32), near), _masks(range(32, 64), near)
    keys = prints.select("fp", F.explode(F.lit(low)).alias("m")).select(
        "fp", F.lit(0).alias("half"), F.col("fp").bitwiseXOR(F.col("m")).bitwiseAND(F.lit(0xFFFFFFFF)).alias("key")
    ).unionByName(
        prints.select("fp", F.explode(F.lit(high)).alias("m")).select(
            "fp", F.lit(1).alias("half"), F.shiftright(F.col("fp").bitwiseXOR(F.col("m")), 32).alias("key")
        )
    )
    met = Window.partitionBy("half", "key")
    return keys.select(
        "fp",
        F.count("*").over(met).alias("n"),
        F.collect_list("fp").over(met.orderBy("fp").rowsBetween(1 - few, -1)).alias("before"),
    ).filter("n > 1")


def links(prints: DataFrame, max_bits: int, few: int = FEW) -> DataFrame:
    """``src, dst``: links whose components are those of all pairs within ``max_bits``.

    ``prints`` holds distinct fingerprints ``fp``; ``max_bits`` is even.  ``few`` is how
    many fingerprints may meet at a half to be compared there; it changes no component.
    """
    if max_bits % 2 or not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be 0, 2, 4, 6 or 8")
    radius = max_bits // 2
    spark = prints.sparkSession
    require_checkpoint_dir(spark)
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits

    met = half_meetings(prints, radius, few).select(
        "fp",
        (F.col("n") > few).alias("crowded"),
        F.filter("before", lambda b: F.bit_count(F.col("fp").bitwiseXOR(b)) <= max_bits).alias("linked"),
    ).filter("crowded or size(linked) > 0").checkpoint()
    direct = met.filter("not crowded").select(F.col("fp").alias("src"), F.explode("linked").alias("dst"))

    # A set number of tasks: the few rows that go in become thousands of times as many.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ball = met.filter("crowded").select("fp").distinct().repartition(tasks, "fp").select(
        "fp", F.explode(F.lit(_masks(range(64), radius))).alias("m")
    ).select("fp", F.col("fp").bitwiseXOR(F.col("m")).alias("variant"))
    last = F.lag("fp").over(Window.partitionBy("variant").orderBy("fp"))
    through = ball.select(F.col("fp").alias("src"), last.alias("dst")).filter("dst is not null").filter(close)
    return direct.unionByName(through).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  NULL and blank texts have fingerprint zero
    and are linked like any other; repeated rows each get a row; a NULL id
    never names a component unless all its members are NULL.
    """
    require_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    # Nodes are ordered by their smallest id, so the least node names its component.
    firsts = prints.groupBy("fp").agg(F.min(id_col).alias("first")).select(
        "fp", F.struct(F.col("first").isNull().alias("none"), "first", "fp").alias("node")
    ).checkpoint()
    edges = links(firsts.select("fp"), max_bits)
    for end in ("src", "dst"):
        edges = edges.join(firsts.select(F.col("fp").alias(end), F.col("node").alias(f"{end}_node")), end)
    linked = connected_components(edges.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")))
    named = firsts.join(linked.select("node.fp", "component"), "fp", "left").select(
        "fp", F.coalesce("component", "node")["first"].alias("component_id")
    )
    return prints.join(named, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of all ``documents``: 4-word shingles, 4 bits."""
    return near_duplicates(load_table(spark, folder, "documents"))
