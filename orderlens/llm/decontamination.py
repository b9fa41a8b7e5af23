"""Benchmark decontamination: passages of test items found in training texts.

Test items are cut into windows of consecutive words.  Their hashes form a set that
is sent to all executors, every text is scanned against it window by window, and
each hit is verified by a digest of its words.  What was found can be cut out of the
texts, or the documents dropped.

The set has a fixed greatest size.  A larger benchmark is split into several sets,
and the texts are scanned once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

WINDOW = 10
SET_ROWS = 1 << 20  # about 40 MB
FACTOR = 0x9E3779B97F4A7C15
SEEN_BITS = 20
# Letters, digits and all bytes of characters beyond ASCII; the rest separates words.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SPANS = ArrayType(StructType().add("start", IntegerType()).add("stop", IntegerType()))
FOUND = "struct<n_words:bigint,spans:array<struct<start:int,stop:int>>,items:array<string>>"


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def _codes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, found), np.uint64, len(found))


def _keys(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    keys = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        keys = keys * np.uint64(FACTOR) + codes[k : k + len(keys)]
    return keys ^ (keys >> np.uint64(31))


def _digest(run: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(run))


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``item, length, key, digest``: the distinct windows of every item.

    An item of fewer words is one window; an item without words has none.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for item, text in zip(rows["item"], rows["text"], strict=True):
                found = words(text)
                length = min(window, len(found))
                if length:
                    keys = _keys(_codes(found), length).view(np.int64)
                    digests = [_digest(found[i : i + length]) for i in range(len(keys))]
                    yield pd.DataFrame({"item": item, "length": length, "key": keys, "digest": digests})

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInPandas(cut, "item string, length int, key long, digest binary").distinct()


class WindowSet:
    """Windows of test items by length, sorted by hash for look-up."""

    def __init__(self, rows: pd.DataFrame):
        self.by_length = {}
        for length, some in rows.groupby("length"):
            keys = some["key"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << SEEN_BITS, bool)
            seen[keys >> np.uint64(64 - SEEN_BITS)] = True
            digests = b"".join(some["digest"].iloc[order])
            self.by_length[int(length)] = seen, keys[order], digests, some["item"].to_numpy(object)[order]

    def scan(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside windows of the set, merged, and the items they are from."""
        hits, items = [], set()
        codes = _codes(found)
        for length, (seen, keys, digests, owners) in self.by_length.items():
            if len(codes) < length:
                continue
            own = _keys(codes, length)
            at = np.flatnonzero(seen[own >> np.uint64(64 - SEEN_BITS)])
            low, high = (np.searchsorted(keys, own[at], side) for side in ("left", "right"))
            known: dict[bytes, bool] = {}
            for p, a, b in zip(*(x[high > low].tolist() for x in (at, low, high)), strict=True):
                digest = _digest(found[p : p + length])
                if digest not in known:
                    same = [owners[i] for i in range(a, b) if digests[16 * i : 16 * i + 16] == digest]
                    known[digest] = bool(same)
                    items.update(i for i in same if i is not None)
                if known[digest]:
                    hits.append((p, p + length))
        return merged(hits), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _scanner(spark: SparkSession, rows: pd.DataFrame):
    shared = spark.sparkContext.broadcast(WindowSet(rows))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = words(text)
            spans, items = shared.value.scan(found)
            out.append((len(found), [{"start": a, "stop": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return scan


@F.pandas_udf(SPANS)
def _merged(lists: pd.Series) -> pd.Series:
    return pd.Series(
        [[{"start": a, "stop": b} for a, b in merged([(s["start"], s["stop"]) for s in one])] for one in lists],
        dtype=object,
    )


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    set_rows: int = SET_ROWS,
) -> DataFrame:
    """``docs`` with ``overlap``: its number of words, the spans of words that stand in
    test items, and the ids of those items as sorted strings.

    Every row stays, repeated ones too; NULL and blank texts have no words.  An item
    without an id still marks words but is not listed.  An input column named
    ``overlap`` is replaced.
    """
    spark = docs.sparkSession
    windows = item_windows(benchmark, item_id, item_text, window)
    sets = -(-windows.count() // set_rows) or 1
    if sets == 1:
        return docs.withColumn("overlap", _scanner(spark, windows.toPandas())(F.col(text_col)))
    require_checkpoint_dir(spark)
    key = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    windows = windows.withColumn("set", F.pmod(F.xxhash64("item", "digest"), F.lit(sets))).checkpoint()
    found = None
    for k in range(sets):
        scan = _scanner(spark, windows.filter(F.col("set") == k).toPandas())
        part = docs.select(key.alias("overlap_key"), scan(F.col(text_col)).alias("found"))
        part = part.groupBy("overlap_key").agg(F.first("found").alias("found")).checkpoint()
        found = part if found is None else found.unionByName(part)
    joined = found.groupBy("overlap_key").agg(
        F.max("found.n_words").alias("n_words"),
        F.flatten(F.collect_list("found.spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
    ).select("overlap_key", F.struct("n_words", _merged("spans").alias("spans"), "items").alias("overlap"))
    return docs.drop("overlap").withColumn("overlap_key", key).join(joined, "overlap_key").drop("overlap_key")


def hit_words(overlap: str = "overlap") -> Column:
    """Number of words inside the spans."""
    return F.aggregate(f"{overlap}.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, gone: list[dict]) -> str | None:
        if text is None or not len(gone):
            return text
        places = [m.span() for m in WORD.finditer(text)]
        edges = [0, *(x for s in gone for x in (places[s["start"]][0], places[s["stop"] - 1][1])), len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))

    return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, whole: bool = False, text_col: str = "text", **how) -> DataFrame:
    """``docs`` without the passages found in test items, or without their documents.

    ``how`` is passed on to :func:`overlaps`.
    """
    found = overlaps(docs, benchmark, text_col=text_col, **how)
    if whole:
        return found.filter(F.size("overlap.spans") == 0).select(*docs.columns)
    return found.withColumn(text_col, _without(text_col, "overlap.spans")).select(*docs.columns)


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all ``documents`` that stand in ``benchmark`` items, and which items."""
    found = overlaps(load_table(spark, folder, "documents").select("doc_id", "text"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        hit_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )
