"""Removing long repeated strings: every byte that a repeated window covers.

A window is any string of 400 bytes.  Sorting the windows at all positions
would move hundreds of times the input, so windows are settled in runs.  The
least hash among the 32-byte strings inside a window is its anchor; it depends
on the window's bytes alone, so equal windows have equal anchors, and
neighbouring windows mostly share theirs.  The windows of one anchor are one
run, described by two hashes: the anchor's and that of the whole stretch the
run covers.

* An anchor seen once: none of its windows is repeated.
* A stretch seen twice: all of its windows are.
* Otherwise, stretches that differ share an anchor, as at the edges of a
  copied passage.  One stretch of each kind is sent to where the others are,
  and their windows are compared one by one.

An anchor with very many kinds of stretches is not compared in one place.  Each
of its windows becomes a row of its own, and windows are counted by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

WINDOW = 400
GRAM = 32
PLACE_BITS = 32
KINDS_PER_GROUP = 4096
ROWS_AT_ONCE = 10_000
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values, from minima within blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def runs(data: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run, its anchor's hash and its stretch's."""
    if len(data) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    count = len(data) - GRAM + 1
    eights = np.lib.stride_tricks.as_strided(np.frombuffer(data, np.uint8), (len(data) - 7, 8), (1, 1))
    eights = np.ascontiguousarray(eights).view(np.uint64).ravel()
    grams = eights[:count] * MIX[0]
    for at, by in ((8, MIX[1]), (16, MIX[2]), (24, MIX[3])):
        grams = (grams ^ (grams >> np.uint64(29)) ^ eights[at : at + count]) * by
    grams = (grams ^ (grams >> np.uint64(32))) * MIX[0]
    # Hash first, place second: the leftmost of equal strings is the anchor.
    low = np.uint64(PLACE_BITS)
    best = _least((grams >> low << low) | np.arange(count, dtype=np.uint64), window - GRAM + 1)
    turns = np.flatnonzero(best[1:] != best[:-1])
    first, last = np.r_[0, turns + 1], np.r_[turns, len(best) - 1]
    anchors = grams[(best[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)].view(np.int64)
    digest = xxhash.xxh3_64_intdigest
    whole = [digest(data[a : b + window]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return first, last, anchors, np.array(whole, np.uint64).view(np.int64)


def _run_rows(window: int):
    schema = "array<struct<first:int,last:int,anchor:bigint,whole:bigint>>"

    @F.pandas_udf(schema)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [
                    [
                        {"first": a, "last": b, "anchor": c, "whole": d}
                        for a, b, c, d in zip(*(x.tolist() for x in runs(t.encode(), window)), strict=True)
                    ]
                    for t in texts
                ],
                dtype=object,
            )

    return found


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=3).compress
    return texts.map(lambda t: pack(t.encode()))


def _cut(window: int):
    """Stretches of one text, cut out at the places asked for."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["anchor", "whole", "times", "key", "first", "stretch"]
        for rows in batches:
            out: list[tuple] = []
            for key, packed, wanted in zip(rows["key"], rows["packed"], rows["wanted"], strict=True):
                data = unpack(packed)
                for w in wanted:
                    stretch = data[w["first"] : w["last"] + window]
                    out.append((w["anchor"], w["whole"], w["times"], key, w["first"], stretch))
                    if len(out) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(out, columns=names)
                        out = []
            yield pd.DataFrame(out, columns=names)

    return cut


def _window_hashes(stretch: bytes, window: int) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(stretch[p : p + window]) for p in range(len(stretch) - window + 1)], np.uint64)


def _stretches_of(anchors: np.ndarray, window: int):
    """All stretches that belong to some of ``anchors``, found anew in the texts."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "whole", "key", "first", "stretch"]
        for rows in batches:
            out: list[tuple] = []
            for key, text in zip(rows["key"], rows["text"], strict=True):
                data = text.encode()
                first, last, anchor, whole = runs(data, window)
                for i in np.flatnonzero(np.isin(anchor, anchors)).tolist():
                    out.append((anchor[i], whole[i], key, first[i], data[first[i] : last[i] + window]))
                    if len(out) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(out, columns=names)
                        out = []
            yield pd.DataFrame(out, columns=names)

    return pick


def _windows(window: int):
    """Every window of each stretch as a row."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 100):
                some = rows[at : at + 100]
                hashes = [_window_hashes(s, window).view(np.int64) for s in some["stretch"]]
                sizes = [len(h) for h in hashes]
                out = some[["anchor", "times", "key", "first"]].loc[some.index.repeat(sizes)]
                start = out.pop("first") + np.concatenate([np.arange(n) for n in sizes])
                yield out.assign(start=start, hash=np.concatenate(hashes))

    return split


def _compare(window: int):
    """Repeated windows among stretches that share an anchor, group by group."""

    def settle(group: list[tuple]) -> Iterator[tuple]:
        hashes, owners, places = [], [], []
        for i, (_, _, _, stretch) in enumerate(group):
            own = _window_hashes(stretch, window)
            hashes.append(own)
            places.append(np.arange(len(own)))
            owners.append(np.full(len(own), i))
        _, kind, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        again = count[kind] > 1
        owner, place = np.concatenate(owners)[again], np.concatenate(places)[again]
        # Neighbouring windows become one span.
        breaks = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
        for i, p, q in zip(
            owner[np.r_[0, breaks]].tolist() if len(owner) else [],
            place[np.r_[0, breaks]].tolist() if len(owner) else [],
            place[np.r_[breaks - 1, -1]].tolist() if len(owner) else [],
            strict=True,
        ):
            times, key, first, _ = group[i]
            if times == 1:
                yield key, first + p, first + q + window

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, group, seen = None, [], set()
        for rows in batches:
            out = []
            for anchor, whole, times, key, first, stretch in rows.itertuples(index=False):
                if anchor != at:
                    if len(group) > 1:
                        out += settle(group)
                    at, group, seen = anchor, [], set()
                if whole not in seen:
                    seen.add(whole)
                    group.append((times, key, first, stretch))
            yield pd.DataFrame(out, columns=["key", "start", "stop"])
        if len(group) > 1:
            yield pd.DataFrame(settle(group), columns=["key", "start", "stop"])

    return compare


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    start = F.array().cast("array<struct<start:int,stop:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when(
            span["start"] <= last["stop"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), start, add)


def _counted(texts: DataFrame, anchors: np.ndarray, window: int) -> DataFrame:
    """Repeated windows of anchors with very many kinds of stretches, counted by their hashes."""
    found = texts.mapInPandas(
        _stretches_of(anchors, window), "anchor long, whole long, key binary, first int, stretch binary"
    )
    kinds = found.groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.first(F.struct("key", "first", "stretch")).alias("one")
    )
    windows = kinds.select("anchor", "times", "one.*").checkpoint().mapInPandas(
        _windows(window), "anchor long, times long, key binary, start int, hash long"
    )
    again = windows.groupBy("anchor", "hash").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", "hash")
    return windows.filter("times = 1").join(again, ["anchor", "hash"], "left_semi").select(
        "key", "start", (F.col("start") + window).alias("stop")
    )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``key, spans``: the byte ranges to remove from each text that has any.

    ``key`` is the MD5 digest of the text, so copies share one row.
    """
    require_checkpoint_dir(docs.sparkSession)
    texts = docs.filter(F.octet_length(text_col) >= window).select(
        F.col(id_col).alias("id"), F.unhex(F.md5(text_col)).alias("key"), F.col(text_col).alias("text")
    )
    found = texts.select("id", "key", _run_rows(window)("text").alias("runs")).checkpoint()
    each = found.select("id", "key", F.inline("runs"))
    kinds = each.groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "key", "first", "last")).alias("one")
    ).checkpoint()
    # Stretches seen twice: all of their windows go.
    often = kinds.filter("times > 1").select("anchor", "whole")
    sure = each.join(often, ["anchor", "whole"], "left_semi").select(
        "key", F.col("first").alias("start"), (F.col("last") + window).alias("stop")
    )
    # Anchors with several kinds of stretches: their windows are compared.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").checkpoint()
    wanted = (
        kinds.join(several.filter(F.col("kinds") <= KINDS_PER_GROUP), "anchor")
        .groupBy("one.id", "one.key")
        .agg(
            F.collect_list(
                F.struct("anchor", "whole", "times", F.col("one.first").alias("first"), F.col("one.last").alias("last"))
            ).alias("wanted")
        )
    )
    packed = texts.select("id", "key", _packed("text").alias("packed"))
    stretches = packed.join(wanted, [packed.id.eqNullSafe(wanted.id), packed.key == wanted.key]).select(
        packed.key, "packed", "wanted"
    ).mapInPandas(_cut(window), "anchor long, whole long, times long, key binary, first int, stretch binary")
    compared = (
        stretches.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_compare(window), "key binary, start int, stop int")
    )
    # There is at most one such anchor for every KINDS_PER_GROUP kinds of stretches.
    crowded = [r["anchor"] for r in several.filter(F.col("kinds") > KINDS_PER_GROUP).select("anchor").collect()]
    if crowded:
        compared = compared.unionByName(_counted(texts.select("key", "text"), np.array(crowded, np.int64), window))
    return (
        sure.unionByName(compared)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        .select("key", _merged(F.col("spans")).alias("spans"))
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``id_col, n_bytes, spans, kept`` for every row: what was removed, and the bytes left.

    A byte goes if any ``window``-byte string over it also starts elsewhere in
    the table, the same text included.  NULL counts as empty; a text that
    occurs in two rows is a repeat of itself.
    """
    spans = repeated_spans(docs, id_col, text_col, window)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", F.unhex(F.md5("text")).alias("key"), _packed("text").alias("packed")
    )

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, kept = [], []
            for packed, gone in zip(batch.pop("packed"), batch["spans"], strict=True):
                data = unpack(packed)
                edges = [0, *(x for s in (gone if gone is not None else ()) for x in (s["start"], s["stop"])), len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield batch.assign(n_bytes=sizes, kept=kept)

    joined = rows.join(spans, "key", "left").select("id", "packed", "spans")
    schema = joined.select("id", "spans").schema.add("n_bytes", "long").add("kept", "binary")
    return joined.mapInPandas(keep, schema).select(F.col("id").alias(id_col), "n_bytes", "spans", "kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, removed bytes and a digest of what is left of all ``documents``."""
    left = remove_repeats(load_table(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

