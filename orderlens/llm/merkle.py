"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections.

A paragraph is a line.  Its leaves are pieces of a dozen words or so, cut where
the preceding characters say so, so an edit moves no cut but those beside it.
Sections are runs of paragraphs, ended the same way by a paragraph's own hash.
Every branch is the hash of what lies below it: equal roots mean equal texts,
and unequal branches lead down to what was edited.

A fingerprint is the tree written out: the root, then for each section its
hash and paragraphs, and for each paragraph its hash and leaves.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

LEAF = 8
ROWS_PER_PART, MAX_PARTS = 1000, 20_000
PARTS_PER_TASK = 4
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


# Called for every piece of every text: the library writes the eight hex digits itself.
_hash = xxhash.xxh32_hexdigest


def pieces(data: bytes) -> list[bytes]:
    """A text cut after line ends, and after white space where the bytes before say so."""
    b = np.frombuffer(data, np.uint8)
    ends = b == 10
    if len(b) > 2:
        mix = b[:-2] * np.uint8(29) + b[1:-1] * np.uint8(7)
        ends[2:] |= SPACE[b[2:]] & (mix < 16)
    edges = [0, *(np.flatnonzero(ends) + 1).tolist(), len(b)]
    return [data[i:j] for i, j in zip(edges, edges[1:], strict=False) if i < j]


def fingerprint(text: str | None) -> str:
    """The tree of a text, written out; NULL counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    sections, paragraphs, leaves = [], [], []
    found = pieces(data) or [b""]
    for i, piece in enumerate(found, 1):
        leaves.append(_hash(piece))
        if i == len(found) or piece.endswith(b"\n"):
            below = "".join(leaves)
            branch = _hash(below.encode())
            paragraphs.append(branch + below)
            leaves = []
            if i == len(found) or int(branch, 16) % 8 == 0:
                sections.append(paragraphs)
                paragraphs = []
    written = [_hash("".join(p[:LEAF] for p in s).encode()) + ":" + ",".join(s) for s in sections]
    # The root also covers the text itself, so equal roots need no trust in short hashes.
    root = hashlib.blake2b(data, digest_size=16).hexdigest()
    return ";".join([root, *written])


def _leaves(branches: Counter[str]) -> Counter[str]:
    return Counter(
        branch[i : i + LEAF] for branch in branches.elements() for i in range(LEAF, len(branch), LEAF)
    )


def _paragraphs(tree: str) -> Counter[str]:
    return Counter(p for s in tree.split(";")[1:] for p in s[LEAF + 1 :].split(","))


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1.

    Equal branches are set aside whole; only differing ones are compared leaf
    by leaf.
    """
    if one.partition(";")[0] == other.partition(";")[0]:
        return 1.0
    a, b = _paragraphs(one), _paragraphs(other)
    same = a & b
    common = sum((len(p) // LEAF - 1) * n for p, n in same.items())
    left, right = _leaves(a - same), _leaves(b - same)
    size = 2 * common + left.total() + right.total()
    small, large = sorted((left, right), key=len)
    common += sum(min(n, large[leaf]) for leaf, n in small.items() if leaf in large)
    return 2 * common / size


def edits(one: str, other: str) -> list[int]:
    """Paragraphs of ``one``, counted from 0, that ``other`` does not have.

    Sections found whole in the other tree are passed over unread.
    """
    there = {s[:LEAF] for s in other.split(";")[1:]}
    held = {p[:LEAF] for s in other.split(";")[1:] for p in s[LEAF + 1 :].split(",")}
    out, at = [], 0
    for section in one.split(";")[1:]:
        paragraphs = section[LEAF + 1 :].split(",")
        if section[:LEAF] not in there:
            out += [at + i for i, p in enumerate(paragraphs) if p[:LEAF] not in held]
        at += len(paragraphs)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` for every row."""

    @F.pandas_udf("string")
    def tree(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return docs.select(F.col(id_col), tree(F.col(text_col)).alias("fingerprint"))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of the next one."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Results for rows in order, each compared with the next of its part."""
    unpack = zstandard.ZstdDecompressor().decompress
    part, last = None, None
    for rows in batches:
        out = []
        for p, key, missing, extra, packed in zip(
            rows["part"], rows["key"], rows["missing"], rows["extra"], rows["packed"], strict=True
        ):
            text = unpack(packed).decode("utf-8", "surrogatepass")
            tree = fingerprint(text)
            if last is not None and p == part:
                was_id, was, was_tree = last
                changed = edited(was, text)
                changed_tree = fingerprint(changed)
                digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                out.append(
                    (was_id, len(was), digest, was_tree, changed_tree,
                     likeness(was_tree, changed_tree), likeness(was_tree, tree))
                )
            part, last = p, None if extra else (None if missing else key, text, tree)
        names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        yield pd.DataFrame(out, columns=names).astype({"id": "Int64"})


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The next document is that of the next id; equal ids follow one another by
    the hash of their texts, a NULL id comes first, and the first row follows
    the last.  NULL texts count as empty.

    Rows are dealt out by ranges of ids and sorted.  The first row of each
    range is also sent to the range before it, so no range waits for another
    and each text moves once, compressed.
    """
    require_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.coalesce(F.col(id_col), F.lit(-(1 << 63))).cast("long").alias("key"),
        F.col(id_col).isNull().alias("missing"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("tie", F.xxhash64("text"))
    keys = rows.select("key", "tie").checkpoint()
    parts = min(keys.count() // ROWS_PER_PART + 1, MAX_PARTS)
    # One row for each range: its first key and first row.
    firsts = sorted(
        tuple(r["first"])
        for r in keys.repartitionByRange(parts, "key")
        .groupBy(F.spark_partition_id().alias("part"))
        .agg(F.min(F.struct("key", "tie")).alias("first"))
        .collect()
    )
    bounds = np.array([k for k, _ in firsts], np.int64)
    before = {first: (i - 1) % len(firsts) for i, first in enumerate(firsts)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            batch["packed"] = [pack(t.encode("utf-8", "surrogatepass")) for t in batch.pop("text")]
            batch["part"] = np.searchsorted(bounds, batch["key"].to_numpy(), side="right") - 1
            batch["extra"] = 0
            yield batch
            heads = [before.get(k) for k in zip(batch["key"], batch["tie"], strict=True)]
            again = batch[[h is not None for h in heads]].copy()
            again["part"] = [h for h in heads if h is not None]
            again["extra"] = 1
            yield again

    dealt = rows.mapInPandas(
        deal, "key long, missing boolean, tie long, packed binary, part long, extra int"
    )
    ordered = dealt.repartition(-(-parts // PARTS_PER_TASK), "part").sortWithinPartitions("part", "extra", "key", "tie")
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return ordered.mapInPandas(_compare, schema).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return compare_with_next(load_table(spark, folder, "documents"))
