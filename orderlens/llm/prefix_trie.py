"""The prefix trie of conversations: which openings are shared, and by how many.

A node is one sequence of first turns.  It is named by a hash that any part of a
conversation can add to on its own, so long conversations are split over tasks.

Totals over subtrees come from parallel tree contraction.  Each round first
compresses: a run of nodes with a single child each, and the node after it, become
the run's top node.  Then it rakes: leaves hand their total to their parent and go.
A deep line of turns takes no more rounds than a short one; their number is that of
branches, each off a longer line, on the way to any node.  Afterwards the contracted nodes
are re-expanded, last round first: a node's total is that of the node it went into,
less what stood above it in the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.numbering import numbered

BLOCK_BITS = 12
ROOT = "0" * 32


def _half(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 16), 16, -10).cast("long")


def _name(a: Column, b: Column) -> Column:
    return F.concat(*(F.lower(F.lpad(F.hex(x), 16, "0")) for x in (a, b)))


def prefixes(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``conv_id, depth, node, parent, size, length``: every prefix of every conversation.

    ``size`` is the number of characters in its last turn, ``length`` the number of
    turns in the conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    short = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.md5(text).alias("digest"), F.length(text).cast("long").alias("size")
    )
    placed = numbered(short, ["conv_id"], ["turn", "role", "digest"])
    code = F.md5(F.concat_ws(":", "place", F.octet_length("role"), "role", "digest"))
    # The name of a prefix is the exclusive or of its turns' codes, which hold their places.
    coded = placed.withColumn("code", code).select(
        "conv_id", "place", "size", _half(F.col("code"), 1).alias("a"), _half(F.col("code"), 17).alias("b"),
        F.shiftright("place", block_bits).alias("block"),
    ).checkpoint()
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        coded.groupBy("conv_id", "block")
        .agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        .select(
            "conv_id", "block", F.sum("n").over(whole).alias("length"),
            *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab"),
        )
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    full = {x: F.bit_xor(x).over(so_far).bitwiseXOR(F.col(f"before_{x}")) for x in "ab"}
    return coded.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), "size", "length", "a", "b",
        full["a"].alias("to_a"), full["b"].alias("to_b"),
    ).select(
        "conv_id", "depth", _name(F.col("to_a"), F.col("to_b")).alias("node"),
        F.when(F.col("depth") == 1, ROOT)
        .otherwise(_name(F.col("to_a").bitwiseXOR(F.col("a")), F.col("to_b").bitwiseXOR(F.col("b"))))
        .alias("parent"),
        "size", "length",
    )


def subtree_totals(nodes: DataFrame, values: list[str], block_bits: int = BLOCK_BITS) -> DataFrame:
    """``node`` and the sums of ``values`` over each node's subtree, itself included.

    ``nodes`` has ``node, parent`` (NULL for the root), ``depth``, ``kids`` (number of
    children) and ``path``: nodes of one path lie below one another without a gap, and
    a node with a single child shares its path.
    """
    live = nodes.select("node", "parent", "depth", "path", "kids", *values)
    done, contracted = [], []
    while not live.isEmpty():
        block = F.shiftright("depth", min(block_bits * (len(done) + 1), 63))
        down = Window.partitionBy("path", "block").orderBy("depth")
        run = Window.partitionBy("path", "block", "run").orderBy("depth")
        above = run.rowsBetween(Window.unboundedPreceding, -1)
        runs = (
            live.withColumn("block", block)
            .withColumn("starts", F.coalesce(F.lag("kids").over(down) != 1, F.lit(True)))
            .withColumn("run", F.sum(F.col("starts").cast("int")).over(down))
            .select(
                "*", F.first("node").over(run).alias("top"),
                *(F.coalesce(F.sum(v).over(above), F.lit(0)).alias(f"above_{v}") for v in values),
            )
            .checkpoint()
        )
        # Compress: each run becomes its top node.
        gone = runs.filter("not starts").select("node", "top", *(f"above_{v}" for v in values))
        contracted.append(gone)
        tops = runs.groupBy("top").agg(
            F.min_by("parent", "depth").alias("parent"), F.min("depth").alias("depth"), F.first("path").alias("path"),
            F.max_by("kids", "depth").alias("kids"), *(F.sum(v).alias(v) for v in values),
        ).withColumnRenamed("top", "node")
        into = gone.select(F.col("node").alias("parent"), "top")
        tops = tops.join(into, "parent", "left").withColumn("parent", F.coalesce("top", "parent")).drop("top").checkpoint()
        # Rake: leaves are settled, and their parents take over their totals.
        leaves = tops.filter("kids = 0")
        done.append(leaves.select("node", *values))
        handed = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("raked"), *(F.sum(v).alias(f"more_{v}") for v in values)
        )
        live = tops.filter("kids > 0").join(handed, "node", "left").select(
            "node", "parent", "depth", "path", (F.col("kids") - F.coalesce("raked", F.lit(0))).alias("kids"),
            *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values),
        ).checkpoint()
    if not done:
        return nodes.select("node", *values)
    totals = reduce(DataFrame.unionByName, done)
    for gone in reversed(contracted):
        whole = totals.withColumnRenamed("node", "top")
        back = gone.join(whole, "top").select("node", *((F.col(v) - F.col(f"above_{v}")).alias(v) for v in values))
        totals = totals.unionByName(back).checkpoint()
    return totals


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each node's sorted ids, read as they come."""
    at, state = None, sha256()
    for rows in batches:
        out = []
        for node, conv in zip(rows["node"], rows["conv_id"], strict=True):
            if node == at:
                state.update(b",%d" % conv)
            else:
                if at is not None:
                    out.append((at, state.hexdigest()))
                at, state = node, sha256(b"%d" % conv)
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(at, state.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per node of the trie over all conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn, role, text``; turns are ordered by
    ``turn``, NULL first, then by role and a digest of the text.  A NULL role or text
    counts as empty, and rows without ``conv_id`` are left out.  ``conversations`` may
    name further ids, which have no turns and end at the root.  Other columns are
    ignored.  No conversation at all gives no rows.

    A node is ``conv_id``, its smallest member, and ``depth``.  ``saved_tokens`` is what
    storing each shared turn once saves in its subtree, in characters.
    """
    found = prefixes(turns, block_bits)
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    rows = found.checkpoint()
    lengths = rows.filter("depth = length").select(F.col("conv_id").alias("conv"), "length", F.col("node").alias("end"))
    ends = ids.filter("conv_id is not null").distinct().join(lengths, F.col("conv_id") == F.col("conv"), "left").select(
        "conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("end", F.lit(ROOT)).alias("node")
    ).checkpoint()
    at_root = ends.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("size"), "length",
    )
    nodes = rows.unionByName(at_root).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("size").alias("size"),
        # Below a node, its path follows the longest conversation.
        F.max(F.struct("length", "conv_id"))["conv_id"].alias("path"),
    ).checkpoint()
    kids = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    tree = nodes.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0))).select(
        "*", F.when(F.col("kids") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    ).checkpoint()
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"], block_bits)
    ended = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(
        _digests, "node string, ends_sha256 string"
    )
    over = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(ended, "node", "left").join(over, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
