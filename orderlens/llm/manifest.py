"""A Merkle manifest of a dataset, and what a changed row does to it.

Every row is a leaf.  The leaves of a group, in order, are hashed two by two until
one node is left, the group's root; the roots of all groups are hashed in the same
way into one.  The manifest is persistent: changing a row gives a new version of
the tree, which copies only the nodes above that leaf and shares all others.

The tree is built in aligned blocks of 2 ** ``levels`` nodes, so no task holds more
than one block.  The roots of the blocks are the next level's nodes.  A version is
copied within its leaf's block first and goes on above it, next to its leaf, with
the siblings that the block's own root has in the blocks above.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderlens.llm.numbering import numbered

LEVELS = 12


def written(value: Column) -> Column:
    """A value with its length in UTF-8 bytes before it, ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """Hash of a row's values, as lowercase hex."""
    return F.sha2(F.concat(*map(written, values)), 256)


def _parent(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def _tree(nodes: list[str], block: int, levels: int) -> list[list[str]]:
    """All levels over the nodes of a block, its root last.

    A block that is not full and has none before it is its group's only one, and
    ends at its first single node; any other spans all ``levels``.
    """
    only = block == 0 and len(nodes) < 1 << levels
    tree = [nodes]
    while len(tree[-1]) > 1 if only else len(tree) <= levels:
        last = tree[-1]
        tree.append([_parent(last[i : i + 2]) for i in range(0, len(last), 2)])
    return tree


def _siblings(tree: list[list[str]], place: int) -> list[str]:
    """What stands beside each node on the way up: ``<`` or ``>`` and its hash, or nothing."""
    out = []
    for level in tree[:-1]:
        other = place ^ 1
        out.append(("<>"[place & 1 ^ 1] + level[other]) if other < len(level) else "")
        place >>= 1
    return out


def copy_path(node: str, siblings: list[str]) -> list[str]:
    """The new nodes above a changed one, up to the new root."""
    out = []
    for beside in siblings:
        node = _parent([beside[1:], node] if beside[:1] == "<" else [node, beside[1:]])
        out.append(node)
    return out


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the block roots above them, up to one node in each group."""

    def root(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group, block = key
        tree = _tree(rows.sort_values("place")["node"].tolist(), block, levels)
        return pd.DataFrame({"group": [group], "place": [block], "node": tree[-1]})

    found = [nodes]
    while not found[-1].filter("place > 0").isEmpty():
        blocks = found[-1].select("group", "place", "node").groupBy("group", F.shiftright("place", levels))
        found.append(blocks.applyInPandas(root, "group string, place long, node string").checkpoint())
    return found


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``siblings`` up to the root, from those of their blocks."""
    schema = StructType([*nodes.schema, StructField("siblings", ArrayType(StringType()))])
    schema.add("subroot", "string").add("root", "string")

    def settle(key: tuple, rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree = _tree(rows["node"].tolist(), key[1], levels)
        rest = list(over["siblings"].iloc[0])
        return rows.assign(
            siblings=[_siblings(tree, i) + rest for i in range(len(rows))],
            subroot=over["subroot"].iloc[0],
            root=over["root"].iloc[0],
        )

    return (
        nodes.groupBy("group", F.shiftright("place", levels))
        .cogroup(above.groupBy("group", "place"))
        .applyInPandas(settle, schema)
    )


def _paths(nodes: DataFrame, levels: int, top) -> DataFrame:
    """Siblings of all ``nodes``; ``top`` gives those of the groups' roots."""
    found = _climb(nodes, levels)
    above = top(found[-1].select("group", "place", "node"))
    for level in reversed(found):
        above = _descend(level, above, levels)
    return above


def manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The place of every row in the tree, and the version that its change makes.

    ``rows`` has ``group`` (string), ``id``, ``leaf`` and ``changed``: the leaf after
    a change, NULL or the same for none.  Leaves follow one another by ``id`` and
    then ``leaf``, NULL first; groups by their UTF-8 bytes, NULL first.

    Returns ``id, leaf, changed, subroot, root``; ``siblings``, the hashes beside the
    path from the leaf to the root, each after ``<`` or ``>`` for its side and empty
    where a node stands alone.  An empty table gives no rows.
    """
    # NULL groups become a name of their own that sorts before all others.
    named = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = rows.select(named.alias("group"), "id", F.col("leaf").alias("node"), "changed").checkpoint()
    placed = numbered(leaves, ["group"], ["id", "node"]).checkpoint()

    def root(nodes: DataFrame) -> DataFrame:
        return nodes.select(
            "group", "place", F.array().cast("array<string>").alias("siblings"), F.lit("").alias("subroot"),
            F.col("node").alias("root"),
        )

    def subroots(nodes: DataFrame) -> DataFrame:
        each = nodes.select(F.lit("").alias("group"), F.col("group").alias("id"), "node")
        return _paths(numbered(each, ["group"], ["id"]).checkpoint(), levels, root).select(
            F.col("id").alias("group"), F.lit(0).cast("long").alias("place"), "siblings",
            F.col("node").alias("subroot"), "root",
        )

    return _paths(placed, levels, subroots).select(
        "id", F.col("node").alias("leaf"), "changed", "subroot", "root", "siblings"
    )


@F.pandas_udf(ArrayType(StringType()))
def new_nodes(leaves: pd.Series, siblings: pd.Series) -> pd.Series:
    """The nodes that a version of the tree does not share, from the leaf to its root."""
    return pd.Series([[n, *copy_path(n, list(s))] for n, s in zip(leaves, siblings, strict=True)], dtype=object)
