"""Merkle manifests against a tree built in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from orderlens.llm.manifest import copy_path, leaf, manifest, new_nodes


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def pairs(nodes):
    return [nodes[i : i + 2] for i in range(0, len(nodes), 2)]


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*run) for run in pairs(nodes)]
    return nodes[0]


def beside(nodes, at):
    """Hashes next to the path of one node, bottom up."""
    out = []
    while len(nodes) > 1:
        run = nodes[at // 2 * 2 : at // 2 * 2 + 2]
        out += [n for i, n in enumerate(run) if i != at % 2]
        nodes, at = [digest(*run) for run in pairs(nodes)], at // 2
    return out


def order(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def check(spark, rows, levels):
    table = spark.createDataFrame(rows, "group string, id long, leaf string, changed string, place string").repartition(5)
    got = manifest(table, levels).withColumn("new", new_nodes(F.coalesce("changed", "leaf"), "siblings")).collect()
    groups = {}
    for r in sorted(rows, key=lambda r: (order(r[0]), order(r[1]), r[2])):
        groups.setdefault(r[0], []).append(r)
    subroots = [root_of([r[2] for r in g]) for g in groups.values()]
    want = []
    for k, g in enumerate(groups.values()):
        for i, r in enumerate(g):
            path = beside([x[2] for x in g], i) + beside(subroots, k)
            # The version's root, from a whole new tree.
            leaves = [x[2] for x in g]
            leaves[i] = r[3] or r[2]
            new = root_of([root_of(leaves) if j == k else s for j, s in enumerate(subroots)])
            want.append((r[1], r[2], subroots[k], root_of(subroots), path, new))
    seen = [(r.id, r.leaf, r.subroot, r.root, [s[1:] for s in r.siblings if s], r.new[-1]) for r in got]
    assert sorted(seen, key=str) == sorted(want, key=str)


def test_blocks_of_any_size_give_the_tree_of_plain_python(spark):
    rng = random.Random(4)
    sizes = {None: 17, "": 1, "de": 16, "en": 70, "Ü": 3, "zh": 4}
    rows = [
        (g, rng.choice([None, i, i, i // 2]), digest(str(g), str(i)), rng.choice([None, digest("new", str(i))]), "x")
        for g, n in sizes.items() for i in range(n)
    ]
    check(spark, rows + rows[:3], 2)
    check(spark, rows, 12)


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    check(spark, [(None, None, digest("a"), None, None)], 2)
    none = spark.createDataFrame([], "group string, id long, leaf string, changed string")
    assert manifest(none).count() == 0


def test_leaves_tell_null_from_empty_and_count_bytes(spark):
    row = spark.createDataFrame([(None, "", "é", 12)], "a string, b string, c string, d long").select(leaf(*map(F.col, "abcd")))
    assert row.first()[0] == digest("-0:2:é2:12")


def test_versions_share_all_but_the_path():
    leaves = [digest(str(i)) for i in range(4)]
    top = [digest(*leaves[:2]), digest(*leaves[2:])]
    new = copy_path(digest("new"), [">" + leaves[1], ">" + top[1]])
    assert new == [digest(digest("new"), leaves[1]), digest(new[0], top[1])]
