"""Connected components of an edge list, by shortening paths every round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import require_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (
        both.join(least, "src")
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = (
        edges.join(least, "src")
        .filter(F.col("dst") != F.col("least"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    )
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each linked node.

    ``edges`` has columns ``src, dst`` of one orderable type; direction,
    repeats and loops do not matter, and edges with a NULL end are ignored.
    Alternating star steps (Kiveris et al., SoCC 2014) shorten the path to
    the smallest node every round, so a chain of n links settles in about
    log n rounds and there is no limit on their number.  Each round is
    checkpointed to the shared folder in ``spark.checkpoint.dir``; only a
    count and a checksum of the edges reach the driver.
    """
    require_checkpoint_dir(edges.sparkSession)
    edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()
    before = None
    while True:
        edges = edges.checkpoint()
        state = tuple(
            edges.agg(
                F.count("*"),
                F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
            ).first()
        )
        if state == before or not state[0]:
            break
        before = state
        edges = _small_star(_large_star(edges))
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
