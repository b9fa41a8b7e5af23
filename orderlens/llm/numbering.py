"""Places of rows in an order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import require_checkpoint_dir


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``: how many rows of the same group come before, from 0.

    NULLs come first, and rows that are equal in ``order`` follow one another in
    no set order.  Rows are dealt out by ranges, so one group may spread over many
    tasks; each range then needs only the number of rows before it.
    """
    require_checkpoint_dir(rows.sparkSession)
    dealt = (
        rows.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*group, *order, "tie")
        .checkpoint()
        .withColumn("part", F.spark_partition_id())
    )
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have begun before it: a row for each range at most.
    begun = (
        dealt.groupBy("part", *group)
        .agg(F.count("*").alias("n"))
        .select(F.col("part").alias("begun_part"), *(F.col(g).alias(f"begun_{g}") for g in group),
                F.sum("n").over(earlier).alias("before"))
        .filter("before > 0")
    )
    same = F.col("part") == F.col("begun_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"begun_{g}"))
    own = F.row_number().over(Window.partitionBy("part", *group).orderBy(*order, "tie"))
    return dealt.join(F.broadcast(begun), same, "left").select(
        *rows.columns, (F.coalesce("before", F.lit(0)) + own - 1).alias("place")
    )
