"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a line of slots.  Slot ``i`` takes the ``i``-th point of a golden
ratio sequence, and the point falls into one source's share of the unit
interval, so every stretch of the line holds the sources close to their
targets.  Each source's documents are shuffled into one stream of words, cut
into equal blocks; the source's ``k``-th slot takes its ``k``-th block.  A
source wanted more than once over starts its stream a second time.

Ranks and stream positions are sums over all rows of a source.  They are
taken in two steps, totals of small buckets first and rows within a bucket
after, so that a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
SLOT_WORDS = 1024
CELLS = 4096
BUCKETS = 4096
# 2**31 divided by the golden ratio, made odd: its multiples visit every point once.
PERIOD, STEP = 1 << 31, 1327217885


def _before(value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Sum of ``value`` over the earlier rows of the same keys."""
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_position(rows: DataFrame, group: str, bucket: str, order: Sequence[str], value: str) -> DataFrame:
    """Add ``position``: the sum of ``value`` over earlier rows of the group."""
    totals = rows.groupBy(group, bucket).agg(F.sum(value).alias("total"))
    base = totals.select(group, bucket, _before(F.col("total"), [group], [bucket]).alias("base"))
    within = _before(F.col(value), [group, bucket], order)
    return rows.join(base, [group, bucket]).withColumn("position", F.col("base") + within).drop("base")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``sid, source, source_size, target`` with one row per source.

    Sources in code-point order, NULL last, take the weights in turn.  They
    share ``share`` times all words by weight; a target stops at ``repeats``
    times its source's size and the rest is shared again, which comes to one
    common level of words per unit of weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn(
        "sid", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")
    )
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.col("sid") - 1).cast("int") % len(weights) + 1)
    capped = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "sid").rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
    # Sources below the common level are full; the first that is not sets it.
    levelled = capped.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") <= F.col("cap")
    )
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "sid", "level"))).over(everything)
    return levelled.withColumn("common", common["level"]).select(
        "sid", "source", "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target"),
    )


def schedule(targets: DataFrame) -> DataFrame:
    """``sid, block, slot``: which slot of the mix takes which block of a source.

    A source too small to be met by any point gets one slot at the end.
    """
    spark = targets.sparkSession
    wanted = targets.filter("target >= 0.5")
    total = F.sum("target").over(Window.partitionBy())
    upper = F.sum("target").over(Window.orderBy("sid")) / total
    shares = wanted.select("sid", upper.alias("upper"), (upper - F.col("target") / total).alias("lower"))
    shares = shares.select(
        "sid", "lower", F.lead("lower", 1, 2.0).over(Window.orderBy("sid")).alias("upper")
    )
    cells = shares.select(
        "sid", "lower", "upper",
        F.explode(
            F.sequence(
                F.floor(F.col("lower") * CELLS), F.floor(F.least("upper", F.lit(1.0)) * CELLS)
            )
        ).alias("cell"),
    )
    words = wanted.agg(F.sum("target")).first()[0] or 0
    slots = spark.range(int(words // SLOT_WORDS) + 1 if words else 0).select(
        F.col("id").alias("slot"), (((F.col("id") % PERIOD) * STEP % PERIOD) / float(PERIOD)).alias("point")
    )
    placed = (
        slots.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .filter("point >= lower and point < upper")
        .select("sid", "slot", F.floor(F.col("slot") / BUCKETS).alias("bucket"), F.lit(1).alias("one"))
    )
    ranked = with_position(placed, "sid", "bucket", ["slot"], "one").select(
        "sid", F.col("position").alias("block"), "slot"
    )
    missed = wanted.join(placed.select("sid").distinct(), "sid", "left_anti")
    return ranked.unionByName(
        missed.select("sid", F.lit(0).cast("long").alias("block"), (F.lit(int(words)) + F.col("sid")).alias("slot"))
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix, one row per piece of a document that a slot takes.

    Columns: ``row`` (a struct that names the input row within the mix),
    ``id_col, size, source_size, target``, and ``slot, from_word, to_word``.
    Slots in ascending order are the training order.  A document that no slot
    takes has one row with NULLs there.  The order depends only on the ids and
    texts.  NULL texts have no words; a NULL source is a source.
    """
    require_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes, weights, share, repeats).checkpoint()
    slots = schedule(targets).checkpoint()
    taken = F.round("target").cast("long")
    streams = targets.join(slots.groupBy("sid").agg(F.count("*").alias("slots")), "sid", "left").select(
        "sid", F.col("source").alias("of"), "source_size", "target", taken.alias("take"),
        F.greatest(F.ceil(taken / F.coalesce("slots", F.lit(1))), F.lit(1)).alias("block_words"),
    )
    shuffled = F.xxhash64(F.lit("mix"), "id")
    rows = sizes.join(streams, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "size", "sid", "source_size", "target", "take", "block_words",
        shuffled.alias("draw"), F.shiftright(shuffled, 52).alias("bucket"),
    )
    placed = with_position(rows, "sid", "bucket", ["draw", "id", "size"], "size").withColumn(
        "nth", F.row_number().over(Window.partitionBy("sid", "bucket").orderBy("draw", "id", "size"))
    )
    starts = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: k * F.col("source_size") + F.col("position"))
    passes = placed.withColumn("start", F.explode(starts)).withColumn(
        "stop", F.least(F.col("start") + F.col("size"), F.col("take"))
    )
    blocks = F.when(
        F.col("stop") > F.col("start"),
        F.sequence(
            F.floor(F.col("start") / F.col("block_words")), F.floor((F.col("stop") - 1) / F.col("block_words"))
        ),
    )
    pieces = passes.withColumn("block", F.explode_outer(blocks)).join(slots, ["sid", "block"], "left")
    first = F.greatest(F.col("block") * F.col("block_words"), "start")
    last = F.least((F.col("block") + 1) * F.col("block_words"), "stop")
    return pieces.select(
        F.struct("sid", "bucket", "nth").alias("row"),
        F.col("id").alias(id_col), "size", "source_size", "target", "slot",
        F.when(F.col("slot").isNotNull(), first - F.col("start")).alias("from_word"),
        F.when(F.col("slot").isNotNull(), last - F.col("start")).alias("to_word"),
    )


def words_taken(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, size, source_size, target, taken`` with one row per document."""
    return (
        pieces.groupBy("row", id_col, "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("to_word") - F.col("from_word")), F.lit(0)).alias("taken"))
        .drop("row")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all ``documents`` takes from each of them."""
    return words_taken(mix(load_table(spark, folder, "documents")))
