"""Products listed under slightly different names.

Two names within ``edits`` insertions, deletions and replacements share a piece:
cut one into ``edits + 1`` pieces, and at least one of them is untouched and
stands in the other at most ``edits`` places away (Li, Deng, Wang and Feng, VLDB
2011).  Names therefore meet on equal pieces, and only those that meet are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(length: Column, edits: int, build) -> Column:
    """``build(part, start, size)`` for each piece of a name of that length."""

    def piece(part: Column) -> Column:
        start = F.floor(part * length / (edits + 1)).cast("int")
        stop = F.floor((part + 1) * length / (edits + 1)).cast("int")
        return build(part, start, stop - start)

    return F.transform(F.sequence(F.lit(0), F.lit(edits)), piece)


def _key(length: Column, part: Column, text: Column) -> Column:
    return F.struct(length.alias("length"), part.alias("part"), text.alias("piece"))


def close_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """``name1, name2, distance`` of all pairs of distinct ``name`` within ``edits`` edits."""
    name, size = F.col("name"), F.length("name")
    own = _pieces(size, edits, lambda part, start, n: _key(size, part, F.substring(name, start + 1, n)))

    def found_in(length: Column) -> Column:
        """Pieces that a name of this length, no longer than our own, could share with it."""

        def near(part: Column, start: Column, n: Column) -> Column:
            places = F.sequence(F.greatest(start - edits, F.lit(0)), F.least(start + edits, size - n))
            return F.transform(places, lambda at: _key(length, part, F.substring(name, at + 1, n)))

        return F.flatten(_pieces(length, edits, near))

    lengths = F.sequence(F.greatest(size - edits, F.lit(0)), size)
    shorter = names.select(name.alias("a"), F.inline(own))
    longer = names.select(name.alias("b"), F.inline(F.array_distinct(F.flatten(F.transform(lengths, found_in)))))
    met = shorter.join(longer, ["length", "part", "piece"]).filter("a != b").select(
        F.least("a", "b").alias("name1"), F.greatest("a", "b").alias("name2")
    ).distinct()
    return met.withColumn("distance", F.levenshtein("name1", "name2", edits)).filter("distance >= 0")


def similar_products(items: DataFrame, edits: int = 2) -> DataFrame:
    """``name1, name2, distance, lines1, lines2, shared_code`` of similar item names.

    ``items`` holds ``item_name, item_code`` per order line.  Names compare in
    lower case, with each run of white space as one space.  ``shared_code``
    tells whether one item code occurs with both names.
    """
    name = F.lower(F.regexp_replace("item_name", r"(?U)\s+", " "))
    lines = items.select(name.alias("name"), "item_code").groupBy("name", "item_code").agg(F.count("*").alias("lines"))
    # One row per name and code: small against the order lines, and read four times.
    lines = lines.checkpoint()
    totals = lines.groupBy("name").agg(F.sum("lines").alias("lines"))
    pairs = close_names(totals.select("name"), edits)
    coded = pairs
    for side in ("1", "2"):
        codes = lines.select(F.col("name").alias(f"name{side}"), "item_code")
        coded = coded.join(codes, [f"name{side}"] + (["item_code"] if side == "2" else []))
        pairs = pairs.join(totals.select(F.col("name").alias(f"name{side}"), F.col("lines").alias(f"lines{side}")), f"name{side}")
    shared = coded.select("name1", "name2", F.lit(True).alias("shared")).distinct()
    return pairs.join(shared, ["name1", "name2"], "left").select(
        "name1", "name2", "distance", "lines1", "lines2", F.coalesce("shared", F.lit(False)).alias("shared_code")
    )
