"""Extracted orders against company data: registered customers and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.products import close_names


def folded(text: Column | str) -> Column:
    """Lower case, trimmed, with each run of white space as one space."""
    return F.trim(F.lower(F.regexp_replace(text, r"(?U)\s+", " ")))


def customers_of(labels: DataFrame) -> DataFrame:
    """``customer``: the names that labelled orders give, as a stand-in for a customer list."""
    return labels.filter(~F.col("customer").isin("Unknown", "")).select("customer").distinct()


def products_of(labels: DataFrame) -> DataFrame:
    """``item_code, item_name``: the products of labelled orders, as a stand-in for a catalogue."""
    items = labels.select(F.inline("line_items"))
    return items.select("item_code", "item_name").dropna().distinct()


def nearest(values: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """``value, suggestion``: the closest of ``known`` within ``edits`` of each value that has one.

    Both sides have one column, are compared folded, and keep their own spelling.
    Ties go to the smallest name.
    """
    asked = values.distinct().toDF("value").withColumn("asked", folded("value")).checkpoint()
    held = known.distinct().toDF("known").withColumn("held", folded("known")).checkpoint()
    names = asked.select(F.col("asked").alias("name")).union(held.select("held")).distinct()
    close = close_names(names, edits).checkpoint()
    near = (
        close.select(F.col("name1").alias("asked"), F.col("name2").alias("held"), "distance")
        .union(close.select("name2", "name1", "distance"))
        .union(names.select("name", "name", F.lit(0)))
    )
    best = near.join(asked, "asked").join(held, "held").groupBy("value").agg(F.min(F.struct("distance", "known")).alias("best"))
    return best.select("value", F.col("best.known").alias("suggestion"))


def check_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, edits: int = 1, key: str = "file_id"
) -> DataFrame:
    """``key, line_pos, problem, value, suggestion``: what orders hold that company data does not.

    ``unknown_customer`` (at position 0), ``unknown_code``, or ``other_name`` where the
    code is registered under other names only.  Codes compare exactly; customers and
    names compare folded.  Orders without findings give no row.
    """
    named = orders.filter(~F.col("customer").isin("Unknown", "")).select(
        key, F.lit(0).alias("line_pos"), F.col("customer").alias("value")
    )
    listed = customers.select(folded("customer").alias("held")).distinct()
    strangers = named.join(listed, folded("value") == F.col("held"), "left_anti").withColumn(
        "problem", F.lit("unknown_customer")
    )
    items = orders.select(key, F.posexplode("line_items").alias("at", "item")).select(
        key, (F.col("at") + 1).cast("int").alias("line_pos"), "item.item_code", "item.item_name"
    )
    codes = products.select("item_code").distinct()
    no_code = items.join(codes, "item_code", "left_anti").select(
        key, "line_pos", F.col("item_code").alias("value"), F.lit("unknown_code").alias("problem")
    )
    pairs = products.select("item_code", folded("item_name").alias("name")).distinct()
    renamed = (
        items.withColumn("name", folded("item_name"))
        .join(codes, "item_code", "left_semi")
        .join(pairs, ["item_code", "name"], "left_anti")
    )
    # Few distinct names of each code are compared, not its order lines.
    apart = F.levenshtein(F.col("name"), folded("known"), edits)
    better = (
        renamed.select("item_code", "name").distinct()
        .join(products.select("item_code", F.col("item_name").alias("known")), "item_code")
        .filter(apart >= 0)
        .groupBy("item_code", "name")
        .agg(F.min(F.struct(apart.alias("distance"), "known"))["known"].alias("suggestion"))
    )
    other_name = renamed.join(better, ["item_code", "name"], "left").select(
        key, "line_pos", F.lit("other_name").alias("problem"), F.col("item_name").alias("value"), "suggestion"
    )
    found = other_name
    for rows, known in ((strangers, customers.select("customer")), (no_code, products.select("item_code"))):
        rows = rows.join(nearest(rows.select("value"), known, edits), "value", "left")
        found = found.unionByName(rows.select(*found.columns))
    return found
