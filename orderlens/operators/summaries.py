"""Demand and quality summaries over extracted orders and order lines.

All totals are grouped aggregations with map-side partial aggregation, so a
hot key (one item code on a large share of lines, one account sending a
tenth of all files) is combined inside each task before the shuffle and
never lands whole on one reducer.  Distinct counts are planned by Spark as
a two-level aggregation keyed first by (group, value), which keeps the same
property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import is_blank


def _quantity_total() -> F.Column:
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity")


def item_summary(lines: DataFrame, source: str = "po_source") -> DataFrame:
    """Per item code (case-sensitive): total quantity, line count, distinct sources.

    ``order_count`` counts lines, not orders, and copies stored under other
    names stay in the totals.  Ordered by ``item_code``.
    """
    return (
        lines.groupBy("item_code")
        .agg(
            _quantity_total(),
            F.count("*").alias("order_count"),
            F.count_distinct(source).alias("unique_po_sources"),
        )
        .orderBy("item_code")
    )


def unusual_quantities(lines: DataFrame, k: float = 3.0, key: str = "file_id") -> DataFrame:
    """Order lines whose quantity is far outside what is usual for their item code.

    Usual is from ``k`` quartile distances below the lower quartile to as many above
    the upper one, over all lines of the code.  Quartiles are exact: equal quantities
    are counted together, so a frequent code costs no more than its distinct quantities.
    """
    quartiles = lines.groupBy("item_code").agg(
        F.percentile("quantity", F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    reach = k * (F.col("q")[1] - F.col("q")[0])
    limits = quartiles.select("item_code", (F.col("q")[0] - reach).alias("lower"), (F.col("q")[1] + reach).alias("upper"))
    outside = (F.col("quantity") < F.col("lower")) | (F.col("quantity") > F.col("upper"))
    return lines.join(limits, "item_code").filter(outside).select(
        key, "line_pos", "item_code", "quantity", "lower", "upper"
    )


def item_demand_by_account(lines: DataFrame) -> DataFrame:
    """Per (folder, item_code): total quantity, line count, distinct files."""
    return lines.groupBy("folder", "item_code").agg(
        _quantity_total(),
        F.count("*").alias("line_count"),
        F.count_distinct("file_id").alias("document_count"),
    )


def delivery_schedule(lines: DataFrame) -> DataFrame:
    """Per (delivery_date, item_code) of dated lines: quantity due, distinct files."""
    return (
        lines.filter(F.col("delivery_date").isNotNull())
        .groupBy("delivery_date", "item_code")
        .agg(_quantity_total(), F.count_distinct("file_id").alias("order_count"))
    )


def monthly_item_demand(lines: DataFrame) -> DataFrame:
    """Per (delivery month, item_code) of dated lines: quantity due, distinct files."""
    return (
        lines.filter(F.col("delivery_date").isNotNull())
        .groupBy(F.trunc("delivery_date", "month").alias("month"), "item_code")
        .agg(_quantity_total(), F.count_distinct("file_id").alias("documents"))
    )


def item_name_variants(lines: DataFrame) -> DataFrame:
    """Per item code: distinct lower-cased names, lines, and the most used name.

    Ties for the most used name go to the smallest name in code-point order.
    The first aggregation is keyed by (code, name), so a hot code is split
    across its names before the per-code step.
    """
    per_name = lines.groupBy("item_code", F.lower("item_name").alias("name")).agg(
        F.count("*").alias("n")
    )
    return per_name.groupBy("item_code").agg(
        F.count("name").alias("names"),
        F.sum("n").cast("bigint").alias("lines"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("name")))["name"].alias(
            "top_name"
        ),
    )


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per extracted customer except ``Unknown``: orders, lines and units.

    Computed from the nested orders in one aggregation: an order's lines are
    its item array, so no join back to order lines is needed.
    """
    units = F.aggregate(
        "line_items",
        F.lit(0).cast("bigint"),
        lambda acc, it: acc + F.coalesce(it["quantity"], F.lit(0).cast("bigint")),
    )
    return (
        orders.filter(F.col("customer") != "Unknown")
        .groupBy("customer")
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum(F.size("line_items")), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units"),
        )
    )


def approx_distinct_sources(
    lines: DataFrame, lg_config_k: int = 14, source: str = "po_source"
) -> DataFrame:
    """Per item code, an estimate of the distinct sources that order it.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): each task
    builds one bounded sketch per code and only sketches are shuffled, so no
    (code, source) pairs cross the network.  The sketch stores exact values
    while a code has few sources, so small counts come back exactly; at
    ``lg_config_k = 14`` the relative standard error above that is about
    0.8%.
    """
    return lines.groupBy("item_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(source, lg_config_k)).alias(
            "approx_sources"
        )
    )


def delivery_lead_times(orders: DataFrame) -> DataFrame:
    """Per folder: how many days before delivery dated orders arrive.

    ``lead`` is the delivery date minus the calendar date of the file's
    modification time; it may be negative.
    """
    lead = F.datediff(F.col("delivery_date"), F.to_date("modified_at"))
    return (
        orders.filter(F.col("delivery_date").isNotNull())
        .withColumn("lead", lead)
        .groupBy("folder")
        .agg(
            F.count("*").alias("orders"),
            F.min("lead").alias("min_lead"),
            F.max("lead").alias("max_lead"),
            F.avg("lead").alias("avg_lead"),
        )
    )


def unparsed_documents(orders: DataFrame, key: str = "file_id") -> DataFrame:
    """Documents with no readable item, for manual review.

    ``chars`` is the decoded length in characters; ``blank`` marks texts of
    only white space.
    """
    return orders.filter(F.size("line_items") == 0).select(
        key,
        "source",
        F.length("raw_text").alias("chars"),
        is_blank(F.col("raw_text")).alias("blank"),
    )


def po_number_conflicts(orders: DataFrame) -> DataFrame:
    """PO numbers held by several orders whose item lists differ.

    Item lists compare element by element, with order, case and NULL
    quantities significant.  The distinct count is keyed by
    (po_number, line_items), so one number claimed by many orders is
    combined map-side.
    """
    return (
        orders.filter(F.col("po_number").isNotNull())
        .groupBy("po_number")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("line_items").alias("variants"),
        )
        .filter((F.col("orders") >= 2) & (F.col("variants") >= 2))
    )


def customer_demand_by_month(orders: DataFrame) -> DataFrame:
    """``customer, month, units, orders``: what each customer has due in each month.

    Takes one row per order.  Orders without items or without a delivery date
    are left out; a missing quantity adds nothing.  Each order is summed in its
    own row, so the grouping needs no distinct count.
    """
    units = F.aggregate(
        "line_items", F.lit(0).cast("bigint"), lambda n, item: n + F.coalesce(item["quantity"], F.lit(0).cast("bigint"))
    )
    due = F.struct("customer", F.trunc("delivery_date", "month").alias("month"), units.alias("units"))
    # A filter would move below the extraction and read dates and items a second time.
    is_due = F.col("delivery_date").isNotNull() & (F.size("line_items") > 0)
    due = orders.select(F.inline(F.when(is_due, F.array(due))))
    return due.groupBy("customer", "month").agg(F.sum("units").alias("units"), F.count("*").alias("orders"))
