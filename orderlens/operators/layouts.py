"""Item layouts learned from labelled documents, and the items read by them.

A layout says in which order a line names an item's quantity, name and code, and what
stands between them.  It is found by marking the three labelled values in the lines that
hold them: lines of one layout then look alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip
from orderlens.schemas import LINE_ITEMS

# Marks for the three values in a line: private characters, which orders do not use.
QUANTITY, NAME, CODE = "\ue000", "\ue001", "\ue002"
MARK, BETWEEN = f"([{QUANTITY}-{CODE}])", f"([^{QUANTITY}-{CODE}]{{1,40}})"
MARKED_LINE = rf"^(.*?){MARK}{BETWEEN}(?!\2){MARK}{BETWEEN}(?!\2|\4){MARK}(.*)$"

CODE_PATTERN = "[A-Za-z0-9-]+"
FIELDS = {QUANTITY: ("quantity", "([0-9]+)"), NAME: ("item_name", r"(\S.*?)"), CODE: ("item_code", f"({CODE_PATTERN})")}


def _quoted(text: Column | str) -> Column:
    return F.concat(F.lit(r"\Q"), text, F.lit(r"\E"))


def marked_lines(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``source, line``: lines that hold a labelled item's code, with its values marked."""
    items = labels.select("source", F.inline("line_items")).dropna().filter("item_name != ''").distinct()
    lines = docs.join(labels.select("source"), "source", "left_semi").select(
        "source", F.explode(F.split("text", "\n")).alias("line")
    )
    codes = F.array_distinct(F.regexp_extract_all("line", F.lit(CODE_PATTERN), 0))
    # Lines meet their items by code, so long orders are not compared line by item.
    held = lines.select("source", "line", F.explode(codes).alias("item_code")).join(items, ["source", "item_code"])
    line = F.replace(F.replace("line", "item_name", F.lit(NAME)), F.col("item_code"), F.lit(CODE))
    number = F.concat(F.lit("(?<![0-9])"), F.col("quantity").cast("string"), F.lit("(?![0-9])"))
    return held.select("source", F.regexp_replace(line, number, F.lit(QUANTITY)).alias("line"))


def learn_layouts(docs: DataFrame, labels: DataFrame, least: int = 3, share: float = 0.001) -> DataFrame:
    """``fields, pattern, documents``: the item layouts of labelled documents.

    ``docs`` has ``source, text`` and ``labels`` has ``source, line_items``.  A layout
    counts if ``least`` documents show it, and that ``share`` of all that show any, so
    wrong labels do not make layouts and their number stays small at any size.
    ``fields`` names the pattern's groups in order.
    """
    part = [F.regexp_extract("line", MARKED_LINE, k) for k in range(8)]
    # A name at the end of an item has no value beside it; it ends where the line's own words begin.
    edge = F.when(part[2] == NAME, part[1]).when(part[6] == NAME, part[7]).otherwise("")
    shape = ("first", "gap1", "second", "gap2", "third")
    shown = marked_lines(docs, labels).filter(part[0] != "").select(
        "source", *(part[k].alias(name) for k, name in enumerate(shape, 2)), edge.alias("edge")
    ).distinct().persist()
    enough = F.greatest(F.lit(least), F.lit(share) * shown.select(F.count_distinct("source")).scalar())
    edges = (
        shown.groupBy(*shape, "edge").agg(F.count("*").alias("n")).filter(F.col("n") >= enough)
        .groupBy(*shape).agg(F.collect_list("edge").alias("edges"))
    )
    documents = shown.groupBy(*shape).agg(F.count_distinct("source").alias("documents"))

    def field(mark: str, which: int) -> Column:
        return F.create_map(*(F.lit(x) for m, f in FIELDS.items() for x in (m, f[which])))[F.col(mark)]

    longest_first = F.reverse(F.array_sort(F.transform("edges", lambda e: F.struct(F.length(e), e.alias("edge")))))
    any_edge = F.concat(F.lit("(?:"), F.array_join(F.transform(longest_first, lambda e: _quoted(e["edge"])), "|"), F.lit(")"))
    pattern = F.concat(
        F.lit("(?md)"), F.when(F.col("first") == NAME, F.concat(F.lit("^"), any_edge)).otherwise(""),
        field("first", 1), _quoted("gap1"), field("second", 1), _quoted("gap2"), field("third", 1),
        F.when(F.col("third") == NAME, F.concat(any_edge, F.lit("$"))).otherwise(""),
    )
    return documents.join(edges, list(shape)).select(
        F.array(*(field(mark, 0) for mark in ("first", "second", "third"))).alias("fields"),
        pattern.alias("pattern"), "documents",
    )


def read_items(docs: DataFrame, layouts: DataFrame, key: str = "file_id") -> DataFrame:
    """``key, line_pos, quantity, item_name, item_code``: the items of every document.

    Each document is read by the layout that finds most items in it; of several, the one
    that more labelled documents show.  The few layouts become expressions, so texts stay
    where they are.
    """

    def items(layout) -> Column:
        at = {name: k for k, name in enumerate(layout.fields, 1)}

        def read(match: Column) -> Column:
            quantity, name, code = (
                F.regexp_extract(match, layout.pattern, at[c]) for c in ("quantity", "item_name", "item_code")
            )
            return F.struct(
                quantity.try_cast("bigint").alias("quantity"), strip(name).alias("item_name"), code.alias("item_code")
            )

        return F.transform(F.regexp_extract_all("text", F.lit(layout.pattern), 0), read)

    known = layouts.orderBy("documents", "pattern").collect()
    found = [F.struct(F.size(i).alias("n"), F.lit(rank).alias("rank"), i.alias("items")) for rank, i in enumerate(map(items, known))]
    best = F.array_max(F.array(*found))["items"] if found else F.array().cast(LINE_ITEMS)
    return docs.select(key, F.posexplode(best).alias("at", "item")).select(
        key, (F.col("at") + 1).cast("int").alias("line_pos"), "item.*"
    )
