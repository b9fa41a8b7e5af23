"""Extraction jobs: typed orders and order lines from document text.

Input documents carry a key column, a ``source`` (file name) and ``text``.
Entity mentions (``struct<start, label, text>``) come from any model as a
table of spans and are attached per document, so the date and signature
rules read whatever mentions a user supplies.

Every order field is one built-in expression over the document row, so
extraction is a narrow projection: no shuffle beyond the one that attaches
mentions by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import extract as X
from orderlens.functions import patterns as P
from orderlens.schemas import MENTIONS

ITEM_COLUMNS = ("quantity", "item_name", "item_code")


def span_mentions(spans: DataFrame, key: str = "file_id") -> DataFrame:
    """Group model spans into one ``mentions`` array per document.

    Only DATE and PERSON spans are read.  Identical spans count once.  A
    group holds the mentions of one document, so its size is bounded by
    that document's text.
    """
    return (
        spans.filter(F.col("label").isin(P.DATE_LABEL, P.PERSON_LABEL))
        .groupBy(key)
        .agg(
            F.collect_set(
                F.struct(
                    F.col("start").cast("int").alias("start"),
                    F.col("label"),
                    F.col("text"),
                )
            ).alias("mentions")
        )
    )


def with_mentions(
    docs: DataFrame, spans: DataFrame | None, key: str = "file_id"
) -> DataFrame:
    """Attach a ``mentions`` column to documents (NULL when a document has none)."""
    if spans is None:
        return docs.withColumn("mentions", F.lit(None).cast(MENTIONS))
    return docs.join(span_mentions(spans, key), key, "left")


def po_numbers(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """``key, po_number`` read from the file name only."""
    return docs.select(key, X.po_number(F.col("source")).alias("po_number"))


def _explode_items(docs: DataFrame, key: str, items) -> DataFrame:
    exploded = docs.select(key, F.posexplode(items).alias("pos", "item"))
    return exploded.select(
        key,
        (F.col("pos") + 1).cast("int").alias("line_pos"),
        *[F.col("item")[c].alias(c) for c in ITEM_COLUMNS],
    )


def line_items(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """Every standard item line: ``key, line_pos, quantity, item_name, item_code``."""
    return _explode_items(docs, key, X.primary_items(F.col("text")))


def fallback_line_items(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """Sentence-level items of documents with no standard item line."""
    primary = docs.select(key, "text", X.primary_items(F.col("text")).alias("primary"))
    without = primary.filter(F.size("primary") == 0)
    return _explode_items(without, key, X.fallback_items(F.col("text")))


def delivery_dates(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """``key, delivery_date`` from DATE mentions after a delivery cue."""
    return docs.select(
        key, X.delivery_date(F.col("text"), F.col("mentions")).alias("delivery_date")
    )


def signature_names(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """``key, signature``: the last PERSON mention first seen past the midpoint."""
    return docs.select(key, X.signature(F.col("text"), F.col("mentions")).alias("signature"))


def customers(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """``key, customer``: signature, else closing-phrase words, else ``Unknown``."""
    signer = X.signature(F.col("text"), F.col("mentions"))
    return docs.select(key, X.customer(F.col("text"), signer).alias("customer"))


def order_items(docs: DataFrame) -> DataFrame:
    """Add ``line_items``: standard items when any, else sentence fallback items.

    The fallback only runs for documents whose standard scan found nothing.
    The standard scan is computed once, in its own projection.
    """
    with_primary = docs.withColumn("_primary", X.primary_items(F.col("text")))
    items = F.when(F.size("_primary") > 0, F.col("_primary")).otherwise(
        X.fallback_items(F.col("text"))
    )
    return with_primary.withColumn("line_items", items).drop("_primary")


def orders(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """One nested order per document, keeping every input column.

    Adds ``po_number, customer, delivery_date, line_items`` and ``raw_text``.
    ``line_items`` is an empty array, never NULL, when nothing is found.
    """
    signer = X.signature(F.col("text"), F.col("mentions"))
    fields = order_items(docs).select(
        "*",
        X.po_number(F.col("source")).alias("po_number"),
        X.customer(F.col("text"), signer).alias("customer"),
        X.delivery_date(F.col("text"), F.col("mentions")).alias("delivery_date"),
        F.col("text").alias("raw_text"),
    )
    return fields.drop("mentions", "text")


ORDER_COLUMNS = (
    "source",
    "po_number",
    "customer",
    "delivery_date",
    "line_items",
    "raw_text",
)


def extract_orders(docs: DataFrame, key: str = "file_id") -> DataFrame:
    """``key, source, po_number, customer, delivery_date, line_items, raw_text``."""
    return orders(docs, key).select(key, *ORDER_COLUMNS)


def order_lines(order_rows: DataFrame, key: str = "file_id") -> DataFrame:
    """Flatten orders to one row per item; orders without items drop out.

    Header fields and the raw text repeat on every line; ``line_pos`` is the
    1-based position in the order.  Extra columns of ``order_rows`` (such as
    ``folder``) are carried along.
    """
    header = [c for c in order_rows.columns if c not in ("line_items",)]
    exploded = order_rows.select(
        *header, F.posexplode_outer("line_items").alias("_pos", "_item")
    ).filter(F.col("_pos").isNotNull())
    others = [c for c in header if c not in (key, "source", "raw_text")]
    return exploded.select(
        key,
        (F.col("_pos") + 1).cast("int").alias("line_pos"),
        F.col("source").alias("po_source"),
        *others,
        F.col("_item.item_name").alias("item_name"),
        F.col("_item.item_code").alias("item_code"),
        F.col("_item.quantity").alias("quantity"),
        "raw_text",
    )


ORDER_LINE_COLUMNS = (
    "file_id",
    "line_pos",
    "po_source",
    "po_number",
    "customer",
    "delivery_date",
    "item_name",
    "item_code",
    "quantity",
    "raw_text",
)


# Reference SQL (DuckDB) for po_numbers over the ``po_files`` listing.
PO_NUMBERS_SQL = """
SELECT DISTINCT file_id, nullif(regexp_extract(file_name, 'PO_([0-9]+)', 1), '') AS po_number
FROM po_files
WHERE suffix(file_name, '.txt')
"""
