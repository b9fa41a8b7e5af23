"""Declared schemas of the order data model.

Explicit types keep empty inputs typed, so every job returns a stable
schema whether or not any row survives.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("quantity", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_code", T.StringType()),
    ]
)

LINE_ITEMS = T.ArrayType(ITEM)

MENTION = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

MENTIONS = T.ArrayType(MENTION)

TRUTH = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("line_items", LINE_ITEMS),
    ]
)

ORDER_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("modified_at", T.TimestampNTZType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

ENTITY_SPAN = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("start", T.IntegerType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("text", T.StringType(), False),
        T.StructField("score", T.DoubleType(), False),
    ]
)
