"""Items and mentions in texts made up for the test."""

from pyspark.sql import functions as F

from orderlens.functions.extract import delivery_date, primary_items

TEXT = """March 5, 2026
Purchase note

- 4\u00a0units of\u00a0Blue Lamp (Item\u00a0Code: AB-1)
- 7 units of Desk\u2003(Item Code: CD-2)
Please send it with delivery by March 5, 2026.

Ada Quill"""


def test_items_accept_any_white_space(spark):
    row = spark.createDataFrame([(TEXT,)], "text string").select(primary_items(F.col("text")).alias("items")).first()
    assert [tuple(i) for i in row["items"]] == [(4, "Blue Lamp", "AB-1"), (7, "Desk", "CD-2")]
