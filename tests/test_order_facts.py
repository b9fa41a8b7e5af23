"""Demand by customer, and the facts behind similar orders, on orders made up for the test."""

from datetime import date

from orderlens.operators import extraction
from orderlens.operators.similarity import multi_factor_duplicates
from orderlens.operators.summaries import customer_demand_by_month
from orderlens.schemas import LINE_ITEMS

DAY = date(2026, 3, 5)
A, B, NONE = (4, "Lamp", "A-1"), (2, "Desk", "B-2"), (None, "Mat", "C-3")


def orders(spark):
    rows = [
        (1, "a", "007", "Ada", DAY, [A, B]),
        (2, "b", "7", "Ada", date(2026, 3, 30), [B, A]),
        (3, "c", None, "Unknown", None, [A, A, B]),
        (4, "d", None, "Unknown", None, [B, A, A]),
        (5, "a", "8", "Eve", DAY, [NONE]),
        (6, "e", "9", "Eve", DAY, []),
    ]
    return spark.createDataFrame(
        rows,
        "file_id long, source string, po_number string, customer string, delivery_date date, "
        f"line_items {LINE_ITEMS.simpleString()}",
    )


def test_customer_demand_by_month(spark):
    month = date(2026, 3, 1)
    assert {tuple(r) for r in customer_demand_by_month(orders(spark)).collect()} == {
        ("Ada", month, 12, 2), ("Eve", month, 0, 1),
    }


def test_facts_of_similar_orders(spark):
    pairs = spark.createDataFrame(
        [("a", "b", 0.9), ("c", "d", 1.0), ("a", "c", 0.8)], "source1 string, source2 string, text_similarity double"
    )
    found = {(r[0], r[1]): tuple(r[3:]) for r in multi_factor_duplicates(pairs, orders(spark)).collect()}
    assert found == {
        ("a", "b"): (True, True, False, True, 3),
        ("c", "d"): (False, False, False, True, 1),
        ("a", "c"): (False, False, False, False, 0),
    }


def test_pairs_carry_no_item_lists(spark, capsys):
    pairs = spark.createDataFrame([("a", "b", 0.9)], "source1 string, source2 string, text_similarity double")
    multi_factor_duplicates(pairs, orders(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("md5(") >= 2  # one for each side of a pair
