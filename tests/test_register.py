"""Orders checked against company data, and unusual quantities, in plain Python."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from orderlens import jobs
from orderlens.operators import register

ORDER = "file_id long, customer string, line_items array<struct<quantity:bigint,item_name:string,item_code:string>>"


def fold(text):
    return " ".join(text.lower().split())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(value, known, most=1):
    near = [(distance(fold(value), fold(k)), k) for k in known]
    return min((x for x in near if x[0] <= most), default=(0, None))[1]


def by_hand(orders, customers, products):
    codes = {c for c, _ in products}
    for key, customer, items in orders:
        if customer not in ("Unknown", "") and fold(customer) not in map(fold, customers):
            yield key, 0, "unknown_customer", customer, nearest(customer, customers)
        for at, (_, name, code) in enumerate(items, 1):
            names = [n for c, n in products if c == code]
            if code not in codes:
                yield key, at, "unknown_code", code, nearest(code, codes)
            elif fold(name) not in map(fold, names):
                yield key, at, "other_name", name, nearest(name, names)


def test_findings_on_built_variants(spark):
    customers = ["Ana Lopez", "ana  lopes", "Bo Li", "Çem Öz"]
    products = [("AB-1", "Steel Bolt"), ("AB-1", "Steel Bolts"), ("AB-2", "Pump"), ("ab-3", "Nut"), ("AC-1", "Nut")]
    orders = [
        (1, "ANA LOPEZ", [(1, "steel  bolt", "AB-1"), (2, "Steel Volt", "AB-1"), (2, "Hose", "AB-1"), (2, "Steel Volt", "AB-1")]),
        (2, "Ana Lopex", [(None, "Nut", "AB-3"), (1, "Nut", "AA-1"), (1, "Nut", "ZZ-99")]),
        (3, "Unknown", []),
        (4, "", [(1, "Pump", "AB-2")]),
        (5, "Cem Öz", [(1, "Pumpe", "AB-2")]),
        (6, "Nobody Known", []),
    ]
    got = register.check_orders(
        spark.createDataFrame(orders, ORDER), spark.createDataFrame([(c,) for c in customers], "customer string"),
        spark.createDataFrame(products, "item_code string, item_name string"),
    )
    want = list(by_hand(orders, customers, products))
    assert len(want) == 10 and sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_item_lines_are_read_without_moving_texts(spark, odd):
    plan = jobs.item_line_rows(spark, odd)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.split("\n") if "SortAggregate" in line or "HashAggregate" in line or "Exchange" in line]
    assert moved and not any("content" in line or "text#" in line for line in moved)
