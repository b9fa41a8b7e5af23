"""Extraction jobs against a plain-Python reading of the same rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from orderlens import jobs


def test_order_lines_drop_orders_without_items(spark, odd):
    lines = jobs.order_lines(spark, odd)
    orders = jobs.extract_orders(spark, odd)
    n_items = sum(len(r.line_items) for r in orders.select("line_items").collect())
    assert lines.count() == n_items
    assert lines.filter("line_pos < 1").count() == 0
