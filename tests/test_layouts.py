"""Layouts learned from labelled orders that the test makes up."""

from __future__ import annotations

import pytest

from orderlens.operators.layouts import learn_layouts, read_items
from orderlens.schemas import LINE_ITEMS

NAMES = ("Brass Hinge", "Relay 2m", "Öse, lang", "Pump (v2)", "Rope 5", "Desk")
FORMS = (
    "* Item {name} / {quantity} pcs / {code}",
    "{quantity} of {code} = {name}.",
    "<{code}> {name}: {quantity}",
)
LABELS = f"source string, line_items {LINE_ITEMS.simpleString()}"


def order(k: int) -> tuple[str, list[tuple[int, str, str]]]:
    """A made-up order text in one of the forms, and its items in text order."""
    items = [(k * 7 % 50 + n, NAMES[(k + n) % 6], f"X{n}-{k % 9}") for n in range(1 + k % 4)]
    lines = [FORMS[k % 3].format(quantity=q, name=n, code=c) for q, n, c in items]
    return "\n".join(["Dear team,", *lines, "Deliver by May 5, 2026", "Ref. 12-77 | Tel +00 123 4567"]), items


@pytest.fixture(scope="module")
def orders():
    return {k: order(k) for k in range(90)}


def read(rows):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: (r.file_id, r.line_pos)):
        found.setdefault(r.file_id, []).append((r.quantity, r.item_name, r.item_code))
        assert r.line_pos == len(found[r.file_id])
    return found


def test_all_orders_are_read_from_some_labels(spark, orders):
    docs = spark.createDataFrame([(k, f"o{k}", text) for k, (text, _) in orders.items()], "file_id long, source string, text string")
    labels = [(f"o{k}", items) for k, (_, items) in orders.items() if k < 30]
    # Wrong labels: a changed quantity, an item that is not there, none at all, and an unknown order.
    labels[4] = ("o4", [(999, n, c) for _, n, c in labels[4][1]])
    labels[5] = ("o5", [(5, "May", "2026"), (None, None, None)])
    labels += [("o6", None), ("elsewhere", [(1, "Desk", "X1-1")])]
    layouts = learn_layouts(docs, spark.createDataFrame(labels, LABELS))
    assert layouts.count() == 3
    assert read(read_items(docs, layouts)) == {k: items for k, (_, items) in orders.items()}


def test_odd_orders(spark, orders):
    docs = spark.createDataFrame(
        [(k, f"o{k}", text) for k, (text, _) in orders.items()], "file_id long, source string, text string"
    )
    layouts = learn_layouts(docs, spark.createDataFrame([(f"o{k}", i) for k, (_, i) in orders.items()], LABELS))
    long = [(n, f"Part {n}", f"P-{n}") for n in range(1, 3000)]
    text = "\n".join(FORMS[2].format(quantity=q, name=n, code=c) for q, n, c in long)
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "Deliver by May 5, 2026\nTel +00 123 4567"), (4, text), (5, "<A-1> Nut: 99999999999999999999")],
        "file_id long, text string",
    )
    assert read(read_items(odd, layouts)) == {4: long, 5: [(None, "Nut", "A-1")]}


def test_nothing_to_learn_from(spark, orders):
    docs = spark.createDataFrame([(1, "o1", orders[1][0])], "file_id long, source string, text string")
    layouts = learn_layouts(docs, spark.createDataFrame([], LABELS))
    assert layouts.count() == 0 and read_items(docs, layouts).count() == 0
