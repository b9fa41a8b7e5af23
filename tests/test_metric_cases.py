"""Worked scoring cases on small tables built here.

The orders below are made up for the test: three labelled documents with
ten items, two labelled customers and one labelled delivery date, so that a
perfect prediction yields six header observations and ten item observations.
"""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.plans.scoring import Scoring
from orderlens.schemas import LINE_ITEMS, ORDER_FILE

DAY = dt.date(2031, 3, 5)
TRUTH = [
    ("A_PO_001.txt", "001", "Ada Abel", DAY,
     [(5, "Brass Hinge", "BH-1"), (7, "Steel Pipe", "SP-2"), (9, "Glue", "GL-3")]),
    ("PO_002.txt", "002", "Unknown", None,
     [(1, "Tape", "TP-1"), (2, "Nail", "NL-2"), (3, "Screw", "SC-3")]),
    ("Bruno_PO_003.txt", "003", "Bruno Brandt", None,
     [(4, "Valve", "VL-1"), (6, "Pump", "PM-2"), (8, "Hose", "HS-3"), (10, "Clamp", "CL-4")]),
]
LABEL_SCHEMA = f"source string, po_number string, customer string, delivery_date date, line_items {LINE_ITEMS.simpleString()}"
PREDICTION_SCHEMA = LABEL_SCHEMA + ", model_version string"


def _scoring(spark, truth, predictions):
    files = spark.createDataFrame(
        [(i, "inbound/acct-00001", src, dt.datetime(2031, 1, 1), 1, b"x") for i, (src, *_) in enumerate(truth)],
        ORDER_FILE,
    )
    labels = spark.createDataFrame(truth, LABEL_SCHEMA)
    preds = spark.createDataFrame([(*p, "v1") for p in predictions], PREDICTION_SCHEMA)
    return Scoring.from_tables(files, labels, preds)


def _overall(scoring):
    row = scoring.overall_metrics.first()
    grade = scoring.quality_grade.first().grade
    return (row.tp, row.fp, row.fn, round(row.accuracy, 6), round(row.precision, 6),
            round(row.recall, 6), round(row.f1, 6), grade)


def test_all_correct(spark):
    got = _overall(_scoring(spark, TRUTH, TRUTH))
    assert got == (16, 0, 0, 1.0, 1.0, 1.0, 1.0, "Excellent")


def test_only_first_items_found(spark):
    preds = [(s, n, c, d, items[:1]) for s, n, c, d, items in TRUTH]
    got = _overall(_scoring(spark, TRUTH, preds))
    assert got == (9, 0, 7, 0.5625, 1.0, 0.5625, 0.72, "Moderate")


def test_four_extra_items(spark):
    extra = [(1, "Odd Part", "ZZ-9"), (1, "Odd Part", "ZZ-9")]
    preds = [(s, n, c, d, items + (extra if i < 2 else [])) for i, (s, n, c, d, items) in enumerate(TRUTH)]
    got = _overall(_scoring(spark, TRUTH, preds))
    assert got == (16, 4, 0, 0.8, 0.8, 1.0, 0.888889, "Good")


def test_no_documents(spark):
    got = _overall(_scoring(spark, [], []))
    assert got == (0, 0, 0, 0.0, 0.0, 0.0, 0.0, "Needs improvement")


def test_repeated_code_scores_one_of_two(spark):
    truth = [("PO_009.txt", "009", "Unknown", None, [(5, "Bolt", "BT-1"), (6, "Bolt", "BT-1")])]
    matches = _scoring(spark, truth, truth).item_matches.collect()
    assert sorted(r.fully_correct for r in matches) == [False, True]


def test_document_results_order_errors(spark):
    truth = [("PO_010.txt", "010", "Ada Abel", DAY, [(5, "Bolt", "BT-1"), (6, "Nut", "NT-2")])]
    preds = [("PO_010.txt", "011", "Ada Abel", None, [(7, "bolt", "BT-1"), (1, "Washer", "WS-9")])]
    row = _scoring(spark, truth, preds).document_results.first()
    assert row.errors == [
        "PO Number: expected '010', got '011'",
        "Delivery Date: expected '2031-03-05', got 'None'",
        "Quantity mismatch for BT-1: expected 5, got 7",
        "Missing item: NT-2",
        "Extra item: WS-9",
    ]
    assert row.results == {"po_number": "incorrect", "customer": "correct", "delivery_date": "incorrect"}
    assert (row.correct_items, row.n_errors, row.is_missing) == (0, 5, False)


@pytest.mark.parametrize("kind", ["missing"])
def test_missing_prediction(spark, kind):
    scoring = _scoring(spark, TRUTH[:1], [])
    row = scoring.document_results.first()
    assert (row.is_missing, row.results, row.errors, row.n_errors) == (True, {}, [], 0)
    counts = {r.field: r.missing for r in scoring.verdict_counts.collect()}
    assert counts["po_number"] == counts["customer"] == counts["delivery_date"] == 1
