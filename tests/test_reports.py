"""Written reports round-trip to exactly the rows of their jobs."""

from __future__ import annotations

import glob
import json
import os
import random
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql.types import StringType, StructField, StructType
from orderlens import jobs
from orderlens.operators import extraction as ex
from orderlens.operators.evaluation import OVERALL_METRICS_SQL
from orderlens.operators.similarity import duplicate_report


def _multiset(rows):
    return sorted((repr(tuple(r)) for r in rows))


def test_reports_hold_the_job_rows_and_are_replaced(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.report: r.row_count for r in jobs.write_reports(spark, odd, out=out).collect()}
    again = {r.report: r.row_count for r in jobs.write_reports(spark, odd, out=out).collect()}
    assert first == again

    orders = jobs.extract_orders(spark, odd)
    written = spark.read.schema(orders.schema).json(os.path.join(out, "orders"))
    assert _multiset(written.collect()) == _multiset(orders.collect())
    assert first["orders"] == orders.count()

    summary = jobs.item_summary(spark, odd)
    written_summary = spark.read.schema(summary.schema).json(os.path.join(out, "item_summary"))
    assert _multiset(written_summary.collect()) == _multiset(summary.collect())

    pairs = jobs.duplicate_report(spark, odd)
    dups = spark.read.json(os.path.join(out, "duplicates"))
    assert first["duplicates"] == pairs.count() == dups.count()
    assert {(r.po1.source, r.po2.source) for r in dups.collect()} == {
        (r.source1, r.source2) for r in pairs.collect()
    }

    lines = [
        json.loads(line)
        for path in glob.glob(os.path.join(out, "orders", "*.json"))
        for line in open(path, encoding="utf-8")
    ]
    assert all(set(ex.ORDER_COLUMNS) <= set(obj) for obj in lines)
    assert any(obj["delivery_date"] is None for obj in lines)


def test_process_order_files_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = jobs.process_order_files(spark, odd, out=out).first()
    assert tuple(row) == (
        jobs.read_order_files(spark, odd).count(),
        jobs.extract_orders(spark, odd).count(),
        jobs.order_lines(spark, odd).count(),
        jobs.duplicate_report(spark, odd).count(),
        jobs.item_summary(spark, odd).count(),
    )


def test_evaluation_report_and_details(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    metrics = {r.field: r for r in jobs.write_evaluation(spark, sf001, out=out).collect()}
    jobs.write_evaluation(spark, sf001, out=out)
    assert set(metrics) == {"po_number", "customer", "delivery_date", "line_item_count", "line_items", "overall"}
    assert metrics["overall"].f1 == jobs.overall_metrics(spark, sf001).first().f1

    summary = spark.read.json(os.path.join(out, "summary")).collect()
    assert len(summary) == 1
    extraction = summary[0].extraction
    assert extraction.documents_evaluated == jobs.labelled_documents(spark, sf001).count()
    assert {c.field for c in extraction.verdict_counts} == {
        "po_number", "customer", "delivery_date", "item_count", "item_codes",
        "quantities", "names", "fully_correct_items",
    }
    details = spark.read.json(os.path.join(out, "details"))
    assert details.count() == jobs.document_results(spark, sf001).count()
