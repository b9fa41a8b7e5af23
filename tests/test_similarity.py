"""TF-IDF weights and the similarity joins against brute-force all-pairs scoring."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from orderlens import jobs
from orderlens.operators import extraction as ex
from orderlens.operators import similarity as sim
from orderlens.operators.components import connected_components


def test_weights_have_unit_norm(spark, odd):
    norms = jobs.tfidf_weights(spark, odd).groupBy("po_source").agg({"weight": "sum"})
    sq = jobs.tfidf_weights(spark, odd).selectExpr("po_source", "weight * weight AS w2")
    for r in sq.groupBy("po_source").sum("w2").collect():
        assert r[1] == pytest.approx(1.0, abs=1e-9)
    assert norms.count() > 0


def test_bands_use_strict_bounds(spark):
    rows = [(0.8000000000001,), (0.8,), (0.7,), (0.6,), (0.5,), (0.81,), (0.0,)]
    df = spark.createDataFrame(rows, "s double").select(sim.band("s").alias("b"))
    assert [r.b for r in df.collect()] == [
        "High text similarity",
        "High text similarity",
        "Moderate text similarity",
        "Low text similarity",
        "Very low similarity",
        "Very high text similarity",
        "Very low similarity",
    ]


def test_report_is_sorted_and_banded(spark, odd):
    rows = jobs.duplicate_report(spark, odd).collect()
    keys = [(-round(r.text_similarity, 9), r.source1, r.source2) for r in rows]
    assert keys == sorted(keys)
    assert {r.similarity_type for r in rows} <= {"Very high text similarity", "High text similarity"}


def test_empty_corpus_gives_typed_empty_results(spark, odd):
    orders = jobs.order_rows(spark, odd).limit(0)
    corpus, counts, weights = sim.corpus_weights(orders)
    assert sim.similarity_join(counts, weights).count() == 0
    assert ex.order_lines(orders).count() == 0


def test_run_counts_agree_with_the_jobs(spark, odd):
    counts = {r.name: r.n for r in jobs.run_counts(spark, odd).collect()}
    assert counts == {
        "documents_read": jobs.read_order_files(spark, odd).count(),
        "orders": jobs.extract_orders(spark, odd).count(),
        "order_lines": jobs.order_lines(spark, odd).count(),
        "duplicate_pairs": jobs.duplicate_report(spark, odd).count(),
        "documents_evaluated": jobs.labelled_documents(spark, odd).count(),
    }


def test_a_long_chain_is_one_component(spark):
    n = 1500
    edges = spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    loop = spark.createDataFrame([(5000, 5000), (7001, 7000), (7000, 7001)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges.unionByName(loop)).collect()}
    assert got == {i: 0 for i in range(n + 1)} | {7000: 7000, 7001: 7000}


def test_blocks_of_a_frequent_term_give_the_same_pairs(spark, odd):
    _, _, weights = sim.corpus_weights(jobs.order_rows(spark, odd))
    prefixes = sim.prefix_postings(weights, 0.8).checkpoint()
    whole, dealt = (
        {(r.source1, r.source2): r.most for r in sim.candidate_pairs(sim.joined_postings(prefixes, 0.8, block_docs=n), 0.8).collect()}
        for n in (10**6, 3)
    )
    assert whole and whole == pytest.approx(dealt)


def test_only_near_documents_leave_the_terms_they_share(spark):
    # 60 texts share a rare enough word, but only the last two are alike.
    texts = [(f"d{i:02}", f"valve a{i}b{i} c{i}d{i}") for i in range(60)] + [("e1", "valve gasket seal"), ("e2", "seal gasket valve valve")]
    corpus = spark.createDataFrame(texts, "po_source string, raw_text string")
    counts = sim.term_counts(corpus)
    weights = sim.tfidf_weights(counts, sim.term_idf(counts, corpus))
    # At this threshold the shared word is in every prefix.
    joined = sim.joined_postings(sim.prefix_postings(weights, 0.1), 0.9, block_docs=7).collect()
    assert {(r.source1, r.source2) for r in joined} == {("e1", "e2")}


def test_terms_are_counted_within_each_document(spark, capsys):
    corpus = spark.createDataFrame([("a", "nut bolt Nut the"), ("b", ""), ("c", None)], "po_source string, raw_text string")
    counts = sim.term_counts(corpus)
    assert {tuple(r) for r in counts.collect()} == {("a", "nut", 2), ("a", "bolt", 1)}
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_only_documents_of_a_shared_number_are_weighted(spark):
    names = ["PO_1.txt", "x_PO_1.txt", "PO_01.txt", "scan.txt", "scan2.txt"]
    corpus = spark.createDataFrame([(n, "text") for n in names], "po_source string, raw_text string")
    assert {r.po_source for r in sim.same_number_documents(corpus).collect()} == {"PO_1.txt", "x_PO_1.txt"}
