"""One-to-one item matches against trying every assignment."""

from __future__ import annotations

from itertools import permutations

import numpy as np

from orderlens import jobs
from orderlens.operators.assignment import best_columns, fair_item_matches
from orderlens.schemas import LINE_ITEMS


def test_best_columns_equal_trying_all():
    draw = np.random.default_rng(7)
    for _ in range(400):
        scores = draw.integers(0, 6, draw.integers(0, 6, 2))
        chosen = best_columns(scores)
        taken = chosen[chosen >= 0]
        assert len(taken) == min(scores.shape) == len(set(taken))
        wide = scores if scores.shape[0] <= scores.shape[1] else scores.T
        most = max(sum(wide[r, c] for r, c in enumerate(p)) for p in permutations(range(wide.shape[1]), wide.shape[0]))
        assert scores[chosen >= 0, taken].sum() == most


def matches(spark, truth, got, missing=False):
    aligned = spark.createDataFrame(
        [("a", truth, got, missing)],
        f"source string, t_line_items {LINE_ITEMS.simpleString()}, p_line_items {LINE_ITEMS.simpleString()}, is_missing boolean",
    )
    return {tuple(r)[1:] for r in fair_item_matches(aligned).collect()}


def test_repeated_codes(spark):
    truth = [(5, "Bolt", "A"), (9, "Bolt", "A"), (5, "Bolt long", "A"), (None, None, None)]
    assert matches(spark, truth, truth) == {
        (item[2], at, at, True, True, True) for at, item in enumerate(truth, 1)
    }
    got = [(9, "bolt", "A"), (7, "Nut", "B"), (5, "Cap", "A")]
    found = matches(spark, truth[:3], got)
    assert ("A", 2, 1, True, True, True) in found and ("B", None, 2, False, False, False) in found
    # The second prediction goes to either of the two that it suits equally.
    rest = {f[2:] for f in found if f[1] in (1, 3)}
    assert rest == {(3, True, False, False), (None, False, False, False)}


def test_odd_documents(spark):
    item = (1, "Bolt", "A")
    assert matches(spark, None, None) == set() == matches(spark, [item], None, missing=True)
    assert matches(spark, [item], None) == {("A", 1, None, False, False, False)}
    assert matches(spark, [], [item]) == {("A", None, 1, False, False, False)}
    many = [(n, "Bolt", "A") for n in range(300)]
    assert sum(m[5] for m in matches(spark, many, many[::-1])) == 300


def test_whole_tables(spark, odd):
    fair = jobs.fair_item_matches(spark, odd)
    strict = jobs.item_matches(spark, odd)
    truth = fair.filter("truth_pos is not null")
    assert truth.count() == strict.count() == truth.select("source", "truth_pos").distinct().count()
    assert truth.filter("fully_correct").count() >= strict.filter("fully_correct").count() > 0
