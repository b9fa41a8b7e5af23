"""Metric intervals against exact chances and drawing whole documents."""

from __future__ import annotations

import random
from math import comb

from orderlens import jobs
from orderlens.operators.intervals import metric_intervals


def test_intervals_match_draws_of_whole_documents(spark):
    rng = random.Random(5)
    docs = [(f"d{i}", "v1" if i < 60 else "v2") for i in range(65)]
    seen = [(d, f, *rng.choice([(1, 0, 0), (1, 0, 0), (0, 0, 1), (0, 1, 0)])) for d, _ in docs for f in ("po_number", "line_items", "line_items")]
    versions = spark.createDataFrame(docs, "source string, model_version string")
    observed = spark.createDataFrame(seen, "source string, field string, tp int, fp int, fn int")
    got = {(r.model_version, r.field): r for r in metric_intervals(versions, observed).collect()}
    assert len(got) == 12 and tuple(got["v1", "customer"])[2:] == (0, 0, 0)
    for (version, field), r in got.items():
        own = [d for d, v in docs if v == version]
        counts = {d: [sum(s[k] for s in seen if s[0] == d and field in (s[1], "overall")) for k in (2, 3, 4)] for d in own}
        def f1(drawn, counts=counts):
            tp, fp, fn = (sum(counts[d][k] for d in drawn) for k in range(3))
            return 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0
        assert abs(r.f1 - f1(own)) < 1e-12 and 0 <= r.low <= r.high <= 1
        draws = [f1(rng.choices(own, k=len(own))) for _ in range(4000)]
        for beyond, at in ((sum(x < r.low - 1e-12 for x in draws), sum(x <= r.low + 1e-12 for x in draws)),
                           (sum(x > r.high + 1e-12 for x in draws), sum(x >= r.high - 1e-12 for x in draws))):
            assert beyond <= 0.04 * 4000 and at >= 0.01 * 4000


def test_the_lower_end_is_a_binomial_quantile(spark):
    versions = spark.createDataFrame([(str(i), "v") for i in range(20)], "source string, model_version string")
    seen = spark.createDataFrame([(str(i), "customer", int(i < 15), 0, int(i >= 15)) for i in range(20)], "source string, field string, tp int, fp int, fn int")
    r = next(r for r in metric_intervals(versions, seen).collect() if r.field == "customer")
    right = round(20 * r.low / (2 - r.low))
    below = sum(comb(20, k) * 0.75**k * 0.25 ** (20 - k) for k in range(right))
    assert below <= 0.04 and below + comb(20, right) * 0.75**right * 0.25 ** (20 - right) >= 0.01


def test_scores_are_those_of_the_plain_metrics_and_reruns_agree(spark, odd):
    first = sorted(map(tuple, jobs.metric_intervals(spark, odd).collect()))
    assert first == sorted(map(tuple, jobs.metric_intervals(spark, odd).collect()))
    overall = {v: f for v, field, f, _, _ in first if field == "overall"}
    plain = {r.model_version: r.f1 for r in jobs.metrics_by_model_version(spark, odd).collect()}
    assert overall.keys() == plain.keys() and all(abs(overall[v] - plain[v]) < 1e-12 for v in plain)
