"""The mix reaches its targets and takes whole streams in turn."""

import random
from collections import defaultdict

import pytest

from orderlens.llm import mixture


def shared_out(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Targets by sharing the excess again until no source is above its stop."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        total = sum(weight[s] for s in free)
        target = {s: left * weight[s] / total for s in free}
        over = [s for s in free if target[s] > repeats * sizes[s]]
        if not over:
            return full | target
        for s in over:
            full[s] = repeats * sizes[s]
            left -= full[s]


def test_words_taken_meet_targets(spark):
    rng = random.Random(8)
    rows = [(i, " w\t" * rng.randrange(400), rng.choice(["a", "a", "a", "b", "B", None, "ü", "c"])) for i in range(900)]
    rows += [(2000, None, "a"), (2001, "", "empty"), (2002, "one", "tiny"), (2003, "long " * 60000, "b"), (5, "w", "a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    pieces = mixture.mix(docs).cache()
    got = mixture.words_taken(pieces).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((i, len((t or "").split())) for i, t, _ in rows)
    where = {i: s for i, _, s in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[where[r.doc_id]] += r["size"]
        taken[where[r.doc_id]] += r.taken
        target[where[r.doc_id]] = r.target
    assert target == pytest.approx(shared_out(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mixture.words_taken(mixture.mix(docs.repartition(7))).collect()
    assert sorted(again) == sorted(got)
    # The line keeps to the shares all along, not only at its end.
    line = sorted((r.slot, where[r.doc_id], r.to_word - r.from_word) for r in pieces.collect() if r.slot is not None)
    half = line[-1][0] / 2
    early = sum(n for slot, s, n in line if s == "a" and slot < half) / sum(n for slot, _, n in line if slot < half)
    assert early == pytest.approx(target["a"] / sum(target.values()), abs=0.05)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture.words_taken(mixture.mix(docs)).count() == 0
