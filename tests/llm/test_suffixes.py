"""Repeated bytes against looking at every window of every text."""

import random
from collections import Counter

import pytest

from orderlens.llm import suffixes


def by_hand(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + window] for d in data for p in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - window + 1):
            if seen[d[p : p + window]] > 1:
                gone[p : p + window] = b"\1" * window
        out.append(bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("per_group", [4096, 3])
def test_bytes_left_equal_those_of_every_window(spark, monkeypatch, per_group):
    monkeypatch.setattr(suffixes, "KINDS_PER_GROUP", per_group)
    rng = random.Random(per_group)

    def prose(n):
        return "".join(rng.choices("abcdé \n", k=n))

    shared = [prose(n) for n in (60, 79, 80, 81, 95, 140, 300)]
    texts = [None, "", "é" * 300, "ab" * 200, shared[4], shared[4][:70]]
    for _ in range(70):
        parts = [prose(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            a = rng.randrange(30)
            parts += [passage[a:] if rng.random() < 0.5 else passage, prose(rng.choice([0, 1, 30, 150]))]
        text = "".join(parts)
        texts.append(text)
        if rng.random() < 0.3 and text:
            at = rng.randrange(len(text))
            texts += [text[:at] + "X" + text[at + 1 :]] + [text] * (rng.random() < 0.3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs, window=80).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts, 80)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x" * 30 + "y" * 500)] * 2 + [(None, "z")], "doc_id long, text string")
    assert sorted(len(r.kept) for r in suffixes.remove_repeats(docs).collect()) == [0, 0, 1]
    assert suffixes.remove_repeats(docs.limit(0)).count() == 0


def test_no_group_holds_all_stretches_of_a_common_passage(spark, monkeypatch):
    most, compare = 20, suffixes._compare

    def watched(window):
        inner = compare(window)

        def check(batches):
            def passed():
                held = Counter()
                for rows in batches:
                    held.update(rows["anchor"])
                    assert max(held.values(), default=0) <= most
                    yield rows

            yield from inner(passed())

        return check

    monkeypatch.setattr(suffixes, "KINDS_PER_GROUP", most)
    monkeypatch.setattr(suffixes, "_compare", watched)
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdef", k=100))
    texts = ["".join(rng.choices("abcdef", k=90)) + passage + "".join(rng.choices("abcdef", k=90)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs, window=80).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts, 80)
