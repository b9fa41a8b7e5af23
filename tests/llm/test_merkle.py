"""Merkle fingerprints: equality, located edits, and each text against the next."""

import hashlib
import random

from orderlens.llm import merkle


def prose(rng, lines=30):
    return "\n".join(" ".join(rng.choices(["amber", "kiln", "of", "tide", "runs", "x1"], k=25)) for _ in range(lines))


def test_an_edit_is_located_and_costs_little_likeness():
    text = prose(random.Random(1)).split("\n")
    changed = [*text[:12], "something else entirely", *text[13:]]
    one, other = merkle.fingerprint("\n".join(text)), merkle.fingerprint("\n".join(changed))
    assert merkle.edits(one, other) == [12]
    assert merkle.edits(one, one) == []
    assert 0.9 < merkle.likeness(one, other) < 1
    assert merkle.likeness(one, merkle.fingerprint("\n".join(text))) == 1
    assert merkle.fingerprint("") == merkle.fingerprint(None)
    assert merkle.likeness(merkle.fingerprint(""), one) == 0


def test_every_row_meets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(merkle, "ROWS_PER_PART", 7)
    rng = random.Random(4)
    texts = {i * 3 - 50: prose(rng, rng.randrange(5)) for i in range(60)} | {900: None, 901: "é", 902: "short " * 9000}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, key int").repartition(5)
    got = {r.doc_id: r for r in merkle.compare_with_next(docs).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for here, there in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, following = texts[here] or "", texts[there] or ""
        n = len(text) // 4
        changed = text[: len(text) - n] + following[:n]
        assert got[here].n_chars == len(text)
        assert got[here].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[here].fingerprint == merkle.fingerprint(text)
        assert got[here].near_next == merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(following))


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    got = merkle.compare_with_next(docs).collect()
    assert sorted((r.doc_id or 0, r.near_next) for r in got) == [(0, 0.0), (1, 0.0), (1, 1.0), (2, 0.0)]
    assert merkle.compare_with_next(docs.limit(0)).count() == 0
