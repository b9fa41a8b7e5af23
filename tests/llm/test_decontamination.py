"""Benchmark overlaps against looking for every window in every text."""

import random
import re

from orderlens.llm.decontamination import decontaminate, hit_words, overlaps

SPLIT = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return SPLIT.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(text, items):
    found = plain_words(text)
    hit, ids = set(), set()
    for item, body in items:
        wanted = plain_words(body)
        length = min(10, len(wanted))
        for i in range(len(wanted) - length + 1) if length else ():
            for at in range(len(found) - length + 1):
                if found[at : at + length] == wanted[i : i + length]:
                    hit |= set(range(at, at + length))
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


def tables(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "über", "naïve", "7"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 40])))) for i in range(25)]
    items += [(100, "Go, stop!"), (2, items[5][1]), (101, None), (102, " .. "), (103, items[5][1].upper())]
    texts = [None, "", "?!", "go", "x GO -- Stop y go", items[5][1], items[5][1].replace(" ", "\n-"), "w1 " * 9000]
    for _ in range(60):
        body = rng.choices(vocabulary, k=rng.randrange(60))
        if rng.random() < 0.6:
            quote = (rng.choice(items)[1] or "").split(" ")
            at = rng.randrange(len(body) + 1)
            body[at:at] = quote[rng.randrange(3) :]
        texts.append(rng.choice([" ", ", ", "_"]).join(body))
    texts += texts[8:12]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, item string, length int")
    return texts, items, docs, spark.createDataFrame(items, "item_id long, text string")


def test_one_set_and_several_equal_a_plain_search(spark):
    texts, items, docs, benchmark = tables(spark)
    for rows in (1 << 20, 90):
        found = overlaps(docs, benchmark, set_rows=rows).withColumn("n_hit", hit_words())
        got = {r.doc_id: (r.overlap.n_words, r.n_hit, list(r.overlap["items"])) for r in found.collect()}
        assert got == {i: by_hand(t, items) for i, t in enumerate(texts)}
    assert found.columns == [*docs.columns, "overlap", "n_hit"]


def test_passages_or_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Keep this. {item.title()}! And this."), (2, "clean ©"), (3, None), (4, item)], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    cut = {r.doc_id: r.text for r in decontaminate(docs, benchmark).collect()}
    assert cut == {1: "Keep this. ! And this.", 2: "clean ©", 3: None, 4: ""}
    assert {r.doc_id for r in decontaminate(docs, benchmark, whole=True).collect()} == {2, 3}


def test_empty_tables(spark):
    _, _, docs, benchmark = tables(spark)
    assert overlaps(docs.limit(0), benchmark).count() == 0
    assert {len(r.overlap.spans) for r in overlaps(docs, benchmark.limit(0)).collect()} == {0}
