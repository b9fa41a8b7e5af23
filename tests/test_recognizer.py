"""The trained recogniser on files that it has not seen, and on made-up texts."""

from __future__ import annotations

import os

import numpy as np

from orderlens import jobs
from orderlens.operators import recognizer


def test_held_out_files_are_read_as_the_outside_model_reads_them(spark, sf001, tmp_path):
    found = jobs.trained_entity_mentions(spark, sf001, out=str(tmp_path))
    scores = {r.label: r.f1 for r in spark.read.json(str(tmp_path / "scores")).collect()}
    assert set(scores) == {"DATE", "PERSON"} and min(scores.values()) >= 0.95
    texts = {r.file_id: r.document_content for r in jobs.read_order_files(spark, sf001).collect()}
    last = {}
    for r in sorted(found.collect()):
        assert texts[r.file_id][r.start : r.start + len(r.text)] == r.text
        assert r.start >= last.get(r.file_id, 0)
        last[r.file_id] = r.start + len(r.text)
    again = jobs.mentions_with_model(spark, sf001, os.path.join(tmp_path, "model"))
    assert sorted(again.collect()) == sorted(found.collect())


def test_unseen_names_and_dates_every_time_they_occur():
    # Made-up orders.
    names = ["Ana Bo", "Cy Dell", "Eve Fox", "Gus Hale"]
    texts = [f"Dear team,\nship by May {i % 28 + 1}, 20{20 + i % 9}.\n\nRegards,\n{names[i % 4]}\n" for i in range(80)]
    known = [[("DATE", t.split("by ")[1].split(".")[0]), ("PERSON", names[i % 4])] for i, t in enumerate(texts)]
    model = recognizer.learn(texts, known)
    new = "Dear team,\nship by June 30, 2031.\nship by June 30, 2031.\n\nRegards,\nZoë Quill\n"
    (found, none, blank) = recognizer.find(model, [new, "", " \n"])
    assert [(label, text) for _, label, text in found] == [("DATE", "June 30, 2031")] * 2 + [("PERSON", "Zoë Quill")]
    assert [new[s : s + len(t)] for s, _, t in found] == [t for _, _, t in found] and none == blank == []


def test_the_best_tags_are_those_of_trying_all():
    rng = np.random.default_rng(3)
    model = recognizer.Model(rng.normal(size=(len(recognizer.NEIGHBOURS), recognizer.BUCKETS, recognizer.TAGS)), rng.normal(size=(6, 5)))
    tokens = recognizer.read(["a B 7\nc - d e\n\nf", "", "g h"])
    scores, got, follows = model.scores(tokens), model.tags(tokens), model.follows + recognizer.FORBIDDEN
    for first, size in tokens.lines:
        def total(tags, first=first):
            return sum(scores[first + i, t] + follows[tags[i - 1] if i else 5, t] for i, t in enumerate(tags))
        best = max(np.ndindex(*[5] * size), key=total)
        assert tuple(got[first : first + size]) == best
