"""Counts against a plain reading, and outliers among ordinary documents."""

import random
import re
from collections import Counter

from orderlens.llm import quality_rules


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    rng = random.Random(9)
    words = ["river", "stone", "of", "the", "Quiet", "mill", "a", "was", "turning", "é", "x y"]
    texts = [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randrange(12, 400))) for _ in range(300)]
    texts += ["\n".join(t.split()[:9] * 3 + t.split()) for t in texts[:20]]
    junk = [" ".join(w + "%%%" for w in t.split()) for t in texts[:20]]
    odd = [None, "", " \n", "one " * 25, "word " * 30000, "&&&"]
    rows = [(i, t, "en", rng.choice(["a", "a", None])) for i, t in enumerate(texts + junk + odd)]
    rows += [(9000, texts[3], None, "rare"), (3, texts[3], "en", "a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_words int")
    got = quality_rules.judge(docs).collect()
    assert len(got) == len(rows)
    where = {i: t for i, t, _, _ in rows}
    for r in got:
        counts = by_hand(where[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        if 320 <= r.doc_id < 340:
            assert not r.kept
        elif r.doc_id < 300 or r.doc_id == 9000:
            assert r.kept == (not r.base_failed)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.judge(docs).count() == 0


def test_a_moderate_share_of_symbols_is_an_outlier(spark):
    rng = random.Random(4)
    words = ["river", "stone", "of", "the", "quiet", "mill", "a", "was", "turning", "north", "walls", "green"]
    texts = [rng.choices(words, k=200) for _ in range(300)]
    # Made up for the test: a symbol after every third or fourth word.
    marked = [[w + "%" * (i % n == 0) for i, w in enumerate(t)] for n in (3, 4) for t in texts[:5]]
    rows = [(i, " ".join(t), "en", "a") for i, t in enumerate(texts + marked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality_rules.judge(docs).collect()
    assert all(r.kept for r in got if r.doc_id < 300)
    between = [r.kept for r in got if 20.6 < r.distance < 40]
    assert between and not any(between)


def test_junk_of_a_small_source_goes_and_its_documents_stay(spark):
    rng = random.Random(6)
    words = ["river", "stone", "of", "the", "quiet", "mill", "a", "was", "turning", "north", "walls", "green"]
    texts = [rng.choices(words, k=200) for _ in range(200)]
    rows = [(i, " ".join(t), "en", "large" if i >= 3 else f"small {i % 2}") for i, t in enumerate(texts)]
    # Made up for the test: a symbol after every word, in sources of one or two documents.
    rows += [(1000 + i, " ".join(w + "%" for w in texts[i]), "en", f"small {i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge(docs).collect() if not r.kept} == {1000, 1001, 1002}
