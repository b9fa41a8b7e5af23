"""Merge replay against a one-word-at-a-time merge and a public encoder."""

import hashlib
import random

import numpy as np
import tiktoken

from orderlens.llm import bpe


def plain(word, ranks):
    """Merge the lowest-ranked, leftmost pair until none is left."""
    parts = [word] if word in ranks else [bytes([b]) for b in word]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_replay_equals_plain_merging_for_any_vocabulary():
    rng = random.Random(2)
    for _ in range(150):
        tokens = {bytes(rng.choices(b"abc", k=rng.randrange(2, 5))) for _ in range(12)}
        order = [*(bytes([b]) for b in range(256)), *rng.sample(sorted(tokens), len(tokens))]
        ranks = {t: i for i, t in enumerate(order)}
        words = [bytes(rng.choices(b"abc", k=rng.randrange(14))) for _ in range(40)]
        assert bpe.merge_words(words, ranks) == [plain(w, ranks) for w in words]


def test_digests_equal_a_public_encoder(spark):
    ranks = bpe.read_ranks(bpe.rank_file())
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "It's 12 o'clock\n\n  café 日本語 🙂", "a" * 30000, "<|endoftext|>  \t x", "ab " * 9000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in bpe.digests(docs, ranks).collect()}
    ids = {r.doc_id: r.ids for r in bpe.encode(docs, ranks).collect()}
    for i, text in enumerate(texts):
        want = public.encode_ordinary(text or "")
        assert ids[i] == want and rows[i].n_tokens == len(want)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.digests(docs.limit(0), ranks).count() == 0
