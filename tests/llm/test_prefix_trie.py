"""The conversation trie against one built in plain Python.  All turns are made up."""

import random
from hashlib import sha256

from orderlens.llm.prefix_trie import prefix_trie


def by_hand(talks):
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    kids = {n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n] for n in members}
    out = []

    def total(node):
        below = [total(k) for k in kids[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved += sum(b[1] for b in below)
        ended = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        out.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(kids[node]), leaves, saved, sha256(ended.encode()).hexdigest(),
        ))
        return leaves, saved

    if talks:
        total(())
    return sorted(out, key=str)


def compare(spark, talks, bits, nulls=False):
    rows = [
        (c, i if i or not nulls else None, r or (None if nulls else ""), t or (None if nulls else ""), "x", 7)
        for c, turns in talks.items() for i, (r, t) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(turns.repartition(4), ids, bits).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(talks)


def test_random_tries_whatever_the_block_size(spark):
    rng = random.Random(2)
    talks = {}
    for c in rng.sample(range(-20, 400), 60):
        copied = rng.choice(list(talks.values())) if talks and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "", "assistant"]), rng.choice(["", "ja", "no 🙂", "why"])) for _ in range(rng.randrange(6))]
        talks[c] = copied[: rng.randrange(len(copied) + 1)] + own
    compare(spark, talks, 1, nulls=True)
    compare(spark, talks, 12)


def test_logs_that_grow_by_a_turn_each_time(spark):
    line = [("user", f"turn {i % 3}") for i in range(40)]
    compare(spark, {i: line[:i] for i in range(41)}, 2)


def test_no_conversations_and_none_with_turns(spark):
    compare(spark, {}, 12)
    compare(spark, {3: [], 9: []}, 12)


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(turns).collect()) == [(0, 1), (1, 1), (2, 1)]
