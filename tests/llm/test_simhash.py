"""SimHash groups against comparing every pair of fingerprints."""

import random

import pytest
import xxhash

from orderlens.llm import simhash


def by_hand(text, n=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    rows = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, bits):
    """Smallest id in each id's component, over all pairs."""
    group = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], moved = group[b], True
    return group


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}É" if i % 9 == 0 else f"W{i}" for i in range(300)]
    texts = {}
    for base in range(12):
        body = rng.choices(words, k=160)
        for _ in range(6):
            copy = list(body)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts) + 10] = rng.choice([" ", "\n", "\t "]).join(copy)
    texts |= {1: None, 2: "", 3: " \n", 4: "one two", 5: "ONE  two", 6: "x " * 5000}
    rows = spark.createDataFrame(
        [(i, t, "extra", None) for i, t in texts.items()], "doc_id long, text string, fp string, component string"
    )
    got = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    prints = {i: by_hand(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    want = reachable(prints, 4)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 10


@pytest.mark.parametrize("few", [1, 6, 64])
def test_links_reach_random_neighbours_at_every_distance(spark, few):
    rng = random.Random(3)
    prints = set()
    for _ in range(40):
        centre = rng.getrandbits(64)
        prints |= {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 7)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    edges = simhash.links(spark.createDataFrame([(s,) for s in signed], "fp long"), 4, few).collect()
    group = {p: p for p in signed}
    for _ in range(20):
        for e in edges:
            group[e.src] = group[e.dst] = min(group[e.src], group[e.dst])
    pairs = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 4]
    assert pairs and all(group[a] == group[b] for a, b in pairs)
    assert all((signed[e.src] ^ signed[e.dst]).bit_count() <= 4 for e in edges)


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    twice = spark.createDataFrame([(7, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(twice).collect()] == [7, 7]


def test_a_null_id_names_no_group_with_other_ids(spark):
    rows = [(None, "a b c"), (9, "a b c"), (None, "x y z")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("9", "9"), ("None", "9"), ("None", "None")]
