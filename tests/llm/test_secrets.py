"""Secret scans over made-up credentials; none of them is real."""

import hashlib
import random

from orderlens.llm import secrets


def test_known_shapes_and_random_tokens(spark):
    rng = random.Random(6)
    symbols = secrets.ENCODINGS["base62"]
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(80)]
    # Made up for the test.
    texts = [f"see {k} there" for k in keys]
    texts += [f"path reports/year{i % 10}/aaaaaaaaaaaaaaaa{i}" for i in range(80)]
    texts += ["é Password = \"abc.def\" x", "token: ab AKIA" + "A1" * 8, "f" * 30, None, "", "AKIAXY"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.find_secrets(docs).collect()}
    assert sum(got[i] == [("random", 4, 44)] for i in range(80)) >= 74
    assert sum(bool(got[i]) for i in range(80, 160)) == 0
    assert [got[i] for i in range(160, 166)] == [[("assign", 2, 21)], [("access", 10, 30)], [("hex", 0, 30)], [], [], []]
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[160] == "é [secret]\" x" and clean[163] is None and clean[85] == texts[85]


def test_digest_of_spans(spark, tmp_path):
    rows = [(1, "token=abcdef1 api-key:secret99 and password:x"), (2, None)]  # made up for the test
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = sorted(secrets.document_secrets(spark, str(tmp_path)).collect())
    assert one.spans == "assign:0:13" and one.n_assign == 1
    assert one.base_sha256 == hashlib.sha256(b"assign:0:13").hexdigest()
    assert two.spans == "" and two.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_copies_do_not_move_the_limits(spark):
    rng = random.Random(8)
    # Made up for the test.
    keys = ["".join(rng.choices(secrets.ENCODINGS["base62"], k=40)) for _ in range(500)]
    copied = next(k for k in keys if 0.15 < (secrets.randomness(k) or 0) < 0.25)
    docs = spark.createDataFrame([(f"see {k} there",) for k in keys], "text string")
    copies = spark.range(3000).selectExpr(f"concat('copy ', id, ' of {copied} here') as text")
    assert secrets.limits(docs.union(copies)) == secrets.limits(docs)
