"""Quality classifier: weak labellers, an EM label model and a hashed linear scorer.

Simple labellers vote on each text: good, bad or no opinion.  How often they
agree tells how accurate each one is, without any true label:
expectation-maximisation alternates between the chance that a text is good
given its votes and the accuracies given those chances.  Only the counts of
vote patterns, at most ``3 ** len(LABELLERS)`` rows, reach Spark's driver.

Votes are coarse, so a linear scorer is trained on the chances.  It sees
hashed character-shape triples and hashed word shapes, and so judges texts on
which few labellers have an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.sampling import drawn
from orderlens.sources.tables import load_table

# Shapes of bytes: space, line end, lower case, upper case, digit, stop, comma, other mark, symbol, non-ASCII.
SHAPES = np.full(256, 9, np.int64)
for _shape, _bytes in enumerate(
    (b" \t\r\x0b\x0c", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".?", b",;:'\"-()", b"!/_=@~^`[]{}\\", b"#*$%&|<>+")
):
    SHAPES[list(_bytes)] = _shape
BUCKETS = 1024
STATS = 4
SAMPLE_ROWS = 6_000
LIMIT = 0.5
# A labeller calls at most this share of good texts bad.
WRONG = 0.002

# Name, statistic, vote good up to, vote bad from; between them no opinion.
LABELLERS = (
    ("symbols", "symbols", 0.01, 0.05),
    ("shouting", "capitals", 0.08, 0.35),
    ("stutter", "same_word", 0.02, 0.2),
    ("variety", "repeated", 0.75, 0.93),
    ("marks", "marks", 0.01, 0.08),
    ("word_length", "word_length", 9.0, 14.0),
)


def describe(text: str | None) -> tuple[np.ndarray, dict[str, float]]:
    """Hashed features of a text, and the statistics that labellers look at."""
    data = (text or "").encode("utf-8", "surrogatepass")
    shape = SHAPES[np.frombuffer(data, np.uint8)]
    n = max(len(shape), 1)
    kinds = np.bincount(shape, minlength=10) / n
    triples = shape[:-2] * 100 + shape[1:-1] * 10 + shape[2:]
    features = np.zeros(BUCKETS + STATS)
    features[:BUCKETS] = np.sqrt(np.bincount(triples * 2654435761 % BUCKETS, minlength=BUCKETS) / n)
    words = data.split()
    many = max(len(words), 1)
    stats = {
        "symbols": kinds[8],
        "capitals": kinds[3] / max(kinds[2] + kinds[3], 1e-9),
        "same_word": sum(map(eq, words, words[1:])) / many,
        # Long texts repeat words anyway: expected variety falls with the root of the length.
        "repeated": 1 - min(1.0, len(set(words)) / many * max(1.0, (many / 300) ** 0.5)),
        "marks": kinds[7],
        "word_length": len(data) / many,
        "shortness": 1 / many,
    }
    features[BUCKETS:] = [stats["same_word"], stats["repeated"], min(stats["shortness"] * 5, 1), 1]
    return features, stats


def votes(stats: dict[str, float]) -> int:
    """All votes as one number in base three: 0 no opinion, 1 good, 2 bad."""
    code = 0
    for _, name, good, bad in LABELLERS:
        code = code * 3 + (1 if stats[name] <= good else 2 if stats[name] >= bad else 0)
    return code


def _digits(codes: np.ndarray) -> np.ndarray:
    places = 3 ** np.arange(len(LABELLERS) - 1, -1, -1)
    return codes[:, None] // places % 3


def label_model(counts: dict[int, int], steps: int = 100) -> dict[int, float]:
    """Chance that a text with these votes is good, for each pattern.

    Every labeller has its own chances of each vote on good and on bad texts.
    They start from the belief that a bad vote is seldom wrong, since each
    labeller looks for one fault and passes the others.
    """
    codes = np.array(sorted(counts), np.int64)
    seen = _digits(codes)
    weight = np.array([counts[c] for c in codes.tolist()], float)
    chance = 0.95 * 0.1 ** (seen == 2).sum(1)
    for _ in range(steps):
        share = (weight @ chance + 1) / (weight.sum() + 2)
        logs = []
        for mass, most in ((weight * chance, WRONG), (weight * (1 - chance), 1.0)):
            table = np.stack([(mass[:, None] * (seen == v)).sum(0) for v in range(3)]) + 0.5
            table /= table.sum(0)
            table[2] = np.minimum(table[2], most)
            logs.append(np.log(np.take_along_axis(table, seen, 0)).sum(1))
        odds = np.log(share) - np.log1p(-share) + logs[0] - logs[1]
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(codes.tolist(), chance.tolist(), strict=True))


def fit(features: np.ndarray, chance: np.ndarray, steps: int = 300, rate: float = 2.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, by gradient descent with momentum."""
    weights, speed = np.zeros((2, features.shape[1]), np.float32)
    chance = chance.astype(np.float32)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        speed = 0.9 * speed - rate * (features.T @ (guess - chance) / len(chance) + decay * weights)
        weights = weights + speed
    return weights


def train(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from the votes on all texts and at most about ``sample_rows`` of the texts."""

    @F.pandas_udf("int")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([votes(describe(t)[1]) for t in texts], dtype="int32")

    rows = docs.select(vote(F.col(text_col)).alias("votes")).groupBy("votes").count().collect()
    counts = {r["votes"]: r["count"] for r in rows}
    if not counts:
        return np.zeros(BUCKETS + STATS)
    chances = label_model(counts)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            described = [describe(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "features": [f.astype(np.float32).tobytes() for f, _ in described],
                    "chance": [chances.get(votes(s), 0.5) for _, s in described],
                }
            )

    texts = docs.select(F.col(text_col).alias("text"))
    sample = texts.filter(drawn("text", sample_rows / sum(counts.values()))).distinct()
    rows = sample.mapInPandas(sums, "features binary, chance double").collect()
    if not rows:
        raise ValueError(f"no text was drawn from {sum(counts.values())} rows")
    features = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    return fit(features, np.array([r["chance"] for r in rows]))


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The rows with ``quality``, 0 to 1; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            odds = np.array([describe(t)[0] @ weights for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.withColumn("quality", quality(F.col(text_col)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, and whether each is worth keeping."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return score(docs, train(docs)).select("doc_id", "quality", (F.col("quality") >= LIMIT).alias("kept"))
