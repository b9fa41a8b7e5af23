"""Secret scans: known shapes, and strings that pass tests of randomness.

Assignments, access keys and long hexadecimal runs are found by shape.  Other
long tokens that mix letters and digits are put through a battery.  Their
encoding is inferred, which fixes the alphabet; then a chi-squared test asks
whether the alphabet is used evenly, a runs test whether high and low symbols
alternate by chance, and a serial-correlation test whether neighbours are
related.  Key material passes all three; names, paths and other structured
strings fail one.

How much a pass proves depends on length, so tokens are divided by length,
and each class has its own limit.  Among tokens that pass easily nearly all
are random, and random ones spread evenly over the p-values; what the counts
hold beyond that is structured.  The limit is the lowest at which at most a
set share of the accepted tokens is structured (Storey's estimate turned
round).  Equal tokens count once, however often they were copied.  Only these
counts, at most ``len(LENGTHS) * BINS`` rows, reach Spark's driver.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import load_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Encodings from the narrowest alphabet to the widest, symbols in value order.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "upper": DIGITS + UPPER,
    "lower": DIGITS + LOWER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
VALUES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols in ENCODINGS.items()}
LENGTHS = (20, 28, 40, 64)
BINS = 50
FALSE_SHARE = 0.05

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of secrets known by shape, in order.

    Matches of a kind are the leftmost that do not overlap; those whose value
    is too short are dropped afterwards.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def encoding(token: str) -> str | None:
    """The narrowest alphabet that holds a token of letters and digits."""
    body = token.rstrip("=")
    if not re.search("[0-9]", body) or not re.search("[A-Za-z]", body):
        return None
    symbols = set(body)
    return next((name for name, values in VALUES.items() if symbols <= values.keys()), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float | None:
    """The battery's combined p-value; NULL if the token has no known encoding.

    Low means structured.  The least of the three p-values counts, times three.
    """
    name = encoding(token)
    if name is None:
        return None
    size = len(ENCODINGS[name])
    values = [VALUES[name][c] for c in token.rstrip("=")]
    n = len(values)
    # At least four symbols are expected in each bin, and there are two bins at least.
    bins = max(2, min(size, n // 4))
    counts = [0] * bins
    for v in values:
        counts[v * bins // size] += 1
    widths = [0] * bins
    for v in range(size):
        widths[v * bins // size] += 1
    chi = sum((c - n * w / size) ** 2 / (n * w / size) for c, w in zip(counts, widths, strict=True))
    free = bins - 1
    # Wilson and Hilferty's normal form of the chi-squared distribution.
    even = 0.5 * math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) / math.sqrt(2))
    high = [2 * v >= size for v in values]
    ups = sum(high)
    if ups in (0, n):
        return 0.0
    runs = 1 + sum(a != b for a, b in pairwise(high))
    mean = 2 * ups * (n - ups) / n
    spread = mean * (mean - 1) / (n - 1)
    alternates = _two_sided((runs - 1 - mean) / math.sqrt(max(spread, 1e-9)))
    centre = sum(values) / n
    total = sum((v - centre) ** 2 for v in values)
    serial = sum((a - centre) * (b - centre) for a, b in pairwise(values)) / total
    unrelated = _two_sided((serial + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(even, alternates, unrelated))


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int, int, float]]:
    """``(start, end, length class, p)`` of tokens that no known span touches."""
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if any(a < end and start < b for a, _, b in known):
            continue
        if (p := randomness(m[0])) is not None:
            yield start, end, sum(end - start >= n for n in LENGTHS) - 1, p


def _hashed(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode(), digest_size=8).digest(), "big", signed=True)


def limits(docs: DataFrame, text_col: str = "text", false_share: float = FALSE_SHARE) -> list[float]:
    """For each length class, the p-value from which tokens count as random."""

    @F.pandas_udf("array<struct<token:bigint,bin:int>>")
    def bins(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [
                    [
                        {"token": _hashed(t[a:b]), "bin": k * BINS + min(int(p * BINS), BINS - 1)}
                        for a, b, k, p in candidates(t, known_spans(t))
                    ]
                    for t in texts.fillna("")
                ],
                dtype=object,
            )

    # Only texts with a long token are handed to Python here.
    long_tokens = docs.filter(F.col(text_col).rlike(r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20}"))
    tokens = long_tokens.select(F.inline(bins(F.col(text_col)))).groupBy("token").agg(F.min("bin").alias("bin"))
    rows = tokens.groupBy("bin").count().collect()
    counts = {r["bin"]: r["count"] for r in rows}
    out = []
    for k in range(len(LENGTHS)):
        held = [counts.get(k * BINS + b, 0) for b in range(BINS)]
        random = 2 * sum(held[BINS // 2 :])
        limit = 0.5
        for b in range(BINS // 2, -1, -1):
            accepted = sum(held[b:])
            if accepted and accepted - random * (1 - b / BINS) > false_share * accepted:
                break
            limit = b / BINS
        # The lowest bin is where structured tokens lie.
        out.append(max(limit, 1 / BINS))
    return out


def scanner(accept: list[float]) -> Callable[[str | None], list[Span]]:
    """A function that gives all secret spans of a text, in order."""

    def scan(text: str | None) -> list[Span]:
        text = text or ""
        known = known_spans(text)
        return sorted(known + [(a, 3, b) for a, b, k, p in candidates(text, known) if p >= accept[k]])

    return scan


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``found``: an array of ``kind, start, end`` per row.

    Positions are code points, the end exclusive.  NULL and empty texts have
    none.
    """
    scan = scanner(limits(docs, text_col))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(t)] for t in texts], dtype=object
            )

    return docs.select(F.col(id_col), found(F.col(text_col)).alias("found"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows with every secret in the text replaced by a mark; NULL stays NULL."""
    scan = scanner(limits(docs, text_col))

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in scan(text):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(clean, na_action="ignore")

    return docs.withColumn(text_col, cleaned(F.col(text_col)))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the known spans of all ``documents``."""
    found = find_secrets(load_table(spark, folder, "documents"))
    known = F.filter("found", lambda s: s["kind"] != "random")
    text = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    known_text = F.transform(known, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *[
            F.size(F.filter("found", _is(k))).cast("long").alias(f"n_{k}")
            for k in ("assign", "access", "hex")
        ],
        F.sha2(F.array_join(known_text, ","), 256).alias("base_sha256"),
        F.array_join(text, ",").alias("spans"),
    )
