"""Toxicity: disguised words are restored first, then the restored text is scored.

A disguised word is seen as a plain word sent through a noisy channel that
swaps letters for look-alikes, repeats them, and sets spaces or dots between
them.  Every character stands for one or more letters, which makes a lattice;
a k-best Viterbi search under a character model finds the likeliest words.
The character model counts letter triples over the whole corpus.

The score comes from a lexicon of words and word beginnings.  A toxic
document needs only one toxic word, so its other words must not be blamed:
entries are taken one at a time, always the one that explains most documents
not explained yet, at few mistakes.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.sampling import drawn
from orderlens.sources.tables import load_table

# Characters written in place of letters.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "*": "aeiou", "#": "h",
}
LETTER = r"[^\W\d_]"
WORD = re.compile(LETTER + "+")
SWAP = r"[0-9@$!|+€£*#]"
WRITTEN = rf"(?:{LETTER}|{SWAP})"
DISGUISED = re.compile(
    rf"(?<!\w)(?:(?P<apart>{WRITTEN}(?:[ .\-_*]{WRITTEN}){{3,}})(?!\w)"  # letters or look-alikes set apart
    rf"|[^\W\d]*+{SWAP}(?:\w|{SWAP})*+)"  # words with look-alikes, however far in
)
REPEATED = re.compile(r"(.)\1")
# Symbols after a word are punctuation, not letters.
ORNAMENTS = "*#$!|+€£@"
BEGINNINGS = (4, 5, 6, 7)
SYMBOLS = 28
TEXTS_AT_ONCE = 100
BEST = 6
SAMPLE_ROWS = 8_000
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_EXPLAINED = 6, 0.75, 2
HELD_OUT_FOLDS, HELD_OUT = 4, 2
LIMIT = 0.3


def _symbols() -> np.ndarray:
    """Letter number of each 16-bit code unit: 1 to 26, 27 for other letters, 0 for the rest."""
    table = np.zeros(1 << 16, np.int32)
    for code in range(1 << 16):
        char = chr(code).lower()
        if char.isalpha():
            base = unicodedata.normalize("NFD", char)[0]
            table[code] = ord(base) - 96 if "a" <= base <= "z" else 27
    return table


class Characters:
    """Log-probability of a letter after two others."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.table = _symbols()
        triples = np.full(SYMBOLS**3, 0.1)
        for code, n in counts.items():
            triples[code] += n
        triples = triples.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        self.log = np.log(triples / triples.sum(2, keepdims=True)).tolist()

    def number(self, letter: str) -> int:
        return int(self.table[min(ord(letter), 0xFFFF)])


def character_counts(docs: DataFrame, text_col: str = "text") -> dict[int, int]:
    """Counts of letter triples over all texts; at most ``SYMBOLS ** 3`` rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, total = _symbols(), np.zeros(SYMBOLS**3, np.int64)
        for rows in batches:
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                text = "".join(rows["text"][at : at + TEXTS_AT_ONCE])
                units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
                s = table[units]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"code": seen, "n": total[seen]})

    texts = docs.select(F.concat(F.lit("  "), F.col(text_col), F.lit(" ")).alias("text")).filter("text is not null")
    rows = texts.mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    return {r["code"]: r["n"] for r in rows}


def restore(token: str, model: Characters) -> list[str]:
    """The likeliest plain words behind a disguised one, best first.

    A run of one character stands for one or two letters; separators between
    letters stand for none.
    """
    runs = [(c, sum(1 for _ in g)) for c, g in groupby(token.lower()) if c.isalnum() or c in LOOKALIKES]
    # Last two letters so far, and for each the best few words with their scores.
    beam: dict[tuple[int, int], list[tuple[float, str]]] = {(0, 0): [(0.0, "")]}
    for char, length in runs:
        letters = LOOKALIKES.get(char, char)
        ahead: dict[tuple[int, int], list[tuple[float, str]]] = defaultdict(list)
        for letter in letters:
            k = model.number(letter)
            for copies in range(1, min(length, 2) + 1):
                # What is written is what was meant, unless a run is drawn out.
                cost = 0.0 if copies == length else 1.0
                for (a, b), words in beam.items():
                    x, y, gain = a, b, -cost
                    for _ in range(copies):
                        gain += model.log[x][y][k]
                        x, y = y, k
                    ahead[x, y] += [(score + gain, word + letter * copies) for score, word in words]
        beam = {state: sorted(words, reverse=True)[:BEST] for state, words in ahead.items()}
    ended = [(score + model.log[a][b][0], word) for (a, b), words in beam.items() for score, word in words]
    return [word for _, word in sorted(ended, reverse=True)[:BEST]]


LETTERS = _symbols() > 0
SWAPPED = np.isin(np.arange(1 << 16), [ord(c) for c in LOOKALIKES])
BETWEEN = np.isin(np.arange(1 << 16), [ord(c) for c in " .-_*"])


def may_be_disguised(text: str) -> bool:
    """Whether a text has a look-alike or lone letters that a disguise needs."""
    u = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    if len(u) < 3:
        return False
    letter, swapped = LETTERS[u], SWAPPED[u]
    if ((letter[1:] & swapped[:-1]) | (letter[:-1] & swapped[1:])).any():
        return True
    written = letter | swapped
    apart = written[:-1] & BETWEEN[u[1:]]
    return len(u) > 6 and bool((apart[:-5] & apart[2:-3] & apart[4:-1] & written[6:]).any())


class Restorer:
    """The words of a text, with disguised ones restored."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.model = Characters(counts)
        self.known: dict[str, list[str]] = {}

    def words(self, text: str | None) -> set[str]:
        text = text or ""
        found = set(WORD.findall(text.lower()))
        tokens = {w for w in found if REPEATED.search(w)}
        for m in DISGUISED.finditer(text) if may_be_disguised(text) else ():
            # Of characters set apart, every second one is a separator.
            token = (m[0][::2] if m["apart"] else m[0]).rstrip(ORNAMENTS).lower()
            if WORD.search(token) and (m["apart"] or not token.isalpha()):
                tokens.add(token)
        for token in tokens:
            if len(self.known) > 100_000:
                self.known.clear()
            if token not in self.known:
                self.known[token] = restore(token, self.model)
            found.update(self.known[token])
        return found


def entries(words: Iterable[str]) -> set[str]:
    """Whole words, and word beginnings marked by a star."""
    words = set(words)
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in BEGINNINGS))


def choose(good: dict[str, int], bad: dict[str, int], toxic: list[set[str]]) -> tuple[dict[str, float], int]:
    """The lexicon, with each entry's share of toxic documents, and how many it leaves unexplained.

    ``good`` and ``bad`` count the toxic and the clean documents of each
    candidate; ``toxic`` holds the candidates in each toxic document.
    """
    odds = {x: (n + 0.5) / (n + bad[x] + 1) for x, n in good.items()}
    held = defaultdict(set)
    for i, found in enumerate(toxic):
        for x in found:
            held[x].add(i)
    lexicon: dict[str, float] = {}
    left = set(range(len(toxic)))

    def worth(x: str) -> tuple[float, float, int, str]:
        # A mistake costs as much as three documents explained; a beginning
        # must explain more than the whole word does.
        gain = len(held[x] & left) - 3 * bad[x] * len(held[x] & left) / good[x]
        return gain * (0.97 if x.endswith("*") else 1), odds[x], len(x), x

    while held:
        best = max(held, key=worth)
        lexicon[best] = odds[best]
        left -= held.pop(best)
        held = {x: docs for x, docs in held.items() if len(docs & left) >= LEAST_EXPLAINED}
    return lexicon, len(left)


def learning_fold(id_col: Column) -> Column:
    """True for rows whose labels may be learned from."""
    return F.crc32(id_col.cast("string")) % HELD_OUT_FOLDS != HELD_OUT


def train(
    docs: DataFrame, labels: DataFrame, counts: dict[int, int], id_col: str = "doc_id", text_col: str = "text"
) -> tuple[dict[str, float], float]:
    """Learn the lexicon from at most ``SAMPLE_ROWS`` labelled texts outside the held-out fold.

    Equal texts count once, so that copies are no evidence of their own.
    """
    marked = labels.filter(F.col("toxic").isNotNull() & learning_fold(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("label")
    )
    texts = docs.filter(learning_fold(F.col(id_col))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(counts)
        for batch in batches:
            yield pd.Series([sorted(entries(restorer.words(t))) for t in batch], dtype=object)

    chosen = marked.filter(drawn("id", SAMPLE_ROWS / max(marked.count(), 1)))
    sample = texts.join(chosen, "id").groupBy(F.xxhash64("text").alias("doc")).agg(
        F.max("label").alias("label"), F.first("text").alias("text")
    )
    held = sample.select("doc", "label", F.explode(found("text")).alias("entry")).checkpoint()
    counted = held.groupBy("entry").agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    likely = counted.filter(
        (F.col("good") >= LEAST_DOCUMENTS) & (F.col("good") >= LEAST_SHARE * (F.col("good") + F.col("bad")))
    ).collect()
    good, bad = {r["entry"]: r["good"] for r in likely}, {r["entry"]: r["bad"] for r in likely}
    known = docs.sparkSession.createDataFrame([(x,) for x in good], "entry string")
    toxic = held.filter("label = 1").join(known, "entry", "left_semi").groupBy("doc").agg(
        F.collect_set("entry").alias("found")
    )
    lexicon, missed = choose(good, bad, [set(r["found"]) for r in toxic.collect()])
    seen = held.filter(F.col("entry").isin(list(lexicon))).agg(F.countDistinct("doc")).first()[0]
    size, n_toxic, n_seen = sample.count(), sample.filter("label = 1").count(), toxic.count()
    return lexicon, (n_toxic - n_seen + missed + 0.5) / (size - seen + 1)


def score(
    docs: DataFrame, lexicon: dict[str, float], rest: float, counts: dict[int, int], text_col: str = "text"
) -> DataFrame:
    """The rows with ``score``: how likely the text is toxic, 0 to 1.

    Independent entries add up as chances do; NULL and empty texts score as
    texts without any entry.
    """
    plain = {x for x in lexicon if not x.endswith("*")}
    starts = {n: {x[:-1] for x in lexicon if x.endswith("*") and len(x) == n + 1} for n in BEGINNINGS}

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(counts)
        for batch in batches:
            out = []
            for text in batch:
                words = restorer.words(text)
                hits = words & plain
                for n, known in starts.items():
                    if known:
                        hits |= {w + "*" for w in {w[:n] for w in words} & known}
                out.append(1 - (1 - rest) * math.prod(1 - lexicon[x] for x in hits))
            yield pd.Series(out, dtype=float)

    return docs.withColumn("score", chance(F.col(text_col)))


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a ``score``, learned from ``labels`` (``id_col, toxic``)."""
    counts = character_counts(docs, text_col)
    lexicon, rest = train(docs, labels, counts, id_col, text_col)
    return score(docs, lexicon, rest, counts, text_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, with the fold that no label was taken from."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity(docs, load_table(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        (~learning_fold(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= LIMIT).cast("int").alias("predicted"),
    )
