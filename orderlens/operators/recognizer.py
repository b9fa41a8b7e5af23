"""A trained recogniser of DATE and PERSON mentions in order texts.

It learns from the mentions that an outside model found in some files, and then finds
such mentions in all of them.  Texts are read as words, numbers and marks.  Each token
is scored by its own form and that of its neighbours, line ends included, and Viterbi's
algorithm picks the likeliest sequence of tags for every line.  Forms such as
"capitalised word" or "four digits" carry over to names and dates never seen before.

The weights are those of an averaged structured perceptron (Collins, EMNLP 2002).
Training takes a bounded number of files; finding mentions is one pass over the texts.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.patterns import DATE_LABEL, PERSON_LABEL

# Words, numbers with all that is written into them, line ends, and marks.
TOKEN = re.compile(r"[^\W\d_]+|\d(?:[\w.:/-]*\w)?|\n\s*|\S")
LABELS = (DATE_LABEL, PERSON_LABEL)
# Tag 0 is no mention; each label has a tag for its first token and one for the others.
TAGS = 1 + 2 * len(LABELS)
NEIGHBOURS = range(-4, 5)
BUCKETS = 1 << 15
FORMS = 3
SAMPLE_FILES = 6000
ROUNDS = 12
FILES_AT_ONCE = 200
FILES_A_STEP = 5
CELLS_AT_ONCE = 1 << 18
NEVER = -1e9


def forms(token: str) -> list[int]:
    """A token's own word, its shape, and its shape with its ending; of numbers only the shape."""
    if token[0] == "\n":
        shape = word = "\n"
    elif token[0].isdigit():
        shape = word = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", token[:12]))
    elif token.isalpha():
        shape, word = ("Aa" if token[1:].islower() else "A") if token[0].isupper() else "a", token.lower()
    else:
        shape = word = token
    return [crc32(x.encode()) % BUCKETS for x in (f"w{word}", f"s{shape}", f"e{shape}{word[-2:]}")]


@dataclass
class Tokens:
    """The tokens of some texts, one after another."""

    forms: np.ndarray  # token x form
    starts: np.ndarray
    stops: np.ndarray
    text: np.ndarray  # number of each token's text
    lines: list[tuple[int, int]]  # first token and number of tokens


def read(texts: list[str]) -> Tokens:
    known: dict[str, list[int]] = {}
    blank = [crc32(b"edge") % BUCKETS] * FORMS
    found, starts, stops, owner, lines = [], [], [], [], []
    for i, text in enumerate(texts):
        begun = len(found)
        for m in TOKEN.finditer(text):
            token = m[0]
            if token not in known:
                known[token] = forms(token)
            if token[0] == "\n":
                lines.append((begun, len(found) - begun))
                begun = len(found) + 1
            found.append(known[token])
            starts.append(m.start())
            stops.append(m.end())
            owner.append(i)
        lines.append((begun, len(found) - begun))
        # Texts are set apart, so that none is another's neighbour.
        for _ in range(NEIGHBOURS[-1]):
            found.append(blank)
            starts.append(-1)
            stops.append(-1)
            owner.append(i)
    arrays = (np.array(x, np.int64) for x in (starts, stops, owner))
    own = np.array(found, np.int64).reshape(-1, FORMS)
    # The shapes of two neighbours together are a form as well.
    pairs = (own[:, 1] * 8191 + np.roll(own[:, 1], -1)) % BUCKETS
    return Tokens(np.c_[own, pairs], *arrays, sorted(x for x in lines if x[1]))


@dataclass
class Model:
    """Weights of each neighbour's forms, and of each tag after another."""

    near: np.ndarray  # neighbour x bucket x tag
    follows: np.ndarray  # tag before (last: none) x tag

    @classmethod
    def new(cls) -> Model:
        return cls(np.zeros((len(NEIGHBOURS), BUCKETS, TAGS)), np.zeros((TAGS + 1, TAGS)))

    def scores(self, tokens: Tokens) -> np.ndarray:
        n = len(tokens.forms)
        out = np.zeros((n, TAGS))
        for k, step in enumerate(NEIGHBOURS):
            out += self.near[k][tokens.forms[np.clip(np.arange(n) + step, 0, n - 1)]].sum(1)
        return out

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The best tags of all tokens, line by line; many lines are worked on at once."""
        scores, out = self.scores(tokens), np.zeros(len(tokens.forms), np.int64)
        follows = self.follows + FORBIDDEN
        lines = sorted(tokens.lines, key=lambda x: x[1])
        while lines:
            # Lines of about one length together: the longest is the last of the stack.
            size = lines[-1][1]
            count = max(1, CELLS_AT_ONCE // size)
            stack, lines = lines[-count:], lines[:-count]
            first, length = np.array(stack).T
            best = follows[TAGS] + scores[first]
            came = np.zeros((size, len(stack), TAGS), np.int64)
            for t in range(1, size):
                ways = best[:, :, None] + follows[None, :TAGS]
                came[t] = ways.argmax(1)
                going = (length > t)[:, None]
                best = np.where(going, ways.max(1) + scores[np.minimum(first + t, len(scores) - 1)], best)
            tag = best.argmax(1)
            for t in range(size - 1, -1, -1):
                there = length > t
                out[first[there] + t] = tag[there]
                tag = np.where(there, came[t][np.arange(len(stack)), tag], tag)
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row."""
        data = io.BytesIO()
        np.savez_compressed(data, near=self.near.astype(np.float32), follows=self.follows)
        spark.createDataFrame([(bytearray(data.getvalue()),)], "model binary").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        with np.load(io.BytesIO(bytes(spark.read.parquet(path).first()["model"]))) as held:
            return cls(held["near"], held["follows"])


def _forbidden() -> np.ndarray:
    """A mention's later tokens follow only its own tokens."""
    out = np.zeros((TAGS + 1, TAGS))
    for inner in range(2, TAGS, 2):
        out[:, inner] = NEVER
        out[[inner - 1, inner], inner] = 0
    return out


FORBIDDEN = _forbidden()


def _marked(tokens: Tokens, texts: list[str], mentions: list[list[tuple[str, str]]]) -> np.ndarray:
    """Tags of all tokens inside any occurrence of a text's mentions."""
    out = np.zeros(len(tokens.forms), np.int64)
    edges = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
    for i, (text, known) in enumerate(zip(texts, mentions, strict=True)):
        own = slice(edges[i], edges[i + 1])
        for label, mention in sorted(known, key=lambda x: len(x[1])):
            tag = 1 + 2 * LABELS.index(label)
            for m in re.finditer(re.escape(mention), text) if mention.strip() else ():
                inside = np.flatnonzero((tokens.starts[own] >= m.start()) & (tokens.stops[own] <= m.end()))
                if len(inside):
                    out[edges[i] + inside] = tag + 1
                    out[edges[i] + inside[0]] = tag
    return out


def learn(texts: list[str], mentions: list[list[tuple[str, str]]], rounds: int = ROUNDS) -> Model:
    """A model of the ``(label, text)`` mentions in each text."""
    # The mean of all steps' weights is the last weights less those changes that came late.
    model, late, step = Model.new(), Model.new(), 0
    batches = []
    for at in range(0, len(texts), FILES_A_STEP):
        some = slice(at, at + FILES_A_STEP)
        tokens = read(texts[some])
        first = np.zeros(len(tokens.forms), bool)
        first[[a for a, _ in tokens.lines]] = True
        batches.append((tokens, first, _marked(tokens, texts[some], mentions[some])))
    for _ in range(rounds):
        for tokens, first, want in batches:
            got = model.tags(tokens)
            wrong = np.flatnonzero(got != want)
            for tags, by in ((want, 1), (got, -1)) if len(wrong) else ():
                before = np.where(first, TAGS, np.r_[0, tags[:-1]])
                for weights, change in ((model, by), (late, by * step)):
                    for k, away in enumerate(NEIGHBOURS):
                        near = tokens.forms[np.clip(wrong + away, 0, len(want) - 1)]
                        np.add.at(weights.near[k], (near, tags[wrong][:, None]), change)
                    np.add.at(weights.follows, (before, tags), change)
            step += 1
    return Model(model.near - late.near / max(step, 1), model.follows - late.follows / max(step, 1))


def find(model: Model, texts: list[str]) -> list[list[tuple[int, str, str]]]:
    """``start, label, text`` of every mention in each text."""
    tokens = read(texts)
    tags = model.tags(tokens)
    out: list[list[tuple[int, str, str]]] = [[] for _ in texts]
    at = np.flatnonzero(tags)
    # A mention begins at a first token and takes in all that follow it.
    number = np.cumsum(tags[at] % 2)
    for _, run in groupby(zip(at.tolist(), number.tolist(), strict=True), key=lambda x: x[1]):
        run = [i for i, _ in run]
        i, start, stop = tokens.text[run[0]], int(tokens.starts[run[0]]), int(tokens.stops[run[-1]])
        out[i].append((start, LABELS[(tags[run[0]] - 1) // 2], texts[i][start:stop]))
    return out


def train(docs: DataFrame, spans: DataFrame, key: str = "file_id", sample_files: int = SAMPLE_FILES) -> Model:
    """A model learned from at most about ``sample_files`` of the documents that have spans.

    All spans of a document are taken to be known: what they leave out counts as no mention.
    """
    known = spans.groupBy(key).agg(
        F.collect_set(F.when(F.col("label").isin(*LABELS), F.struct("label", "text"))).alias("mentions")
    )
    share = min(1.0, sample_files / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 53)) < int((1 << 53) * share))
    rows = docs.select(key, F.col("text").alias("body")).join(chosen, key).orderBy(key).collect()
    return learn([r["body"] for r in rows], [sorted((m["label"], m["text"]) for m in r["mentions"]) for r in rows])


def mentions(docs: DataFrame, model: Model, key: str = "file_id") -> DataFrame:
    """``key, start, label, text``: every mention that the model finds in ``docs``.

    ``start`` is a 0-based character position.  Mentions do not overlap and do not
    cross line ends.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), FILES_AT_ONCE):
                some = rows[at : at + FILES_AT_ONCE]
                found = find(shared.value, some["text"].fillna("").tolist())
                yield pd.DataFrame(
                    [(k, *m) for k, own in zip(some[key], found, strict=True) for m in own],
                    columns=[key, "start", "label", "text"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(search, f"{key} {kind}, start int, label string, text string")
