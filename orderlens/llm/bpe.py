"""Byte-level BPE by replaying merges over all words of a batch at once.

An index holds, for every merge rank, the positions whose token pair makes
that token.  Merges are applied in rank order wherever they occur; each one
changes only the pairs with its two neighbours, which move to other ranks in
the index.  Words repeat, so each is merged once per task and then looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import load_table

# How byte-level rank files of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 250_000
TEXTS_AT_ONCE = 100
NO_PAIR = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ranks, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_words(words: Iterable[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word.

    A word that is itself a token is that token.  In any other, the pair of
    the lowest rank is merged first and the leftmost of equal ones.
    """
    tokens: list[bytes] = []
    ends: list[int] = []
    for word in words:
        tokens.extend([word] if word in ranks else map(bytes, zip(word)))
        ends.append(len(tokens))
    n = len(tokens)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    start = 0
    for end in ends:
        if end > start:
            after[end - 1], before[start] = n, -1
        start = end
    rank_at = [NO_PAIR] * (n + 1)
    index: dict[int, list[int]] = defaultdict(list)
    for i in range(n):
        if after[i] < n and (rank := ranks.get(tokens[i] + tokens[after[i]])) is not None:
            rank_at[i] = rank
            index[rank].append(i)
    heap = list(index)
    heapify(heap)

    def pair(i: int) -> int:
        """Enter the pair that now starts at ``i``."""
        rank = ranks.get(tokens[i] + tokens[after[i]], NO_PAIR) if after[i] < n else NO_PAIR
        rank_at[i] = rank
        if rank < NO_PAIR:
            if rank not in index:
                heappush(heap, rank)
            index[rank].append(i)
        return rank

    while heap:
        rank = heappop(heap)
        places = sorted(index.pop(rank))
        for k, i in enumerate(places):
            if rank_at[i] != rank:
                continue
            j = after[i]
            tokens[i] += tokens[j]
            tokens[j] = b""
            rank_at[j] = NO_PAIR
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            lowest = pair(i)
            if before[i] >= 0:
                lowest = min(lowest, pair(before[i]))
            if lowest < rank and k + 1 < len(places):
                # The new pair comes first; the rest of this rank waits.
                index[rank].extend(places[k + 1 :])
                heappush(heap, rank)
                break
    out, start = [], 0
    for end in ends:
        out.append([ranks[t] for t in tokens[start:end] if t])
        start = end
    return out


class Encoder:
    """Encodes and decodes texts, remembering the words it has merged."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.find = regex.compile(split).findall
        self.known: dict[str, bytes] = {}
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            words = self.find(text or "")
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            if new := [w for w in set(words) if w not in self.known]:
                merged = merge_words([w.encode() for w in new], self.ranks)
                self.known.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(new, merged, strict=True))
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


# Python workers outlive their tasks, and so do the words they have merged.
_held: list = []


def _encoder(shared: Broadcast) -> Encoder:
    """This worker's encoder for a broadcast vocabulary; an earlier one is let go."""
    if not _held or _held[0] is not shared:
        _held[:] = [shared, Encoder(shared.value)]
    return _held[1]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of every row's text; NULL and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared)
        for texts in batches:
            # Short results leave the worker early, so that it holds few ids.
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                some = encoder.encode(texts.iloc[at : at + TEXTS_AT_ONCE])
                yield pd.Series([x.astype(np.int32) for x in some], dtype=object)

    return docs.select(F.col(id_col), ids(F.col(text_col)).alias("ids"))


def digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids_sha256, decoded_sha256`` of every row's text.

    Encodes, then decodes the ids, and keeps only lengths and digests.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared)
        for texts in batches:
            rows = [
                (len(x), hashlib.sha256(x.tobytes()).hexdigest(), hashlib.sha256(encoder.decode(x)).hexdigest())
                for x in encoder.encode(texts)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digest(F.col(text_col)).alias("d")).select(id_col, "d.*")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return digests(load_table(spark, folder, "documents"), read_ranks(rank_file()))
