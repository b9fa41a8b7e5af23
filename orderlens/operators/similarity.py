"""Duplicate detection: TF-IDF weighting and an exact cosine similarity join.

The corpus is one text per document source.  Terms are maximal runs of two
or more Unicode letters, digits or underscores in the lower-cased text,
minus English stop words; ``idf = ln((1 + N) / (1 + df)) + 1`` and each
document's ``tf * idf`` vector is scaled to unit length, so the cosine of
two documents is the sum over shared terms of the product of their weights.

All stages are relational: term counts are computed where each document's
row already lives (no shuffle), document frequencies are a grouped count,
and the weights join back on term.

The all-pairs join uses prefix filtering, which loses no pair:

1. Terms are ordered globally by ``(df, term)``, rarest first.
2. The *prefix* of a document is its terms from which on the vector's norm
   is still ``t`` or more.
3. If two documents reach cosine ``t``, their first shared term lies in both
   prefixes (Cauchy-Schwarz on the suffixes), so self-joining prefixes on
   term finds every such pair.
4. Each prefix term brings its document's whole vector along.  Documents that meet
   under a term are scored there, as products of small matrices, and only pairs that
   reach ``t`` move on, to be scored exactly.  So what is moved and stored grows with
   the documents and their near pairs, not with all pairs that share a term.

The list of documents under a frequent term is dealt into blocks, and each pair of
blocks is scored on its own, so no task holds a whole list.

Long documents have hundreds of prefix terms, and a vector sent along with each would
grow with the square of a document's length.  They are compared apart, block by block,
with one another and with the few short documents that could be near one of them.

Identical term vectors are collapsed before the join: each group of
sources with the same ``(term, tf)`` multiset is represented by its
smallest source, the join runs over representatives only, and pairs are
expanded afterwards.  A text copied under thousands of names therefore adds
no posting-list work; only the output, which must list those pairs, grows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.extract import po_number
from orderlens.functions.stopwords import ENGLISH_STOP_WORDS
from orderlens.operators.components import connected_components

# Terms: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Slack on every bound and on the threshold, so that rounding in the last
# bits of a weight can never drop a pair that reaches the threshold.
EPSILON = 1e-9

# Slack for scores from rounded weights, which only decide what is scored exactly.
ROUNDING = 1e-5

# Documents of one block under a frequent term, and terms of the rows scored at once.
BLOCK_DOCS = 4000
TILE_TERMS = 32_000

# A document is long if it shares more terms than this with others; long ones meet in smaller blocks.
LONG_TERMS = 256
LONG_BLOCK_DOCS = 1000

# Classes that terms fall into by hash, where one weight stands for all terms of a class.
TERM_CLASSES = 1 << 14

# Texts that leave a task at once, and tasks that put texts beside sorted pairs.
CHARS_AT_ONCE = 1 << 24
REPORT_PARTS = 32

# Blocks of texts for pairs in tiles: how many at least, and their size where there are more.
# Documents that take turns in a tile hold TURN_BYTES together, within reach of Zstandard's window.
TEXT_BLOCKS = 8
BLOCK_BYTES = 1 << 28
TURN_BYTES = 1 << 20

# Similarity bands: lower bounds (strict) and labels, highest first.
BANDS: tuple[tuple[float, str], ...] = (
    (0.8, "Very high text similarity"),
    (0.7, "High text similarity"),
    (0.6, "Moderate text similarity"),
    (0.5, "Low text similarity"),
)
LOWEST_BAND = "Very low similarity"


# --- corpus and weights ---------------------------------------------------


def distinct_documents(orders: DataFrame, key: str = "file_id") -> DataFrame:
    """One text per source among orders that have at least one item.

    The text is that of the source's file with the smallest ``key`` (the
    same as the first order line by ``(key, line_pos)``).  Orders without
    items are not part of the corpus.  Columns: ``po_source, raw_text``.
    """
    with_items = orders.filter(F.size("line_items") > 0)
    return with_items.groupBy(F.col("source").alias("po_source")).agg(
        F.min_by("raw_text", key).alias("raw_text")
    )


def tokens(text: Column) -> Column:
    """Lower-cased terms of a text, in order, repeats kept; NULL is empty."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def term_counts(
    corpus: DataFrame,
    doc: str = "po_source",
    text: str = "raw_text",
    stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """``doc, term, tf`` for every term a document of ``corpus`` contains.

    Each row is one document.  Its terms are sorted and counted within the row, so a
    task never holds the terms of more than one document, and nothing is shuffled.
    """
    words = tokens(F.col(text))
    if stop_words:
        words = F.filter(words, lambda w: ~w.isin(list(stop_words)))
    ordered = corpus.select(F.col(doc), F.array_sort(words).alias("words"))

    def first_at(word: Column, at: Column) -> Column:
        new = (at == 0) | (word != F.get("words", at - 1))
        return F.when(new, F.struct(word.alias("term"), at.alias("at")))

    firsts = ordered.select(doc, F.size("words").alias("n"), F.array_compact(F.transform("words", first_at)).alias("firsts"))

    def counted(first: Column, k: Column) -> Column:
        end = F.coalesce(F.get("firsts", k + 1)["at"], F.col("n"))
        return F.struct(first["term"].alias("term"), (end - first["at"]).cast("bigint").alias("tf"))

    return firsts.select(doc, F.inline(F.transform("firsts", counted)))


def term_idf(counts: DataFrame, corpus: DataFrame) -> DataFrame:
    """``term, df, idf`` with ``idf = ln((1 + N) / (1 + df)) + 1``.

    ``N`` is the number of corpus rows, documents without terms included;
    it enters the plan as a scalar subquery, not as a join.
    """
    n_docs = corpus.select(F.count("*")).scalar()
    return counts.groupBy("term").agg(F.count("*").alias("df")).select(
        "term",
        "df",
        (F.ln((F.lit(1) + n_docs) / (F.col("df") + F.lit(1))) + F.lit(1.0)).alias("idf"),
    )


def tfidf_weights(counts: DataFrame, idf: DataFrame, doc: str = "po_source") -> DataFrame:
    """``doc, term, weight, df``: unit-length TF-IDF vectors, one row per term.

    ``df`` is kept for the global term order of the similarity join.
    """
    raw = counts.join(idf, "term").select(
        doc, "term", "df", (F.col("tf") * F.col("idf")).alias("w")
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(doc)))
    return raw.select(doc, "term", (F.col("w") / norm).alias("weight"), "df")


def corpus_weights(orders: DataFrame, key: str = "file_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The corpus, its term counts and its weights, built once."""
    corpus = distinct_documents(orders, key)
    counts = term_counts(corpus)
    weights = tfidf_weights(counts, term_idf(counts, corpus))
    return corpus, counts, weights


# --- scoring ---------------------------------------------------------------


def _clamp(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))


def shared_cosine(pairs: DataFrame, weights: DataFrame, doc: str = "po_source") -> DataFrame:
    """Exact cosine of those pairs ``source1, source2`` that share a term.

    Each pair meets the first document's terms, then the second document's
    weight for the same term through an equi-join on ``(source2, term)``.
    """
    w1 = weights.select(
        F.col(doc).alias("source1"), "term", F.col("weight").alias("w1")
    )
    w2 = weights.select(
        F.col(doc).alias("source2"), "term", F.col("weight").alias("w2")
    )
    return (
        pairs.select("source1", "source2")
        .join(w1, "source1")
        .join(w2, ["source2", "term"])
        .groupBy("source1", "source2")
        .agg(_clamp(F.sum(F.col("w1") * F.col("w2"))).alias("text_similarity"))
    )


def score_pairs(pairs: DataFrame, weights: DataFrame, doc: str = "po_source") -> DataFrame:
    """Exact cosine of all given pairs; those without a shared term score 0."""
    found = shared_cosine(pairs, weights, doc)
    return pairs.select("source1", "source2").join(found, ["source1", "source2"], "left").select(
        "source1", "source2", F.coalesce("text_similarity", F.lit(0.0)).alias("text_similarity")
    )


def same_number_documents(corpus: DataFrame, doc: str = "po_source") -> DataFrame:
    """Documents whose PO number another document of the corpus has too."""
    number = po_number(F.col(doc))
    shared = corpus.groupBy(number.alias("number")).count().filter((F.col("count") > 1) & F.col("number").isNotNull())
    return corpus.join(shared, number == F.col("number"), "left_semi")


def same_number_pairs(corpus: DataFrame, doc: str = "po_source") -> DataFrame:
    """Unordered pairs of corpus sources whose file names carry the same PO number."""
    numbered = corpus.select(F.col(doc), po_number(F.col(doc)).alias("po_number")).filter(
        F.col("po_number").isNotNull()
    )
    a = numbered.select(F.col(doc).alias("source1"), "po_number")
    b = numbered.select(F.col(doc).alias("source2"), "po_number")
    return a.join(b, "po_number").filter(F.col("source1") < F.col("source2")).drop("po_number")


def pair_cosine(corpus: DataFrame, weights: DataFrame) -> DataFrame:
    """Cosine of every same-PO-number pair of corpus documents."""
    return score_pairs(same_number_pairs(corpus), weights)


def band(score: Column) -> Column:
    """Similarity label of a score rounded to 9 decimals; bounds are strict."""
    s = F.round(score, 9)
    label = F.lit(LOWEST_BAND)
    for bound, name in reversed(BANDS):
        label = F.when(s > F.lit(bound), F.lit(name)).otherwise(label)
    return label


def similarity_bands(scored: DataFrame) -> DataFrame:
    """Add ``similarity_type`` to scored pairs."""
    return scored.withColumn("similarity_type", band(F.col("text_similarity")))


# --- exact all-pairs join -------------------------------------------------


def vector_groups(counts: DataFrame, doc: str = "po_source") -> DataFrame:
    """``doc, rep, copies``: sources grouped by identical term-count vectors.

    ``rep`` is the smallest source of the group and ``copies`` its size.
    The vector is fingerprinted per document (where its rows already are),
    so only one short digest per document is shuffled.
    """
    entry = F.concat(F.col("term"), F.lit("\u0001"), F.col("tf").cast("string"))
    digests = counts.groupBy(doc).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(entry)), "\u0002"), 256).alias("digest")
    )
    # A grouped aggregate (combined map-side) rather than a window, so a
    # text copied under a large share of all names is never one task's rows.
    per_digest = digests.groupBy("digest").agg(
        F.min(doc).alias("rep"), F.count("*").alias("copies")
    )
    return digests.join(per_digest, "digest").select(doc, "rep", "copies")


def vectors(weights: DataFrame, doc: str = "po_source", exact: bool = False) -> DataFrame:
    """``doc, ids, values``: each document's weights in one row, terms as hashes.

    Hashes and weights take 4 bytes each, or 8 if ``exact``, so that scores need no second look.
    """
    if exact:
        entry = F.struct(F.xxhash64("term").alias("id"), F.col("weight").alias("value"))
    else:
        entry = F.struct(F.hash("term").alias("id"), F.col("weight").cast("float").alias("value"))
    whole = weights.groupBy(doc).agg(F.collect_list(entry).alias("v"))
    return whole.select(doc, F.col("v.id").alias("ids"), F.col("v.value").alias("values"))


def prefix_postings(weights: DataFrame, t: float, doc: str = "po_source") -> DataFrame:
    """``doc, term, ids, values``: prefix terms of each document, each with its whole vector.

    Terms are ordered rarest first by ``(df, term)``.  Terms of one document only
    are left out, since no pair shares them.
    """
    onwards = Window.partitionBy(doc).orderBy(F.col("df").desc(), F.col("term").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(onwards))
    prefixes = weights.select(doc, "term", "df", norm.alias("norm")).filter(
        (F.col("norm") >= F.lit(t - EPSILON)) & (F.col("df") > 1)
    )
    return prefixes.select(doc, "term").join(vectors(weights, doc), doc)


def _near(ids: list[np.ndarray], values: list[np.ndarray], n: int, least: float) -> tuple[np.ndarray, ...]:
    """Rows ``i, j`` and score of vectors that reach ``least``.

    Each of the first ``n`` rows meets each later row, or one another if there are no later ones.
    """
    _, column, counts = np.unique(np.concatenate(ids), return_inverse=True, return_counts=True)
    shared = counts > 1
    hit = shared[column]
    row = np.repeat(np.arange(len(ids)), [len(x) for x in ids])[hit]
    matrix = np.zeros((len(ids), int(shared.sum())), values[0].dtype)
    # Terms whose hashes collide add up, so a score is never too low.
    np.add.at(matrix, (row, (np.cumsum(shared) - 1)[column[hit]]), np.concatenate(values)[hit])
    later = n if n < len(ids) else 0
    score = matrix[:n] @ matrix[later:].T
    i, j = np.nonzero(score >= least)
    return i, j + later, score[i, j]


def _tiles(ids: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers in runs of about ``TILE_TERMS`` terms at most, or of one row."""
    runs = np.cumsum([len(x) for x in ids[rows]]) // TILE_TERMS
    return np.split(rows, np.flatnonzero(np.diff(runs)) + 1)


def _near_names(rows: pd.DataFrame, starts: np.ndarray, least: float) -> pd.DataFrame:
    """``source1, source2, most`` of near rows between each start and the next."""
    names, ids, values = (rows[c].to_numpy() for c in ("source", "ids", "values"))
    first = (rows["own"] == rows["low"]).to_numpy()
    found = [(names[:0], names[:0], np.zeros(0))]
    for start, end in zip(starts, starts[1:], strict=False):
        if end - start < 2:
            continue
        here = np.arange(start, end)
        one, two = here[first[start:end]], here[~first[start:end]]
        within = len(two) == 0
        ones = _tiles(ids, one)
        twos = ones if within else _tiles(ids, two)
        for at, tile in enumerate(ones):
            for other in twos[at:] if within else twos:
                both = tile if other is tile else np.concatenate([tile, other])
                i, j, score = _near(list(ids[both]), list(values[both]), len(tile), least)
                keep = i < j
                found.append((names[both[i[keep]]], names[both[j[keep]]], score[keep]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pd.DataFrame(dict(zip(("source1", "source2", "most"), columns, strict=True)))


def joined_postings(prefixes: DataFrame, t: float, doc: str = "po_source", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``source1, source2, most`` for every prefix term that two documents of cosine ``t`` share.

    Documents under one term are scored where they meet, so only pairs that reach
    ``t`` (but for rounding) leave the task.  A term of more than ``block_docs``
    documents has them dealt into blocks, and each two blocks meet on their own.
    """
    sizes = prefixes.groupBy("term").count().filter(F.col("count") > block_docs)
    blocks = F.coalesce(F.ceil(F.col("count") / F.lit(block_docs)), F.lit(1)).cast("int")
    dealt = prefixes.join(F.broadcast(sizes), "term", "left").select(
        F.col(doc).alias("source"), "term", "ids", "values",
        F.pmod(F.xxhash64(doc), blocks).cast("int").alias("own"), blocks.alias("blocks"),
    )
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "term", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "source", "ids", "values",
    )
    where = ("term", "low", "high")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = [rows[c].to_numpy() for c in where]
            starts = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
            starts = np.concatenate([[0], starts])
            # The last group may go on in the next batch.
            held = rows.iloc[starts[-1] :]
            yield _near_names(rows, starts, t - ROUNDING)
        if held is not None:
            yield _near_names(held, np.array([0, len(held)]), t - ROUNDING)

    found = met.repartition(*where).sortWithinPartitions(*where).mapInPandas(
        score, "source1 string, source2 string, most double"
    )
    return found.select(
        F.least("source1", "source2").alias("source1"), F.greatest("source1", "source2").alias("source2"), "most"
    )


def candidate_pairs(joined: DataFrame, t: float) -> DataFrame:
    """Each pair of joined postings once, with its highest score."""
    pairs = joined.groupBy("source1", "source2").agg(F.max("most").alias("most"))
    return pairs.filter(F.col("most") >= F.lit(t - ROUNDING))


def near_pairs(postings: DataFrame, weights: DataFrame, t: float, doc: str = "po_source") -> DataFrame:
    """Pairs that share a posting and reach cosine ``t``, with their exact cosine."""
    # Read twice, and few: kept, so that documents are scored once.
    candidates = candidate_pairs(joined_postings(postings, t, doc), t).select("source1", "source2").persist()
    # Few documents have a near one; only their terms are scored again.
    named = candidates.select(F.explode(F.array("source1", "source2")).alias(doc)).distinct()
    scored = shared_cosine(candidates, weights.join(named, doc, "left_semi"), doc)
    return scored.filter(F.round("text_similarity", 9) >= F.lit(t))


def long_documents(weights: DataFrame, doc: str = "po_source") -> DataFrame:
    """``doc`` of every document that shares more than ``LONG_TERMS`` terms with others."""
    return weights.filter(F.col("df") > 1).groupBy(doc).count().filter(F.col("count") > LONG_TERMS).select(doc)


def near_long_documents(weights: DataFrame, long: DataFrame, t: float, doc: str = "po_source") -> DataFrame:
    """``doc`` of every document that could reach cosine ``t`` with one of ``long``.

    No long document weighs a term more than the largest weight that any of them gives to
    a term of its class, so a document's product with those weights bounds all its scores.
    """
    shared = weights.filter(F.col("df") > 1).select(
        doc, "weight", F.pmod(F.hash("term"), F.lit(TERM_CLASSES)).alias("class")
    )
    most = shared.join(long, doc, "left_semi").groupBy("class").agg(F.max("weight").alias("most"))
    bounds = shared.join(F.broadcast(most), "class").groupBy(doc).agg(F.sum(F.col("weight") * F.col("most")).alias("bound"))
    return bounds.filter(F.col("bound") >= F.lit(t - EPSILON)).select(doc)


def long_pairs(weights: DataFrame, long: DataFrame, t: float, doc: str = "po_source") -> DataFrame:
    """Pairs that reach cosine ``t`` and have a long document, and maybe others; with their cosine."""
    near = near_long_documents(weights, long, t, doc)
    shared = weights.filter(F.col("df") > 1).join(near, doc, "left_semi")
    together = vectors(shared, doc, exact=True).withColumn("term", F.lit(""))
    met = joined_postings(together, t, doc, LONG_BLOCK_DOCS)
    return met.select("source1", "source2", _clamp(F.col("most")).alias("text_similarity")).filter(
        F.round("text_similarity", 9) >= F.lit(t)
    )


def representative_pairs(
    weights: DataFrame, groups: DataFrame, t: float, doc: str = "po_source"
) -> DataFrame:
    """Pairs of distinct representative vectors whose cosine reaches ``t``."""
    reps = groups.filter(F.col(doc) == F.col("rep")).select(doc)
    rep_weights = weights.join(reps, doc, "left_semi")
    long = long_documents(rep_weights, doc).persist()
    short = rep_weights.join(long, doc, "left_anti")
    pairs = near_pairs(prefix_postings(short, t, doc), short, t, doc).unionByName(long_pairs(rep_weights, long, t, doc))
    # Two short documents can meet on both ways.
    return pairs.groupBy("source1", "source2").agg(F.max("text_similarity").alias("text_similarity"))


def _expand(rep_pairs: DataFrame, groups: DataFrame, doc: str = "po_source") -> DataFrame:
    """Turn representative pairs into pairs of every source they stand for."""
    m1 = groups.select(F.col("rep").alias("source1"), F.col(doc).alias("x"))
    m2 = groups.select(F.col("rep").alias("source2"), F.col(doc).alias("y"))
    across = rep_pairs.join(m1, "source1").join(m2, "source2").select(
        F.least("x", "y").alias("source1"),
        F.greatest("x", "y").alias("source2"),
        "text_similarity",
    )
    copies = groups.filter(F.col("copies") > 1)
    within = (
        copies.select("rep", F.col(doc).alias("source1"))
        .join(copies.select("rep", F.col(doc).alias("source2")), "rep")
        .filter(F.col("source1") < F.col("source2"))
        .select("source1", "source2", F.lit(1.0).alias("text_similarity"))
    )
    return across.unionByName(within)


def similarity_join(
    counts: DataFrame, weights: DataFrame, t: float = 0.8, doc: str = "po_source",
) -> DataFrame:
    """Every unordered pair of documents whose cosine, rounded to 9 places, is at least ``t``.

    Exact: the result equals scoring all pairs.
    """
    if not 0.0 < t <= 1.0:
        raise ValueError("threshold must lie in (0, 1]")
    groups = vector_groups(counts, doc).persist()
    rep_pairs = representative_pairs(weights, groups, t, doc)
    return _expand(rep_pairs, groups, doc)


def _texts_beside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs with both texts, given the texts first (rows without ``source2``) and then the pairs."""
    texts: dict[str, str] = {}
    for rows in batches:
        text = rows["source2"].isna()
        texts.update(zip(rows["source1"][text], rows["raw_text"][text], strict=True))
        pairs = rows[~text].drop(columns="raw_text")
        for side in ("1", "2"):
            pairs[f"raw_text{side}"] = [texts[name] for name in pairs[f"source{side}"]]
        chars = (pairs["raw_text1"].str.len() + pairs["raw_text2"].str.len()).cumsum()
        for _, some in pairs.groupby(chars // CHARS_AT_ONCE):
            yield some


def paired_documents(pairs: DataFrame, corpus: DataFrame, doc: str = "po_source") -> DataFrame:
    """The documents of ``corpus`` that are in a pair."""
    named = pairs.select(F.explode(F.array("source1", "source2")).alias(doc)).distinct()
    return corpus.join(named, doc, "left_semi")


def with_texts(
    dealt: DataFrame, corpus: DataFrame, parts: int, order: Sequence[Column | str], doc: str = "po_source"
) -> DataFrame:
    """Pairs with both texts and a band; each stays in its ``part``, sorted there by ``order``.

    A part gets each text once, however many of its pairs hold it.  So what is moved grows
    with the texts, while the rows grow with the square of a group of similar orders.
    """
    named = dealt.select("part", F.explode(F.array("source1", "source2")).alias(doc)).distinct()
    texts = named.join(corpus, doc).select("part", F.col(doc).alias("source1"), "raw_text")
    rows = texts.unionByName(dealt, allowMissingColumns=True).repartitionById(parts, "part")
    ordered = rows.sortWithinPartitions(F.col("source2").isNotNull(), *order)
    return ordered.select("source1", "source2", "text_similarity", "raw_text").mapInPandas(
        _texts_beside,
        "source1 string, raw_text1 string, source2 string, raw_text2 string, text_similarity double",
    ).withColumn("similarity_type", band(F.col("text_similarity")))


def duplicate_report(pairs: DataFrame, corpus: DataFrame, doc: str = "po_source") -> DataFrame:
    """Matching pairs with both texts and a band, highest score first; ties sort by both names.

    Only names and scores are sorted over all parts.  They are checkpointed, since
    their parts must not change once texts are sent there.
    """
    order = (F.round("text_similarity", 9).desc(), "source1", "source2")
    dealt = pairs.repartitionByRange(REPORT_PARTS, *order).withColumn("part", F.spark_partition_id())
    return with_texts(dealt.checkpoint(), corpus, REPORT_PARTS, order, doc)


def duplicate_tiles(pairs: DataFrame, corpus: DataFrame, doc: str = "po_source") -> DataFrame:
    """The rows of :func:`duplicate_report` in an order in which they compress well.

    Documents are dealt into blocks, and the pairs of two blocks form a tile.  Within a
    tile few documents take turns, so that a text soon comes again.
    """
    size = paired_documents(pairs, corpus, doc).agg(F.sum(F.octet_length("raw_text"))).first()[0] or 0
    blocks = max(TEXT_BLOCKS, size // BLOCK_BYTES)
    one, two = (F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int") for name in ("source1", "source2"))
    low, high = F.least(one, two), F.greatest(one, two)
    dealt = pairs.withColumn("part", (high * (high + 1) / 2).cast("int") + low)
    turn = F.pmod(F.hash("source2"), F.lit(size // TURN_BYTES + 1))
    return with_texts(dealt, corpus, blocks * (blocks + 1) // 2, (turn, "source1", "source2"), doc)


# --- clusters --------------------------------------------------------------


def duplicate_groups(
    counts: DataFrame, weights: DataFrame, t: float = 0.8, doc: str = "po_source",
) -> DataFrame:
    """``source, group_id, group_size`` for every source with a duplicate.

    Components are found on representative vectors only (a group of exact
    copies is one node), and every source then takes its representative's
    component.  ``group_id`` is the smallest source of the component, since
    each representative is the smallest source of its copies.
    """
    groups = vector_groups(counts, doc).persist()
    rep_pairs = representative_pairs(weights, groups, t, doc)
    comp = connected_components(
        rep_pairs.select(F.col("source1").alias("src"), F.col("source2").alias("dst"))
    ).withColumnRenamed("node", "rep")
    copied_reps = groups.filter(F.col("copies") > 1).select("rep").distinct()
    singles = copied_reps.join(comp, "rep", "left_anti").select("rep", F.col("rep").alias("component"))
    all_comp = comp.unionByName(singles)
    members = groups.join(all_comp, "rep")
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(
        F.col(doc).alias("source"), F.col("component").alias("group_id"), "group_size"
    )


# --- approximate pairs ------------------------------------------------------


def minhash_bands(counts: DataFrame, bands: int = 10, rows: int = 5, doc: str = "po_source") -> DataFrame:
    """``doc, band, bucket``: MinHash band keys of each document's term set.

    ``bands * rows`` seeded 64-bit hashes are each minimised over the
    document's terms in one grouped aggregate; every band's ``rows`` minima
    are hashed into one bucket key.  Equal term sets always share every
    bucket; sets with Jaccard similarity ``J`` share at least one with
    probability ``1 - (1 - J**rows)**bands``.
    """
    mins = counts.groupBy(doc).agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("term"))).alias(f"h{i}") for i in range(bands * rows)]
    )
    keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    return mins.select(doc, F.inline(keys))


def approx_duplicate_pairs(
    counts: DataFrame, weights: DataFrame, t: float = 0.8, bands: int = 10, rows: int = 5,
    doc: str = "po_source",
) -> DataFrame:
    """Near-duplicate pairs found by MinHash banding, scored exactly.

    Candidates are representative vectors sharing a band bucket; each is
    scored on full vectors and kept at cosine ``t`` or more, so every
    reported score is exact and nothing below ``t`` is reported.  Exact
    copies always share their buckets; pairs whose term sets overlap
    little may be missed, which is the price for skipping the posting
    join.
    """
    groups = vector_groups(counts, doc).persist()
    reps = groups.filter(F.col(doc) == F.col("rep")).select(doc)
    rep_counts = counts.join(reps, doc, "left_semi")
    keys = minhash_bands(rep_counts, bands, rows, doc)
    rep_weights = weights.join(reps, doc, "left_semi")
    postings = keys.select(doc, F.concat_ws(":", "band", "bucket").alias("term")).join(vectors(rep_weights, doc), doc)
    scored = near_pairs(postings, rep_weights, t, doc)
    return _expand(scored, groups, doc)


# --- order facts behind similar texts ------------------------------------------

FACTORS = ("same_po_number", "same_customer", "same_delivery_date", "same_items")


def item_content() -> Column:
    """A digest of the codes and quantities of an order, whatever their order and names."""
    items = F.transform("line_items", lambda i: F.struct(i["item_code"], i["quantity"]))
    return F.md5(F.to_json(F.array_sort(items), {"ignoreNullFields": "false"}))


def paired_orders(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with items whose ``source`` is in a pair; no others need be read."""
    named = pairs.select(F.explode(F.array("source1", "source2")).alias("source")).distinct()
    return orders.join(named, "source", "left_semi").filter(F.size("line_items") > 0)


def multi_factor_duplicates(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """Similar pairs with four flags that tell a repeated order from one in the same wording.

    Each name stands for its order of the smallest ``file_id`` that has items.
    PO numbers compare without leading zeros, items by code and quantity in any
    order.  A missing value, an ``Unknown`` or an empty customer agrees with
    nothing.  ``factors`` counts the flags that hold.

    An order's items join its pairs as a digest: a long order has many pairs.
    """
    facts = F.struct(
        F.regexp_replace("po_number", "^0+", "").alias("number"),
        F.when(~F.col("customer").isin("Unknown", ""), F.col("customer")).alias("customer"),
        F.col("delivery_date").alias("date"),
        item_content().alias("items"),
    )
    held = paired_orders(pairs, orders).groupBy("source").agg(F.min_by(facts, "file_id").alias("facts"))
    joined = pairs
    for side in ("1", "2"):
        joined = joined.join(held.select(F.col("source").alias(f"source{side}"), F.col("facts").alias(f"f{side}")), f"source{side}")
    same = [
        F.coalesce(F.col(f"f1.{fact}") == F.col(f"f2.{fact}"), F.lit(False)).alias(name)
        for fact, name in zip(("number", "customer", "date", "items"), FACTORS, strict=True)
    ]
    flagged = joined.select("source1", "source2", "text_similarity", *same)
    return flagged.withColumn("factors", sum((F.col(name).cast("int") for name in FACTORS), F.lit(0)))
