"""Main text of web pages, by a recurrent labeller of blocks.

A page is read as a sequence of blocks, the stretches of text between
block-level tags.  Each block is described by its tag path, with the words of
class and id attributes, by hashed words and by a few measures.  A
bidirectional LSTM reads the whole sequence and says of every block whether it
belongs to the article; what a block is often shows only from those around it.

The labeller is trained on layouts put together from a bounded sample of block
texts: the parts of a page, wrapped in elements named the way sites name them.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.sampling import drawn
from orderlens.sources.tables import load_table

ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'">])*"""
# A head ends where something follows that cannot stand in one, with or without a closing tag.
HEAD = (
    r"<head\b[^>]*>(?:\s+|<!--.*?(?:-->|\Z)|</?(?:meta|link|base)\b[^>]*>|"
    + "|".join(rf"<{t}\b[^>]*>.*?(?:</{t}\s*>|\Z)" for t in ("title", "script", "style", "noscript", "template"))
    + ")*+"
)
MARKUP = re.compile(
    rf"{HEAD}|<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}/>"
    r"|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>{ATTRIBUTES})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Opening one of these ends an open one of the same kind.
SELF_ENDING = frozenset("p li dt dd option tr td th".split())

PATH_BUCKETS, WORD_BUCKETS, MEASURES = 256, 32, 5
WIDTH = PATH_BUCKETS + WORD_BUCKETS + MEASURES
HIDDEN = 12
PAGES_AT_ONCE = 256
# Blocks that are held at once, filled-up ones included; a longer page is read alone.
BLOCKS_AT_ONCE = 16_384
SAMPLE_PAGES, TRAINING_PAGES, STEPS = 100, 1000, 480

# How sites name the parts of a page.
ARTICLE = (
    "article", "main", "main|article", 'div class="content"', 'div class="post"', 'div id="main"|article',
    'div class="entry-content"', 'section class="article-body"', 'div class="story"|div class="text"', 'div role="main"',
)
OTHER = (
    "nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="ads banner"', 'div class="sidebar"',
    'div class="menu"', 'ul class="nav"', 'div id="footer"', 'div id="header"', 'div class="cookie-notice"',
    'div class="notice"', 'div class="comments"', 'section id="comments"|article', 'div class="comment"',
    'div class="related"', 'div class="share social"', 'div class="newsletter subscribe"', 'div class="promo"',
    'div class="breadcrumbs"', 'div class="login"|form', 'div class="popup"', 'section class="comments"', "menu", "dialog",
    'div class="advert"', 'div class="sponsored"', 'div class="widget"', 'div class="consent"', "header|nav", "footer|nav",
)

Block = tuple[str, tuple[str, ...], int]
Weights = dict[str, np.ndarray]


@lru_cache(100_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    words = [w for m in NAMED.finditer(attributes) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())]
    return (f"<{tag}>", *(w for w in words if w))


def blocks(page: str | None) -> list[Block]:
    """``(text, names on the tag path, characters inside links)`` of every block."""
    page = page or ""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            out.append((text, tuple(n for _, names in stack for n in names), linked))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if m["tag"] is None:
            continue
        tag, closing = m["tag"].lower(), bool(m["closing"])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end()
        if closing:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag in SELF_ENDING and stack and stack[-1][0] == tag:
                stack.pop()
            stack.append((tag, _names(tag, m["attributes"])))
    parts.append(page[at:])
    end()
    return out


@lru_cache(200_000)
def _bucket(name: str, buckets: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % buckets


# Names that made layouts can teach; others would only add noise, the more the deeper a page is.
KNOWN = frozenset("<body> <p> <div> <li> <h1> <h2> <h3> <blockquote> <pre> <td> page wrapper container".split()).union(
    *(_names(*tag.partition(" ")[::2]) for names in ARTICLE + OTHER for tag in names.split("|"))
)


def vectors(found: list[Block]) -> np.ndarray:
    """One row for each block."""
    x = np.zeros((len(found), WIDTH), np.float32)
    for i, (text, path, linked) in enumerate(found):
        for name in KNOWN.intersection(path):
            x[i, _bucket(name, PATH_BUCKETS)] = 1
        # A long block weighs as much as one of twelve words.
        words = text.lower().split()
        found_in = np.bincount([_bucket(w, WORD_BUCKETS) for w in words], minlength=WORD_BUCKETS)
        x[i, PATH_BUCKETS:-MEASURES] = found_in * (0.1 * min(1, 12 / len(words)))
        n = len(text)
        x[i, -MEASURES:] = min(n, 1000) / 1000, min(linked / n, 1), n < 40, text[-1] in ".!?", 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(seed: int = 0) -> Weights:
    """Small random weights of both directions and the output."""
    rng = np.random.default_rng(seed)
    shapes = {"wf": (WIDTH, 4 * HIDDEN), "wb": (WIDTH, 4 * HIDDEN), "uf": (HIDDEN, 4 * HIDDEN), "ub": (HIDDEN, 4 * HIDDEN)}
    out = {k: rng.normal(0, 0.15, s).astype(np.float32) for k, s in shapes.items()}
    return out | {"v": rng.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32)}


def _read(gates: np.ndarray, u: np.ndarray, mask: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """States of one direction, and for learning what led to them.

    ``gates``: time, page, 4 * HIDDEN; masked steps keep the state.
    """
    h = c = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states, trace = np.empty((*gates.shape[:2], HIDDEN), np.float32), []
    for t in range(len(gates)):
        z = gates[t] + h @ u
        s = _sigmoid(z[:, : 3 * HIDDEN])
        i, f, o = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :]
        g = np.tanh(z[:, 3 * HIDDEN :])
        m = mask[t][:, None]
        cell = f * c + i * g
        squashed = np.tanh(cell)
        if learning:
            trace.append((i, f, o, g, c, h, squashed, m))
        c, h = m * cell + (1 - m) * c, m * o * squashed + (1 - m) * h
        states[t] = h
    return states, trace


def _read_back(d_states: np.ndarray, u: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' inputs and of ``u``."""
    d_gates, d_u = np.empty((*d_states.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh = dc = np.zeros(d_states.shape[1:], np.float32)
    for t in range(len(trace) - 1, -1, -1):
        i, f, o, g, c, h, squashed, m = trace[t]
        dh = dh + d_states[t]
        out, cell = dh * m, dc * m
        cell = cell + out * o * (1 - squashed**2)
        dz = np.hstack(
            [cell * g * i * (1 - i), cell * c * f * (1 - f), out * squashed * o * (1 - o), cell * i * (1 - g**2)]
        )
        d_gates[t] = dz
        d_u += h.T @ dz
        dh, dc = dh * (1 - m) + dz @ u.T, dc * (1 - m) + cell * f
    return d_gates, d_u


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, filled up to the longest, and which steps are real."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), WIDTH), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, rows in enumerate(pages):
        x[: len(rows), k], mask[: len(rows), k] = rows, 1
    return x, mask


def _both(
    weights: Weights, x: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, seen = _read(x @ weights["wf"], weights["uf"], mask, learning)
    back, seen_back = _read((x @ weights["wb"])[::-1], weights["ub"], mask[::-1], learning)
    states = np.concatenate([ahead, back[::-1], np.ones((*mask.shape, 1), np.float32)], 2)
    return _sigmoid(states @ weights["v"]), states, seen, seen_back


def label(weights: Weights, pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, whether each block belongs to the article."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    while order:
        # From the longest page down, as many as fit beside it.
        fit = min(PAGES_AT_ONCE, max(1, BLOCKS_AT_ONCE // len(pages[order[-1]])))
        chosen, order = order[-fit:], order[:-fit]
        chances = _both(weights, *_stack([pages[i] for i in chosen]))[0]
        for k, i in enumerate(chosen):
            out[i] = chances[: len(pages[i]), k] > 0.5
    return out


def layout(rng: random.Random, texts: list[str]) -> tuple[str, list[int]]:
    """A page put together from block texts, and the label of each of its blocks."""
    page, labels = ["<body>"], []

    def wrapped(names: str, inner: list[str]) -> None:
        # Wrappers without a meaning stand in all parts of a page.
        tags = names.split("|") + ["div"] * rng.choice([0, 0, 1, 3])
        page.extend(f"<{t}>" for t in tags)
        page.extend(inner)
        page.extend(f"</{t.split()[0]}>" for t in reversed(tags))

    def text(most: int) -> str:
        return html.escape(rng.choice(texts)[: rng.randrange(3, most)].strip() or "x")

    def other() -> None:
        n = rng.choice([1, 1, 1, 2, 4, 8])
        kind = rng.random()
        if kind < 0.4:
            inner = [f'<li><a href="/x">{text(25)}</a></li>' for _ in range(n)]
        else:
            tag = rng.choice(["p", "div", "h3", "li"])
            inner = [f"<{tag}>{text(400)}</{tag}>" for _ in range(n)] if kind < 0.8 else [text(300)]
        labels.extend([0] * len(inner))
        wrapped(rng.choice(OTHER), inner)

    def part(names: str) -> None:
        """The article, which may hold foreign parts."""
        tags = names.split("|") + ["div"] * rng.choice([0, 0, 1, 3])
        page.extend(f"<{t}>" for t in tags)
        for k in range(rng.choice([1, 2, 3, 5, 9, 16])):
            if rng.random() < 0.06:
                other()
            tag = "h1" if k == 0 and rng.random() < 0.7 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            page.append(f"<{tag}>{text(1500)}</{tag}>")
            labels.append(1)
        page.extend(f"</{t.split()[0]}>" for t in reversed(tags))

    if rng.random() < 0.3:
        page.append('<div class="page wrapper container">')
    for _ in range(rng.randrange(5)):
        other()
    part(rng.choice(ARTICLE))
    for _ in range(rng.randrange(4)):
        other()
    return "".join(page), labels


def train(texts: list[str], seed: int = 0, steps: int = STEPS) -> Weights:
    """Weights learned from made layouts, by back-propagation through time with Adam."""
    rng = random.Random(seed)
    made = [layout(rng, texts) for _ in range(TRAINING_PAGES)]
    pages = [(vectors(blocks(page)), np.array(labels, np.float32)) for page, labels in made]
    pages = sorted((p for p in pages if len(p[0]) == len(p[1])), key=lambda p: len(p[1]))
    weights = new_weights(seed)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        at = rng.randrange(max(1, len(pages) - 32))
        chosen = pages[at : at + 32]
        x, mask = _stack([p for p, _ in chosen])
        want = np.zeros_like(mask)
        for k, (_, labels) in enumerate(chosen):
            want[: len(labels), k] = labels
        chances, states, seen, seen_back = _both(weights, x, mask, learning=True)
        miss = (chances - want) * mask / mask.sum()
        d_states = miss[:, :, None] * weights["v"]
        gates, uf = _read_back(d_states[:, :, :HIDDEN], weights["uf"], seen)
        gates_back, ub = _read_back(d_states[::-1, :, HIDDEN:-1], weights["ub"], seen_back)
        flat = x.reshape(-1, WIDTH).T
        slopes = {
            "wf": flat @ gates.reshape(-1, 4 * HIDDEN), "wb": flat @ gates_back[::-1].reshape(-1, 4 * HIDDEN),
            "uf": uf, "ub": ub, "v": np.einsum("tp,tph->h", miss, states),
        }
        for k, slope in slopes.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            pace = 0.03 * min(1.0, 2 - 2 * step / steps)
            weights[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def sample_texts(pages: DataFrame, html_col: str = "html") -> list[str]:
    """Block texts of about ``SAMPLE_PAGES`` different pages, the same at every run."""
    there = pages.select(F.col(html_col).alias("page")).filter("page is not null")
    chosen = there.filter(drawn("page", SAMPLE_PAGES / max(there.count(), 1))).distinct()
    texts = [text for page in sorted(r["page"] for r in chosen.collect()) for text, _, _ in blocks(page)]
    return texts or ["A page without text."]


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows with ``text``: their article blocks in page order, joined by a space.

    NULL and empty pages, and pages without an article, have an empty text.
    """
    weights = train(sample_texts(pages, html_col))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out, found, held = [], [], 0
            for i, page in enumerate(batch, 1):
                found.append(blocks(page))
                held += len(found[-1])
                if i < len(batch) and len(found) < PAGES_AT_ONCE and held < BLOCKS_AT_ONCE:
                    continue
                kept = label(weights, [vectors(b) for b in found])
                out += [" ".join(b[0] for b, k in zip(f, keep, strict=True) if k) for f, keep in zip(found, kept, strict=True)]
                found, held = [], 0
            yield pd.Series(out, dtype=object)

    return pages.withColumn("text", extract(F.col(html_col)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages`` and its length."""
    found = main_text(load_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
