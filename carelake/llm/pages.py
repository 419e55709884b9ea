"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks. Each is described by the tags and
class names it lies in and by its words, both hashed, and by its length and share of
links. A bidirectional LSTM reads the sequence both ways, so that the whole page
has a say about every block, and labels each as main text or not.

There are no hand-made labels. The network learns from pages that mark their article
with semantic tags. During training these marks are often hidden, and boilerplate of
known kinds is put between the blocks, so that it learns from the rest as well.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, text_of

#: Tags that start a block of their own, and tags whose content is never text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre
    section select summary table tbody td tfoot th thead title tr ul""".split())
SILENT = frozenset("script style noscript template textarea iframe object svg title head".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = BLOCKS - {"button", "label", "option", "select"}
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: What semantic tags and common class names say about the text inside.
MAIN = frozenset("article main".split())
OTHER = frozenset("""nav aside footer header form ad ads advert banner sidebar menu comment comments cookie notice
    promo related share social newsletter breadcrumb""".split())
#: Names that articles go by without semantic tags.
CONTENT = "content post entry story text body".split()

PATHS, WORDS, HIDDEN = 64, 24, 16
INPUTS = PATHS + WORDS + 3


@dataclass
class Block:
    """A block's text, the names of what it lies in, and its characters within links."""
    text: str
    path: tuple[str, ...]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.silent = self.links = self.linked = 0
        self.parts: list[str] = []
        self.found: list[Block] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.found.append(Block(text, tuple(dict.fromkeys(n for _, names in self.stack for n in names)), self.linked))
        self.parts, self.linked = [], 0

    def _pop(self) -> None:
        tag, _ = self.stack.pop()
        self.silent -= tag in SILENT
        self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        # The head ends at the first tag that can't stand in it, and a paragraph where the
        # next block starts, closed or not.
        if tag == "body" or self.stack and self._last() == "head" and tag not in IN_HEAD:
            self._end("head")
        elif tag in ENDS_PARAGRAPH:
            self._end("p")
        names = [tag] if tag in BLOCKS else []
        names += [n for k, v in attrs if k in ("class", "id", "role") and v for n in re.findall("[a-z]+", v.lower())]
        self.stack.append((tag, tuple(names)))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def _last(self) -> str:
        return self.stack[-1][0]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._end(tag)

    def _end(self, tag: str) -> None:
        """Closes the innermost ``tag``, if there is one, with all that is open in it."""
        if any(t == tag for t, _ in self.stack):
            while self._last() != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page, in order; none for a null or empty page."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


@lru_cache(100_000)
def _slot(word: str, n: int) -> int:
    return zlib.crc32(word.encode()) % n


def features(page: list[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    x = np.zeros((len(page), INPUTS), np.float32)
    for i, b in enumerate(page):
        x[i, [_slot(n, PATHS) for n in b.path]] = 1
        words = b.text.lower().split(" ")
        np.add.at(x[i], [PATHS + _slot(w, WORDS) for w in words], 1 / len(words))
        x[i, -3:] = np.log1p(len(b.text)) / 5, min(1.0, b.linked / len(b.text)), b.text[-1] in ".!?"
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block. ``weights`` holds for each
    direction the input, recurrent and bias weights of the four gates, then the output's."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for d in "fb":
            self.weights |= {f"{d}x": rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)), f"{d}h": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                             f"{d}b": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)}
        self.weights |= {"o": rng.normal(0, 0.2, 2 * HIDDEN), "c": np.zeros(1)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States after each block; x is (time, page, input), in reading order."""
        w, given = self.weights, x @ self.weights[f"{d}x"] + self.weights[f"{d}b"]
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, kept = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)):
            z = given[t] + h @ w[f"{d}h"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            m, before = mask[t][:, None], (h, c)
            c = m * (f * c + i * new)
            h = m * o * np.tanh(c)
            states[t] = h
            kept.append((i, f, o, new, c, *before, m))
        return states, kept

    def _learn(self, x: np.ndarray, kept: list, by_state: np.ndarray, d: str) -> dict[str, np.ndarray]:
        """Gradients of one direction, by back-propagation through time."""
        by_h, by_c, by_z = 0.0, 0.0, np.zeros((*x.shape[:2], 4 * HIDDEN))
        own = np.zeros_like(self.weights[f"{d}h"])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, c, h0, c0, m = kept[t]
            by_h, squashed = (by_h + by_state[t]) * m, np.tanh(c)
            by_c = (by_c + by_h * o * (1 - squashed ** 2)) * m
            by_z[t] = np.hstack([by_c * new * i * (1 - i), by_c * c0 * f * (1 - f), by_h * squashed * o * (1 - o),
                                 by_c * i * (1 - new ** 2)])
            own += h0.T @ by_z[t]
            by_h, by_c = by_z[t] @ self.weights[f"{d}h"].T, by_c * f
        return {f"{d}x": np.einsum("tni,tnj->ij", x, by_z, optimize=True), f"{d}h": own, f"{d}b": by_z.sum(axis=(0, 1))}

    def _scores(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        # Read backwards, the padding comes first and leaves the state at zero.
        f, kept_f = self._read(x, mask, "f")
        b, kept_b = self._read(x[::-1], mask[::-1], "b")
        both = np.concatenate([f, b[::-1]], axis=2)
        return _sigmoid(both @ self.weights["o"] + self.weights["c"]), (both, kept_f, kept_b)

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 8, rate: float = 0.01, size: int = 32) -> None:
        """Trains on pages of inputs and labels, with the Adam rule."""
        rng, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for start in range(0, len(pages), size):
                chosen = [pages[i] for i in order[start:start + size]]
                x, mask = _padded([p[0] for p in chosen])
                y = _padded([p[1][:, None] for p in chosen])[0][:, :, 0]
                p, (both, kept_f, kept_b) = self._scores(x, mask)
                off = (p - y) * mask / mask.sum()
                by = off[:, :, None] * self.weights["o"]
                slope = self._learn(x, kept_f, by[:, :, :HIDDEN], "f") | self._learn(x[::-1], kept_b, by[::-1, :, HIDDEN:], "b")
                slope |= {"o": np.einsum("tn,tnh->h", off, both), "c": np.array([off.sum()])}
                step += 1
                for k, g in slope.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)

    def label(self, pages: list[np.ndarray], size: int = 128) -> list[np.ndarray]:
        """Chance of being main text for each block of each page. Pages of like length
        are read together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            take = max(1, min(size, 100_000 // longest))
            chosen, order = order[-take:], order[:-take]
            x, mask = _padded([pages[i] for i in chosen])
            p, _ = self._scores(x, mask)
            for column, i in enumerate(chosen):
                out[i] = p[:len(pages[i]), column]
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (time, page, value), with a mask of what is real."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]))
    mask = np.zeros(x.shape[:2])
    for i, p in enumerate(pages):
        x[:len(p), i], mask[:len(p), i] = p, 1
    return x, mask


def training_pages(pages: list[list[Block]], seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Inputs and labels from pages, or stretches of them, with a semantic article. In every second copy the
    article is marked by a common class name or not at all; boilerplate is added between
    its blocks and around them."""
    rng = np.random.default_rng(seed)
    pages = [p for p in pages if any(MAIN & set(b.path) for b in p)]
    kinds, out = sorted(OTHER), []
    for page in pages:
        for hidden in (False, True):
            rows, name = [], ("div", CONTENT[rng.integers(len(CONTENT))])[:rng.integers(0, 3)]
            for b in page:
                main = bool(MAIN & set(b.path)) and not OTHER & set(b.path)
                path = b.path
                if hidden:
                    path = tuple(n for n in b.path if n not in MAIN) + (name if main else ())
                text = b.text[:rng.integers(20, 400)] if hidden else b.text
                rows.append((Block(text, path, min(b.linked, len(text))), main))
            for _ in range(rng.integers(0, 5)):
                other = pages[rng.integers(len(pages))]
                text, kind = other[rng.integers(len(other))].text, kinds[rng.integers(len(kinds))]
                at, within = rng.integers(len(rows) + 1), rng.random() < 0.5 and not hidden
                path = ("html", "body", *(("article",) if within else ()), "div", kind, *(("p",) if rng.random() < 0.5 else ()))
                rows.insert(at, (Block(text, path, 0), False))
            out.append((features([b for b, _ in rows]), np.array([m for _, m in rows], float)))
    return out


def train(pages: DataFrame, sample: int = 300, stretch: int = 60) -> Labeller:
    """A labeller trained on blocks of ``pages`` (page_id, html). About ``sample`` pages are
    chosen by id and cut into stretches of at most ``stretch`` blocks; of these, up to twice
    ``sample`` are drawn from all parts of all chosen pages, however long."""
    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.pandas_udf("array<array<struct<text:string,path:array<string>,linked:long>>>")
    def cut(html: pd.Series) -> pd.Series:
        found = [[(b.text, list(b.path), b.linked) for b in blocks(h)] for h in html]
        return pd.Series([[page[i:i + stretch] for i in range(0, len(page), stretch)] for page in found])

    parts = chosen.select("page_id", F.posexplode(cut("html")).alias("at", "blocks"))
    rows = parts.orderBy(F.xxhash64("page_id", "at"), "page_id", "at", F.xxhash64("blocks")).limit(2 * sample).collect()
    labeller = Labeller()
    labeller.fit(training_pages([[Block(b["text"], tuple(b["path"]), b["linked"]) for b in r["blocks"]] for r in rows]))
    return labeller


def main_text(pages: DataFrame, labeller: Labeller, batch: int = 256) -> DataFrame:
    """Adds ``text``, the main text of column ``html``: one line per block, empty where
    a page has none. A column of that name is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            out: list[str] = []
            for start in range(0, len(html), batch):
                found = [blocks(h) for h in html.iloc[start:start + batch]]
                chances = shared.value.label([features(p) for p in found])
                out += ["\n".join(b.text for b, c in zip(p, chance) if c >= 0.5) for p, chance in zip(found, chances)]
            yield pd.Series(out, dtype=object)

    return pages.withColumn("text", run(text_of("html")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``<folder>/pages.parquet``."""
    rows = read_table(spark, folder, "pages", "page_id", "url", "html")
    return main_text(rows, train(rows)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
