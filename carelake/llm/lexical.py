"""Ranked search for the documents that share the rarest terms with each item of a query set.

Documents are reduced to the terms that any item has, most frequent first. Sorted in that
order, documents with the same leading terms lie side by side and share a path of a prefix
tree. Each node keeps, for every term, the largest count within its documents, and their
smallest length measure. They bound the score that any of its documents can reach. A
search goes depth-first to the most promising node and passes over nodes that can't reach
the best documents found so far.

Each task builds trees over the documents it reads, a part at a time, and hands on every
item's best. So no key decides where a document goes, and copies are no burden to one task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored, text_of

#: ASCII letters and digits stay, with A-Z in lower case, as do all other characters but ASCII.
TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Documents of a tree and of a leaf, and terms of a tree.
TREE, LEAF, WIDTH = 16_384, 64, 8_192
#: Terms of the items that are searched together.
TERMS = 1_000_000
#: Stands for a null id in tasks, as pandas can't hold null among whole numbers.
NO_ID = -(1 << 63)


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order: runs of letters and digits, and of any characters beyond ASCII."""
    return text.encode().translate(TERM_BYTES).split()


def saturated(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How much a term's count contributes: less and less, and less in long documents."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class TermTree:
    """A prefix tree over documents. ``terms`` holds each document's terms as increasing
    numbers below ``width``, one document after the other, and ``counts`` their counts;
    document i has those from ``starts[i]`` on, and at least one."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, width: int):
        raw, ends = terms.astype(">u4").tobytes(), np.append(starts[1:], len(terms))
        keys = [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        sizes = (ends - starts)[order]
        self.ends = np.append(0, np.cumsum(sizes))
        at = np.arange(len(terms)) + np.repeat(starts[order] - self.ends[:-1], sizes)
        self.ids, self.m, self.terms, counts = ids[order], m[order], terms[at], counts[at]
        self.gains = saturated(counts, np.repeat(self.m, sizes))
        self._grow([keys[i] for i in order])
        most = np.zeros((len(self.spans), width), np.int32)
        self.bounds, least = np.zeros_like(most), np.zeros(len(most), np.int64)  # gains are at most a million
        for node in reversed(range(len(most))):  # those below a node have higher numbers
            a, b = self.spans[node]
            least[node] = self.m[a:b].min()
            if self.below[node]:
                most[node] = most[self.below[node]].max(axis=0)
            else:
                np.maximum.at(most[node], self.terms[self.ends[a]:self.ends[b]], counts[self.ends[a]:self.ends[b]])
            self.bounds[node] = saturated(most[node].astype(np.int64), least[node])

    def _grow(self, keys: list[bytes]) -> None:
        """Finds the nodes: for each its documents and the nodes below it. Neighbouring
        branches that fit into a leaf together become one."""
        self.spans, self.below = [(0, len(keys))], [[]]
        depths, node = [0], 0
        while node < len(self.spans):
            (a, b), depth = self.spans[node], depths[node]
            first, last = keys[a], keys[b - 1]
            if b - a > LEAF and first != last:
                while depth < len(first) and first[depth:depth + 4] == last[depth:depth + 4]:
                    depth += 4
                start = a
                while a < b:
                    end = bisect_right(keys, keys[a][depth:depth + 4], a, b, key=lambda k: k[depth:depth + 4])
                    if a > start and end - start > LEAF:
                        self._add(node, start, a, depths, depth)
                        start = a
                    a = end
                self._add(node, start, b, depths, depth)
            node += 1

    def _add(self, above: int, a: int, b: int, depths: list[int], depth: int) -> None:
        self.below[above].append(len(self.spans))
        self.spans.append((a, b))
        self.below.append([])
        depths.append(depth)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, all_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k documents with the highest scores above 0, ties by id.
        ``all_weights`` is 0 for every term, and is so again afterwards."""
        bounds = self.bounds[:, terms] @ weights
        all_weights[terms] = weights
        ids, scores, least, todo = self.ids[:0], self.gains[:0], 1, [0]
        while todo:
            node = todo.pop()
            if bounds[node] < least:
                continue
            if below := self.below[node]:
                todo += sorted(below, key=bounds.__getitem__)
                continue
            a, b = self.spans[node]
            at = slice(self.ends[a], self.ends[b])
            own = np.add.reduceat(all_weights[self.terms[at]] * self.gains[at], self.ends[a:b] - self.ends[a])
            good = own >= least
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[a:b][good]]), np.concatenate([scores, own[good]])
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
                least = scores[-1] if len(scores) == k else 1
        all_weights[terms] = 0
        return ids, scores


def _vectors(docs: DataFrame, vocabulary) -> DataFrame:
    """The documents' ids, numbers of terms, and terms of the vocabulary with their counts, as 32-bit numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = vocabulary.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                found = Counter(words)
                known = sorted((numbers[w], found[w]) for w in numbers.keys() & found.keys())
                rows.append((doc, len(words), *(np.array(x, np.uint32).tobytes() for x in (list(zip(*known)) or ((), ())))))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.mapInPandas(run, "doc_id long, n long, terms binary, counts binary")


def _frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents have each term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.uint32), minlength=terms)
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(terms, np.int64)
    for r in vectors.select("terms").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out


def _search_block(docs: DataFrame, wanted: dict[int, list[bytes]], k: int, size_of_tree: int, width: int) -> DataFrame:
    """The best documents within each tree for every item of ``wanted``: its id and terms."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for terms in wanted.values() for t in terms}))}
    vectors = stored(_vectors(docs, spark.sparkContext.broadcast(vocabulary)), "term-vectors")
    size = vectors.where("n > 0").agg(F.count("*").alias("N"), F.coalesce(F.sum("n"), F.lit(1)).alias("L")).first()
    df = _frequencies(vectors, len(vocabulary))
    rank = np.empty(len(df), np.int64)  # the most frequent term is 0
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weigh = [math.floor(1000 * math.log((2 * size["N"] + 2) / (2 * n + 1))) for n in df.tolist()]
    groups, items, seen = [], {}, set()  # items, in groups that fill a tree's width
    for item, terms in wanted.items():
        numbers = [vocabulary[t] for t in terms]
        if items and len(seen.union(numbers)) > width:
            groups.append((np.sort(rank[list(seen)]), items))
            items, seen = {}, set()
        items[item] = rank[numbers], np.array([weigh[i] for i in numbers], np.int64)
        seen.update(numbers)
    groups.append((np.sort(rank[list(seen)]), items))
    shared = spark.sparkContext.broadcast((rank, groups))

    def searched(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rank, groups = shared.value
        doc = np.repeat(np.arange(len(part)), part["terms"].map(len) // 4)
        terms = rank[np.frombuffer(b"".join(part["terms"]), np.uint32)]
        order = np.lexsort((terms, doc))
        terms, counts = terms[order], np.frombuffer(b"".join(part["counts"]), np.uint32).astype(np.int64)[order]
        ids, m = part["doc_id"].to_numpy(), part["m"].to_numpy()
        for numbers, items in groups:
            place = np.full(len(rank), -1)
            place[numbers] = np.arange(len(numbers))
            here = place[terms] >= 0
            own, starts = np.unique(doc[here], return_index=True)
            if not len(own):
                continue
            tree = TermTree(ids[own], m[own], starts, place[terms[here]], counts[here], len(numbers))
            none = np.zeros(len(numbers), np.int64)
            for item, (wanted, weights) in items.items():
                best, scores = tree.best(place[wanted], weights, k, none)
                if len(best):
                    yield pd.DataFrame({"item_id": item, "doc_id": best, "score": scores})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= size_of_tree:
                yield from searched(pd.concat(held))
                held, rows = [], 0
        if rows:
            yield from searched(pd.concat(held))

    m = F.lit(100 - 50) + F.expr(f"(50 * n * {size['N']}L) div {size['L']}L")
    return vectors.where(F.length("terms") > 0).select("doc_id", m.alias("m"), "terms", "counts").mapInPandas(
        run, "item_id long, doc_id long, score long")


def _known(column: str) -> F.Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID)).alias(column)


def search(docs: DataFrame, items: DataFrame, k: int = 50, size_of_tree: int = TREE, width: int = WIDTH) -> DataFrame:
    """The k highest-scoring documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score; only scores above 0, equal ones by
    ascending doc_id. A document scores for each of the item's terms it has: more for rare
    terms, repeated ones and short documents. A null text has no terms. Rows of ``items``
    that share an item_id are one item with the terms of all. Repeated rows of ``docs`` are
    ranked each; a null doc_id comes first among equals, and null ids stay null. Items are
    searched in blocks of about a million terms, each against all documents."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                found = sorted(set(terms_of(text)))
                yield pd.DataFrame({"item_id": [item] * len(found), "term": found})

    terms = stored(items.select(_known("item_id"), text_of().alias("text")).mapInPandas(
        split, "item_id long, term binary").distinct(), "item-terms")
    docs = docs.select(_known("doc_id"), text_of().alias("text"))
    blocks, found = terms.count() // TERMS + 1, None
    for block in range(blocks):
        wanted: dict[int, list[bytes]] = {}
        for r in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").collect():
            wanted.setdefault(r["item_id"], []).append(bytes(r["term"]))
        best = _search_block(docs, wanted, k, size_of_tree, width)
        found = best if found is None else found.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(known("item_id"), "rank", known("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents of ``<folder>/documents.parquet`` for each item of ``benchmark``."""
    return search(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "item_id", "text"))
