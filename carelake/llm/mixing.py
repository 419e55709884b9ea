"""Mixing sources to target weights by balanced sampling, with the cube method.

Every document starts with the fractional number of copies that its source's target
asks for. The whole part is taken outright. The fractions walk through the null space
of two constraints, the sources' total words and documents, until they are 0 or 1:
each step moves three documents so that both totals stay as they are and one document
is settled. What is left of a group, at most two documents, meets the leftovers of
other groups in the next round, until one small landing problem per source remains.
A swap then makes up for what the landing, which may involve a long document, is off.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Callable
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import BLANKS, read_table, stored, text_of

#: Weights of the sources in order, repeating, and the size of the mix in sizes of the corpus.
WEIGHTS, SHARE, MOST = (3.0, 1.0, 2.0), 1.5, 2.0
GROUP = 1_000


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST) -> list[float]:
    """Shares ``total`` by weight. No source gets over ``most`` times its size; what
    one can't take goes to the others by weight."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = max(0.0, total - sum(out[i] for i in range(len(sizes)) if i not in open_)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in open_:
            out[i] = most * sizes[i] if i in full else unit * weights[i]
        if not full:
            break
        open_ -= full
    return out


def flight(sizes: list[int], shares: list[float], rng: random.Random) -> list[float]:
    """Moves ``shares`` to 0 or 1 for all but at most two documents, keeping the sum of
    the shares and that of shares times sizes."""
    out, active, waiting = list(shares), [], list(range(len(sizes)))[::-1]
    while True:
        while len(active) < 3 and waiting:
            if 0 < out[i := waiting.pop()] < 1:
                active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        elif len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            way = (1, -1)
        else:
            return out
        steps = [((1 - out[i]) / abs(u), out[i] / abs(u)) if u > 0 else (out[i] / abs(u), (1 - out[i]) / abs(u))
                 for i, u in zip(active, way) if u]
        up, down = min(s[0] for s in steps), min(s[1] for s in steps)
        move = up if rng.random() * (up + down) < down else -down
        for i, u in zip(active, way):
            out[i] += move * u
            if out[i] < 1e-9 or out[i] > 1 - 1e-9:
                out[i] = float(round(out[i]))
        active = [i for i in active if 0 < out[i] < 1]


def land(sizes: list[int], shares: list[float]) -> list[float]:
    """Settles the last documents so that their words come nearest to what was due."""
    left = [i for i, s in enumerate(shares) if 0 < s < 1]
    best = min(product((0.0, 1.0), repeat=len(left)),
               key=lambda choice: abs(sum(sizes[i] * (c - shares[i]) for i, c in zip(left, choice))))
    out = list(shares)
    for i, c in zip(left, best):
        out[i] = c
    return out


def exchange(sizes: list[int], before: list[float], after: list[float]) -> list[float]:
    """Swaps a document taken for one left out if that brings the words of ``after``
    nearer to those due by the shares ``before``. The number of documents stays."""
    off = sum(s * (b - a) for s, a, b in zip(sizes, before, after))
    open_ = [i for i, s in enumerate(before) if 0 < s < 1]
    left, best = sorted((sizes[i], i) for i in open_ if not after[i]), (abs(off), -1, -1)
    for i in open_:
        if after[i]:
            at = bisect_left(left, (sizes[i] - off, -1))
            best = min([best, *((abs(off + size - sizes[i]), i, j) for size, j in left[max(0, at - 1):at + 1])])
    out = list(after)
    if best[1] >= 0:
        out[best[1]], out[best[2]] = 0.0, 1.0
    return out


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 0) -> DataFrame:
    """Decides how often each row of ``docs`` (doc_id, text, source) enters the mix.

    Returns doc_id, size (its words), source_size, target and copies (0, 1 or 2). A
    null text has no words; null is a source of its own, the last. Repeated rows are
    sampled one by one. The same rows and seed give the same result."""
    spark = docs.sparkSession
    words = F.regexp_count(text_of(), F.lit("[^" + BLANKS[1:])).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    due = targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))],
                  share * sum(r["size"] for r in sources))
    table = spark.createDataFrame(
        [(i, r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0) for i, (r, t) in enumerate(zip(sources, due))],
        "number int, _source string, source_size long, target double, rate double")
    units = sized.join(table, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "number", "source_size", "target", F.floor("rate").cast("double").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("share"))
    schema, done = units.schema, []
    most = max([r["n"] for r in sources], default=0)

    def settle(last: bool, level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "doc_id"], ascending=False)
            first = group.iloc[0]
            rng = random.Random(f"{seed}/{level}/{first['number']}/{first['doc_id']}/{first['size']}")
            sizes, before = group["size"].tolist(), group["share"].tolist()
            shares = flight(sizes, before, rng)
            return group.drop(columns="_group").assign(
                share=exchange(sizes, before, land(sizes, shares)) if last else shares)
        return run

    level = 0
    while True:
        groups, last = -(-most // GROUP), most <= GROUP
        units = stored(units.withColumn("_group", F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(max(1, groups))))
                       .groupBy("number", "_group").applyInPandas(settle(last, level), schema), "cube-round")
        open_ = F.col("share").between(1e-12, 1 - 1e-12)
        done.append(units.where(~open_))
        if last:
            break
        units = units.where(open_)
        most = units.groupBy("number").count().agg(F.max("count")).first()[0] or 0
        level += 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of ``<folder>/documents.parquet`` the mix takes."""
    found = mix(read_table(spark, folder, "documents", "doc_id", "text", "source"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: left out, once or twice. All columns stay. Rows
    that share a doc_id are taken alike, as often as the first of them is."""
    copies = mix(docs.select("doc_id", "text", "source")).where("copies > 0").groupBy(
        F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    return (docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
