"""Language identification by words first, with back-off to shorter and shorter n-grams.

A known word scores its log frequency in each language. An unknown word is read as
its character n-grams, the longest that are known, down to single letters. Both
tables are counted over all labelled training documents, and every count is used.

Tasks hold the commonest words and score them on the spot. What they don't hold is
looked up in the full tables by joins, so that the number held changes no result.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, remainder_of_id, stored
from carelake.llm.words import counts_of_tasks

LONGEST = 4


#: Marks, and number signs like a half or a raised two, which the plain pattern takes for letters.
UNUSUAL = frozenset(c for c in map(chr, range(0x20000)) if unicodedata.category(c) in {"Mn", "Mc", "Me", "No", "Nl"})
#: A longer run of letters is read as several words of this length.
LONGEST_WORD = 64
PLAIN = regex.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
#: Letters with the marks that belong to them, as Hindi vowels and decomposed accents do.
MARKED = regex.compile(rf"(?:\p{{L}}\p{{M}}*){{1,{LONGEST_WORD}}}")
#: How many places of the corpus as a whole count as seen in each language, so that what a
#: rare language lacks is not held against it as firmly as against a common one.
SHARED = 100
#: Up to this many numbers, about 64 MB, the table of n-grams is sent to all tasks; beyond, it is joined by a shuffle.
SENT = 8_000_000


def words_of(text: str) -> list[str]:
    """The words of a text: letters in a row, with their marks."""
    return (PLAIN if text.isascii() or UNUSUAL.isdisjoint(set(text)) else MARKED).findall(text)


def _parts(lang: str, words: Counter) -> Iterator[tuple]:
    longest: Counter = Counter()
    for w, n in words.items():
        yield lang, 0, w, n
        # Padded, each place in the word starts one n-gram of every size.
        w = f"<{w}>   "
        for i in range(len(w) - LONGEST + 1):
            longest[w[i:i + LONGEST]] += n
    shorter: Counter = Counter()
    for g, n in longest.items():
        for k in range(1, LONGEST + 1):
            shorter[g[:k]] += n
    for g, n in shorter.items():
        if " " not in g and g not in "<>":
            yield lang, len(g), g, n


class Model(NamedTuple):
    """``parts`` holds every known word (size 0) and n-gram with its log frequency in each
    of ``langs``; ``words`` and ``rows`` are those of the commonest words."""
    langs: list[str]
    parts: DataFrame
    grams: int
    words: dict[str, int]
    rows: np.ndarray


def _log_frequencies(counts: list[str], totals: dict[int, Row]) -> Column:
    """From the columns ``counts``, which hold a part's counts in each language, and their
    totals over all parts of each size."""
    def by_size(of: Callable[[Row], int]) -> Column:
        return F.element_at(F.array(*[F.lit(float(of(totals[k]) if k in totals else 0)) for k in range(LONGEST + 1)]), F.col("size") + 1)

    everywhere = (sum(F.col(c) for c in counts) + 0.5) / (by_size(lambda t: sum(t[c] for c in counts)) + 1)
    return F.array(*[F.log((F.col(c) + SHARED * everywhere) / (by_size(lambda t, c=c: t[c]) + SHARED)) for c in counts])


def train(docs: DataFrame, held: int = 100_000) -> Model:
    """A model of ``docs`` (text, lang), counted over all of them. ``held`` is how many words
    tasks hold in memory; it bounds what is broadcast and has no bearing on results."""
    labelled = docs.where("lang is not null and text is not null")
    column = {r.lang: f"n{i}" for i, r in enumerate(labelled.select("lang").distinct().orderBy("lang").collect())}
    if not column:
        return Model([], docs, 0, {}, np.zeros((0, 0)))
    by_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(c) for lang, c in column.items()]
    counts = stored(counts_of_tasks(labelled, "lang", "text", "lang string, size int, part string", _parts, words_of)
                    .groupBy("size", "part").agg(*by_lang), "language-counts")
    totals = {r["size"]: r for r in counts.groupBy("size").agg(F.count("*").alias("parts"), *[F.sum(c).alias(c) for c in column.values()]).collect()}
    langs = [lang for lang in sorted(column) if 0 in totals and totals[0][column[lang]]]
    if not langs:
        return Model([], docs, 0, {}, np.zeros((0, 0)))
    parts = counts.select("size", "part", _log_frequencies([column[lang] for lang in langs], totals).alias("scores"))
    known = parts.where("size = 0").select("part", F.array_max("scores").alias("most"), *[F.col("scores")[i] for i in range(len(langs))])
    if held < totals[0].parts:
        # A frequency that few enough words exceed: sorting would bring that many words from every task to the driver.
        known = known.where(F.col("most") > known.agg(F.percentile_approx("most", 1 - held / totals[0].parts)).first()[0])
    common = known.drop("most").limit(held).toPandas()
    return Model(langs, parts, sum(r.parts for size, r in totals.items() if size), {w: i for i, w in enumerate(common["part"])},
                 common.drop(columns="part").to_numpy(float))


def _look_up(words: DataFrame, model: Model) -> DataFrame:
    """``words`` (part) with their scores ``s0``, ``s1``, ...: their own if the word is known,
    else the mean of the longest n-grams of it that are, and null if none is."""
    languages = range(len(model.langs))
    known = model.parts.where("size = 0").select("part", *[F.col("scores")[i].alias(f"own{i}") for i in languages])
    padded = F.concat(F.lit("<"), "part", F.lit(">"))

    def grams_of(size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - (size - 1)))
        return F.transform(places, lambda i: F.substring(padded, i, F.lit(size)))

    unseen = F.when(F.col("own0").isNull(), F.flatten(F.array(*[grams_of(size) for size in range(1, LONGEST + 1)])))
    pieces = words.distinct().join(known, "part", "left").select("*", F.explode_outer(unseen).alias("gram"))
    grams = model.parts.where("size > 0").select(F.col("part").alias("gram"), "size", *[F.col("scores")[i].alias(f"s{i}") for i in languages])
    if model.grams * (len(model.langs) + 4) <= SENT:
        grams = F.broadcast(grams)
    return (pieces.join(grams, "gram", "left").groupBy("part", "size")
            .agg(*[F.max(f"own{i}").alias(f"own{i}") for i in languages], *[F.avg(f"s{i}").alias(f"s{i}") for i in languages])
            .groupBy("part").agg(*[F.coalesce(F.max(f"own{i}"), F.max_by(f"s{i}", "size")).alias(f"s{i}") for i in languages]))


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with ``lang_pred`` and ``score``, its
    probability. A text that is null or has no letter is ``und`` with score 0; so is every
    text if nothing was learned. Columns of these two names are replaced."""
    keep = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    if not model.langs:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.rows))  # bounded by train()

    @F.pandas_udf("letters boolean, sums array<double>, others array<string>, times array<int>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held, rows = shared.value
        for texts in batches:
            out = []
            for t in texts:
                words = Counter(words_of((t or "").lower()))
                at = {held[w]: n for w, n in words.items() if w in held}
                others = {w: n for w, n in words.items() if w not in held}
                sums = np.fromiter(at.values(), float, len(at)) @ rows[list(at)] if at else np.zeros(rows.shape[1])
                out.append((bool(words), sums, list(others), list(others.values())))
            yield pd.DataFrame(out, columns=["letters", "sums", "others", "times"])

    # Stored, as the ids of the rows must stay the same for both uses. The columns of docs
    # go by their place meanwhile, so that their names can't clash.
    places = [F.col(c).alias(f"doc{i}") for i, c in enumerate(keep)]
    texts = stored(docs.select(*places, read(text).alias("read"))
                   .select(F.monotonically_increasing_id().alias("row"), *[f"doc{i}" for i in range(len(keep))], "read.*"), "language-texts")
    rare = texts.select("row", F.inline(F.arrays_zip(F.col("others").alias("part"), F.col("times").alias("n"))))
    languages = range(len(model.langs))
    more = (rare.join(_look_up(rare.select("part"), model), "part").groupBy("row")
            .agg(*[F.sum(F.col("n") * F.col(f"s{i}")).alias(f"m{i}") for i in languages]))
    total = F.array(*[F.col("sums")[i] + F.coalesce(f"m{i}", F.lit(0.0)) for i in languages])
    best = F.array_max("total")
    share = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    names = F.array(*[F.lit(lang) for lang in model.langs])
    return (texts.join(more, "row", "left").withColumn("total", total)
            .select(*[F.col(f"doc{i}").alias(c) for i, c in enumerate(keep)], F.when(F.col("letters"), F.element_at(names, F.array_position("total", best).cast("int")))
                    .otherwise("und").alias("lang_pred"), F.when(F.col("letters"), share).otherwise(0.0).alias("score")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``<folder>/documents.parquet``. A fifth of
    the documents, chosen by id, is held out of the training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", remainder_of_id("doc_id", 5) == 0)
    model = train(docs.where("not held_out"))
    return predict(docs.select("doc_id", "held_out", "text"), model)
