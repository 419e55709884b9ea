"""Toxicity scoring that first undoes obfuscation, as decoding of a noisy channel.

Insults get disguised by digits and signs for letters (1d10t, !diot), spacing (i d i o t,
i.d.i.o.t) and repetition (iddiooot). A disguised stretch of text is a lattice: each character
may stand for itself, for a letter it resembles, or for nothing. The Viterbi path
under a character language model, counted over the whole corpus, is the restored
text. Words of the restored text are then scored.

A word counts as toxic if it is far commoner in toxic documents and appears there in
many different surroundings; a word of one text with many copies does not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, remainder_of_id, stored
from carelake.llm.words import LETTERS, count_in_tasks

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
FILLERS = " .-_*~'`,/\\"
#: Log-probabilities of the channel: a letter written as a lookalike, dropped filler
#: between letters, a letter dropped from a pair and from a longer run of the same letter,
#: and a sign that stands for a word break.
LOOKALIKE, FILLER, PAIR, RUN, BREAK = -1.0, -0.5, -4.0, -0.7, -6.0
#: How many texts and tokens a task remembers, none of them longer than this.
KEPT, LONGEST = 50_000, 64
#: Characters of scripts with thousands of letters. They count as one letter, so that the
#: letter model grows with the alphabets and not with the texts.
MANY = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\U00010000-\U0010ffff]")
#: Single characters with one filler between each: a word spelled out.
SPELLED = re.compile(r"(?<!\w)[^\s](?:[ ._*-][^\s]){3,}(?!\w)")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
REPEATED = re.compile(r"([^\W\d_])\1+")
EDGES = " .,;:!?\"'()[]{}<>*%&#~-_/\\|+=`^"
#: Signs around a word that may be punctuation or letters of it.
EITHER = "".join(c for c in EDGES if c in LOOKALIKES)
SIGN = re.compile(f"[{re.escape(EITHER)}]")


def _trigrams(_: str, words: Counter) -> Iterator[tuple]:
    out: Counter = Counter()
    for w, n in words.items():
        w = f"  {w if w.isascii() else MANY.sub('\u4e00', w)} "
        for i in range(len(w) - 2):
            out[w[i:i + 3]] += n
    return ((g, n) for g, n in out.items())


class Decoder:
    """Viterbi decoding of disguised text under a letter trigram model."""

    def __init__(self, trigrams: dict[str, int]):
        pairs: Counter = Counter()
        for g, n in trigrams.items():
            pairs[g[:2]] += n
        self.log = {g: math.log(n / (pairs[g[:2]] + 50)) for g, n in trigrams.items()}
        self.seen: dict[str, list[str]] = {}

    def _step(self, state: str, c: str) -> float:
        gram = state + c
        return self.log.get(gram if gram.isascii() else MANY.sub("\u4e00", gram), -9.0)

    def __call__(self, text: str) -> list[str]:
        """Words that the lower-case ``text`` most likely stands for."""
        if len(text) > LONGEST:
            return self._decode(text)
        if text not in self.seen:
            if len(self.seen) > KEPT:
                self.seen.clear()
            self.seen[text] = self._decode(text)
        return self.seen[text]

    def _decode(self, text: str) -> list[str]:
        # A state is the last two letters, with the score and the path so far.
        states: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
        for i, c in enumerate(text):
            after: dict[str, tuple[float, tuple]] = {}

            def reach(state: str, score: float, path: tuple, after: dict = after) -> None:
                if state not in after or after[state][0] < score:
                    after[state] = (score, path)

            letters = c if c.isalpha() else LOOKALIKES.get(c, "")
            cost = 0.0 if c.isalpha() else LOOKALIKE
            drop = RUN if c * 3 in text[max(0, i - 2):i + 3] else PAIR
            for state, (score, path) in states.items():
                for x in letters:
                    reach(state[1] + x, score + cost + self._step(state, x), (path, x))
                if c.isalpha() and i and state[1] == c:
                    reach(state, score + drop, path)
                if not c.isalpha():
                    if c in FILLERS:
                        reach(state, score + FILLER, path)
                    reach("  ", score + BREAK + self._step(state, " "), (path, " "))
            states = after
        path = max(((score + self._step(s, " "), path) for s, (score, path) in states.items()), key=lambda x: x[0])[1]
        out = []
        while path:
            path, c = path
            out.append(c)
        return "".join(reversed(out)).split()


def single(word: str) -> str:
    """The word with each repeated letter written once."""
    return REPEATED.sub(r"\1", word)


def spellings(token: str) -> set[str]:
    """A token without the signs around it, and with those next to it that may be
    letters: on each side none, the nearest one or all."""
    core = token.strip(EDGES)
    start = token.find(core)
    before, after = token[:start], token[start + len(core):]
    before, after = before[len(before.rstrip(EITHER)):], after[:len(after) - len(after.lstrip(EITHER))]
    return {a + core + b for a in ("", before[-1:], before) for b in ("", after[:1], after)}


class Reader(dict):
    """For each token of lower-case text, the words in it and those it may stand for.
    With ``wanted``, only words of that set."""

    def __init__(self, trigrams: dict[str, int], wanted: Set[str] | None = None, most: int = 2 * KEPT):
        super().__init__()
        self.decode, self.wanted, self.most = Decoder(trigrams), wanted, most
        self.ends = None if wanted is None else {w[0] + w[-1] for w in wanted}
        self.idle: set[str] = set()  # tokens that stand for no wanted word

    def words(self, text: str) -> set[str]:
        """All that the tokens of a text stand for."""
        found = set(chain.from_iterable([self[t] for t in set(text.split()).difference(self.idle)]))
        if len(self.idle) > self.most:
            self.idle.clear()
        return found

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(token) > LONGEST:
            return self._read(token)
        found = self._read(token)
        if found:
            if len(self) > self.most:
                self.clear()
            self[token] = found
        else:
            self.idle.add(token)
        return found

    def _read(self, token: str) -> tuple[str, ...]:
        core = token.strip(EDGES)
        # Dropping repeats from a plain word leaves its first and last letter.
        if self.ends is not None and core.isalpha() and core[0] + core[-1] not in self.ends and (
                core == token or not SIGN.search(token)):
            return ()
        words = LETTERS.findall(token)
        if words and (not token.isalpha() or TRIPLE.search(token)):
            for t in spellings(token):
                if not t.isalpha() or TRIPLE.search(t):
                    words += self.decode(t)
        return self._kept(words)

    def _kept(self, words: list[str]) -> tuple[str, ...]:
        # A letter too many can stand anywhere, so that a word is also read without repeats.
        words = dict.fromkeys([*words, *map(single, words)])
        return tuple(words if self.wanted is None else self.wanted & words.keys())

    def spelled(self, text: str) -> Iterator[tuple[re.Match, tuple[str, ...]]]:
        """The spelled-out stretches of a text with the words they stand for."""
        return ((m, self._kept(self.decode(m[0]))) for m in SPELLED.finditer(text))


def restored(text: str | None, read: Reader) -> set[str]:
    """The words of a text and those that its disguised stretches stand for."""
    text = (text or "").lower()
    return read.words(text).union(*(words for _, words in read.spelled(text)))


def places(text: str | None, read: Reader) -> dict[str, str]:
    """The words of restored(), each with the tokens around its first place."""
    text = (text or "").lower()
    tokens, found = ["", *text.split(), ""], {}
    for i in range(1, len(tokens) - 1):
        for w in read[tokens[i]]:
            if w not in found:
                found[w] = f"{tokens[i - 1]} {tokens[i + 1]}"
    for m, words in read.spelled(text):
        around = text[max(0, m.start() - 50):m.start()].split()[-1:] + text[m.end():m.end() + 50].split()[:1]
        for w in words:
            found.setdefault(w, " ".join(around))
    return found


def language_model(docs: DataFrame) -> dict[str, int]:
    """The letter trigrams of all ``docs``, with their counts."""
    counts = count_in_tasks(docs.select(F.lit("").alias("all"), "text"), "all", "text", "gram string", _trigrams)
    return {r["gram"]: r["n"] for r in counts.collect()}  # bounded by the alphabets


class Model:
    """Toxic words with their weights, and the logistic curve over their sum."""

    def __init__(self, trigrams: dict[str, int], words: dict[str, float], bias: float, slope: float):
        self.trigrams, self.words, self.bias, self.slope = trigrams, words, bias, slope

    def reader(self) -> Reader:
        return Reader(self.trigrams, self.words.keys())

    def strength(self, text: str | None, read: Reader) -> float:
        """The summed weights of the toxic words in a text. A word and its form without
        repeated letters count once."""
        found = restored(text, read)
        return sum(self.words[w] for w in sorted(found - {single(w) for w in found if REPEATED.search(w)}))

    def score(self, text: str | None, read: Reader) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slope * self.strength(text, read)))))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a light ridge, by Newton's method."""
    a, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (p - y) + 1e-2 * w)
        w -= np.clip(step, -3, 3)
    return float(w[0]), max(0.0, float(w[1]))


def train(docs: DataFrame, labelled: DataFrame) -> Model:
    """Fits the scorer. The language model counts all ``docs`` (text); words and curve
    come from ``labelled`` (text, toxic), a sample of bounded size. Equal texts count once,
    with the label most of them have, so that copies neither prove nor disprove a word.
    Without labelled rows every score is 0.5."""
    trigrams = language_model(docs)
    rows = stored(labelled.where("toxic is not null").groupBy("text").agg(
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic")), "toxicity-sample")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, seen = Reader(trigrams), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen.update(places(text, read).items() if toxic else ((w, None) for w in restored(text, read)))
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["word", "around", "n"])

    total = {int(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return Model(trigrams, {}, 0.0, 0.0)
    # A word's places in toxic texts count once for each surrounding, so that those in near
    # copies of one text are one. The weight is the log odds ratio less twice its standard
    # error: few places prove little.
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(t / (total[1] + 1)) - F.log(c / (total[0] + 1)) - 2 * F.sqrt(1 / t + 1 / c)
    counts = (rows.select("text", "toxic").mapInPandas(tally, "word string, around string, n long")
              .groupBy("word", "around").agg(F.sum("n").alias("n"))
              .groupBy("word").agg(F.count("around").alias("toxic"),
                                   F.sum(F.when(F.col("around").isNull(), F.col("n")).otherwise(0)).alias("clean")))
    words = {r["word"]: r["weight"] for r in counts.where("toxic >= 4").withColumn("weight", odds)
             .where("weight > 1").select("word", "weight").collect()}  # at most the words of the sample's toxic texts

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Model(trigrams, words, 0.0, 0.0)
        read = model.reader()
        for batch in batches:
            yield pd.DataFrame({"x": [round(model.strength(t, read), 3) for t in batch["text"]],
                                "y": batch["toxic"].astype(float)})

    seen = rows.select("text", "toxic").mapInPandas(strengths, "x double, y double").toPandas()  # bounded by the sample
    return Model(trigrams, words, *_fit(seen["x"].to_numpy(), seen["y"].to_numpy()))


def toxicity_of(spark: SparkSession, model: Model, column: str = "text") -> Column:
    """The probability that a text is toxic. Null and empty texts get that of a text
    without toxic words."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the alphabets and train()'s sample

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = shared.value.reader()
        for texts in batches:
            yield pd.Series([shared.value.score(t, read) for t in texts], dtype=float)

    return run(column)


def with_toxicity(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Adds toxicity_of() the text. A column of that name is replaced."""
    return docs.withColumn(column, toxicity_of(docs.sparkSession, model))


def labelled_for_training(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with the label that most of their copies have in
    ``labels`` (doc_id, toxic), outside the held-out third. Of the distinct texts a share
    chosen by hash is taken so that about ``sample`` remain. Ids and hashes settle which;
    only their texts are fetched."""
    known = labels.select("doc_id", "toxic").where("toxic is not null").where(remainder_of_id("doc_id", 3) != 1)
    hashed = stored(docs.select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id").groupBy("hash").agg(
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic")), "labelled-hashes")
    share = min(1.0, sample / max(1, hashed.count()))
    chosen = hashed.where(F.pmod("hash", F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash").dropDuplicates(
        ["hash"]).select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Toxicity of every document of ``<folder>/documents.parquet``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = train(docs, labelled_for_training(docs, read_table(spark, folder, "labels", "doc_id", "toxic")))
    return with_toxicity(docs, model).select(
        "doc_id", (remainder_of_id("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))


def keep_clean(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``docs`` without the documents scored ``least`` or higher. All columns stay."""
    texts = docs.select("doc_id", "text")
    model = train(texts, labelled_for_training(texts, labels))
    return docs.where(toxicity_of(docs.sparkSession, model) < least)
