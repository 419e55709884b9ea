"""Counting over all documents inside tasks: each task sums what it sees and hands
on partial counts, so that a shuffle carries counts and not words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of letters of any script.
LETTERS = re.compile(r"[^\W\d_]+")
#: Distinct words a task holds before it hands on its counts.
HELD = 300_000


def counts_of_tasks(df: DataFrame, group: str, text: str, keys: str,
                    expand: Callable[[str, Counter], Iterator[tuple]], words_of: Callable[[str], list[str]] = LETTERS.findall) -> DataFrame:
    """Counts over the lower-case words of column ``text``, by column ``group``. Words are
    what ``words_of`` finds in a text.

    ``expand(group, words)`` turns a task's word counts into rows (*keys, n), and
    ``keys`` declares the key columns. A key comes once or more from each task that met
    it, so that the caller has to add up ``n``."""
    schema = f"{keys}, n long"
    names = [part.split()[0] for part in keys.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}

        def out() -> Iterator[pd.DataFrame]:
            for g, words in held.items():
                rows = list(expand(g, words))
                if rows:
                    yield pd.DataFrame(rows, columns=[*names, "n"])
            held.clear()

        for batch in batches:
            for g, t in zip(batch[group], batch[text]):
                if t:
                    held.setdefault(g, Counter()).update(words_of(t.lower()))
                    if sum(map(len, held.values())) > HELD:
                        yield from out()
        yield from out()

    return df.select(group, text).mapInPandas(run, schema)


def count_in_tasks(df: DataFrame, group: str, text: str, keys: str, expand: Callable[[str, Counter], Iterator[tuple]]) -> DataFrame:
    """The same with one row per distinct key."""
    names = [part.split()[0] for part in keys.split(",")]
    return counts_of_tasks(df, group, text, keys, expand).groupBy(*names).agg(F.sum("n").alias("n"))
