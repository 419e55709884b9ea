"""Personal data found by labelers that vote and a classifier that learns from them.

Patterns propose spans. Three labelers judge each: its format, a gazetteer of
known values (mail suffixes, card issuers, country codes, reserved networks), and
the words before it. No span is labelled by hand. Expectation-maximisation
estimates from the votes alone how reliable each labeler is, and a logistic
classifier trained on the resulting probabilities decides about spans whose
format by itself proves nothing.

Equal votes are counted before either model is fitted, so that fitting sees every
document through at most 27 counts per kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored, text_of
from carelake.llm.spans import count_of, listed, match_spans

LABELERS = ("format", "known", "context")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``valid`` tests the format of a match. ``certain``
    kinds are reported whenever the format is valid, others if the classifier
    says so. ``known``/``unknown`` and ``near``/``far`` are patterns for the match
    and for the text before it that speak for and against."""
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    certain: bool
    known: str
    unknown: str
    near: str
    far: str = r"version|release|build|order|item|isbn|serial"


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _luhn(m: Column) -> Column:
    """13 to 19 digits whose Luhn sum divides by ten."""
    d = _digits(m)

    def add(total: Column, i: Column) -> Column:
        x = F.substr(d, F.length(d) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, x).otherwise(x * 2 - F.when(x > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), add)
    return F.when(F.length(d).between(13, 19), total % 10 == 0).otherwise(False)


PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive repeats and the look at the character before keep the time for a
# long run of letters or digits linear; the matches are those of the plain form.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), True, r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", r"\.[0-9]+$",
         r"mail|contact|write|@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{PART}(?:\.{PART}){{3}}\z"),
         True, r"^(10|172|192)\.", r"^(0|127|255)\.", r"\bip\b|address|host|server|client"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, True,
         r"^(4|5[1-5]|3[47]|6011|65)", r"^[0789]", r"card|visa|master|amex|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), True,
         r"^\+(1|3[0-9]|4[0-9])", r"^\+0", r"phone|tel|call|fax|mobile"),
    Kind("local_phone", r"(?<![0-9(+-])(?<!\+[0-9]{1,3}[\x20.-]{0,2})\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
         lambda m: _digits(m).rlike("^[2-9][0-9]{2}[2-9]"), False, r"^\([0-9]{3}\)", r"^[01]",
         r"phone|tel|call|fax|mobile"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|0000$"), False, r"^[0-7]", r"^9",
         r"ssn|social|security|\bid\b|insurance"),
    Kind("hidden_email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), False, r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", r"[0-9]$",
         r"mail|contact|write"),
)


def _vote(for_: Column, against: Column) -> Column:
    return F.when(for_, 1).when(against, -1).otherwise(0)


def candidates(text: Column) -> Column:
    """Every proposed span with the votes on it, as one array."""
    def of(number: int, k: Kind) -> Column:
        def before(x: Column) -> Column:
            return F.lower(F.right(x["g"], F.lit(40)))
        return match_spans(text, k.pattern, lambda x: F.lit(True), fields={
            "kind": ("int", lambda x: F.lit(number)),
            "format": ("int", lambda x: _vote(k.valid(x["m"]), F.lit(True))),
            "known": ("int", lambda x: _vote(x["m"].rlike(k.known), x["m"].rlike(k.unknown))),
            "context": ("int", lambda x: _vote(before(x).rlike(k.near), before(x).rlike(k.far)))})
    return F.concat(*[of(i, k) for i, k in enumerate(KINDS)])


def label_probabilities(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation over vote patterns: the probability that a span
    with such votes is personal data. Each labeler has its own chance of each
    vote on real and on false spans; each kind has its own share of real ones."""
    p = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        chance = np.zeros(len(p))
        for real, weight in ((True, p), (False, 1 - p)):
            w = weight * counts
            share = np.array([(w[kinds == k].sum() + 1) / (counts[kinds == k].sum() + 2) for k in kinds])
            log = np.log(share)
            for v in votes.T:
                # Two made-up votes for the labeler being right keep the classes from trading places.
                seen = np.array([w[v == x].sum() + 1 + 2 * (x == (1 if real else -1)) for x in (-1, 0, 1)])
                log += np.log(seen / seen.sum())[v + 1]
            chance = chance + log if real else chance - log
        p = 1 / (1 + np.exp(-np.clip(chance, -30, 30)))
    return p


def train_classifier(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method: one for each
    kind, then one for each labeler."""
    x = np.hstack([np.eye(len(KINDS))[kinds], votes.astype(float)])
    c = counts / counts.sum() * len(counts)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (c * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)),
                               x.T @ (c * (p - target)) + 0.1 * w)
        w -= np.clip(step, -5, 5)
    return w


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id and spans, an array of structs
    (start, end, kind, ...) in which kind is a position in ``KINDS``. Spans of the
    uncertain kinds need a probability of at least ``least``. A null text counts
    as empty; repeated rows and null ids are kept as they are."""
    seen = stored(docs.select("doc_id", candidates(text_of()).alias("spans")), "pii-candidates")
    rows = (seen.select(F.explode("spans").alias("s")).groupBy("s.kind", *[f"s.{v}" for v in LABELERS])
            .agg(F.count("*").alias("n")).orderBy("kind", *LABELERS).collect())  # at most 27 per kind
    if rows:
        kinds, counts = np.array([r["kind"] for r in rows]), np.array([float(r["n"]) for r in rows])
        votes = np.array([[r[v] for v in LABELERS] for r in rows])
        weights = train_classifier(kinds, votes, counts, label_probabilities(kinds, votes, counts))
    else:
        weights = np.zeros(len(KINDS) + len(LABELERS))
    base, of_votes = weights[:len(KINDS)], weights[len(KINDS):]
    certain = [i for i, k in enumerate(KINDS) if k.certain]

    def accepted(s: Column) -> Column:
        score = F.get(F.array(*[F.lit(float(w)) for w in base]), s["kind"])
        for v, w in zip(LABELERS, of_votes):
            score = score + s[v] * F.lit(float(w))
        return F.when(s["kind"].isin(certain), s["format"] == 1).otherwise(
            (s["format"] == 1) & (score >= float(np.log(least / (1 - least)))))

    return seen.select("doc_id", F.filter("spans", accepted).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``<folder>/documents.parquet``: counts of
    the certain kinds, a hash of their spans to compare runs by, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    certain = [(i, k.name) for i, k in enumerate(KINDS) if k.certain]
    order = ("kind", "start", "end")
    sure = F.filter("spans", lambda s: s["kind"].isin([i for i, _ in certain]))
    return found.select(
        "doc_id", *[count_of(F.col("spans"), i).alias(f"n_{name}") for i, name in certain],
        F.sha2(listed(sure, order, names), 256).alias("base_sha256"),
        listed(F.col("spans"), order, names).alias("spans"))
