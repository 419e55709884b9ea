"""Positions of regular-expression matches as plain column expressions.

``split`` gives the text between the matches and ``regexp_extract_all`` the
matches themselves; adding up their lengths yields each match's code-point
offsets without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column], group: int = 0,
                fields: dict[str, tuple[str, Callable[[Column], Column]]] | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` in ``text``.

    ``keep`` tests a match given as a struct of ``m`` (the match), ``v`` (its
    capture group number ``group``) and ``g`` (the text since the previous match).
    A match that fails is dropped, and what it covers isn't searched again.
    ``fields`` maps further fields of a span to their type and an expression on
    the same struct. Returns an array of structs (start, end, ...) with exclusive
    ends, empty for a null text or one without matches."""
    fields = fields or {}
    kind = "array<struct<start:int,end:int" + "".join(
        f",{name}:{type_}" for name, (type_, _) in fields.items()) + ">>"
    none = F.array().cast(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    pairs = F.zip_with(matches, values, lambda m, v: F.struct(m.alias("m"), v.alias("v")))
    # The text after the last match comes last and has no match beside it.
    parts = F.zip_with(F.split(text, pattern, -1), pairs, lambda g, x: F.struct(
        g.alias("g"), x["m"].alias("m"), x["v"].alias("v")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["g"])
        end = start + F.coalesce(F.length(part["m"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"),
                        *[f(part).cast(type_).alias(name) for name, (type_, f) in fields.items()])
        kept = part["m"].isNotNull() & F.coalesce(keep(part), F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["out"], span))
                        .otherwise(state["out"]).alias("out"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), step,
                        lambda state: state["out"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def count_of(spans: Column, kind: int) -> Column:
    """How many of ``spans`` are of the kind with this number."""
    # The test takes one parameter: Spark passes the place in the array to a second one.
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, order: tuple[str, ...], kinds: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas. ``spans`` holds structs
    with ``kind`` as a number from 0 into ``kinds``; ``order`` names the fields
    to sort by."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[f].alias(f) for f in order])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
