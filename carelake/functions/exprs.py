"""Column helpers. Every helper returns a built-in Spark ``Column`` so that
the expressions stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.schema import LABEL_FIXES

ColumnOrName = Column | str

# H:MM, HH:MM or HH:MM:SS with hour < 24 and minutes, seconds < 60.
_TIME_RE = r"^([0-9]:[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: ColumnOrName) -> Column:
    """Seconds since midnight for ``H:MM``, ``HH:MM`` or ``HH:MM:SS`` text with
    hour < 24 and minutes, seconds < 60; null for anything else."""
    t = _col(text)
    h = F.substring_index(t, ":", 1).try_cast("int")
    m = F.substr(t, F.instr(t, ":") + 1, F.lit(2)).try_cast("int")
    s = F.when(F.length(t) == 8, F.substring(t, 7, 2).try_cast("int")).otherwise(0)
    return F.when(t.rlike(_TIME_RE), h * 3600 + m * 60 + s).cast("int")


def hhmm(text: str) -> int:
    """Seconds since midnight of a literal ``HH:MM`` or ``HH:MM:SS``."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def canon(c: ColumnOrName) -> Column:
    """Lower-cased text without trailing spaces: the form used wherever text
    compares ignoring case and trailing spaces. Leading spaces still count."""
    return F.lower(F.rtrim(_col(c)))


def code_key(c: ColumnOrName) -> Column:
    """Diagnosis code upper-cased without trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def status_label(c: ColumnOrName) -> Column:
    """Relabel a raw status name: ``Cancelled`` reads as ``Canceled`` and
    ``Checked_In`` as ``Checked In`` (ignoring case and trailing spaces);
    other labels stay as stored."""
    col = _col(c)
    out = col
    for raw, fixed in LABEL_FIXES.items():
        out = F.when(canon(col) == raw, F.lit(fixed)).otherwise(out)
    return out


def status_key(c: ColumnOrName) -> Column:
    """Lower-case comparison key of the relabelled status name."""
    return canon(status_label(c))


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month, as a date (null stays null)."""
    return F.trunc(_col(d), "month")


def is_weekend(d: ColumnOrName) -> Column:
    """True on Saturday or Sunday, null for a null date."""
    return F.weekday(_col(d)) >= 5


def is_weekday(d: ColumnOrName) -> Column:
    return F.weekday(_col(d)) < 5


def _as_date(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, (_dt.date, str)):
        return F.lit(str(v)).cast("date")
    raise TypeError(f"expected a date, got {v!r}")


def age_years(dob: ColumnOrName, as_of) -> Column:
    """Completed years between ``dob`` and ``as_of``: the year difference,
    less one if ``as_of``'s (month, day) precedes the birthday's. A 29
    February birthday counts on 1 March in non-leap years; births after
    ``as_of`` give negative ages; a null birth gives null."""
    b = _col(dob)
    a = _as_date(as_of)
    before = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def lit_date(v) -> Column:
    return _as_date(v)


def percent_3(n: ColumnOrName, total: ColumnOrName) -> Column:
    """``100 * n / total`` rounded to three decimals, halves away from zero,
    as ``decimal(10,3)``. Stays in decimal arithmetic throughout."""
    num = _col(n).cast("decimal(20,0)") * F.lit(Decimal("100"))
    q = num / _col(total).cast("decimal(20,0)")
    return F.round(q, 3).cast("decimal(10,3)")
