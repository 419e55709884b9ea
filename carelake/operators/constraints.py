"""Declared constraints, checked as data-quality queries.

Parquet tables cannot enforce keys or constraints, so each declared rule
becomes a query that returns its violations. Each table is scanned once per
check: per-column tests are folded into one aggregate or one exploded array.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.exprs import canon, code_key
from carelake.schema import FOREIGN_KEYS, GENDERS, PRIMARY_KEYS, UNIQUE_COLUMNS, WIDTHS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, null_rows) for every column of ``df``, in one
    aggregate pass; zero counts included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(c).cast("long").alias("null_rows")) for c in df.columns])
    return agg.select(F.inline(rows))


def null_required_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values in every declared-required column of every table."""
    return _union([null_counts(df, name) for name, df in tables.items()])


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are null or held by more than one row. Numbers are
    grouped as such; only the values found become text."""
    value = code_key(key) if table == "diagnosis_types" else F.col(key)
    return (df.groupBy(value.alias("key_value"))
            .agg(F.count("*").alias("row_count"))
            .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
            .select(F.lit(table).alias("table_name"), F.col("key_value").cast("string").alias("key_value"),
                    "row_count"))


def duplicate_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys. ``tables['appointments']`` should be
    the current appointments."""
    return _union([duplicate_keys(tables[t], t, k) for t, k in PRIMARY_KEYS.items()])


def duplicate_unique_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of columns declared unique, compared ignoring case and
    trailing spaces (leading spaces count); nulls are ignored."""
    out = []
    for table, col in UNIQUE_COLUMNS:
        out.append(tables[table].filter(F.col(col).isNotNull())
                   .groupBy(canon(col).alias("value")).agg(F.count("*").alias("row_count"))
                   .filter(F.col("row_count") >= 2)
                   .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                           "value", "row_count"))
    return _union(out)


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str, label: str,
            normalise=None) -> DataFrame:
    """One row: child rows whose non-null ``col`` matches no parent ``key``,
    and the number of distinct such values."""
    c = child.select((normalise(col) if normalise else F.col(col)).alias("_v")).filter(
        F.col("_v").isNotNull())
    p = parent.select((normalise(key) if normalise else F.col(key)).alias("_v"))
    lost = c.join(p, "_v", "left_anti")
    return lost.agg(F.lit(label).alias("relationship"), F.count("*").alias("orphan_rows"),
                    F.count_distinct("_v").alias("orphan_values"))


def orphan_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts for the seven declared relationships. ``tables`` needs
    the raw tables plus ``current`` (current appointments); appointments are
    checked as current appointments."""
    out = []
    for label, child, col, parent, key in FOREIGN_KEYS:
        c = tables["current"] if child == "appointments" else tables[child]
        if parent == "appointments":
            p = tables["current"].select("appointment_id")
        else:
            p = tables[parent]
        norm = code_key if col == "diagnosis_code" else None
        out.append(orphans(c, col, p, key, label, norm))
    return _union(out)


def invalid_gender_values(patients: DataFrame) -> DataFrame:
    """Patients whose non-null gender is not Male, Female or Other, ignoring
    case and trailing spaces."""
    allowed = [g.lower() for g in GENDERS]
    return (patients.filter(F.col("gender").isNotNull() & ~canon("gender").isin(*allowed))
            .select("patient_id", "gender"))


def prescription_date_violations(prescriptions: DataFrame) -> DataFrame:
    """Prescriptions expiring strictly before they are issued."""
    return (prescriptions.filter(F.col("expiration_date") < F.col("issue_date"))
            .select("prescription_id", "appointment_id", "issue_date", "expiration_date"))


def overlong_values(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Text longer than its declared width, counting characters after
    removing trailing spaces; one array per row keeps it to one pass. Only
    rows with a text that is too long as it stands need the array."""
    key = df.columns[0]
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.length(F.rtrim(F.col(c))).alias("length"),
                               F.lit(w).alias("_w")) for c, w in widths.items()])
    return (df.where(reduce(or_, [F.length(c) > w for c, w in widths.items()]))
            .select(F.col(key).cast("string").alias("row_key"),
                    F.explode(F.filter(items, lambda x: x["length"] > x["_w"])).alias("x"))
            .select(F.lit(table).alias("table_name"), "x.column_name", "row_key", "x.length")
            .distinct())


def overlong_strings(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([overlong_values(tables[t], t, w) for t, w in WIDTHS.items()])


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules.

def _null_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows FROM {table}" for c in cols)


def null_required_values_sql() -> str:
    from carelake.schema import RAW_SCHEMAS
    return "\nUNION ALL\n".join(_null_sql(t, s.fieldNames()) for t, s in RAW_SCHEMAS.items())


NULL_REQUIRED_VALUES_SQL = null_required_values_sql()


def _dup_key_sql() -> str:
    from carelake.functions.sqlparts import BASE_CTES
    parts = []
    for t, k in PRIMARY_KEYS.items():
        src = "cur" if t == "appointments" else t
        kt = f"upper(rtrim({k}))" if t == "diagnosis_types" else f"CAST({k} AS VARCHAR)"
        parts.append(f"SELECT '{t}' AS table_name, {kt} AS key_value, "
                     f"CAST(count(*) AS BIGINT) AS row_count FROM {src} GROUP BY 2 "
                     f"HAVING count(*) > 1 OR {kt} IS NULL")
    return BASE_CTES + "\n" + "\nUNION ALL\n".join(parts)


DUPLICATE_PRIMARY_KEYS_SQL = _dup_key_sql()

DUPLICATE_UNIQUE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, lower(rtrim({c})) AS value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t} WHERE {c} IS NOT NULL GROUP BY 3 "
    f"HAVING count(*) >= 2" for t, c in UNIQUE_COLUMNS)


def _orphan_sql() -> str:
    from carelake.functions.sqlparts import BASE_CTES
    parts = []
    for label, child, col, parent, key in FOREIGN_KEYS:
        c = "cur" if child == "appointments" else child
        p = "cur" if parent == "appointments" else parent
        cv, pv = (f"upper(rtrim({col}))", f"upper(rtrim({key}))") if col == "diagnosis_code" \
            else (col, key)
        parts.append(
            f"SELECT '{label}' AS relationship, CAST(count(*) AS BIGINT) AS orphan_rows, "
            f"CAST(count(DISTINCT v) AS BIGINT) AS orphan_values FROM "
            f"(SELECT {cv} AS v FROM {c} WHERE {col} IS NOT NULL AND {cv} NOT IN "
            f"(SELECT {pv} FROM {p} WHERE {key} IS NOT NULL))")
    return BASE_CTES + "\n" + "\nUNION ALL\n".join(parts)


ORPHAN_FOREIGN_KEYS_SQL = _orphan_sql()

INVALID_GENDER_VALUES_SQL = """
SELECT patient_id, gender FROM patients
WHERE gender IS NOT NULL AND lower(rtrim(gender)) NOT IN ('male', 'female', 'other')
"""

PRESCRIPTION_DATE_VIOLATIONS_SQL = """
SELECT prescription_id, appointment_id, issue_date, expiration_date
FROM prescriptions WHERE expiration_date < issue_date
"""


def _overlong_sql() -> str:
    from carelake.schema import RAW_SCHEMAS
    parts = []
    for t, widths in WIDTHS.items():
        key = RAW_SCHEMAS[t].fieldNames()[0]
        for c, w in widths.items():
            parts.append(f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, "
                         f"CAST({key} AS VARCHAR) AS row_key, "
                         f"CAST(length(rtrim({c})) AS INTEGER) AS length FROM {t} "
                         f"WHERE length(rtrim({c})) > {w}")
    return "\nUNION\n".join(parts)


OVERLONG_STRINGS_SQL = _overlong_sql()


def check_domain(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Rows whose non-null ``col`` is outside ``allowed`` (ignoring case and
    trailing spaces)."""
    return df.filter(F.col(col).isNotNull() & ~canon(col).isin(*[a.lower() for a in allowed]))


def check_row(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Rows breaking a cross-column rule; an unknown (null) result passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))
