"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb

from carelake.schema import DELIVERIES, TABLE_NAMES

TABLES = [*TABLE_NAMES, *DELIVERIES[1:]]


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted([tuple(_norm(x) for x in r) for r in res.fetchall()], key=_key)


def spark_rows(df):
    return df.columns, sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=_key)


def assert_same(df, root: str, sql: str):
    cols, rows = spark_rows(df)
    dcols, drows = duck_rows(root, sql)
    assert cols == dcols
    assert len(rows) == len(drows)
    assert rows == drows
