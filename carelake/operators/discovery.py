"""Which columns refer to which table's key, found from the values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import canon
from carelake.schema import RAW_SCHEMAS
from carelake.session import stored

#: With fewer sampled values than this, a sample rules nothing out.
TELLING = 20


def _as_text(df: DataFrame, name: str) -> Column:
    """A value as text; text itself without regard to case and trailing spaces."""
    return canon(name) if df.schema[name].dataType.typeName() == "string" else F.col(name).cast("string")


def _values(tables: dict[str, DataFrame], columns: dict[int, tuple[str, str]]) -> DataFrame:
    """The values other than null of the numbered columns (table, name), each with how
    many rows hold it. Every table is read once."""
    parts = []
    for table, df in tables.items():
        wanted = [F.struct(F.lit(i).alias("column"), _as_text(df, c).alias("value")) for i, (t, c) in columns.items() if t == table]
        if wanted:
            parts.append(df.select(F.inline(F.array(*wanted))).where("value IS NOT NULL"))
    return reduce(DataFrame.unionByName, parts).groupBy("column", "value").agg(F.count("*").alias("n"))


def _profile(tables: dict[str, DataFrame]) -> dict[tuple[str, str], tuple[int, int, int]]:
    """For each column its rows, those that aren't null, and about how many values it has."""
    rows = [df.agg(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(c).alias("c"), F.count("*").alias("rows"), F.count(c).alias("held"),
                                      F.approx_count_distinct(_as_text(df, c)).alias("about")) for c in df.columns]).alias("x"))
            for t, df in tables.items()]
    return {(r.t, r.c): (r.rows, r.held, r.about) for r in reduce(DataFrame.unionByName, rows).select(F.inline("x")).collect()}


def table_relationships(tables: dict[str, DataFrame], least: float = 0.99, sample: int = 1_000) -> DataFrame:
    """The references between ``tables``: columns with repeated values of whose rows a share
    of ``least`` or more holds a value of another table's key, a column without nulls and
    repeats. Of several keys it is the one whose values occur most fully, then the first by name.

    Most pairs of columns have nothing in common. A sketch of distinct values first leaves out
    columns that repeat too much to be a key; then ``sample`` rows of each table leave out pairs
    of which under half match where nearly all should. Only what remains is compared in full,
    each value once with its number of rows, so that a frequent value is no burden."""
    profile = _profile(tables)
    number = {column: i for i, column in enumerate(sorted(profile))}
    column_of = {i: column for column, i in number.items()}
    kind = {i: tables[t].schema[c].dataType for i, (t, c) in column_of.items()}
    spark = next(iter(tables.values())).sparkSession
    schema = ("child_table string, child_column string, parent_table string, parent_column string, "
              "child_rows bigint, matched_rows bigint")

    likely = {i: column_of[i] for i in column_of if 0 < profile[column_of[i]][0] == profile[column_of[i]][1] <= profile[column_of[i]][2] / 0.7}
    if not likely:
        return spark.createDataFrame([], schema)
    values = stored(_values(tables, likely), "key-values")
    key_rows = {r["column"]: r.rows for r in values.groupBy("column").agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
                .where("most = 1").collect()}
    keys = values.where(F.col("column").isin(list(key_rows))).select(F.col("column").alias("parent"), "value")

    held = {i: c for i, c in column_of.items() if profile[c][1] and kind[i] in {kind[k] for k in key_rows}}
    if not held:
        return spark.createDataFrame([], schema)
    seen = stored(_values({t: df.orderBy(F.rand(7)).limit(sample) for t, df in tables.items()}, held), "sampled-values")
    drawn = {r["column"]: r.n for r in seen.groupBy("column").agg(F.sum("n").alias("n")).collect()}
    # The sample has at most as many rows as columns times `sample`.
    met = {(r["column"], r.parent): r.n for r in keys.join(F.broadcast(seen), "value")
           .groupBy("column", "parent").agg(F.sum("n").alias("n")).collect()}
    pairs = [(i, k) for i in held for k in key_rows if kind[i] == kind[k] and column_of[i][0] != column_of[k][0]
             and (drawn.get(i, 0) < TELLING or 2 * met.get((i, k), 0) >= drawn[i])]
    if not pairs:
        return spark.createDataFrame([], schema)

    counted = stored(_values(tables, {i: column_of[i] for i, _ in pairs}), "reference-values")
    children = counted.groupBy("column").agg(F.sum("n").alias("child_rows"), F.max("n").alias("most")).where("most > 1")
    names = spark.createDataFrame([(i, k, *column_of[i], *column_of[k], key_rows[k]) for i, k in pairs],
                                  "column int, parent int, child_table string, child_column string, "
                                  "parent_table string, parent_column string, key_rows bigint")
    matched = (counted.join(F.broadcast(names.select("column", "parent")), "column").join(keys, ["parent", "value"])
               .groupBy("column", "parent").agg(F.sum("n").alias("matched_rows"), F.count("*").alias("met")))
    best = Window.partitionBy("column").orderBy((F.col("met") / F.col("key_rows")).desc(), "parent_table", "parent_column")
    return (matched.join(children, "column").where(F.col("matched_rows") / F.col("child_rows") >= least)
            .join(F.broadcast(names), ["column", "parent"]).withColumn("place", F.row_number().over(best)).where("place = 1")
            .select("child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows"))


def _value_sql(table: str, column: str, kind: str) -> str:
    value = f"lower(rtrim({column}))" if kind == "string" else f"CAST({column} AS VARCHAR)"
    source = "latest" if table == "appointments" else table
    return f"SELECT '{table}' AS t, '{column}' AS c, '{kind}' AS kind, {value} AS v FROM {source}"


TABLE_RELATIONSHIPS_SQL = f"""
WITH latest AS (
  SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY loaded_at DESC) = 1
), held AS (
  {' UNION ALL '.join(_value_sql(t, f.name, f.dataType.typeName()) for t, s in RAW_SCHEMAS.items() for f in s)}
), counted AS (SELECT t, c, kind, v, count(*) AS n FROM held GROUP BY ALL
), columns AS (
  SELECT t, c, kind, sum(n) AS n_rows, sum(n) FILTER (v IS NOT NULL) AS n_held, max(n) FILTER (v IS NOT NULL) AS most
  FROM counted GROUP BY ALL
), keys AS (SELECT * FROM columns WHERE n_rows = n_held AND most = 1
), matched AS (
  SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc, sum(a.n) AS n, count(*) AS met
  FROM counted a JOIN (SELECT counted.* FROM counted JOIN keys USING (t, c)) b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t GROUP BY ALL
)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column,
       CAST(r.n_held AS BIGINT) AS child_rows, CAST(m.n AS BIGINT) AS matched_rows
FROM matched m JOIN columns r ON r.t = ct AND r.c = cc JOIN keys k ON k.t = pt AND k.c = pc
WHERE r.most > 1 AND CAST(m.n AS DOUBLE) / r.n_held >= 0.99
QUALIFY row_number() OVER (PARTITION BY ct, cc ORDER BY CAST(met AS DOUBLE) / k.n_rows DESC, pt, pc) = 1
"""
