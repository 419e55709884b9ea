"""Versioned tables on a shared file system.

A versioned table is a folder of immutable version folders plus an
append-only commit log. A version becomes visible only once its commit
record is written, so readers never see a half-written version, a failed or
dry run leaves the previous version readable, and a stopped job can resume:
a version written but not committed is simply written again.

Nothing here overwrites a path that the running plan reads.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import shared_dir, work_dir

__all__ = ["VersionedTable", "batch_rows", "feed_batches", "next_bound", "read_or_none",
           "shared_dir", "work_dir"]

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    # The buckets that the version wrote, for tables that are split into buckets.
    T.StructField("buckets", T.ArrayType(T.IntegerType())),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (possibly remote) file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def count_files(spark: SparkSession, pattern: str) -> int:
    """How many files match ``pattern`` on their (possibly remote) file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return len(found) if found is not None else 0


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None):
    if not path_exists(spark, path):
        return None
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) \
                or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class VersionedTable:
    """Immutable versions ``<root>/v<NNNNNN>`` and a commit log ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def commits(self) -> DataFrame | None:
        return read_or_none(self.spark, f"{self.root}/_commits", _COMMIT_SCHEMA)

    def latest(self) -> int | None:
        log = self.commits()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def tags(self) -> set[str]:
        """Tags of committed versions (batch ids, stage names): one row per
        commit, a set bounded by the number of runs, not by the data."""
        log = self.commits()
        return set() if log is None else {r[0] for r in log.select("tag").collect()}

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> str:
        """Write an uncommitted version; rewriting one is safe until commit."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(version))
        return self.path(version)

    def commit(self, version: int, tag: str | list[str], buckets: list[int] | None = None) -> None:
        """Make ``version`` visible. With several tags all of them are recorded at
        once, in one file."""
        tags = F.explode(F.lit(tag)) if isinstance(tag, list) else F.lit(tag)
        values = F.lit(version), tags, F.localtimestamp(), F.lit(buckets)
        (self.spark.range(0, 1, 1, 1)
         .select(*[v.alias(f.name) for v, f in zip(values, _COMMIT_SCHEMA)])
         .select(*[F.col(f.name).cast(f.dataType) for f in _COMMIT_SCHEMA])
         .write.mode("append").parquet(f"{self.root}/_commits"))

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        r = self.spark.read
        if self.schema is not None:
            r = r.schema(self.schema)
        return r.parquet(self.path(v))

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        if df is None:
            if self.schema is None:
                raise ValueError("an empty table needs a schema")
            return self.spark.createDataFrame([], self.schema)
        return df


class AppendedTable(VersionedTable):
    """A table of which every version holds only the rows that one batch added."""

    def versions(self) -> list[int]:
        """The committed versions, one or two per batch, in order."""
        log = self.commits()
        return [] if log is None else sorted(r[0] for r in log.select("version").distinct().collect())

    def of(self, versions: list[int]) -> DataFrame:
        """The rows of these versions together."""
        paths = [self.path(v) for v in versions]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def all(self) -> DataFrame:
        return self.of(self.versions())


def feed_batches(feed: DataFrame, unit: str = "quarter") -> list[tuple[_dt.datetime, str]]:
    """The feed's load batches (``loaded_at`` truncated to ``unit``), in order,
    as (start, tag). The tag covers the batch's rows, so that a batch which a
    later delivery adds to gets a new tag and is taken in again. One value per
    calendar unit: the list is bounded by the feed's time span, not its size."""
    rows = (feed.groupBy(F.date_trunc(unit, "loaded_at").alias("b"))
            .agg(F.count("*").alias("n"),
                 F.sum(F.xxhash64("appointment_id", "loaded_at").cast("decimal(38,0)")).alias("h"))
            .filter("b IS NOT NULL").orderBy("b").collect())
    return [(r["b"], f"{unit}:{r['b'].isoformat()}:{r['n']}:{r['h']}") for r in rows]


def next_bound(start: _dt.datetime, unit: str) -> _dt.datetime:
    if unit == "day":
        return start + _dt.timedelta(days=1)
    if unit == "week":
        return start + _dt.timedelta(days=7)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    m = start.month - 1 + months
    return start.replace(year=start.year + m // 12, month=m % 12 + 1)


def batch_rows(feed: DataFrame, start: _dt.datetime, unit: str,
               last: _dt.datetime | None = None) -> DataFrame:
    """Rows of one load batch, or of all from ``start`` to ``last``; a plain range
    on ``loaded_at`` reaches the Parquet scan as pushed filters."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(next_bound(last or start, unit)).cast("timestamp_ntz")
    return feed.filter((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi))
