"""Upsert the appointment change feed into a persistent current table.

The current table keeps one row per appointment: its version with the
latest ``loaded_at``. Merging is a max over versions, so applying a batch
twice or in any order gives the same table, and a late, older version never
replaces a newer one. The table is split into buckets by a hash of the
appointment's id. Each merge writes a new version of the buckets that its batch
touches, and no others, and commits it with the batch's id. Batches that wait
together are merged and committed together, so that catching up on years of them
writes the table once; after a stop, those without a commit are merged anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.sqlparts import BASE_CTES
from carelake.operators.current import latest_versions, parse_feed_times
from carelake.plans.versions import VersionedTable, batch_rows, feed_batches, work_dir
from carelake.schema import CURRENT_APPOINTMENT_COLUMNS, CURRENT_SCHEMA
from carelake.session import partitions_for
from carelake.sources.tables import ClinicData


#: Buckets of the current table. Fixed for the life of a table.
BUCKETS = 32


def bucket() -> Column:
    return F.pmod(F.xxhash64("appointment_id"), F.lit(BUCKETS)).cast("int")


class CurrentTable(VersionedTable):
    """Current appointments, of which a version holds only the buckets it changed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CURRENT_SCHEMA)

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """The table as of ``version`` (the latest by default), or only its ``buckets``:
        each as the last version that wrote it left it."""
        log = self.commits()
        if log is None:
            return None
        written = log.select("version", F.explode("buckets").alias("bucket"))
        if version is not None:
            written = written.filter(F.col("version") <= version)
        last = written.groupBy("bucket").agg(F.max("version").alias("version")).collect()
        paths = [f"{self.path(r['version'])}/bucket={r['bucket']}" for r in last
                 if buckets is None or r["bucket"] in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def buckets_since(self, version: int) -> list[int]:
        """Buckets that a version after ``version`` wrote."""
        log = self.commits().where(F.col("version") > version)
        return sorted(r[0] for r in log.select(F.explode("buckets")).distinct().collect())

    def merge(self, batch: DataFrame, latest: int | None, tag: str | list[str]) -> int:
        """Commit ``batch`` (raw feed rows, of one batch or several) on top of version ``latest``."""
        touched = sorted(r[0] for r in batch.select(bucket()).distinct().collect())
        version = (latest or 0) + 1
        if touched:
            base = self.read(latest, touched) if latest else self.spark.createDataFrame([], self.schema)
            rows = merge_rows(base, batch).withColumn("bucket", bucket())
            self.write(rows.hint("rebalance", F.col("bucket")), version, ["bucket"])
        self.commit(version, tag, touched)
        return version


def current_table(spark: SparkSession, path: str) -> CurrentTable:
    return CurrentTable(spark, path)


def merge_rows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current table after taking in ``batch`` (raw feed rows). Few rows are
    older versions, so they are sorted once, after the shuffle, in partitions that
    don't grow with the table."""
    incoming = parse_feed_times(batch)
    both = current.select(*CURRENT_APPOINTMENT_COLUMNS).unionByName(incoming)
    return latest_versions(both.repartition(partitions_for(both), "appointment_id"))


def merge_batch(table: CurrentTable, batch: DataFrame, tag: str,
                latest: int | None = None, done: set[str] | None = None) -> int:
    """Merge one batch into ``table`` as a new committed version, unless a
    batch with this tag was already committed. Returns the latest version.
    ``latest`` and ``done`` pass on a commit log the caller already read."""
    if done is None:
        done = table.tags()
    if latest is None:
        latest = table.latest()
    if tag in done:
        return latest
    version = table.merge(batch, latest, tag)
    done.add(tag)
    return version


def merge_feed(spark: SparkSession, feed: DataFrame, table: CurrentTable,
               unit: str = "quarter") -> DataFrame:
    """Merge the feed's batches (by ``loaded_at`` truncated to ``unit``) that
    aren't yet committed with the same rows, all in one version, and return the
    current table. A later delivery may add rows to any batch."""
    done = table.tags()
    latest = table.latest()
    waiting = {start: tag for start, tag in feed_batches(feed, unit) if tag not in done}
    if waiting:
        rows = batch_rows(feed, min(waiting), unit, max(waiting))
        rows = rows.filter(F.date_trunc(unit, "loaded_at").isin(list(waiting)))
        latest = table.merge(rows, latest, list(waiting.values()))
    return table.read(latest) if latest else table.read_or_empty()


def merge_appointment_batches(spark: SparkSession, root: str, out: str | None = None,
                              unit: str = "year") -> DataFrame:
    """Merge the whole feed of ``root`` into the current table at ``out``
    (a fresh folder under the session's shared folder by default)."""
    table = current_table(spark, out or work_dir(spark, "current_appointments"))
    return merge_feed(spark, ClinicData(spark, root).feed, table, unit)


MERGE_APPOINTMENT_BATCHES_SQL = BASE_CTES + """
SELECT * FROM cur
"""
