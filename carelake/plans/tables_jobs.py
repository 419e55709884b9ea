"""Table-building jobs: typed load, version history, month-partitioned
current appointments and the incremental monthly refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.exprs import month_start
from carelake.functions.sqlparts import BASE_CTES, PARSED_FEED
from carelake.operators.current import (
    active_appointments,
    doctor_clinics,
    parse_feed_times,
)
from carelake.plans.merge import CurrentTable, current_table, merge_batch
from carelake.plans.versions import VersionedTable, batch_rows, feed_batches, work_dir
from carelake.schema import CURRENT_APPOINTMENT_COLUMNS, CURRENT_SCHEMA, RAW_SCHEMAS, TABLE_NAMES
from carelake.session import partitions_for
from carelake.sources.tables import ClinicData, check_files, read_raw

# --------------------------------------------------------------------------
# load_raw_tables


def load_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the eight raw tables under their declared schemas (a missing or
    mistyped column fails the load), write each unchanged as a typed table
    ``<out>/<table>``, and report the rows each yields. Writing overwrites,
    so running the load twice gives the same tables."""
    out = (out or work_dir(spark, "raw")).rstrip("/")
    counts = []
    for name in TABLE_NAMES:
        check_files(spark, root, name)
        read_raw(spark, root, name).write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{out}/{name}")
                      .agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_loaded")))
    return reduce(DataFrame.unionByName, counts)


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM {t}"
    for t in TABLE_NAMES)

# --------------------------------------------------------------------------
# appointment_version_history

HISTORY_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])


def version_intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals of distinct versions (parsed time): each version is
    valid from its ``loaded_at`` until the next version's, the latest one is
    current. The window is partitioned by appointment."""
    w = Window.partitionBy("appointment_id").orderBy("loaded_at")
    nxt = F.lead("loaded_at").over(w)
    return versions.select(*CURRENT_APPOINTMENT_COLUMNS,
                           F.col("loaded_at").alias("valid_from"), nxt.alias("valid_to"),
                           nxt.isNull().alias("is_current"))


def update_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Take in a feed batch: a newer version closes the previously current one,
    and a version held already changes nothing. One shuffle by appointment and one
    sort do, in partitions that don't grow with the history."""
    rows = history.select(*CURRENT_APPOINTMENT_COLUMNS).unionByName(parse_feed_times(batch))
    rows = rows.repartition(partitions_for(rows), "appointment_id")
    w = Window.partitionBy("appointment_id").orderBy("loaded_at")
    again = (F.row_number().over(w) > 1) & F.lag("loaded_at").over(w).eqNullSafe(F.col("loaded_at"))
    return version_intervals(rows.withColumn("_again", again).where("NOT _again"))


def appointment_version_history(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Take the feed of ``root`` into the version history kept at ``out`` and
    return the history. A newer version closes the one before it; without an
    earlier history the feed starts one."""
    table = VersionedTable(spark, out or work_dir(spark, "appointment_history"), HISTORY_SCHEMA)
    version = (table.latest() or 0) + 1
    table.write(update_history(table.read_or_empty(), ClinicData(spark, root).feed), version)
    table.commit(version, f"delivery:{version}")
    return table.read(version)


APPOINTMENT_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (appointment_id, loaded_at) * FROM ({PARSED_FEED})
           ORDER BY appointment_id, loaded_at)
SELECT *, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY appointment_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY appointment_id ORDER BY loaded_at) IS NULL AS is_current
FROM v
"""

# --------------------------------------------------------------------------
# write_month_partitioned_appointments

PARTITIONED_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [
    T.StructField("month_start", T.DateType())])


def write_month_partitioned(appts: DataFrame, path: str) -> None:
    """Write appointments partitioned by ``month_start``, derived here from
    the final ``appointment_date`` so it reflects every date repair. A month
    too large for one task is written by several."""
    (appts.select(*CURRENT_APPOINTMENT_COLUMNS)
     .withColumn("month_start", month_start("appointment_date"))
     .hint("rebalance", F.col("month_start"))
     .write.mode("overwrite").partitionBy("month_start").parquet(path))


def read_month_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def write_month_partitioned_appointments(spark: SparkSession, root: str,
                                         out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "appointments_by_month")
    write_month_partitioned(ClinicData(spark, root).current, out)
    return read_month_partitioned(spark, out)


WRITE_MONTH_PARTITIONED_APPOINTMENTS_SQL = BASE_CTES + """
SELECT *, CAST(date_trunc('month', appointment_date) AS DATE) AS month_start FROM cur
"""

# --------------------------------------------------------------------------
# incremental_month_refresh

MONTHLY_SCHEMA = T.StructType([
    T.StructField("clinic_id", T.LongType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("active_appointments", T.LongType()),
])


def monthly_active_counts(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                          clinics: DataFrame) -> DataFrame:
    """Active current appointments per (clinic_id, month_start)."""
    per_doctor = (active_appointments(current, statuses)
                  .filter(F.col("appointment_date").isNotNull())
                  .groupBy("doctor_id", month_start("appointment_date").alias("month_start"))
                  .agg(F.count("*").alias("n")))
    return (per_doctor.join(doctor_clinics(staff, clinics), "doctor_id")
            .groupBy("clinic_id", "month_start")
            .agg(F.sum("n").alias("active_appointments")))


class MonthlyCounts(VersionedTable):
    """Monthly counts, of which a version holds only the months it recomputed. Its tag
    names the version of the current table that the counts reflect since then."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, T.StructType(MONTHLY_SCHEMA.fields + [T.StructField("version", T.LongType())]))

    def reflected(self) -> int:
        log = self.commits()
        return 0 if log is None else int(log.agg(F.max_by("tag", "version")).first()[0].split(":")[1])

    def read(self, version: int | None = None) -> DataFrame:
        """Each month as the last version that recomputed it, up to ``version``, left it."""
        log = self.commits()
        if log is not None and version is not None:
            log = log.where(F.col("version") <= version)
        last = [] if log is None else log.select("version", F.explode("buckets").alias("month")).groupBy("month").agg(
            F.max("version")).collect()  # a row per month
        if not last:
            return self.spark.createDataFrame([], MONTHLY_SCHEMA)
        paths = [self.path(v) for v in sorted({v for _, v in last})]
        latest = self.spark.createDataFrame(list(map(tuple, last)), "month int, version long")
        rows = self.spark.read.schema(self.schema).parquet(*paths).withColumn("month", month_number("month_start"))
        return rows.join(F.broadcast(latest), ["month", "version"]).select(*MONTHLY_SCHEMA.fieldNames())


def month_number(day: str) -> Column:
    return F.year(day) * 100 + F.month(day)


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months in which an appointment lies or lay whose version differs between two states
    of the current table."""
    was = old.select("appointment_id", F.col("loaded_at").alias("was"), F.col("appointment_date").alias("old_date"))
    changed = was.join(new.select("appointment_id", "loaded_at", "appointment_date"), "appointment_id", "full_outer").where(
        "NOT (was <=> loaded_at)")
    return (changed.select(F.explode(F.array("old_date", "appointment_date")).alias("day")).where("day IS NOT NULL")
            .select(month_number("day").alias("month")).distinct())


def refresh_months(result: MonthlyCounts, cur: CurrentTable, version: int, d: ClinicData) -> None:
    """Recompute the months in which ``version`` of the current table differs from the one
    that ``result`` reflects. Other months keep their files."""
    before = result.reflected()
    if before == version:
        return
    buckets = cur.buckets_since(before)
    old = cur.read(before, buckets) if before else d.spark.createDataFrame([], CURRENT_SCHEMA)
    months = sorted(r["month"] for r in changed_months(old, cur.read(version, buckets)).collect())  # a row per month
    rows = cur.read(version).where(month_number("appointment_date").isin(months))
    number = (result.latest() or 0) + 1
    result.write(monthly_active_counts(rows, d.statuses, d.staff, d.clinics).withColumn("version", F.lit(number).cast("long")), number)
    result.commit(number, f"current:{version}", months)


def incremental_month_refresh(spark: SparkSession, root: str, out: str | None = None,
                              unit: str = "year") -> DataFrame:
    """Apply the feed batch by batch, and after each one recompute the months it changed.
    What changed is read from the current table itself, so that a run that stopped after
    a merge is made up for by the next, whatever was delivered in between."""
    out = (out or work_dir(spark, "monthly_active")).rstrip("/")
    d = ClinicData(spark, root)
    cur, result = current_table(spark, f"{out}/current"), MonthlyCounts(spark, f"{out}/monthly")
    done, latest = cur.tags(), cur.latest()
    if latest:
        refresh_months(result, cur, latest, d)
    for start, tag in feed_batches(d.feed, unit):
        if tag not in done:
            latest = merge_batch(cur, batch_rows(d.feed, start, unit), tag, latest, done)
            refresh_months(result, cur, latest, d)
    return result.read()


INCREMENTAL_MONTH_REFRESH_SQL = BASE_CTES + """
SELECT dc.clinic_id, CAST(date_trunc('month', act.appointment_date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS active_appointments
FROM act JOIN dc ON dc.doctor_id = act.doctor_id
WHERE act.appointment_date IS NOT NULL
GROUP BY 1, 2
"""
