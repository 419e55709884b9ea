"""Streaming jobs: current-table upserts, daily clinic volume with
retractions, double-booking alerts and inactive-case alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.current import (
    active_appointments,
    doctor_clinics,
    inactive_appointments,
    labelled_statuses,
    latest_versions,
    parse_feed_times,
)
from carelake.plans.merge import MERGE_APPOINTMENT_BATCHES_SQL
from carelake.plans.versions import AppendedTable, work_dir
from carelake.schema import CURRENT_SCHEMA, RAW_SCHEMAS
from carelake.sources.tables import ClinicData
from carelake.streaming.feeds import run_batches, table_stream

STREAM_APPOINTMENT_UPSERTS_SQL = MERGE_APPOINTMENT_BATCHES_SQL


class StreamedTable(AppendedTable):
    """Rows taken from a stream. Each batch writes its own rows and nothing else; a batch
    that is repeated after a stop finds the same earlier rows and is written once."""

    def add(self, rows: DataFrame, epoch: int) -> None:
        tag = f"epoch:{epoch}"
        if tag not in self.tags():
            self.write(rows, 2 * epoch)
            self.commit(2 * epoch, tag)

    def before(self, epoch: int) -> DataFrame:
        return self.of([v for v in self.versions() if v < 2 * epoch])

    def batch(self, epoch: int) -> DataFrame:
        return self.of([2 * epoch])


class StreamedAppointments(StreamedTable):
    """Appointment versions taken from a stream, merged on reading: of each appointment the
    latest loaded one is current. After 16 batches, 32, 64 and so on, the current rows are
    written once more and stand for all before them. That keeps reading cheap, and all these
    copies together no larger than the feed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CURRENT_SCHEMA)

    def of(self, versions: list[int]) -> DataFrame:
        last = max((v for v in versions if v % 2), default=-1)
        return super().of([v for v in versions if v >= last])

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Take in a batch of raw feed rows."""
        self.add(parse_feed_times(latest_versions(batch)), epoch)
        batches = epoch + 1
        if batches >= 16 and batches & (batches - 1) == 0 and f"sum:{epoch}" not in self.tags():
            self.write(self.current(), 2 * epoch + 1)
            self.commit(2 * epoch + 1, f"sum:{epoch}")

    def current(self) -> DataFrame:
        return latest_versions(self.all())

    def standing(self, alerts: DataFrame, appointment: str, loaded: str) -> DataFrame:
        """The ``alerts`` whose version of an appointment is still the current one."""
        latest = self.all().groupBy(F.col("appointment_id").alias(appointment)).agg(F.max("loaded_at").alias(loaded))
        return alerts.join(latest, [appointment, loaded], "left_semi")


def stream_appointment_upserts(spark: SparkSession, root: str, out: str | None = None,
                               once: bool = True) -> DataFrame:
    """Keep ``<out>/current`` up to date from the appointment feed stream."""
    out = (out or work_dir(spark, "stream_upserts")).rstrip("/")
    table = StreamedAppointments(spark, f"{out}/current")
    run_batches(table_stream(spark, root, "appointments"), table.take, f"{out}/_checkpoint", once)
    return table.current()


# --------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("clinic_id", T.LongType()),
    T.StructField("appointment_date", T.DateType()),
    T.StructField("active_appointments", T.LongType()),
])


def changed_versions(before: DataFrame, batch: DataFrame) -> DataFrame:
    """Versions that became current by ``batch`` (``sign`` 1) and those that they
    supersede (``sign`` -1). Repeats and late older versions change nothing."""
    rows = before.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
    w = Window.partitionBy("appointment_id").orderBy(F.desc("loaded_at"), "new")
    place = (rows.withColumn("_rn", F.row_number().over(w)).withColumn("_changed", F.first("new").over(w))
             .withColumn("_old", F.count(F.when(~F.col("new"), 1)).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (place.where("_changed AND (_rn = 1 OR (NOT new AND _old = 1))")
            .withColumn("sign", F.when(F.col("new"), 1).otherwise(-1)).drop("new", "_rn", "_changed", "_old"))


def stream_daily_clinic_volume(spark: SparkSession, root: str, out: str | None = None,
                               once: bool = True) -> DataFrame:
    """Active appointments per (clinic_id, appointment_date), kept up to date
    from the feed: each batch retracts the superseded versions (-1) and adds
    the new ones (+1), so late versions move counts between days."""
    out = (out or work_dir(spark, "stream_daily_volume")).rstrip("/")
    d = ClinicData(spark, root)
    cur = StreamedAppointments(spark, f"{out}/current")
    changes = StreamedTable(spark, f"{out}/daily", DAILY_SCHEMA)
    clinic_of = doctor_clinics(d.staff, d.clinics)
    needed = ["appointment_id", "loaded_at", "doctor_id", "appointment_date", "status_id"]

    def handle(batch: DataFrame, epoch: int) -> None:
        cur.take(batch, epoch)
        changed = changed_versions(cur.before(epoch).select(*needed), cur.batch(epoch).select(*needed))
        per_doctor = (active_appointments(changed, d.statuses).filter(F.col("appointment_date").isNotNull())
                      .groupBy("doctor_id", "appointment_date").agg(F.sum("sign").alias("n")))
        changes.add(per_doctor.join(clinic_of, "doctor_id").groupBy("clinic_id", "appointment_date")
                    .agg(F.sum("n").alias("active_appointments")).filter(F.col("active_appointments") != 0), epoch)

    run_batches(table_stream(spark, root, "appointments"), handle, f"{out}/_checkpoint", once)
    return (changes.all().groupBy("clinic_id", "appointment_date")
            .agg(F.sum("active_appointments").alias("active_appointments"))
            .filter(F.col("active_appointments") > 0))


def _daily_sql() -> str:
    from carelake.functions.sqlparts import BASE_CTES
    return BASE_CTES + """
SELECT dc.clinic_id, act.appointment_date, CAST(count(*) AS BIGINT) AS active_appointments
FROM act JOIN dc ON dc.doctor_id = act.doctor_id
WHERE act.appointment_date IS NOT NULL GROUP BY 1, 2
"""


STREAM_DAILY_CLINIC_VOLUME_SQL = _daily_sql()

# --------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("other_appointment_id", T.LongType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("appointment_date", T.DateType()),
    T.StructField("appointment_time", T.IntegerType()),
])
SLOT = ["doctor_id", "appointment_date", "appointment_time"]


def slot_pairs(appts: DataFrame) -> DataFrame:
    """Pairs of distinct appointments sharing a slot, smaller id first: an
    equi-join on the slot, so only bookings of one slot meet."""
    a = appts.select("appointment_id", *SLOT).filter(
        F.col("appointment_date").isNotNull() & F.col("appointment_time").isNotNull())
    b = a.select(F.col("appointment_id").alias("other_appointment_id"), *SLOT)
    return (a.join(b, SLOT).filter(F.col("appointment_id") < F.col("other_appointment_id"))
            .select("appointment_id", "other_appointment_id", *SLOT))


def stream_double_booking_alerts(spark: SparkSession, root: str, out: str | None = None,
                                 once: bool = True) -> DataFrame:
    """Alerts for active appointments of one doctor sharing date and time.
    Each batch adds the alerts between its versions and all so far. An alert
    names the two versions that clash and is withdrawn once a newer version of
    either appointment arrives."""
    out = (out or work_dir(spark, "stream_double_bookings")).rstrip("/")
    d = ClinicData(spark, root)
    cur = StreamedAppointments(spark, f"{out}/current")
    alerts = StreamedTable(spark, f"{out}/alerts", T.StructType(ALERT_SCHEMA.fields + [
        T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("other_loaded_at", T.TimestampNTZType())]))

    def in_slots(rows: DataFrame) -> DataFrame:
        return (active_appointments(rows, d.statuses).select("appointment_id", "loaded_at", *SLOT)
                .filter(F.col("appointment_date").isNotNull() & F.col("appointment_time").isNotNull()))

    def handle(batch: DataFrame, epoch: int) -> None:
        cur.take(batch, epoch)
        new = in_slots(cur.batch(epoch))
        there = (in_slots(cur.before(epoch)).withColumn("new", F.lit(False))
                 .unionByName(new.withColumn("new", F.lit(True)))
                 .withColumnsRenamed({"appointment_id": "_id", "loaded_at": "_at"}))
        # Two versions of one batch meet twice, and count where the smaller id comes first.
        met = new.join(there, SLOT).filter(
            (F.col("appointment_id") < F.col("_id")) | (~F.col("new") & (F.col("appointment_id") > F.col("_id"))))
        first = F.col("appointment_id") < F.col("_id")
        alerts.add(met.select(
            F.least("appointment_id", "_id").alias("appointment_id"),
            F.greatest("appointment_id", "_id").alias("other_appointment_id"), *SLOT,
            F.when(first, F.col("loaded_at")).otherwise(F.col("_at")).alias("loaded_at"),
            F.when(first, F.col("_at")).otherwise(F.col("loaded_at")).alias("other_loaded_at")), epoch)

    run_batches(table_stream(spark, root, "appointments"), handle, f"{out}/_checkpoint", once)
    standing = cur.standing(alerts.all(), "appointment_id", "loaded_at")
    standing = cur.standing(standing, "other_appointment_id", "other_loaded_at")
    # A version that was delivered again has raised its alerts again.
    return standing.select(*ALERT_SCHEMA.fieldNames()).distinct()


def _pairs_sql() -> str:
    from carelake.functions.sqlparts import BASE_CTES
    return BASE_CTES + """
SELECT a.appointment_id, b.appointment_id AS other_appointment_id, a.doctor_id,
       a.appointment_date, a.appointment_time
FROM act a JOIN act b ON a.doctor_id = b.doctor_id AND a.appointment_date = b.appointment_date
 AND a.appointment_time = b.appointment_time AND a.appointment_id < b.appointment_id
"""


STREAM_DOUBLE_BOOKING_ALERTS_SQL = _pairs_sql()

# --------------------------------------------------------------------------

CASE_ALERT_SCHEMA = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("status_name", T.StringType()),
    T.StructField("diagnosis_code", T.StringType()),
])


def _as_events(appts: DataFrame, cases: DataFrame) -> DataFrame:
    """Both feeds as one stream of events sharing a schema."""
    a_cols = [F.col(c) for c in RAW_SCHEMAS["appointments"].fieldNames()]
    a = appts.select(F.lit("appointment").alias("kind"), *a_cols,
                     F.lit(None).cast("long").alias("case_id"),
                     F.lit(None).cast("string").alias("diagnosis_code"))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["appointments"].fields
             if f.name != "appointment_id"]
    c = cases.select(F.lit("case").alias("kind"), "appointment_id", *nulls, "case_id",
                     "diagnosis_code")
    return a.unionByName(c)


def stream_inactive_case_alerts(spark: SparkSession, root: str, out: str | None = None,
                                once: bool = True) -> DataFrame:
    """Alerts for cases on canceled or no-show appointments, from the case
    and appointment feeds read as streams. Cases and versions are kept as
    state tables, so a case arriving before or after its appointment's
    version is matched either way. An alert names the version that raised it
    and is withdrawn once a newer one arrives."""
    out = (out or work_dir(spark, "stream_case_alerts")).rstrip("/")
    d = ClinicData(spark, root)
    labels = labelled_statuses(d.statuses)
    cur = StreamedAppointments(spark, f"{out}/current")
    seen = StreamedTable(spark, f"{out}/cases", RAW_SCHEMAS["cases"])
    alerts = StreamedTable(spark, f"{out}/alerts", T.StructType(CASE_ALERT_SCHEMA.fields + [
        T.StructField("loaded_at", T.TimestampNTZType())]))

    def inactive(appts: DataFrame) -> DataFrame:
        return inactive_appointments(appts, labels).select("appointment_id", "status_name", "loaded_at")

    def handle(batch: DataFrame, epoch: int) -> None:
        cur.take(batch.filter(F.col("kind") == "appointment").select(
            *RAW_SCHEMAS["appointments"].fieldNames()), epoch)
        seen.add(batch.filter(F.col("kind") == "case").select(*RAW_SCHEMAS["cases"].fieldNames()), epoch)
        new, earlier = inactive(cur.batch(epoch)), inactive(cur.before(epoch))
        fresh = (seen.batch(epoch).join(new.unionByName(earlier), "appointment_id").select(*alerts.schema.fieldNames())
                 .unionByName(seen.before(epoch).join(new, "appointment_id").select(*alerts.schema.fieldNames())))
        alerts.add(fresh, epoch)

    events = _as_events(table_stream(spark, root, "appointments"), table_stream(spark, root, "cases"))
    run_batches(events, handle, f"{out}/_checkpoint", once)
    return (cur.standing(alerts.all(), "appointment_id", "loaded_at").dropDuplicates(["case_id"])
            .select(*CASE_ALERT_SCHEMA.fieldNames()))


def _case_alert_sql() -> str:
    from carelake.functions.sqlparts import BASE_CTES
    return BASE_CTES + """
SELECT c.case_id, a.appointment_id, st.status_name, c.diagnosis_code
FROM cases c JOIN cur a ON a.appointment_id = c.appointment_id JOIN st USING (status_id)
WHERE st.status_key IN ('canceled', 'no-show')
"""


STREAM_INACTIVE_CASE_ALERTS_SQL = _case_alert_sql()

