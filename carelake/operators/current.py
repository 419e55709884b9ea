"""Current state of the appointment change feed, and the lookups every
report joins to it.

The feed holds one row per delivered version of an appointment. The current
state of an appointment is its version with the latest ``loaded_at``; rows
equal in ``appointment_id`` and ``loaded_at`` are copies of one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import canon, month_start, parse_time, status_key, status_label
from carelake.schema import CURRENT_APPOINTMENT_COLUMNS, INACTIVE_KEYS


def parse_feed_times(feed: DataFrame) -> DataFrame:
    """The feed's columns with ``appointment_time`` text parsed to seconds."""
    return feed.select(*[parse_time("appointment_time").alias(c) if c == "appointment_time"
                         else F.col(c) for c in CURRENT_APPOINTMENT_COLUMNS])


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``appointment_id``: the one with the latest ``loaded_at``.

    ``row_number() = 1`` lets Spark plan a partial group limit before the
    shuffle, so each task forwards at most one row per appointment.
    """
    w = Window.partitionBy("appointment_id").orderBy(F.col("loaded_at").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_appointments(feed: DataFrame) -> DataFrame:
    """Current appointments with ``appointment_time`` as seconds since midnight
    (null for text that is not a valid H:MM, HH:MM or HH:MM:SS time)."""
    return parse_feed_times(latest_versions(feed.select(*CURRENT_APPOINTMENT_COLUMNS)))


def appointment_versions(feed: DataFrame) -> DataFrame:
    """Distinct versions: one row per (appointment_id, loaded_at)."""
    return feed.select(*CURRENT_APPOINTMENT_COLUMNS).dropDuplicates(["appointment_id", "loaded_at"])


def labelled_statuses(statuses: DataFrame) -> DataFrame:
    """``status_id``, relabelled ``status_name``, its lower-case ``status_key``
    and ``is_active`` (known and neither Canceled nor No-Show)."""
    return statuses.select(
        "status_id",
        status_label("status_name").alias("status_name"),
        status_key("status_name").alias("status_key"),
        (~status_key("status_name").isin(*INACTIVE_KEYS)).alias("is_active"),
    )


def with_status(appts: DataFrame, statuses: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``status_name``, ``status_key`` and ``is_active``. The status
    lookup is a small bounded table; Spark broadcasts it by size."""
    return appts.join(labelled_statuses(statuses), "status_id", how)


def active_appointments(appts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Appointments whose status is known and not Canceled or No-Show."""
    ids = labelled_statuses(statuses).filter("is_active").select("status_id")
    return appts.join(ids, "status_id", "left_semi")


def inactive_appointments(appts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Appointments labelled Canceled or No-Show, with their status label."""
    st = labelled_statuses(statuses).filter(F.col("status_key").isin(*INACTIVE_KEYS))
    return appts.join(st.select("status_id", "status_name"), "status_id")


def clinic_groups(clinics: DataFrame) -> DataFrame:
    """``clinic_id`` with its report group: names compare without trailing
    spaces and ignoring case, and a group is spelled as its lowest
    ``clinic_id`` spells it (trailing spaces removed)."""
    w = Window.partitionBy("clinic_key").orderBy("clinic_id")
    return (clinics
            .select("clinic_id", canon("clinic_name").alias("clinic_key"),
                    F.rtrim("clinic_name").alias("_name"))
            .withColumn("clinic_name", F.first("_name").over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .drop("_name"))


def doctor_clinics(staff: DataFrame, clinics: DataFrame) -> DataFrame:
    """``doctor_id`` -> ``clinic_id`` for staff whose clinic exists."""
    return (staff.select(F.col("staff_id").alias("doctor_id"), "clinic_id")
            .join(clinics.select("clinic_id"), "clinic_id", "left_semi"))


def doctor_clinic_groups(staff: DataFrame, clinics: DataFrame) -> DataFrame:
    """``doctor_id`` -> ``clinic_id``, ``clinic_key``, ``clinic_name`` (group)."""
    return (staff.select(F.col("staff_id").alias("doctor_id"), "clinic_id")
            .join(clinic_groups(clinics), "clinic_id"))


def appointment_fact(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                     clinics: DataFrame) -> DataFrame:
    """Each current appointment whose doctor is staff of an existing clinic,
    with its clinic, the doctor's specialization, the relabelled status and
    ``month_start``. Unknown status ids keep the row with a null label."""
    docs = (staff.select(F.col("staff_id").alias("doctor_id"), "clinic_id", "specialization")
            .join(clinics.select("clinic_id", "clinic_name"), "clinic_id"))
    st = labelled_statuses(statuses).select("status_id", "status_name", "is_active")
    return (current.join(docs, "doctor_id")
            .join(st, "status_id", "left")
            .select("appointment_id", "patient_id", "doctor_id", "clinic_id", "clinic_name",
                    "specialization", "appointment_date", "appointment_time", "status_name",
                    F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
                    month_start("appointment_date").alias("month_start")))
