"""Check and constraint jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import checks as V
from carelake.operators import constraints as C
from carelake.plans.versions import work_dir
from carelake.schema import DEFAULT_AS_OF, TABLE_NAMES
from carelake.sources.tables import ClinicData


def _raw(d: ClinicData) -> dict[str, DataFrame]:
    return {t: d.table(t) for t in TABLE_NAMES}


def null_required_values(spark: SparkSession, root: str) -> DataFrame:
    return C.null_required_values(_raw(ClinicData(spark, root)))


def duplicate_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    tables = _raw(d)
    tables["appointments"] = d.current
    return C.duplicate_primary_keys(tables)


def duplicate_unique_values(spark: SparkSession, root: str) -> DataFrame:
    return C.duplicate_unique_values(_raw(ClinicData(spark, root)))


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    tables = _raw(d)
    tables["current"] = d.current
    return C.orphan_foreign_keys(tables)


def invalid_gender_values(spark: SparkSession, root: str) -> DataFrame:
    return C.invalid_gender_values(ClinicData(spark, root).patients)


def prescription_date_violations(spark: SparkSession, root: str) -> DataFrame:
    return C.prescription_date_violations(ClinicData(spark, root).prescriptions)


def overlong_strings(spark: SparkSession, root: str) -> DataFrame:
    return C.overlong_strings(_raw(ClinicData(spark, root)))


def missing_appointment_dates(spark: SparkSession, root: str) -> DataFrame:
    return V.missing_appointment_dates(ClinicData(spark, root).current)


def invalid_birth_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.invalid_birth_dates(ClinicData(spark, root).patients, as_of)


def inactive_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return V.inactive_diagnoses(d.cases, d.current, d.statuses)


def count_inactive_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return V.count_inactive_diagnoses(d.cases, d.current, d.statuses)


def doctor_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return V.doctor_double_bookings(ClinicData(spark, root).current)


def doctor_day_schedule(spark: SparkSession, root: str, doctor_id: int | None = None,
                        day=None) -> DataFrame:
    return V.doctor_day_schedule(ClinicData(spark, root).current, doctor_id, day)


def patient_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return V.patient_double_bookings(ClinicData(spark, root).current)


def completed_without_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return V.completed_without_diagnosis(d.current, d.statuses, d.cases)


def appointments_before_birth(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return V.appointments_before_birth(d.current, d.patients, d.feed)


def after_hours_appointments(spark: SparkSession, root: str, opens: str = "08:00",
                             closes: str = "17:00") -> DataFrame:
    return V.after_hours_appointments(ClinicData(spark, root).current, opens, closes)


def weekend_appointments(spark: SparkSession, root: str) -> DataFrame:
    return V.weekend_appointments(ClinicData(spark, root).current)


def weekend_shift_conflicts(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    return V.weekend_shift_conflicts(ClinicData(spark, root).settled().current, days)


def quarantine_bad_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the appointments that can't be used, with their reasons, to
    ``<out>/quarantined`` and the others unchanged to ``<out>/passed``. Returns one
    row per (appointment_id, reason)."""
    d = ClinicData(spark, root).settled()
    out = (out or work_dir(spark, "quarantine")).rstrip("/")
    bad, good = V.split_quarantine(d.current, d.patients, d.staff, d.statuses)
    bad.write.mode("overwrite").parquet(f"{out}/quarantined")
    good.write.mode("overwrite").parquet(f"{out}/passed")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantined").select(
        "appointment_id", F.explode("reasons").alias("reason"))
