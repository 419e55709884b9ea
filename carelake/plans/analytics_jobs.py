"""Analytics jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import analytics as A
from carelake.operators import sweeps
from carelake.operators.current import appointment_fact
from carelake.plans.versions import work_dir
from carelake.sources.tables import ClinicData


def build_appointment_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the joined appointment table and return it as written."""
    d = ClinicData(spark, root)
    out = out or work_dir(spark, "appointment_fact")
    fact = appointment_fact(d.current, d.statuses, d.staff, d.clinics)
    fact.write.mode("overwrite").parquet(out)
    return spark.read.schema(fact.schema).parquet(out)


def clinic_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.clinic_monthly_scorecard(d.current, d.statuses, d.staff, d.clinics, d.cases)


def no_show_rate_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.no_show_rate_by_lead_time(d.current, d.statuses)


def doctor_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.doctor_monthly_workload(d.current, d.statuses)


def patient_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.patient_visit_summary(d.current, d.statuses, d.cases)


def diagnosis_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.diagnosis_monthly_trend(d.cases, d.current, d.statuses)


def specialization_diagnosis_mix(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.specialization_diagnosis_mix(d.cases, d.current, d.statuses, d.staff)


def rolling_28_day_clinic_volume(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.rolling_28_day_clinic_volume(d.current, d.statuses, d.staff, d.clinics)


def first_visit_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.first_visit_cohort_retention(d.current, d.statuses)


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.status_transition_counts(ClinicData(spark, root).feed)


def late_arrival_report(spark: SparkSession, root: str, threshold: int = 7) -> DataFrame:
    return A.late_arrival_report(ClinicData(spark, root).feed, threshold)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_delivery_report(ClinicData(spark, root).feed)


def booking_lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.booking_lead_time_percentiles(d.current, d.staff, d.clinics)


def age_band_diagnosis_mix(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.age_band_diagnosis_mix(d.cases, d.current, d.statuses, d.patients)


def medications_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return A.medications_by_diagnosis(d.prescriptions, d.cases)


def monthly_completion_triangle(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    d = ClinicData(spark, root)
    return sweeps.monthly_completion_triangle(d.feed, d.statuses, months)


def peak_concurrent_prescriptions(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return sweeps.peak_concurrent_prescriptions(d.prescriptions, d.current)
