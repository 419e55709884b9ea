"""Report jobs over a folder of raw tables. Each takes ``(spark, root)`` plus
the report's parameters and returns the report DataFrame, computed from the
current state of the appointment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import reports as R
from carelake.schema import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from carelake.sources.tables import ClinicData


def completed_by_clinic(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return R.completed_by_clinic(d.current, d.statuses, d.staff, d.clinics)


def monthly_volume_by_clinic(spark: SparkSession, root: str, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    d = ClinicData(spark, root)
    return R.monthly_volume_by_clinic(d.current, d.statuses, d.staff, d.clinics, start, end)


def outcomes_by_clinic(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = ClinicData(spark, root)
    return R.outcomes_by_clinic(d.current, d.statuses, d.staff, d.clinics, as_of)


def patient_volume_by_clinic(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = ClinicData(spark, root)
    return R.patient_volume_by_clinic(d.current, d.statuses, d.staff, d.clinics, as_of)


def monthly_unique_patients(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = ClinicData(spark, root)
    return R.monthly_unique_patients(d.current, d.statuses, d.staff, d.clinics, as_of)


def daily_volume_by_clinic(spark: SparkSession, root: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    d = ClinicData(spark, root)
    return R.daily_volume_by_clinic(d.current, d.statuses, d.staff, d.clinics, start, end)


def busiest_doctors(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                    k: int = 5) -> DataFrame:
    d = ClinicData(spark, root)
    return R.busiest_doctors(d.current, d.statuses, d.staff, start, end, k)


def patient_ages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.patient_ages(ClinicData(spark, root).patients, as_of)


def age_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.age_distribution(ClinicData(spark, root).patients, as_of)


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.gender_distribution(ClinicData(spark, root).patients)


def diagnosis_share(spark: SparkSession, root: str, start=DEFAULT_START,
                    end=DEFAULT_END) -> DataFrame:
    d = ClinicData(spark, root)
    return R.diagnosis_share(d.cases, d.current, d.statuses, d.diagnosis_types, start, end)


def diagnosis_share_by_clinic(spark: SparkSession, root: str, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    d = ClinicData(spark, root)
    return R.diagnosis_share_by_clinic(d.cases, d.current, d.statuses, d.staff, d.clinics,
                                       d.diagnosis_types, start, end)


def multi_condition_patients(spark: SparkSession, root: str, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    d = ClinicData(spark, root)
    return R.multi_condition_patients(d.patients, d.current, d.statuses, d.cases,
                                      d.diagnosis_types, start, end)


def multi_condition_patients_with_age(spark: SparkSession, root: str, start=DEFAULT_START,
                                      end=DEFAULT_END) -> DataFrame:
    d = ClinicData(spark, root)
    return R.multi_condition_patients_with_age(d.patients, d.current, d.statuses, d.cases,
                                               start, end)
