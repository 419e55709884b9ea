"""Estimate, sampling, scheduling and model jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import estimates as E
from carelake.operators import models as M
from carelake.operators import scheduling as S
from carelake.schema import DEFAULT_AS_OF
from carelake.session import partitions_for
from carelake.sources.tables import ClinicData


def approx_unique_patients_by_clinic_month(spark: SparkSession, root: str,
                                           as_of=DEFAULT_AS_OF) -> DataFrame:
    d = ClinicData(spark, root)
    return E.approx_unique_patients_by_clinic_month(d.current, d.statuses, d.staff, d.clinics,
                                                    as_of)


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return E.approx_lead_time_quantiles(d.current, d.staff, d.clinics)


def approx_top_diagnoses(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    d = ClinicData(spark, root)
    return E.approx_top_diagnoses(d.cases, d.current, d.statuses, k)


def audit_sample_by_clinic(spark: SparkSession, root: str, n: int = 25,
                           seed: int = 20251012) -> DataFrame:
    d = ClinicData(spark, root)
    return E.audit_sample_by_clinic(d.current, d.staff, d.clinics, n, seed)


def resolve_doctor_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root).settled()
    return S.resolve_doctor_double_bookings(d.current, d.statuses, partitions_for(d.current))


def no_show_risk_model(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return M.no_show_risk_model(d.current, d.statuses, d.patients)


def appointment_demand_forecast(spark: SparkSession, root: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    d = ClinicData(spark, root)
    return M.appointment_demand_forecast(d.current, d.statuses, d.staff, d.clinics, as_of)
