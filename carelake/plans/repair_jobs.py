"""Repair jobs over a folder of raw tables; each returns the repaired table
(or plan) without writing it. ``carelake.plans.publish`` writes and verifies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import repairs as M
from carelake.operators import scheduling
from carelake.session import stored
from carelake.sources.tables import ClinicData


def normalize_status_labels(spark: SparkSession, root: str) -> DataFrame:
    return M.normalize_status_labels(ClinicData(spark, root).statuses)


def drop_inactive_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return M.drop_inactive_diagnoses(d.cases, d.current, d.statuses)


def apply_time_corrections(spark: SparkSession, root: str, new_time: int = 42300) -> DataFrame:
    d = ClinicData(spark, root).settled()
    correction = stored(M.double_booking_correction(d.current, new_time), "correction")
    return M.apply_time_corrections(d.current, correction)


def plan_birth_date_fixes(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root).settled()
    return M.plan_birth_date_fixes(d.current, d.patients)


def apply_birth_date_fixes(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root).settled()
    return M.apply_birth_date_fixes(d.current, d.patients)


def shift_weekend_appointments(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    return M.shift_weekend_appointments(ClinicData(spark, root).current, days)


def shift_weekends_skip_conflicts(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    return M.shift_weekends_skip_conflicts(ClinicData(spark, root).settled().current, days)


def repair_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root).settled()
    return M.repair_audit_trail(d.current, d.patients)


def assign_case_ids(spark: SparkSession, root: str, seed: int = 1, step: int = 1) -> DataFrame:
    return M.assign_case_ids(ClinicData(spark, root).cases, seed, step)


def shift_weekends_to_free_slot(spark: SparkSession, root: str, max_days: int = 14) -> DataFrame:
    return scheduling.shift_weekends_to_free_slot(ClinicData(spark, root).settled().current, max_days)
