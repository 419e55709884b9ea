"""Reports and checks over one small clinic whose answers are worked out by hand.
All names, addresses and ids are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from carelake.operators import checks, constraints, reports
from carelake.schema import CURRENT_SCHEMA, RAW_SCHEMAS
from carelake.sources.tables import ClinicData

D = dt.date
BOOKED = dt.datetime(2025, 1, 1, 9, 0)


@pytest.fixture(scope="module")
def clinic(spark):
    """Two clinics share a name, one has no staff, one code is unknown, and
    doctor 100 is booked twice at one time."""
    def table(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    appointments = [
        (1, 10, 100, D(2025, 3, 3), 32400, 4), (2, 10, 101, D(2025, 3, 3), 36000, 4),
        (3, 11, 100, D(2025, 3, 4), 32400, 5), (4, 11, 102, D(2025, 4, 1), 32400, 1),
        (5, 12, 102, D(2025, 10, 12), 32400, 4), (6, 10, 100, D(2025, 3, 3), 32400, 6),
        (7, 12, 102, D(2025, 5, 5), 32400, 4)]
    return ClinicData(spark, "", overrides={
        "clinics": table("clinics", [(i, n, "", "", "", str(i)) for i, n in enumerate(["North", "north ", "South", "West"], 1)]),
        "staff": table("staff", [(100, "Al", "Ash", "", "", "a@one.example", 1), (101, "Di", "Dow", "", "", "A@one.example ", 2),
                                 (102, "Ed", "Elm", "", "", None, 3)]),
        "patients": table("patients", [(10, "Ann", "Ames", D(2000, 2, 29), "male", "", None),
                                       (11, "Bo", "Bell", D(1990, 10, 13), "Female ", "", None),
                                       (12, "Cy", "Cole", None, "X", "", None)]),
        "statuses": table("statuses", [(1, "Scheduled"), (4, "Completed"), (5, "Cancelled"), (6, "No-Show")]),
        "diagnosis_types": table("diagnosis_types", [("J10", "Flu"), ("E11", "Diabetes")]),
        "cases": table("cases", [(1, "J10", 1), (2, "j10 ", 2), (3, "E11", 2), (4, "J10", 3), (5, "Z99", 4),
                                 (6, "E11", 4), (7, "J10", 5)]),
        "current": spark.createDataFrame([(*a, BOOKED, BOOKED) for a in appointments], CURRENT_SCHEMA),
    })


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_volume_reports(clinic):
    tables = clinic.current, clinic.statuses, clinic.staff, clinic.clinics
    assert rows(reports.completed_by_clinic(*tables)) == [
        (1, "North", 1), (3, "South", 2), (4, "West", 0), (2, "north ", 1)]
    assert rows(reports.patient_volume_by_clinic(*tables, as_of="2025-10-12")) == [
        ("North", 2, 1), ("South", 2, 2), ("West", 0, 0)]
    assert rows(reports.monthly_unique_patients(*tables, as_of="2025-10-12")) == [
        ("North", D(2025, 3, 1), 1), ("South", D(2025, 4, 1), 1), ("South", D(2025, 5, 1), 1)]
    assert rows(reports.daily_volume_by_clinic(*tables)) == [
        ("North", D(2025, 3, 3), 2), ("South", D(2025, 4, 1), 1), ("South", D(2025, 5, 5), 1),
        ("South", D(2025, 10, 12), 1)]


def test_patient_reports(clinic):
    assert rows(reports.gender_distribution(clinic.patients)) == [(1, 1, 0)]
    ages = reports.patient_ages(clinic.patients, "2025-10-12").orderBy("patient_id")
    assert [r[-1] for r in rows(ages)] == [25, 34, None]


def test_diagnosis_reports(clinic):
    d, types = clinic, clinic.diagnosis_types
    assert rows(reports.diagnosis_share(d.cases, d.current, d.statuses, types)) == [
        ("J10", "Flu", 3, Decimal("60.000")), ("E11", "Diabetes", 2, Decimal("40.000"))]
    assert rows(reports.diagnosis_share_by_clinic(d.cases, d.current, d.statuses, d.staff, d.clinics, types)) == [
        ("North", "J10", "Flu", 2, Decimal("66.667")), ("North", "E11", "Diabetes", 1, Decimal("33.333")),
        ("South", "E11", "Diabetes", 1, Decimal("50.000")), ("South", "J10", "Flu", 1, Decimal("50.000"))]
    assert rows(reports.multi_condition_patients(d.patients, d.current, d.statuses, d.cases, types)) == [
        (10, "Ann", "Ames", 2, "E11 - Diabetes; J10 - Flu")]
    assert rows(reports.multi_condition_patients_with_age(d.patients, d.current, d.statuses, d.cases)) == [
        (11, "Bo", "Bell", D(1990, 10, 13), 35, 2), (10, "Ann", "Ames", D(2000, 2, 29), 25, 2)]


def test_appointment_checks(clinic):
    d = clinic
    assert rows(checks.inactive_diagnoses(d.cases, d.current, d.statuses)) == [(3, "Canceled", "J10")]
    assert rows(checks.count_inactive_diagnoses(d.cases, d.current, d.statuses)) == [(1,)]
    assert sorted(r[0] for r in rows(checks.doctor_day_schedule(d.current).select("appointment_id"))) == [1, 6]
    assert rows(checks.completed_without_diagnosis(d.current, d.statuses, d.cases)) == [
        (7, 12, 102, D(2025, 5, 5), 32400)]


def test_constraints(spark, clinic):
    codes = spark.createDataFrame([("a1", "x"), ("A1 ", None), (None, "y" * 5 + "  ")], RAW_SCHEMAS["diagnosis_types"])
    assert sorted(rows(constraints.null_required_values({"diagnosis_types": codes}))) == [
        ("diagnosis_types", "diagnosis_code", 1), ("diagnosis_types", "diagnosis_description", 1)]
    assert set(rows(constraints.duplicate_keys(codes, "diagnosis_types", "diagnosis_code"))) == {
        ("diagnosis_types", "A1", 2), ("diagnosis_types", None, 1)}
    assert rows(constraints.overlong_values(codes, "diagnosis_types", {"diagnosis_description": 4})) == [
        ("diagnosis_types", "diagnosis_description", None, 5)]
    tables = {t: clinic.table(t) for t in ("clinics", "staff", "patients", "statuses")}
    assert rows(constraints.duplicate_unique_values(tables)) == [("staff", "email", "a@one.example", 2)]
    assert rows(constraints.orphans(clinic.cases, "diagnosis_code", clinic.diagnosis_types, "diagnosis_code",
                                    "codes")) == [("codes", 2, 2)]
