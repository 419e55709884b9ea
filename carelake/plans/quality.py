"""One data-quality scan over every constraint and validation check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import checks as V
from carelake.operators import constraints as C
from carelake.operators.current import latest_versions
from carelake.operators.discovery import table_relationships
from carelake.schema import DEFAULT_AS_OF, TABLE_NAMES
from carelake.session import stored
from carelake.sources.tables import ClinicData


def quality_checks(d: ClinicData, as_of=DEFAULT_AS_OF) -> dict[str, tuple[DataFrame, str | None]]:
    """Check name -> (violations DataFrame, column to sum or None to count rows)."""
    raw = {t: d.table(t) for t in TABLE_NAMES}
    with_current = dict(raw, current=d.current)
    keyed = dict(raw, appointments=d.current)
    cur = d.current
    return {
        "null_required_values": (C.null_required_values(raw), "null_rows"),
        "duplicate_primary_keys": (C.duplicate_primary_keys(keyed), None),
        "duplicate_unique_values": (C.duplicate_unique_values(raw), None),
        "orphan_foreign_keys": (C.orphan_foreign_keys(with_current), "orphan_rows"),
        "invalid_gender_values": (C.invalid_gender_values(d.patients), None),
        "prescription_date_violations": (C.prescription_date_violations(d.prescriptions), None),
        "overlong_strings": (C.overlong_strings(raw), None),
        "missing_appointment_dates": (V.missing_appointment_dates(cur), None),
        "invalid_birth_dates": (V.invalid_birth_dates(d.patients, as_of), None),
        "inactive_diagnoses": (V.inactive_diagnoses(d.cases, cur, d.statuses), None),
        "doctor_double_bookings": (V.doctor_double_bookings(cur), None),
        "patient_double_bookings": (V.patient_double_bookings(cur), None),
        "completed_without_diagnosis": (V.completed_without_diagnosis(cur, d.statuses, d.cases),
                                        None),
        "appointments_before_birth": (V.appointments_before_birth(cur, d.patients), None),
        "after_hours_appointments": (V.after_hours_appointments(cur), None),
        "weekend_appointments": (V.weekend_appointments(cur), None),
        "weekend_shift_conflicts": (V.weekend_shift_conflicts(cur), None),
        "quarantine_bad_appointments": (V.quarantine_bad_appointments(
            cur, d.patients, d.staff, d.statuses), None),
    }


def scan(d: ClinicData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(check_name, violations) per check, as one plan over current appointments
    that are computed once."""
    d, parts = d.settled(), []
    for name, (df, col) in quality_checks(d, as_of).items():
        n = F.coalesce(F.sum(col), F.lit(0)).cast("long") if col else F.count("*")
        parts.append(df.agg(F.lit(name).alias("check_name"), n.alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def data_quality_scan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scan(ClinicData(spark, root), as_of)


def discover_table_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Which columns refer to which other table's key, from the values of all tables.
    Appointments are current, with their times as delivered."""
    d = ClinicData(spark, root)
    tables = {name: d.table(name) for name in TABLE_NAMES} | {"appointments": stored(latest_versions(d.feed), "latest-versions")}
    return table_relationships(tables)
