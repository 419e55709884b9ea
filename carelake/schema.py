"""Declared schemas, widths, keys and relationships of the clinic tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw tables as delivered. Every column is declared required; nulls are kept
# on load so that the checks can report them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "clinics": _struct(
        ("clinic_id", _L), ("clinic_name", _S), ("street_address", _S),
        ("city", _S), ("zip_code", _S), ("phone_number", _S)),
    "staff": _struct(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S),
        ("specialization", _S), ("phone_number", _S), ("email", _S),
        ("clinic_id", _L)),
    "patients": _struct(
        ("patient_id", _L), ("first_name", _S), ("last_name", _S),
        ("date_of_birth", _D), ("gender", _S), ("contact_number", _S),
        ("email", _S)),
    "statuses": _struct(("status_id", _L), ("status_name", _S)),
    "appointments": _struct(
        ("appointment_id", _L), ("patient_id", _L), ("doctor_id", _L),
        ("appointment_date", _D), ("appointment_time", _S), ("status_id", _L),
        ("booked_at", _TS), ("loaded_at", _TS)),
    "diagnosis_types": _struct(("diagnosis_code", _S), ("diagnosis_description", _S)),
    "cases": _struct(("case_id", _L), ("diagnosis_code", _S), ("appointment_id", _L)),
    "prescriptions": _struct(
        ("prescription_id", _L), ("appointment_id", _L), ("issue_date", _D),
        ("expiration_date", _D), ("medication_name", _S), ("medication_dosage", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The appointment feed and the deliveries that follow it, in order, all with the feed's columns.
DELIVERIES: tuple[str, ...] = (
    "appointments", "appointments_delivery_2", "appointments_delivery_3", "appointments_delivery_4")

# Current appointments: one row per appointment, time parsed to seconds.
CURRENT_APPOINTMENT_COLUMNS: tuple[str, ...] = (
    "appointment_id", "patient_id", "doctor_id", "appointment_date",
    "appointment_time", "status_id", "booked_at", "loaded_at")

CURRENT_SCHEMA = _struct(
    ("appointment_id", _L), ("patient_id", _L), ("doctor_id", _L),
    ("appointment_date", _D), ("appointment_time", T.IntegerType()),
    ("status_id", _L), ("booked_at", _TS), ("loaded_at", _TS))

# Declared text widths, in characters after removing trailing spaces.
WIDTHS: dict[str, dict[str, int]] = {
    "clinics": {"clinic_name": 100, "street_address": 255, "city": 50,
                "zip_code": 10, "phone_number": 20},
    "staff": {"first_name": 50, "last_name": 50, "specialization": 100,
              "phone_number": 20, "email": 255},
    "patients": {"first_name": 100, "last_name": 100, "gender": 10,
                 "contact_number": 20, "email": 255},
    "statuses": {"status_name": 50},
    "diagnosis_types": {"diagnosis_code": 25, "diagnosis_description": 2000},
    "cases": {"diagnosis_code": 25},
    "prescriptions": {"medication_name": 500, "medication_dosage": 300},
}

PRIMARY_KEYS: dict[str, str] = {
    "clinics": "clinic_id", "staff": "staff_id", "patients": "patient_id",
    "statuses": "status_id", "diagnosis_types": "diagnosis_code",
    "cases": "case_id", "prescriptions": "prescription_id",
    "appointments": "appointment_id",
}

# Columns declared unique, besides the keys.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("clinics", "phone_number"), ("staff", "email"),
    ("patients", "email"), ("statuses", "status_name"))

# (relationship label, child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("staff.clinic_id", "staff", "clinic_id", "clinics", "clinic_id"),
    ("appointments.patient_id", "appointments", "patient_id", "patients", "patient_id"),
    ("appointments.doctor_id", "appointments", "doctor_id", "staff", "staff_id"),
    ("appointments.status_id", "appointments", "status_id", "statuses", "status_id"),
    ("cases.diagnosis_code", "cases", "diagnosis_code", "diagnosis_types", "diagnosis_code"),
    ("cases.appointment_id", "cases", "appointment_id", "appointments", "appointment_id"),
    ("prescriptions.appointment_id", "prescriptions", "appointment_id",
     "appointments", "appointment_id"),
)

# Allowed genders, compared ignoring case and trailing spaces.
GENDERS: tuple[str, ...] = ("Male", "Female", "Other")

# Status labels after relabelling, as lower-case keys.
INACTIVE_KEYS: tuple[str, ...] = ("canceled", "no-show")
PENDING_KEYS: tuple[str, ...] = ("checked in", "confirmed", "scheduled", "rescheduled")
COMPLETED_KEY = "completed"
CANCELED_KEY = "canceled"
NO_SHOW_KEY = "no-show"

# The two misspelled raw labels and their corrected spelling.
LABEL_FIXES: dict[str, str] = {"cancelled": "Canceled", "checked_in": "Checked In"}

# Defaults shared by the reports: the extract day and the reporting year.
DEFAULT_AS_OF = "2025-10-12"
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"
