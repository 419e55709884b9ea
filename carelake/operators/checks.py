"""Validation checks over current appointments, patients and cases.

Each check returns the offending rows (or slots); an empty result means the
data passes. Slot checks compare exact start times: appointments have no
duration, so a clash is an equal (date, time), not an interval overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import hhmm, is_weekday, is_weekend, lit_date
from carelake.functions.sqlparts import BASE_CTES
from carelake.operators.current import inactive_appointments, labelled_statuses
from carelake.schema import COMPLETED_KEY, CURRENT_APPOINTMENT_COLUMNS, DEFAULT_AS_OF

APPT_COLS = list(CURRENT_APPOINTMENT_COLUMNS)
_APPT_SQL_COLS = ", ".join(f"a.{c}" for c in APPT_COLS)
SLOT = ["appointment_date", "appointment_time"]


def _slot_known() -> F.Column:
    return F.col("appointment_date").isNotNull() & F.col("appointment_time").isNotNull()


def missing_appointment_dates(current: DataFrame) -> DataFrame:
    """Current appointments with no appointment date."""
    return current.filter(F.col("appointment_date").isNull())


MISSING_APPOINTMENT_DATES_SQL = BASE_CTES + f"""
SELECT {_APPT_SQL_COLS} FROM cur a WHERE a.appointment_date IS NULL
"""


def invalid_birth_dates(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients whose birth date is missing or after ``as_of``."""
    dob = F.col("date_of_birth")
    return patients.filter(dob.isNull() | (dob > lit_date(as_of)))


INVALID_BIRTH_DATES_SQL = """
SELECT * FROM patients WHERE date_of_birth IS NULL OR date_of_birth > DATE '2025-10-12'
"""


def inactive_diagnoses(cases: DataFrame, current: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per case on a current appointment labelled Canceled or
    No-Show; identical cases each give a row."""
    bad = inactive_appointments(current, statuses).select("appointment_id", "status_name")
    return cases.join(bad, "appointment_id").select("appointment_id", "status_name",
                                                     "diagnosis_code")


INACTIVE_DIAGNOSES_SQL = BASE_CTES + """
SELECT a.appointment_id, st.status_name, c.diagnosis_code
FROM cases c JOIN cur a ON a.appointment_id = c.appointment_id
JOIN st ON st.status_id = a.status_id
WHERE st.status_key IN ('canceled', 'no-show')
"""


def count_inactive_diagnoses(cases: DataFrame, current: DataFrame,
                             statuses: DataFrame) -> DataFrame:
    """One row: ``bad_dx``, the number of cases on inactive appointments."""
    ids = inactive_appointments(current, statuses).select("appointment_id")
    return cases.join(ids, "appointment_id", "left_semi").agg(F.count("*").alias("bad_dx"))


COUNT_INACTIVE_DIAGNOSES_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS bad_dx FROM ("
    + INACTIVE_DIAGNOSES_SQL + ")")


def doctor_double_bookings(current: DataFrame) -> DataFrame:
    """Every current appointment sharing doctor, date and time with another,
    whatever either status. Null dates or times never match."""
    w = Window.partitionBy("doctor_id", *SLOT)
    return (current.filter(_slot_known())
            .withColumn("_n", F.count("*").over(w))
            .filter(F.col("_n") > 1).drop("_n"))


DOCTOR_DOUBLE_BOOKINGS_SQL = BASE_CTES + f"""
SELECT {_APPT_SQL_COLS} FROM cur a
JOIN (SELECT doctor_id, appointment_date, appointment_time FROM cur
      WHERE appointment_date IS NOT NULL AND appointment_time IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) > 1) d
  USING (doctor_id, appointment_date, appointment_time)
"""


def first_double_booking(current: DataFrame) -> DataFrame:
    """The double-booked appointment with the lowest id, as one row."""
    return doctor_double_bookings(current).orderBy("appointment_id").limit(1)


def doctor_day_schedule(current: DataFrame, doctor_id: int | None = None,
                        day=None) -> DataFrame:
    """One doctor's current appointments on one day, any status. Without
    arguments: the doctor and date of the lowest double-booked appointment."""
    if doctor_id is not None and day is not None:
        return current.filter((F.col("doctor_id") == doctor_id)
                              & (F.col("appointment_date") == lit_date(day)))
    key = first_double_booking(current).select("doctor_id", "appointment_date")
    return current.join(key, ["doctor_id", "appointment_date"], "left_semi").select(*APPT_COLS)


DOCTOR_DAY_SCHEDULE_SQL = BASE_CTES + f"""
, first_clash AS (
  SELECT doctor_id, appointment_date FROM ({DOCTOR_DOUBLE_BOOKINGS_SQL.replace(BASE_CTES, '')})
  ORDER BY appointment_id LIMIT 1
)
SELECT {_APPT_SQL_COLS} FROM cur a JOIN first_clash f USING (doctor_id, appointment_date)
"""


def patient_double_bookings(current: DataFrame) -> DataFrame:
    """Slots one patient holds more than once, any status: one row per slot."""
    return (current.filter(_slot_known())
            .groupBy("patient_id", *SLOT).agg(F.count("*").alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


PATIENT_DOUBLE_BOOKINGS_SQL = BASE_CTES + """
SELECT patient_id, appointment_date, appointment_time, CAST(count(*) AS BIGINT) AS duplicate_count
FROM cur WHERE appointment_date IS NOT NULL AND appointment_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def completed_without_diagnosis(current: DataFrame, statuses: DataFrame,
                                cases: DataFrame) -> DataFrame:
    """Completed current appointments that no case row refers to."""
    done = labelled_statuses(statuses).filter(F.col("status_key") == COMPLETED_KEY)
    return (current.join(done.select("status_id"), "status_id", "left_semi")
            .join(cases.select("appointment_id"), "appointment_id", "left_anti")
            .select("appointment_id", "patient_id", "doctor_id", *SLOT))


COMPLETED_WITHOUT_DIAGNOSIS_SQL = BASE_CTES + """
SELECT a.appointment_id, a.patient_id, a.doctor_id, a.appointment_date, a.appointment_time
FROM cur a JOIN st USING (status_id)
WHERE st.status_key = 'completed'
  AND NOT EXISTS (SELECT 1 FROM cases c WHERE c.appointment_id = a.appointment_id)
"""


def birth_candidates(patients: DataFrame, feed_dates: DataFrame) -> DataFrame:
    """Patients who could have a visit before birth: born after the earliest
    ``appointment_date`` in ``feed_dates``. The bound is a scalar subquery
    (one partial aggregate); it drops most patients, including a busy
    placeholder record, so the join that follows stays small and unskewed."""
    lo = feed_dates.agg(F.min("appointment_date")).scalar()
    return (patients.select("patient_id", "date_of_birth")
            .filter(F.col("date_of_birth") > lo))


def appointments_before_birth(current: DataFrame, patients: DataFrame,
                              feed: DataFrame | None = None) -> DataFrame:
    """Current appointments dated strictly before the patient's birth. The raw
    ``feed``, if given, bounds the dates without deduplicating them first."""
    p = birth_candidates(patients, current if feed is None else feed)
    return (current.select("appointment_id", "patient_id", "appointment_date")
            .join(p, "patient_id")
            .filter(F.col("appointment_date") < F.col("date_of_birth"))
            .select("appointment_id", "patient_id", "date_of_birth", "appointment_date"))


APPOINTMENTS_BEFORE_BIRTH_SQL = BASE_CTES + """
SELECT a.appointment_id, a.patient_id, p.date_of_birth, a.appointment_date
FROM cur a JOIN patients p ON p.patient_id = a.patient_id
WHERE a.appointment_date < p.date_of_birth
"""


def after_hours_appointments(current: DataFrame, opens: str = "08:00",
                             closes: str = "17:00") -> DataFrame:
    """Current appointments timed strictly before ``opens`` or after
    ``closes``; both boundaries pass and null times are not listed."""
    t = F.col("appointment_time")
    return current.filter((t < hhmm(opens)) | (t > hhmm(closes)))


AFTER_HOURS_APPOINTMENTS_SQL = BASE_CTES + f"""
SELECT {_APPT_SQL_COLS} FROM cur a WHERE a.appointment_time < 28800 OR a.appointment_time > 61200
"""


def weekend_appointments(current: DataFrame) -> DataFrame:
    """Current appointments on a Saturday or Sunday, any status."""
    return current.filter(is_weekend("appointment_date"))


WEEKEND_APPOINTMENTS_SQL = BASE_CTES + f"""
SELECT {_APPT_SQL_COLS} FROM cur a WHERE isodow(a.appointment_date) >= 6
"""


def weekend_shift_conflicts(current: DataFrame, days: int = 2) -> DataFrame:
    """Weekend appointments whose slot ``days`` later is held by a weekday
    appointment of the same doctor or the same patient, any status.

    The doctor-or-patient condition is two equi semi-joins, one per party,
    whose results are united; an OR join condition would compare every pair
    of bookings sharing a slot. Only weekdays that are ``days`` after a weekend
    day can be a target, so the bookings of other days are left out first.
    """
    weekend = (current.filter(is_weekend("appointment_date") & _slot_known())
               .select("appointment_id", "doctor_id", "patient_id", "appointment_time",
                       F.date_add("appointment_date", days).alias("target_date")))
    held = (current.filter(is_weekday("appointment_date") & _slot_known()
                           & is_weekend(F.date_sub("appointment_date", days)))
            .select("doctor_id", "patient_id", "appointment_time",
                    F.col("appointment_date").alias("target_date")))
    by_doctor = weekend.join(held.select("doctor_id", "target_date", "appointment_time"),
                             ["doctor_id", "target_date", "appointment_time"], "left_semi")
    by_patient = weekend.join(held.select("patient_id", "target_date", "appointment_time"),
                              ["patient_id", "target_date", "appointment_time"], "left_semi")
    return by_doctor.select("appointment_id").union(by_patient.select("appointment_id")).distinct()


WEEKEND_SHIFT_CONFLICTS_SQL = BASE_CTES + """
SELECT DISTINCT w.appointment_id
FROM cur w JOIN cur c
  ON (c.doctor_id = w.doctor_id OR c.patient_id = w.patient_id)
 AND c.appointment_date = w.appointment_date + 2
 AND c.appointment_time = w.appointment_time
WHERE isodow(w.appointment_date) >= 6 AND isodow(c.appointment_date) < 6
"""

# Reasons an appointment is quarantined.
QUARANTINE_REASONS: tuple[str, ...] = (
    "missing_date", "bad_time", "unknown_patient", "unknown_doctor", "unknown_status")


def _flag_known(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    return df.join(keys.select(F.col(keys.columns[0]).alias(col)).distinct()
                   .withColumn(flag, F.lit(True)), col, "left")


def quarantine_reasons(current: DataFrame, patients: DataFrame, staff: DataFrame,
                       statuses: DataFrame) -> DataFrame:
    """Current appointments with an array ``reasons`` of every failed test."""
    flagged = _flag_known(current, patients.select("patient_id"), "patient_id", "_p")
    flagged = _flag_known(flagged, staff.select("staff_id"), "doctor_id", "_d")
    flagged = _flag_known(flagged, statuses.select("status_id"), "status_id", "_s")
    tests = [
        ("missing_date", F.col("appointment_date").isNull()),
        ("bad_time", F.col("appointment_time").isNull()),
        ("unknown_patient", F.col("_p").isNull()),
        ("unknown_doctor", F.col("_d").isNull()),
        ("unknown_status", F.col("_s").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(t, F.lit(n)) for n, t in tests]), lambda x: x.isNotNull())
    return flagged.select(*APPT_COLS, reasons.alias("reasons"))


def quarantine_bad_appointments(current: DataFrame, patients: DataFrame, staff: DataFrame,
                                statuses: DataFrame) -> DataFrame:
    """One row per (appointment_id, reason) that applies."""
    return (quarantine_reasons(current, patients, staff, statuses)
            .select("appointment_id", F.explode("reasons").alias("reason")))


def split_quarantine(current: DataFrame, patients: DataFrame, staff: DataFrame,
                     statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reasons, the other appointments unchanged)."""
    r = quarantine_reasons(current, patients, staff, statuses)
    bad = r.filter(F.size("reasons") > 0)
    good = r.filter(F.size("reasons") == 0).select(*APPT_COLS)
    return bad, good


QUARANTINE_BAD_APPOINTMENTS_SQL = BASE_CTES + """
SELECT appointment_id, 'missing_date' AS reason FROM cur WHERE appointment_date IS NULL
UNION ALL SELECT appointment_id, 'bad_time' FROM cur WHERE appointment_time IS NULL
UNION ALL SELECT appointment_id, 'unknown_patient' FROM cur
  WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT appointment_id, 'unknown_doctor' FROM cur
  WHERE doctor_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL SELECT appointment_id, 'unknown_status' FROM cur
  WHERE status_id NOT IN (SELECT status_id FROM statuses WHERE status_id IS NOT NULL)
"""
