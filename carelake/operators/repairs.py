"""Repairs. Parquet tables cannot be updated in place, so every repair is a
pure function returning the whole new table; ``carelake.plans.publish``
writes the result as a new version and verifies it before publishing.

Order matters: labels are fixed first (every inactive test needs them), then
inactive diagnoses are dropped, birth dates fixed, and weekends shifted last
(a birth-date fix can land on a weekend).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import is_weekend, status_label
from carelake.functions.sqlparts import BASE_CTES
from carelake.operators.checks import (
    APPT_COLS,
    birth_candidates,
    first_double_booking,
    weekend_shift_conflicts,
)
from carelake.operators.current import inactive_appointments
from carelake.schema import LABEL_FIXES
from carelake.session import ensure_checkpoint_dir

_APPT_SQL_COLS = ", ".join(APPT_COLS)


def normalize_status_labels(statuses: DataFrame) -> DataFrame:
    """Rename ``Cancelled`` to ``Canceled`` and ``Checked_In`` to
    ``Checked In`` (ignoring case and trailing spaces); ids stay."""
    return statuses.select("status_id", status_label("status_name").alias("status_name"))


NORMALIZE_STATUS_LABELS_SQL = f"""
SELECT status_id, CASE WHEN lower(rtrim(status_name)) = 'cancelled' THEN '{LABEL_FIXES['cancelled']}'
  WHEN lower(rtrim(status_name)) = 'checked_in' THEN '{LABEL_FIXES['checked_in']}'
  ELSE status_name END AS status_name
FROM statuses
"""


def drop_inactive_diagnoses(cases: DataFrame, current: DataFrame,
                            statuses: DataFrame) -> DataFrame:
    """Every case except those on a current Canceled or No-Show appointment.
    Cases whose appointment is unknown stay."""
    bad = inactive_appointments(current, statuses).select("appointment_id")
    return cases.join(bad, "appointment_id", "left_anti").select(*cases.columns)


DROP_INACTIVE_DIAGNOSES_SQL = BASE_CTES + """
SELECT c.case_id, c.diagnosis_code, c.appointment_id FROM cases c
WHERE c.appointment_id NOT IN (
  SELECT a.appointment_id FROM cur a JOIN st USING (status_id)
  WHERE st.status_key IN ('canceled', 'no-show'))
"""


class RepeatedCorrectionKeys(ValueError):
    """A correction list names the same (doctor_id, patient_id) twice."""


def double_booking_correction(current: DataFrame, new_time: int = 42300) -> DataFrame:
    """One correction: the doctor and patient of the lowest double-booked
    appointment, moved to ``new_time`` (11:45 by default)."""
    return (first_double_booking(current)
            .select("doctor_id", "patient_id", F.lit(new_time).cast("int").alias("new_time")))


def apply_time_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Set ``new_time`` on every appointment matching a correction's
    (doctor_id, patient_id), on every date. Repeated correction keys are
    rejected before anything is changed."""
    keys = ["doctor_id", "patient_id"]
    if corrections.groupBy(*keys).count().filter("count > 1").limit(1).count() > 0:
        raise RepeatedCorrectionKeys("corrections repeat a (doctor_id, patient_id) key")
    fixed = current.join(corrections.select(*keys, "new_time"), keys, "left")
    return fixed.select(*[F.coalesce("new_time", "appointment_time").alias(c)
                          if c == "appointment_time" else F.col(c) for c in APPT_COLS])


APPLY_TIME_CORRECTIONS_SQL = BASE_CTES + f"""
, fix AS (
  SELECT a.doctor_id, a.patient_id FROM cur a
  JOIN (SELECT doctor_id, appointment_date, appointment_time FROM cur
        WHERE appointment_date IS NOT NULL AND appointment_time IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(*) > 1) d USING (doctor_id, appointment_date, appointment_time)
  ORDER BY a.appointment_id LIMIT 1
)
SELECT appointment_id, patient_id, doctor_id, appointment_date,
       CASE WHEN (doctor_id, patient_id) IN (SELECT (doctor_id, patient_id) FROM fix)
            THEN 42300 ELSE appointment_time END AS appointment_time,
       status_id, booked_at, loaded_at
FROM cur
"""


def _birth_plan(current: DataFrame, patients: DataFrame, first: int = 30,
                gap: int = 14) -> DataFrame:
    """Appointments dated before birth, numbered per patient by (date, id),
    with their proposed date ``dob + first + gap * (rn - 1)``."""
    w = Window.partitionBy("patient_id").orderBy("appointment_date", "appointment_id")
    early = (current.select("appointment_id", "patient_id", "appointment_date")
             .join(birth_candidates(patients, current), "patient_id")
             .filter(F.col("appointment_date") < F.col("date_of_birth")))
    rn = F.row_number().over(w)
    return (early.withColumn("rn", rn)
            .withColumn("new_appointment_date",
                        F.date_add("date_of_birth", (F.lit(first) + F.lit(gap) * (F.col("rn") - 1))
                                   .cast("int"))))


def plan_birth_date_fixes(current: DataFrame, patients: DataFrame, first: int = 30,
                          gap: int = 14) -> DataFrame:
    """Preview: appointment_id, date_of_birth, rn, new_appointment_date."""
    return _birth_plan(current, patients, first, gap).select(
        "appointment_id", "date_of_birth", "rn", "new_appointment_date")


PLAN_BIRTH_DATE_FIXES_SQL = BASE_CTES + """
SELECT appointment_id, date_of_birth, rn,
       CAST(date_of_birth + 30 + 14 * (rn - 1) AS DATE) AS new_appointment_date
FROM (SELECT a.appointment_id, p.date_of_birth,
             CAST(row_number() OVER (PARTITION BY a.patient_id
                                     ORDER BY a.appointment_date, a.appointment_id) AS INTEGER) AS rn
      FROM cur a JOIN patients p ON p.patient_id = a.patient_id
      WHERE a.appointment_date < p.date_of_birth)
"""


def apply_birth_date_fixes(current: DataFrame, patients: DataFrame, first: int = 30,
                           gap: int = 14) -> DataFrame:
    """Every current appointment, planned ones taking their new date."""
    plan = _birth_plan(current, patients, first, gap).select("appointment_id",
                                                             "new_appointment_date")
    fixed = current.join(plan, "appointment_id", "left")
    return fixed.select(*[F.coalesce("new_appointment_date", "appointment_date").alias(c)
                          if c == "appointment_date" else F.col(c) for c in APPT_COLS])


APPLY_BIRTH_DATE_FIXES_SQL = BASE_CTES + f"""
, plan AS ({PLAN_BIRTH_DATE_FIXES_SQL.replace(BASE_CTES, '')})
SELECT a.appointment_id, a.patient_id, a.doctor_id,
       COALESCE(plan.new_appointment_date, a.appointment_date) AS appointment_date,
       a.appointment_time, a.status_id, a.booked_at, a.loaded_at
FROM cur a LEFT JOIN plan USING (appointment_id)
"""


def _shift(d: F.Column, days: int, move: F.Column) -> F.Column:
    return F.when(move, F.date_add(d, days)).otherwise(d)


def shift_weekend_appointments(current: DataFrame, days: int = 2) -> DataFrame:
    """Move every Saturday and Sunday appointment ``days`` forward (Saturday
    to Monday, Sunday to Tuesday for 2), keeping its time, even onto a taken
    slot. A single projection: no join."""
    d = F.col("appointment_date")
    return current.select(*[_shift(d, days, F.coalesce(is_weekend(d), F.lit(False)))
                            .alias(c) if c == "appointment_date" else F.col(c)
                            for c in APPT_COLS])


SHIFT_WEEKEND_APPOINTMENTS_SQL = BASE_CTES + """
SELECT appointment_id, patient_id, doctor_id,
       CASE WHEN isodow(appointment_date) >= 6 THEN CAST(appointment_date + 2 AS DATE)
            ELSE appointment_date END AS appointment_date,
       appointment_time, status_id, booked_at, loaded_at
FROM cur
"""


def shift_weekends_skip_conflicts(current: DataFrame, days: int = 2) -> DataFrame:
    """Move weekend appointments ``days`` forward unless the target slot is
    held by a weekday appointment of the same doctor or patient."""
    held = weekend_shift_conflicts(current, days).withColumn("_held", F.lit(True))
    d = F.col("appointment_date")
    move = F.coalesce(is_weekend(d), F.lit(False)) & F.col("_held").isNull()
    return (current.join(held, "appointment_id", "left")
            .select(*[_shift(d, days, move).alias(c) if c == "appointment_date" else F.col(c)
                      for c in APPT_COLS]))


def _skip_sql() -> str:
    from carelake.operators.checks import WEEKEND_SHIFT_CONFLICTS_SQL
    return BASE_CTES + f"""
, held AS ({WEEKEND_SHIFT_CONFLICTS_SQL.replace(BASE_CTES, '')})
SELECT appointment_id, patient_id, doctor_id,
       CASE WHEN isodow(appointment_date) >= 6 AND appointment_id NOT IN (SELECT appointment_id FROM held)
            THEN CAST(appointment_date + 2 AS DATE) ELSE appointment_date END AS appointment_date,
       appointment_time, status_id, booked_at, loaded_at
FROM cur
"""


SHIFT_WEEKENDS_SKIP_CONFLICTS_SQL = _skip_sql()


def repair_audit_trail(current: DataFrame, patients: DataFrame, days: int = 2) -> DataFrame:
    """Each appointment date changed by the birth-date fix and then by the
    weekend shift: (appointment_id, repair, old_date, new_date)."""
    plan = _birth_plan(current, patients)
    birth = plan.select("appointment_id", F.lit("birth_date_fix").alias("repair"),
                        F.col("appointment_date").alias("old_date"),
                        F.col("new_appointment_date").alias("new_date"))
    fixed = apply_birth_date_fixes(current, patients)
    weekend = (fixed.filter(is_weekend("appointment_date"))
               .select("appointment_id", F.lit("weekend_shift").alias("repair"),
                       F.col("appointment_date").alias("old_date"),
                       F.date_add("appointment_date", days).alias("new_date")))
    return birth.unionByName(weekend)


REPAIR_AUDIT_TRAIL_SQL = BASE_CTES + f"""
, plan AS (
  SELECT appointment_id, appointment_date AS old_date,
         CAST(date_of_birth + 30 + 14 * (rn - 1) AS DATE) AS new_date
  FROM (SELECT a.appointment_id, a.appointment_date, p.date_of_birth,
               CAST(row_number() OVER (PARTITION BY a.patient_id
                                       ORDER BY a.appointment_date, a.appointment_id) AS INTEGER) AS rn
        FROM cur a JOIN patients p ON p.patient_id = a.patient_id
        WHERE a.appointment_date < p.date_of_birth)
), fixed AS (
  SELECT a.appointment_id, COALESCE(plan.new_date, a.appointment_date) AS d
  FROM cur a LEFT JOIN plan USING (appointment_id)
)
SELECT appointment_id, 'birth_date_fix' AS repair, old_date, new_date FROM plan
UNION ALL
SELECT appointment_id, 'weekend_shift', d, CAST(d + 2 AS DATE) FROM fixed WHERE isodow(d) >= 6
"""


def assign_ids(df: DataFrame, order_by: list[str], seed: int = 1, step: int = 1,
               id_col: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Dense ids ``seed + step * i`` in the total order ``order_by``.

    Rows are range-partitioned and sorted on the order, then checkpointed so
    that the per-partition counts and the row positions come from one fixed
    layout; each row's id is its partition's offset plus its position. No
    step gathers the rows in one task, and the result does not depend on the
    input's partitioning. The offsets table has one row per partition, so it
    is broadcast. Needs a checkpoint directory on the session.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint()
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    placed = laid.withColumn("_pid", pid).withColumn("_pos", pos)
    offsets = (placed.groupBy("_pid").agg(F.count("*").alias("_n"))
               .withColumn("_off", F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, F.lit(seed) + F.lit(step) * (F.col("_off") + F.col("_pos")))
            .drop("_pid", "_pos", "_off"))


def assign_case_ids(cases: DataFrame, seed: int = 1, step: int = 1) -> DataFrame:
    """(case_id, new_case_id): dense ids in (appointment_id, diagnosis_code,
    case_id) order; a later batch continues with ``seed = last + step``."""
    return (assign_ids(cases.select("case_id", "diagnosis_code", "appointment_id"),
                       ["appointment_id", "diagnosis_code", "case_id"], seed, step,
                       "new_case_id")
            .select("case_id", "new_case_id"))


ASSIGN_CASE_IDS_SQL = """
SELECT case_id, CAST(row_number() OVER (ORDER BY appointment_id, diagnosis_code, case_id)
                     AS BIGINT) AS new_case_id
FROM cases
"""


