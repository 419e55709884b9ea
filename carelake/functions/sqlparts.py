"""Shared pieces of the DuckDB SQL that states, independently of the Spark
code, what several queries return. The queries' own SQL constants live next
to their code and are built from these common table expressions.

Views expected: the raw tables under their own names (``appointments`` is the
change feed as delivered)."""

from __future__ import annotations


def parse_time_sql(t: str) -> str:
    """DuckDB expression: seconds since midnight of H:MM, HH:MM or HH:MM:SS."""
    h = f"TRY_CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({t}, ':', 2) AS INTEGER)"
    s = f"COALESCE(TRY_CAST(NULLIF(split_part({t}, ':', 3), '') AS INTEGER), 0)"
    shape = (f"(regexp_full_match({t}, '[0-9]:[0-9]{{2}}') OR "
             f"regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?'))")
    return (f"CAST(CASE WHEN {shape} AND {h} < 24 AND {m} < 60 AND {s} < 60 "
            f"THEN {h} * 3600 + {m} * 60 + {s} END AS INTEGER)")


def status_label_sql(c: str) -> str:
    k = f"lower(rtrim({c}))"
    return (f"CASE WHEN {k} = 'cancelled' THEN 'Canceled' "
            f"WHEN {k} = 'checked_in' THEN 'Checked In' ELSE {c} END")


def age_sql(dob: str, as_of: str) -> str:
    return (f"CAST(year({as_of}) - year({dob}) - CASE WHEN month({as_of}) < month({dob}) "
            f"OR (month({as_of}) = month({dob}) AND day({as_of}) < day({dob})) "
            f"THEN 1 ELSE 0 END AS INTEGER)")


PARSED_FEED = f"""
  SELECT appointment_id, patient_id, doctor_id, appointment_date,
         {parse_time_sql('appointment_time')} AS appointment_time,
         status_id, booked_at, loaded_at
  FROM appointments"""

# cur: current appointments; st: relabelled statuses; act: active current
# appointments; cg: clinic report groups; dg: doctor -> clinic group;
# dc: doctor -> existing clinic id.
BASE_CTES = f"""
WITH cur AS (
  SELECT appointment_id, patient_id, doctor_id, appointment_date, appointment_time,
         status_id, booked_at, loaded_at
  FROM ({PARSED_FEED.replace('FROM appointments', ', row_number() OVER (PARTITION BY appointment_id ORDER BY loaded_at DESC) AS rn FROM appointments')})
  WHERE rn = 1
),
st AS (
  SELECT status_id, {status_label_sql('status_name')} AS status_name,
         lower(rtrim({status_label_sql('status_name')})) AS status_key,
         lower(rtrim({status_label_sql('status_name')})) NOT IN ('canceled', 'no-show') AS is_active
  FROM statuses
),
act AS (
  SELECT cur.* FROM cur JOIN st USING (status_id) WHERE st.is_active
),
cg AS (
  SELECT clinic_id, lower(rtrim(clinic_name)) AS clinic_key,
         first_value(rtrim(clinic_name)) OVER (
           PARTITION BY lower(rtrim(clinic_name)) ORDER BY clinic_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS clinic_name
  FROM clinics
),
dg AS (
  SELECT s.staff_id AS doctor_id, cg.clinic_id, cg.clinic_key, cg.clinic_name
  FROM staff s JOIN cg ON cg.clinic_id = s.clinic_id
),
dc AS (
  SELECT s.staff_id AS doctor_id, s.clinic_id FROM staff s
  WHERE s.clinic_id IN (SELECT clinic_id FROM clinics)
)"""
