"""The fourteen clinic, doctor, patient and diagnosis reports.

Each report takes current appointments (one row per appointment, see
``current_appointments``) and the lookup tables, and returns a DataFrame.
Appointments have no clinic column: an appointment's clinic is its doctor's
clinic. Per-clinic reports first aggregate the fact table per doctor, then
join the much smaller result to staff and clinics, so the wide join never
carries fact rows. Clinic names group ignoring case and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import age_years, canon, code_key, lit_date, month_start, percent_3
from carelake.functions.sqlparts import BASE_CTES, age_sql
from carelake.operators.current import (
    active_appointments,
    clinic_groups,
    doctor_clinic_groups,
    labelled_statuses,
)
from carelake.schema import (
    CANCELED_KEY,
    COMPLETED_KEY,
    DEFAULT_AS_OF,
    DEFAULT_END,
    DEFAULT_START,
    NO_SHOW_KEY,
    PENDING_KEYS,
)


def _in_range(appts: DataFrame, start, end) -> DataFrame:
    return appts.filter(F.col("appointment_date").between(lit_date(start), lit_date(end)))


def _staff_doctors(staff: DataFrame) -> DataFrame:
    return staff.select(F.col("staff_id").alias("doctor_id"), "clinic_id")


# --------------------------------------------------------------------------
# completed_by_clinic

def completed_by_clinic(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                        clinics: DataFrame) -> DataFrame:
    """All-time Completed appointments for every clinic row, zero included.
    Clinics sharing a name stay separate."""
    done = labelled_statuses(statuses).filter(F.col("status_key") == COMPLETED_KEY)
    per_doctor = (current.join(done.select("status_id"), "status_id", "left_semi")
                  .groupBy("doctor_id").agg(F.count("*").alias("n")))
    per_clinic = (_staff_doctors(staff).join(per_doctor, "doctor_id")
                  .groupBy("clinic_id").agg(F.sum("n").alias("n")))
    return (clinics.select("clinic_id", "clinic_name")
            .join(per_clinic, "clinic_id", "left")
            .select("clinic_id", "clinic_name",
                    F.coalesce("n", F.lit(0)).cast("long").alias("total_completed_appointments"))
            .orderBy("clinic_name", "clinic_id"))


COMPLETED_BY_CLINIC_SQL = BASE_CTES + """
SELECT c.clinic_id, c.clinic_name,
       CAST(count(x.appointment_id) AS BIGINT) AS total_completed_appointments
FROM clinics c
LEFT JOIN (SELECT cur.appointment_id, s.clinic_id
           FROM cur JOIN st USING (status_id) JOIN staff s ON s.staff_id = cur.doctor_id
           WHERE st.status_key = 'completed') x ON x.clinic_id = c.clinic_id
GROUP BY c.clinic_id, c.clinic_name
"""


# --------------------------------------------------------------------------
# monthly_volume_by_clinic

def monthly_volume_by_clinic(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                             clinics: DataFrame, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """Active appointments per clinic name and month in ``[start, end]``.

    Every clinic, staff member and in-range appointment contributes an entry:
    a clinic without staff, or a doctor without in-range appointments, gives
    one entry with a null ``month_start``; a month holding only inactive (or
    unknown-status) appointments appears with a count of 0.
    """
    st = labelled_statuses(statuses).select("status_id", "is_active")
    per_doctor_month = (_in_range(current, start, end)
                        .join(st, "status_id", "left")
                        .groupBy("doctor_id", month_start("appointment_date").alias("month_start"))
                        .agg(F.count_if(F.coalesce("is_active", F.lit(False))).alias("n")))
    staff_rows = _staff_doctors(staff).join(per_doctor_month, "doctor_id", "left")
    entries = clinic_groups(clinics).join(staff_rows, "clinic_id", "left")
    return (entries.groupBy("clinic_name", "month_start")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("appointments_count"))
            .orderBy("clinic_name", "month_start"))


MONTHLY_VOLUME_BY_CLINIC_SQL = BASE_CTES + """
SELECT cg.clinic_name, CAST(date_trunc('month', a.appointment_date) AS DATE) AS month_start,
       CAST(count(CASE WHEN st.is_active THEN 1 END) AS BIGINT) AS appointments_count
FROM cg
LEFT JOIN staff s ON s.clinic_id = cg.clinic_id
LEFT JOIN cur a ON a.doctor_id = s.staff_id
               AND a.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
LEFT JOIN st ON st.status_id = a.status_id
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# outcomes_by_clinic

def outcomes_by_clinic(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                       clinics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outcome counts per clinic name for appointments dated on or before
    ``as_of`` with a known status. ``pending_count`` groups Checked In,
    Confirmed, Scheduled and Rescheduled; other labels count only in the
    total. Clinics with no such appointment are absent."""
    st = labelled_statuses(statuses).select("status_id", "status_key")
    k = F.col("status_key")
    per_doctor = (current.filter(F.col("appointment_date") <= lit_date(as_of))
                  .join(st, "status_id")
                  .groupBy("doctor_id")
                  .agg(F.count("*").alias("t"),
                       F.count_if(k == CANCELED_KEY).alias("c"),
                       F.count_if(k == NO_SHOW_KEY).alias("ns"),
                       F.count_if(k == COMPLETED_KEY).alias("d"),
                       F.count_if(k.isin(*PENDING_KEYS)).alias("p")))
    return (per_doctor.join(doctor_clinic_groups(staff, clinics), "doctor_id")
            .groupBy("clinic_name")
            .agg(F.sum("t").alias("total_appointments"),
                 F.sum("c").alias("canceled_count"),
                 F.sum("ns").alias("no_show_count"),
                 F.sum("d").alias("completed_count"),
                 F.sum("p").alias("pending_count"))
            .orderBy("clinic_name"))


OUTCOMES_BY_CLINIC_SQL = BASE_CTES + """
SELECT dg.clinic_name,
       CAST(count(*) AS BIGINT) AS total_appointments,
       CAST(count_if(st.status_key = 'canceled') AS BIGINT) AS canceled_count,
       CAST(count_if(st.status_key = 'no-show') AS BIGINT) AS no_show_count,
       CAST(count_if(st.status_key = 'completed') AS BIGINT) AS completed_count,
       CAST(count_if(st.status_key IN ('checked in', 'confirmed', 'scheduled', 'rescheduled'))
            AS BIGINT) AS pending_count
FROM cur JOIN st USING (status_id) JOIN dg ON dg.doctor_id = cur.doctor_id
WHERE cur.appointment_date <= DATE '2025-10-12'
GROUP BY dg.clinic_name
"""


# --------------------------------------------------------------------------
# patient_volume_by_clinic

def patient_volume_by_clinic(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                             clinics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active visits and distinct patients per clinic name through the day
    before ``as_of``; clinic names without any get zeros."""
    pairs = (active_appointments(current, statuses)
             .filter(F.col("appointment_date") < lit_date(as_of))
             .groupBy("doctor_id", "patient_id").agg(F.count("*").alias("n")))
    per_name = (pairs.join(doctor_clinic_groups(staff, clinics), "doctor_id")
                .groupBy("clinic_name")
                .agg(F.sum("n").alias("t"), F.count_distinct("patient_id").alias("u")))
    names = clinic_groups(clinics).select("clinic_name").distinct()
    return (names.join(per_name, "clinic_name", "left")
            .select("clinic_name",
                    F.coalesce("t", F.lit(0)).cast("long").alias("total_appointments"),
                    F.coalesce("u", F.lit(0)).cast("long").alias("unique_patients"))
            .orderBy(F.desc("total_appointments"), "clinic_name"))


PATIENT_VOLUME_BY_CLINIC_SQL = BASE_CTES + """
SELECT n.clinic_name,
       CAST(count(x.appointment_id) AS BIGINT) AS total_appointments,
       CAST(count(DISTINCT x.patient_id) AS BIGINT) AS unique_patients
FROM (SELECT DISTINCT clinic_name FROM cg) n
LEFT JOIN (SELECT act.appointment_id, act.patient_id, dg.clinic_name
           FROM act JOIN dg ON dg.doctor_id = act.doctor_id
           WHERE act.appointment_date < DATE '2025-10-12') x ON x.clinic_name = n.clinic_name
GROUP BY n.clinic_name
"""


# --------------------------------------------------------------------------
# monthly_unique_patients

def monthly_unique_patients(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                            clinics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct patients with active visits per clinic name and month,
    dated strictly before ``as_of``."""
    triples = (active_appointments(current, statuses)
               .filter(F.col("appointment_date") < lit_date(as_of))
               .select("doctor_id", "patient_id",
                       month_start("appointment_date").alias("month_start"))
               .distinct())
    return (triples.join(doctor_clinic_groups(staff, clinics), "doctor_id")
            .groupBy("clinic_name", "month_start")
            .agg(F.count_distinct("patient_id").alias("unique_patients"))
            .orderBy("clinic_name", "month_start"))


MONTHLY_UNIQUE_PATIENTS_SQL = BASE_CTES + """
SELECT dg.clinic_name, CAST(date_trunc('month', act.appointment_date) AS DATE) AS month_start,
       CAST(count(DISTINCT act.patient_id) AS BIGINT) AS unique_patients
FROM act JOIN dg ON dg.doctor_id = act.doctor_id
WHERE act.appointment_date < DATE '2025-10-12'
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# daily_volume_by_clinic

def daily_volume_by_clinic(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                           clinics: DataFrame, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Active appointments per clinic name and day in ``[start, end]``."""
    per_doctor_day = (_in_range(active_appointments(current, statuses), start, end)
                      .groupBy("doctor_id", "appointment_date").agg(F.count("*").alias("n")))
    return (per_doctor_day.join(doctor_clinic_groups(staff, clinics), "doctor_id")
            .groupBy("clinic_name", "appointment_date")
            .agg(F.sum("n").alias("total_appointments"))
            .orderBy("clinic_name", "appointment_date"))


DAILY_VOLUME_BY_CLINIC_SQL = BASE_CTES + """
SELECT dg.clinic_name, act.appointment_date, CAST(count(*) AS BIGINT) AS total_appointments
FROM act JOIN dg ON dg.doctor_id = act.doctor_id
WHERE act.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# busiest_doctors

def busiest_doctors(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                    start=DEFAULT_START, end=DEFAULT_END, k: int = 5) -> DataFrame:
    """Staff whose active in-range appointment count is among the top ``k``
    distinct counts (dense rank), ties included.

    The rank is computed over the distinct count values only, a set bounded
    by the largest count, and joined back on equality.
    """
    per_doctor = (_in_range(active_appointments(current, statuses), start, end)
                  .groupBy("doctor_id").agg(F.count("*").alias("appointments_count")))
    counts = (staff.select(F.col("staff_id").alias("doctor_id"), "first_name", "last_name",
                           "specialization")
              .join(per_doctor, "doctor_id"))
    ranked = (counts.select("appointments_count").distinct()
              .withColumn("_rank", F.dense_rank().over(
                  Window.orderBy(F.desc("appointments_count"))))
              .filter(F.col("_rank") <= k).select("appointments_count"))
    return (counts.join(ranked, "appointments_count", "left_semi")
            .select(F.col("doctor_id").alias("staff_id"), "first_name", "last_name",
                    "specialization", "appointments_count")
            .orderBy(F.desc("appointments_count"), "last_name", "first_name", "staff_id"))


BUSIEST_DOCTORS_SQL = BASE_CTES + """
, c AS (
  SELECT s.staff_id, s.first_name, s.last_name, s.specialization,
         CAST(count(*) AS BIGINT) AS appointments_count
  FROM act JOIN staff s ON s.staff_id = act.doctor_id
  WHERE act.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3, 4
)
SELECT staff_id, first_name, last_name, specialization, appointments_count
FROM (SELECT *, dense_rank() OVER (ORDER BY appointments_count DESC) AS r FROM c)
WHERE r <= 5
"""


# --------------------------------------------------------------------------
# patient_ages, age_distribution, gender_distribution

def patient_ages(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each patient's age in completed years on ``as_of``."""
    return patients.select("patient_id", "first_name", "last_name", "date_of_birth",
                           age_years("date_of_birth", as_of).alias("age"))


PATIENT_AGES_SQL = f"""
SELECT patient_id, first_name, last_name, date_of_birth,
       {age_sql('date_of_birth', "DATE '2025-10-12'")} AS age
FROM patients
"""

# Inclusive age bands of the age distribution; the last band is open.
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0_to_17", 0, 17), ("18_to_24", 18, 24), ("25_to_34", 25, 34),
    ("35_to_44", 35, 44), ("45_to_54", 45, 54), ("55_to_64", 55, 64),
    ("65_to_74", 65, 74), ("75_to_84", 75, 84), ("over_85", 85, None),
)


def _band_test(age, lo: int, hi: int | None):
    return age >= lo if hi is None else age.between(lo, hi)


def age_distribution(patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: patients per inclusive age band; null or negative ages fall
    in no band. An empty table gives one row of nulls."""
    age = age_years("date_of_birth", as_of)
    return patients.agg(*[
        F.sum(F.when(_band_test(age, lo, hi), 1).otherwise(0)).cast("long").alias(f"patients_{n}")
        for n, lo, hi in AGE_BANDS])


def _band_sql(n: str, lo: int, hi: int | None) -> str:
    test = f">= {lo}" if hi is None else f"BETWEEN {lo} AND {hi}"
    return f"CAST(sum(CASE WHEN age {test} THEN 1 ELSE 0 END) AS BIGINT) AS patients_{n}"


AGE_DISTRIBUTION_SQL = (
    "SELECT " + ",\n       ".join(_band_sql(n, lo, hi) for n, lo, hi in AGE_BANDS)
    + f"\nFROM (SELECT {age_sql('date_of_birth', "DATE '2025-10-12'")} AS age FROM patients)\n")


def gender_distribution(patients: DataFrame) -> DataFrame:
    """One row: patients whose gender is Male, Female or Other, ignoring case
    and trailing spaces. An empty table gives one row of nulls."""
    g = canon("gender")
    return patients.agg(*[F.sum(F.when(g == v, 1).otherwise(0)).cast("long").alias(f"{v}_count")
                          for v in ("male", "female", "other")])


GENDER_DISTRIBUTION_SQL = """
SELECT CAST(sum(CASE WHEN lower(rtrim(gender)) = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS male_count,
       CAST(sum(CASE WHEN lower(rtrim(gender)) = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS female_count,
       CAST(sum(CASE WHEN lower(rtrim(gender)) = 'other' THEN 1 ELSE 0 END) AS BIGINT) AS other_count
FROM patients
"""


# --------------------------------------------------------------------------
# diagnosis reports

def _types_by_key(diagnosis_types: DataFrame) -> DataFrame:
    return diagnosis_types.select(code_key("diagnosis_code").alias("code_key"),
                                  "diagnosis_code", "diagnosis_description")


def active_cases(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                 start, end, keep: tuple[str, ...] = ("doctor_id", "patient_id")) -> DataFrame:
    """Case rows (``code_key`` plus ``keep`` appointment columns) on active
    current appointments dated in ``[start, end]``. Each diagnosis report takes
    them as ``active`` if they are at hand, and joins them itself otherwise."""
    appts = _in_range(active_appointments(current, statuses), start, end)
    c = cases.select("appointment_id", code_key("diagnosis_code").alias("code_key"))
    if not keep:
        return c.join(appts.select("appointment_id"), "appointment_id", "left_semi")
    return c.join(appts.select("appointment_id", *keep), "appointment_id")


def diagnosis_share(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                    diagnosis_types: DataFrame, start=DEFAULT_START,
                    end=DEFAULT_END, active: DataFrame | None = None) -> DataFrame:
    """Case rows per known diagnosis code on active in-range appointments,
    with the percentage of all such rows (three decimals, halves up)."""
    if active is None:
        active = active_cases(cases, current, statuses, start, end, keep=())
    per_code = (active.groupBy("code_key").agg(F.count("*").alias("diagnosis_count")))
    known = per_code.join(_types_by_key(diagnosis_types), "code_key")
    # One row per known code: the grand total is a window over a bounded set.
    total = F.sum("diagnosis_count").over(Window.partitionBy())
    return (known.select("diagnosis_code", "diagnosis_description", "diagnosis_count",
                         percent_3("diagnosis_count", total).alias("pct_of_all_diagnoses"))
            .orderBy(F.desc("diagnosis_count"), "diagnosis_code"))


def _pct_sql(n: str, total: str) -> str:
    return (f"CAST(CAST((200000 * {n} + {total}) // (2 * {total}) AS DECIMAL(18,0)) * 0.001 "
            f"AS DECIMAL(10,3))")


DIAGNOSIS_SHARE_SQL = BASE_CTES + f"""
, x AS (
  SELECT t.diagnosis_code, t.diagnosis_description
  FROM cases c
  JOIN act a ON a.appointment_id = c.appointment_id
  JOIN diagnosis_types t ON upper(rtrim(t.diagnosis_code)) = upper(rtrim(c.diagnosis_code))
  WHERE a.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), g AS (
  SELECT diagnosis_code, diagnosis_description, CAST(count(*) AS BIGINT) AS n FROM x GROUP BY 1, 2
)
SELECT diagnosis_code, diagnosis_description, n AS diagnosis_count,
       {_pct_sql('n', '(SELECT sum(n) FROM g)')} AS pct_of_all_diagnoses
FROM g
"""


def diagnosis_share_by_clinic(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                              staff: DataFrame, clinics: DataFrame,
                              diagnosis_types: DataFrame, start=DEFAULT_START,
                              end=DEFAULT_END, active: DataFrame | None = None) -> DataFrame:
    """Case rows per clinic name and known code on active in-range
    appointments, with each code's share of the clinic's rows."""
    if active is None:
        active = active_cases(cases, current, statuses, start, end, keep=("doctor_id",))
    per_doctor_code = (active.groupBy("doctor_id", "code_key").agg(F.count("*").alias("n")))
    per_clinic_code = (per_doctor_code
                       .join(doctor_clinic_groups(staff, clinics), "doctor_id")
                       .join(_types_by_key(diagnosis_types), "code_key")
                       .groupBy("clinic_name", "diagnosis_code", "diagnosis_description")
                       .agg(F.sum("n").alias("diagnosis_count")))
    total = F.sum("diagnosis_count").over(Window.partitionBy("clinic_name"))
    return (per_clinic_code
            .select("clinic_name", "diagnosis_code", "diagnosis_description", "diagnosis_count",
                    percent_3("diagnosis_count", total).alias("pct_within_clinic"))
            .orderBy("clinic_name", F.desc("diagnosis_count"), "diagnosis_code"))


DIAGNOSIS_SHARE_BY_CLINIC_SQL = BASE_CTES + f"""
, g AS (
  SELECT dg.clinic_name, t.diagnosis_code, t.diagnosis_description, CAST(count(*) AS BIGINT) AS n
  FROM cases c
  JOIN act a ON a.appointment_id = c.appointment_id
  JOIN dg ON dg.doctor_id = a.doctor_id
  JOIN diagnosis_types t ON upper(rtrim(t.diagnosis_code)) = upper(rtrim(c.diagnosis_code))
  WHERE a.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2, 3
)
SELECT clinic_name, diagnosis_code, diagnosis_description, n AS diagnosis_count,
       {_pct_sql('n', 'sum(n) OVER (PARTITION BY clinic_name)')} AS pct_within_clinic
FROM g
"""


def _patient_codes(cases, current, statuses, start, end, active=None) -> DataFrame:
    """Distinct (patient_id, code_key) over active in-range appointments.
    Pre-aggregating here bounds a busy patient's rows by its distinct codes."""
    if active is None:
        active = active_cases(cases, current, statuses, start, end, keep=("patient_id",))
    return active.select("patient_id", "code_key").distinct()


def multi_condition_patients(patients: DataFrame, current: DataFrame, statuses: DataFrame,
                             cases: DataFrame, diagnosis_types: DataFrame,
                             start=DEFAULT_START, end=DEFAULT_END,
                             active: DataFrame | None = None) -> DataFrame:
    """Patients with two or more distinct known diagnosis codes on active
    in-range appointments, with ``code - description`` entries in code order
    joined by ``"; "``."""
    known = _patient_codes(cases, current, statuses, start, end, active).join(
        _types_by_key(diagnosis_types), "code_key")
    entry = F.struct("diagnosis_code",
                     F.coalesce("diagnosis_description", F.lit("")).alias("d"))
    per_patient = (known.groupBy("patient_id")
                   .agg(F.count("*").alias("diagnosis_count"),
                        F.array_sort(F.collect_list(entry)).alias("_l"))
                   .filter(F.col("diagnosis_count") >= 2))
    listed = F.array_join(F.transform("_l", lambda x: F.concat(
        x["diagnosis_code"], F.lit(" - "), x["d"])), "; ")
    return (patients.select("patient_id", "first_name", "last_name")
            .join(per_patient, "patient_id")
            .select("patient_id", "first_name", "last_name", "diagnosis_count",
                    listed.alias("diagnoses_list"))
            .orderBy(F.desc("diagnosis_count"), "last_name", "first_name", "patient_id"))


MULTI_CONDITION_PATIENTS_SQL = BASE_CTES + """
, pc AS (
  SELECT DISTINCT a.patient_id, t.diagnosis_code, t.diagnosis_description
  FROM cases c
  JOIN act a ON a.appointment_id = c.appointment_id
  JOIN diagnosis_types t ON upper(rtrim(t.diagnosis_code)) = upper(rtrim(c.diagnosis_code))
  WHERE a.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT p.patient_id, p.first_name, p.last_name, CAST(count(*) AS BIGINT) AS diagnosis_count,
       string_agg(pc.diagnosis_code || ' - ' || pc.diagnosis_description, '; '
                  ORDER BY pc.diagnosis_code) AS diagnoses_list
FROM pc JOIN patients p ON p.patient_id = pc.patient_id
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""


def multi_condition_patients_with_age(patients: DataFrame, current: DataFrame,
                                      statuses: DataFrame, cases: DataFrame,
                                      start=DEFAULT_START, end=DEFAULT_END,
                                      active: DataFrame | None = None) -> DataFrame:
    """Patients with two or more distinct diagnosis codes (known or not) on
    active in-range appointments, with their age on ``end``."""
    per_patient = (_patient_codes(cases, current, statuses, start, end, active)
                   .groupBy("patient_id").agg(F.count("*").alias("diagnoses_count"))
                   .filter(F.col("diagnoses_count") >= 2))
    return (patients.select("patient_id", "first_name", "last_name", "date_of_birth")
            .join(per_patient, "patient_id")
            .select("patient_id", "first_name", "last_name", "date_of_birth",
                    age_years("date_of_birth", end).alias("patient_age"), "diagnoses_count")
            .orderBy(F.desc("diagnoses_count"), F.desc("patient_age"), "patient_id"))


MULTI_CONDITION_PATIENTS_WITH_AGE_SQL = BASE_CTES + f"""
, pc AS (
  SELECT DISTINCT a.patient_id, upper(rtrim(c.diagnosis_code)) AS k
  FROM cases c JOIN act a ON a.appointment_id = c.appointment_id
  WHERE a.appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT p.patient_id, p.first_name, p.last_name, p.date_of_birth,
       {age_sql('p.date_of_birth', "DATE '2025-12-31'")} AS patient_age,
       CAST(count(*) AS BIGINT) AS diagnoses_count
FROM pc JOIN patients p ON p.patient_id = pc.patient_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
"""
