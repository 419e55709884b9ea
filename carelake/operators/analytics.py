"""Operational analytics over current appointments and the change feed:
clinic scorecards, lead times, workloads, patient histories, diagnosis
trends and mixes, cohorts and feed-delivery statistics.

Fact rows are pre-aggregated on the narrowest key before any join, so a
busy key (the walk-in placeholder patient, a large clinic, a common code)
reaches the join as a handful of rows rather than a third of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import age_years, code_key, month_start
from carelake.functions.sqlparts import BASE_CTES, age_sql
from carelake.operators.current import (
    active_appointments,
    appointment_versions,
    doctor_clinics,
    labelled_statuses,
)
from carelake.schema import CANCELED_KEY, COMPLETED_KEY, NO_SHOW_KEY


def _dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("appointment_date").isNotNull())


def lead_days() -> F.Column:
    """Days from booking to appointment."""
    return F.datediff("appointment_date", F.to_date("booked_at"))


# --------------------------------------------------------------------------

def clinic_monthly_scorecard(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                             clinics: DataFrame, cases: DataFrame) -> DataFrame:
    """Per (clinic_id, month_start): bookings in every status, outcome
    counts, distinct active patients, case rows on active bookings and the
    no-show rate among completed and no-show bookings."""
    st = labelled_statuses(statuses).select("status_id", "status_key", "is_active")
    case_n = cases.groupBy("appointment_id").agg(F.count("*").alias("_cases"))
    a = (_dated(current).join(doctor_clinics(staff, clinics), "doctor_id")
         .join(st, "status_id", "left")
         .join(case_n, "appointment_id", "left"))
    k, act = F.col("status_key"), F.coalesce("is_active", F.lit(False))
    out = (a.groupBy("clinic_id", month_start("appointment_date").alias("month_start"))
           .agg(F.count("*").alias("total_appointments"),
                F.count_if(k == COMPLETED_KEY).alias("completed"),
                F.count_if(k == NO_SHOW_KEY).alias("no_shows"),
                F.count_if(k == CANCELED_KEY).alias("canceled"),
                F.count_distinct(F.when(act, F.col("patient_id"))).alias("active_patients"),
                F.coalesce(F.sum(F.when(act, F.col("_cases"))), F.lit(0)).cast("long")
                .alias("case_rows")))
    denom = F.col("completed") + F.col("no_shows")
    return out.withColumn("no_show_rate", F.when(denom > 0, F.col("no_shows") / denom))


CLINIC_MONTHLY_SCORECARD_SQL = BASE_CTES + """
, a AS (
  SELECT cur.*, dc.clinic_id, st.status_key, COALESCE(st.is_active, false) AS act,
         (SELECT count(*) FROM cases c WHERE c.appointment_id = cur.appointment_id) AS n_cases
  FROM cur JOIN dc ON dc.doctor_id = cur.doctor_id LEFT JOIN st USING (status_id)
  WHERE cur.appointment_date IS NOT NULL
), g AS (
  SELECT clinic_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month_start,
         CAST(count(*) AS BIGINT) AS total_appointments,
         CAST(count_if(status_key = 'completed') AS BIGINT) AS completed,
         CAST(count_if(status_key = 'no-show') AS BIGINT) AS no_shows,
         CAST(count_if(status_key = 'canceled') AS BIGINT) AS canceled,
         CAST(count(DISTINCT CASE WHEN act THEN patient_id END) AS BIGINT) AS active_patients,
         CAST(COALESCE(sum(CASE WHEN act THEN n_cases END), 0) AS BIGINT) AS case_rows
  FROM a GROUP BY 1, 2
)
SELECT *, CASE WHEN completed + no_shows > 0
               THEN no_shows / (completed + no_shows) END AS no_show_rate
FROM g
"""

# Lead-time buckets: (label, lowest day, highest day); None is open.
LEAD_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("negative", None, -1), ("0", 0, 0), ("1-7", 1, 7), ("8-14", 8, 14),
    ("15-30", 15, 30), ("31-60", 31, 60), ("61+", 61, None))


def lead_bucket(days: F.Column) -> F.Column:
    out = None
    for label, lo, hi in LEAD_BUCKETS:
        test = (days >= lo if lo is not None else F.lit(True)) & (
            days <= hi if hi is not None else F.lit(True))
        out = F.when(test, label) if out is None else out.when(test, label)
    return out


def no_show_rate_by_lead_time(current: DataFrame, statuses: DataFrame) -> DataFrame:
    """No-show rate of completed and no-show bookings per lead-time bucket."""
    st = (labelled_statuses(statuses).filter(F.col("status_key").isin(COMPLETED_KEY, NO_SHOW_KEY))
          .select("status_id", "status_key"))
    a = _dated(current).join(st, "status_id")
    return (a.groupBy(lead_bucket(lead_days()).alias("lead_bucket"))
            .agg(F.count("*").alias("appointments"),
                 F.count_if(F.col("status_key") == NO_SHOW_KEY).alias("no_shows"))
            .withColumn("no_show_rate", F.col("no_shows") / F.col("appointments")))


def _bucket_sql(d: str) -> str:
    parts = []
    for label, lo, hi in LEAD_BUCKETS:
        conds = [c for c in ((f"{d} >= {lo}" if lo is not None else None),
                             (f"{d} <= {hi}" if hi is not None else None)) if c]
        parts.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


NO_SHOW_RATE_BY_LEAD_TIME_SQL = BASE_CTES + f"""
, a AS (
  SELECT {_bucket_sql("(cur.appointment_date - CAST(cur.booked_at AS DATE))")} AS lead_bucket,
         st.status_key
  FROM cur JOIN st USING (status_id)
  WHERE cur.appointment_date IS NOT NULL AND st.status_key IN ('completed', 'no-show')
)
SELECT lead_bucket, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count_if(status_key = 'no-show') AS BIGINT) AS no_shows,
       count_if(status_key = 'no-show') / count(*) AS no_show_rate
FROM a GROUP BY 1
"""


def doctor_monthly_workload(current: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per (doctor_id, month_start) of active dated bookings: appointments,
    distinct patients, working days and the busiest day's count."""
    base = (_dated(active_appointments(current, statuses))
            .groupBy("doctor_id", month_start("appointment_date").alias("month_start"),
                     "appointment_date", "patient_id")
            .agg(F.count("*").alias("n")))
    daily = (base.groupBy("doctor_id", "month_start", "appointment_date")
             .agg(F.sum("n").alias("n")))
    monthly = (daily.groupBy("doctor_id", "month_start")
               .agg(F.sum("n").alias("appointments"),
                    F.count("*").alias("working_days"),
                    F.max("n").alias("busiest_day_appointments")))
    patients = (base.groupBy("doctor_id", "month_start")
                .agg(F.count_distinct("patient_id").alias("distinct_patients")))
    return (monthly.join(patients, ["doctor_id", "month_start"])
            .select("doctor_id", "month_start", "appointments", "distinct_patients",
                    "working_days", "busiest_day_appointments"))


DOCTOR_MONTHLY_WORKLOAD_SQL = BASE_CTES + """
, a AS (SELECT *, CAST(date_trunc('month', appointment_date) AS DATE) AS m FROM act
        WHERE appointment_date IS NOT NULL),
d AS (SELECT doctor_id, m, appointment_date, count(*) AS n FROM a GROUP BY 1, 2, 3)
SELECT a.doctor_id, a.m AS month_start, CAST(count(*) AS BIGINT) AS appointments,
       CAST(count(DISTINCT a.patient_id) AS BIGINT) AS distinct_patients,
       CAST(count(DISTINCT a.appointment_date) AS BIGINT) AS working_days,
       CAST((SELECT max(n) FROM d WHERE d.doctor_id = a.doctor_id AND d.m = a.m) AS BIGINT)
         AS busiest_day_appointments
FROM a GROUP BY 1, 2
"""


def patient_visit_summary(current: DataFrame, statuses: DataFrame,
                          cases: DataFrame) -> DataFrame:
    """Per patient_id of current appointments: bookings, outcomes, first and
    last active date, distinct doctors and distinct diagnosis codes."""
    st = labelled_statuses(statuses).select("status_id", "status_key", "is_active")
    a = current.join(st, "status_id", "left")
    k, act = F.col("status_key"), F.coalesce("is_active", F.lit(False))
    active_date = F.when(act, F.col("appointment_date"))
    visits = (a.groupBy("patient_id")
              .agg(F.count("*").alias("total_appointments"),
                   F.count_if(k == COMPLETED_KEY).alias("completed"),
                   F.count_if(k == NO_SHOW_KEY).alias("no_shows"),
                   F.count_if(k == CANCELED_KEY).alias("canceled"),
                   F.min(active_date).alias("first_active_date"),
                   F.max(active_date).alias("last_active_date"),
                   F.count_distinct("doctor_id").alias("distinct_doctors")))
    codes = (cases.select("appointment_id", code_key("diagnosis_code").alias("code"))
             .join(current.select("appointment_id", "patient_id"), "appointment_id")
             .select("patient_id", "code").distinct()
             .groupBy("patient_id").agg(F.count("*").alias("distinct_codes")))
    return (visits.join(codes, "patient_id", "left")
            .withColumn("distinct_codes", F.coalesce("distinct_codes", F.lit(0)).cast("long")))


PATIENT_VISIT_SUMMARY_SQL = BASE_CTES + """
, a AS (SELECT cur.*, st.status_key, COALESCE(st.is_active, false) AS act
        FROM cur LEFT JOIN st USING (status_id)),
codes AS (SELECT a.patient_id, count(DISTINCT upper(rtrim(c.diagnosis_code))) AS n
          FROM cases c JOIN cur a ON a.appointment_id = c.appointment_id GROUP BY 1)
SELECT a.patient_id, CAST(count(*) AS BIGINT) AS total_appointments,
       CAST(count_if(status_key = 'completed') AS BIGINT) AS completed,
       CAST(count_if(status_key = 'no-show') AS BIGINT) AS no_shows,
       CAST(count_if(status_key = 'canceled') AS BIGINT) AS canceled,
       min(CASE WHEN act THEN appointment_date END) AS first_active_date,
       max(CASE WHEN act THEN appointment_date END) AS last_active_date,
       CAST(count(DISTINCT doctor_id) AS BIGINT) AS distinct_doctors,
       CAST(COALESCE(max(codes.n), 0) AS BIGINT) AS distinct_codes
FROM a LEFT JOIN codes USING (patient_id) GROUP BY 1
"""


def _active_dated_cases(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                        keep: tuple[str, ...]) -> DataFrame:
    appts = _dated(active_appointments(current, statuses)).select("appointment_id", *keep)
    return (cases.select("appointment_id", code_key("diagnosis_code").alias("diagnosis_code"))
            .join(appts, "appointment_id"))


def diagnosis_monthly_trend(cases: DataFrame, current: DataFrame,
                            statuses: DataFrame) -> DataFrame:
    """Case rows per code and month on active dated bookings, with the same
    code's count in the previous calendar month (0 if none)."""
    monthly = (_active_dated_cases(cases, current, statuses, ("appointment_date",))
               .groupBy("diagnosis_code", month_start("appointment_date").alias("month_start"))
               .agg(F.count("*").alias("case_rows")))
    prev = monthly.select("diagnosis_code",
                          F.add_months("month_start", 1).alias("month_start"),
                          F.col("case_rows").alias("previous_case_rows"))
    return (monthly.join(prev, ["diagnosis_code", "month_start"], "left")
            .select("diagnosis_code", "month_start", "case_rows",
                    F.coalesce("previous_case_rows", F.lit(0)).cast("long")
                    .alias("previous_case_rows"))
            .withColumn("change", F.col("case_rows") - F.col("previous_case_rows")))


DIAGNOSIS_MONTHLY_TREND_SQL = BASE_CTES + """
, m AS (
  SELECT upper(rtrim(c.diagnosis_code)) AS diagnosis_code,
         CAST(date_trunc('month', a.appointment_date) AS DATE) AS month_start,
         CAST(count(*) AS BIGINT) AS case_rows
  FROM cases c JOIN act a ON a.appointment_id = c.appointment_id
  WHERE a.appointment_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.diagnosis_code, m.month_start, m.case_rows,
       CAST(COALESCE(p.case_rows, 0) AS BIGINT) AS previous_case_rows,
       CAST(m.case_rows - COALESCE(p.case_rows, 0) AS BIGINT) AS change
FROM m LEFT JOIN m p ON p.diagnosis_code = m.diagnosis_code
 AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
"""


def specialization_diagnosis_mix(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                                 staff: DataFrame) -> DataFrame:
    """Case rows per (specialization, code) on active bookings of staff
    doctors, with each code's share of the specialization's rows."""
    per_doctor = (cases.select("appointment_id",
                               code_key("diagnosis_code").alias("diagnosis_code"))
                  .join(active_appointments(current, statuses)
                        .select("appointment_id", "doctor_id"), "appointment_id")
                  .groupBy("doctor_id", "diagnosis_code").agg(F.count("*").alias("n")))
    spec = staff.select(F.col("staff_id").alias("doctor_id"),
                        F.lower(F.trim("specialization")).alias("specialization"))
    mix = (per_doctor.join(spec, "doctor_id")
           .groupBy("specialization", "diagnosis_code").agg(F.sum("n").alias("case_rows")))
    total = F.sum("case_rows").over(Window.partitionBy("specialization"))
    return mix.withColumn("share", F.col("case_rows") / total)


SPECIALIZATION_DIAGNOSIS_MIX_SQL = BASE_CTES + """
, m AS (
  SELECT lower(trim(s.specialization)) AS specialization,
         upper(rtrim(c.diagnosis_code)) AS diagnosis_code, CAST(count(*) AS BIGINT) AS case_rows
  FROM cases c JOIN act a ON a.appointment_id = c.appointment_id
  JOIN staff s ON s.staff_id = a.doctor_id GROUP BY 1, 2
)
SELECT *, case_rows / sum(case_rows) OVER (PARTITION BY specialization) AS share FROM m
"""


def rolling_28_day_clinic_volume(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                                 clinics: DataFrame, days: int = 28) -> DataFrame:
    """Active dated bookings per clinic and day, with the clinic's total over
    the trailing ``days`` days (a range frame over at most one row per day)."""
    per_doctor_day = (_dated(active_appointments(current, statuses))
                      .groupBy("doctor_id", "appointment_date").agg(F.count("*").alias("n")))
    daily = (per_doctor_day.join(doctor_clinics(staff, clinics), "doctor_id")
             .groupBy("clinic_id", "appointment_date")
             .agg(F.sum("n").alias("daily_appointments")))
    w = (Window.partitionBy("clinic_id").orderBy(F.unix_date("appointment_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("rolling_28_days", F.sum("daily_appointments").over(w))


ROLLING_28_DAY_CLINIC_VOLUME_SQL = BASE_CTES + """
, d AS (
  SELECT dc.clinic_id, act.appointment_date, CAST(count(*) AS BIGINT) AS daily_appointments
  FROM act JOIN dc ON dc.doctor_id = act.doctor_id
  WHERE act.appointment_date IS NOT NULL GROUP BY 1, 2
)
SELECT clinic_id, appointment_date, daily_appointments,
       CAST(sum(daily_appointments) OVER (PARTITION BY clinic_id ORDER BY appointment_date
            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28_days
FROM d
"""


def first_visit_cohort_retention(current: DataFrame, statuses: DataFrame) -> DataFrame:
    """Patients by month of first active visit, and how many of each cohort
    have an active visit ``months_since`` months later."""
    months = (_dated(active_appointments(current, statuses))
              .select("patient_id", month_start("appointment_date").alias("m")).distinct())
    cohort = months.groupBy("patient_id").agg(F.min("m").alias("cohort_month"))
    since = ((F.year("m") - F.year("cohort_month")) * 12
             + F.month("m") - F.month("cohort_month")).cast("int")
    return (months.join(cohort, "patient_id")
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count("*").alias("retained_patients")))


FIRST_VISIT_COHORT_RETENTION_SQL = BASE_CTES + """
, m AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', appointment_date) AS DATE) AS m
        FROM act WHERE appointment_date IS NOT NULL),
c AS (SELECT patient_id, min(m) AS cohort_month FROM m GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(m.m) - year(c.cohort_month)) * 12 + month(m.m) - month(c.cohort_month)
            AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS retained_patients
FROM m JOIN c USING (patient_id) GROUP BY 1, 2
"""


def status_transition_counts(feed: DataFrame) -> DataFrame:
    """Transitions between the statuses of consecutive versions."""
    w = Window.partitionBy("appointment_id").orderBy("loaded_at")
    v = appointment_versions(feed).select(
        F.lag("status_id").over(w).alias("from_status_id"),
        F.col("status_id").alias("to_status_id"),
        F.row_number().over(w).alias("_n"))
    return (v.filter(F.col("_n") > 1).groupBy("from_status_id", "to_status_id")
            .agg(F.count("*").alias("transitions")))


STATUS_TRANSITION_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT ON (appointment_id, loaded_at) appointment_id, loaded_at, status_id
           FROM appointments ORDER BY appointment_id, loaded_at),
t AS (SELECT lag(status_id) OVER (PARTITION BY appointment_id ORDER BY loaded_at) AS f,
             status_id, row_number() OVER (PARTITION BY appointment_id ORDER BY loaded_at) AS n
      FROM v)
SELECT f AS from_status_id, status_id AS to_status_id, CAST(count(*) AS BIGINT) AS transitions
FROM t WHERE n > 1 GROUP BY 1, 2
"""


def late_arrival_report(feed: DataFrame, threshold: int = 7) -> DataFrame:
    """Per appointment month: versions, versions loaded more than
    ``threshold`` days after the appointment date, and the largest delay."""
    v = appointment_versions(feed).filter(F.col("appointment_date").isNotNull())
    late = F.datediff(F.to_date("loaded_at"), "appointment_date")
    return (v.groupBy(month_start("appointment_date").alias("month_start"))
            .agg(F.count("*").alias("versions"),
                 F.count_if(late > threshold).alias("late_versions"),
                 F.max(late).alias("max_days_late")))


LATE_ARRIVAL_REPORT_SQL = """
WITH v AS (SELECT DISTINCT ON (appointment_id, loaded_at) * FROM appointments
           WHERE appointment_date IS NOT NULL ORDER BY appointment_id, loaded_at)
SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS versions,
       CAST(count_if(CAST(loaded_at AS DATE) - appointment_date > 7) AS BIGINT) AS late_versions,
       CAST(max(CAST(loaded_at AS DATE) - appointment_date) AS INTEGER) AS max_days_late
FROM v GROUP BY 1
"""


def duplicate_delivery_report(feed: DataFrame) -> DataFrame:
    """Per load day: rows delivered, distinct versions and repeated rows."""
    per_version = (feed.groupBy(F.to_date("loaded_at").alias("load_date"),
                                "appointment_id", "loaded_at").agg(F.count("*").alias("n")))
    return (per_version.groupBy("load_date")
            .agg(F.sum("n").alias("rows_delivered"), F.count("*").alias("versions"))
            .withColumn("repeated_rows", F.col("rows_delivered") - F.col("versions")))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows_delivered,
       CAST(count(DISTINCT (appointment_id, loaded_at)) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT (appointment_id, loaded_at)) AS BIGINT) AS repeated_rows
FROM appointments GROUP BY 1
"""


def lead_time_histogram(current: DataFrame, staff: DataFrame, clinics: DataFrame) -> DataFrame:
    """(clinic_id, lead_days, n): bookings per clinic and lead time. Lead
    times are whole days, so a clinic's histogram stays small however many
    bookings it holds."""
    per_doctor = (_dated(current).groupBy("doctor_id", lead_days().alias("lead_days"))
                  .agg(F.count("*").alias("n")))
    return (per_doctor.join(doctor_clinics(staff, clinics), "doctor_id")
            .groupBy("clinic_id", "lead_days").agg(F.sum("n").alias("n")))


def booking_lead_time_percentiles(current: DataFrame, staff: DataFrame,
                                  clinics: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of lead days per clinic: the smallest
    value with at least p% of the clinic's bookings at or below it."""
    h = lead_time_histogram(current, staff, clinics)
    w = Window.partitionBy("clinic_id").orderBy("lead_days")
    cum = h.withColumn("_cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
           .withColumn("_tot", F.sum("n").over(Window.partitionBy("clinic_id")))

    def pct(p: int):
        return F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * p, F.col("lead_days")))

    return (cum.groupBy("clinic_id")
            .agg(F.first("_tot").alias("appointments"),
                 pct(50).cast("int").alias("median_lead_days"),
                 pct(90).cast("int").alias("p90_lead_days"),
                 F.max("lead_days").cast("int").alias("max_lead_days")))


BOOKING_LEAD_TIME_PERCENTILES_SQL = BASE_CTES + """
, l AS (SELECT dc.clinic_id, CAST(cur.appointment_date - CAST(cur.booked_at AS DATE) AS INTEGER) AS d
        FROM cur JOIN dc ON dc.doctor_id = cur.doctor_id WHERE cur.appointment_date IS NOT NULL),
r AS (SELECT clinic_id, d, row_number() OVER (PARTITION BY clinic_id ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY clinic_id) AS n FROM l)
SELECT clinic_id, CAST(max(n) AS BIGINT) AS appointments,
       CAST(min(CASE WHEN rn * 100 >= n * 50 THEN d END) AS INTEGER) AS median_lead_days,
       CAST(min(CASE WHEN rn * 100 >= n * 90 THEN d END) AS INTEGER) AS p90_lead_days,
       CAST(max(d) AS INTEGER) AS max_lead_days
FROM r GROUP BY 1
"""

# Age bands at the visit: (label, lowest age, highest age or None).
VISIT_AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0-17", 0, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
    ("45-54", 45, 54), ("55-64", 55, 64), ("65-74", 65, 74), ("75-84", 75, 84),
    ("85+", 85, None))


def age_band(age: F.Column) -> F.Column:
    out = None
    for label, lo, hi in VISIT_AGE_BANDS:
        test = (age >= lo) if hi is None else age.between(lo, hi)
        out = F.when(test, label) if out is None else out.when(test, label)
    return out


def age_band_diagnosis_mix(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                           patients: DataFrame) -> DataFrame:
    """Case rows per (age band at the visit, code) on active dated bookings
    of known patients with a birth date; negative ages are dropped."""
    visits = (_dated(active_appointments(current, statuses))
              .select("appointment_id", "patient_id", "appointment_date")
              .join(patients.select("patient_id", "date_of_birth")
                    .filter(F.col("date_of_birth").isNotNull()), "patient_id")
              .select("appointment_id",
                      age_band(age_years("date_of_birth", F.col("appointment_date")))
                      .alias("age_band"))
              .filter(F.col("age_band").isNotNull()))
    per_visit_code = (cases.groupBy("appointment_id",
                                    code_key("diagnosis_code").alias("diagnosis_code"))
                      .agg(F.count("*").alias("n")))
    return (per_visit_code.join(visits, "appointment_id")
            .groupBy("age_band", "diagnosis_code").agg(F.sum("n").alias("case_rows")))


def _age_band_sql(a: str) -> str:
    parts = [f"WHEN {a} {'>= ' + str(lo) if hi is None else f'BETWEEN {lo} AND {hi}'} "
             f"THEN '{label}'" for label, lo, hi in VISIT_AGE_BANDS]
    return "CASE " + " ".join(parts) + " END"


AGE_BAND_DIAGNOSIS_MIX_SQL = BASE_CTES + f"""
, v AS (
  SELECT a.appointment_id, {_age_band_sql(age_sql('p.date_of_birth', 'a.appointment_date'))} AS age_band
  FROM act a JOIN patients p ON p.patient_id = a.patient_id
  WHERE a.appointment_date IS NOT NULL AND p.date_of_birth IS NOT NULL
)
SELECT v.age_band, upper(rtrim(c.diagnosis_code)) AS diagnosis_code, CAST(count(*) AS BIGINT) AS case_rows
FROM cases c JOIN v ON v.appointment_id = c.appointment_id
WHERE v.age_band IS NOT NULL GROUP BY 1, 2
"""


def medications_by_diagnosis(prescriptions: DataFrame, cases: DataFrame) -> DataFrame:
    """Distinct prescriptions per (code, medication) written at visits that
    carry the code; several cases with one code count once."""
    visit_codes = cases.select("appointment_id",
                               code_key("diagnosis_code").alias("diagnosis_code")).distinct()
    return (prescriptions.select("prescription_id", "appointment_id", "medication_name")
            .join(visit_codes, "appointment_id")
            .groupBy("diagnosis_code", "medication_name")
            .agg(F.count_distinct("prescription_id").alias("prescriptions")))


MEDICATIONS_BY_DIAGNOSIS_SQL = """
WITH vc AS (SELECT DISTINCT appointment_id, upper(rtrim(diagnosis_code)) AS diagnosis_code FROM cases)
SELECT vc.diagnosis_code, p.medication_name, CAST(count(DISTINCT p.prescription_id) AS BIGINT) AS prescriptions
FROM prescriptions p JOIN vc ON vc.appointment_id = p.appointment_id GROUP BY 1, 2
"""

BUILD_APPOINTMENT_FACT_SQL = BASE_CTES + """
SELECT a.appointment_id, a.patient_id, a.doctor_id, s.clinic_id, c.clinic_name, s.specialization,
       a.appointment_date, a.appointment_time, st.status_name,
       COALESCE(st.is_active, false) AS is_active,
       CAST(date_trunc('month', a.appointment_date) AS DATE) AS month_start
FROM cur a JOIN staff s ON s.staff_id = a.doctor_id JOIN clinics c ON c.clinic_id = s.clinic_id
LEFT JOIN st ON st.status_id = a.status_id
"""

