"""Diagnoses of patients taken together: which occur in the same patients, and an
extract for research that hides who they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.exprs import age_years, canon, code_key
from carelake.functions.sqlparts import BASE_CTES, age_sql
from carelake.operators.current import active_appointments, doctor_clinics
from carelake.schema import DEFAULT_AS_OF, GENDERS


def diagnosis_cooccurrence(cases: DataFrame, current: DataFrame, statuses: DataFrame) -> DataFrame:
    """Pairs of diagnosis codes that patients have both of, with their lift: how many
    times as often as if the codes were independent.

    Patients with the same set of codes are counted together before pairs are formed, and
    a set holds a code once. So a patient with very many visits gives no more pairs than
    there are pairs of codes."""
    active = active_appointments(current, statuses).select("appointment_id", "patient_id")
    sets = (cases.select("appointment_id", code_key("diagnosis_code").alias("code")).join(active, "appointment_id")
            .where("code IS NOT NULL AND patient_id IS NOT NULL")
            .groupBy("patient_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
            .groupBy("codes").agg(F.count("*").alias("n")))
    pairs = F.flatten(F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    both = sets.select("n", F.inline(pairs)).groupBy("code_a", "code_b").agg(F.sum("n").alias("patients"))
    having = sets.select("n", F.explode("codes").alias("code")).groupBy("code").agg(F.sum("n").alias("having"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    a, b = (having.select(F.col("code").alias(f"code_{x}"), F.col("having").alias(x)) for x in "ab")
    return both.join(a, "code_a").join(b, "code_b").select(
        "code_a", "code_b", "patients", (F.col("patients") * F.lit(float(total)) / (F.col("a").cast("double") * F.col("b"))).alias("lift"))


DIAGNOSIS_COOCCURRENCE_SQL = BASE_CTES + """
, has AS (
  SELECT DISTINCT a.patient_id, upper(rtrim(c.diagnosis_code)) AS code FROM cases c JOIN act a USING (appointment_id)
), having_code AS (SELECT code, count(*) AS n FROM has GROUP BY 1)
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS patients,
       count(*) * CAST((SELECT count(DISTINCT patient_id) FROM has) AS DOUBLE)
         / ((SELECT n FROM having_code h WHERE h.code = a.code) * (SELECT n FROM having_code h WHERE h.code = b.code)) AS lift
FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY 1, 2
"""

#: Upper ages of the bands, and their names.
BANDS = ((17, "0-17"), (24, "18-24"), (34, "25-34"), (44, "35-44"), (54, "45-54"), (64, "55-64"), (74, "65-74"), (84, "75-84"))
OLDEST = "85+"
#: What two people in one group share.
GROUP = ["clinic_id", "age_band", "gender"]


def age_band(age: Column) -> Column:
    """The band of an age in years; null for a null or negative one."""
    band = F.when(age.isNull() | (age < 0), F.lit(None))
    for upper, name in BANDS:
        band = band.when(age <= upper, name)
    return band.otherwise(OLDEST)


def research_records(cases: DataFrame, current: DataFrame, statuses: DataFrame, staff: DataFrame,
                     clinics: DataFrame, patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient and clinic with the patient's diagnoses there, without
    anything that names the patient: clinic, age band, gender and the ordered codes."""
    visits = (active_appointments(current, statuses).join(doctor_clinics(staff, clinics), "doctor_id")
              .select("appointment_id", "patient_id", "clinic_id"))
    coded = (cases.select("appointment_id", code_key("diagnosis_code").alias("code")).join(visits, "appointment_id")
             .groupBy("patient_id", "clinic_id").agg(F.array_join(F.array_sort(F.collect_set("code")), "; ").alias("diagnosis_codes")))
    gender = F.lit("Unknown")
    for name in GENDERS:
        gender = F.when(canon("gender") == name.lower(), name).otherwise(gender)
    people = patients.select("patient_id", age_band(age_years("date_of_birth", as_of)).alias("age_band"), gender.alias("gender"))
    return coded.join(people.where("age_band IS NOT NULL"), "patient_id").select(*GROUP, "diagnosis_codes")


def small_groups(records: DataFrame, k: int) -> DataFrame:
    """Groups that fewer than ``k`` records share."""
    return records.groupBy(*GROUP).count().where(F.col("count") < k)


def without_small_groups(records: DataFrame, k: int = 5) -> DataFrame:
    """The records of groups that at least ``k`` share. Groups are as few as clinics, age
    bands and genders allow, and are counted before they meet the records."""
    return records.join(small_groups(records, k).drop("count"), GROUP, "left_anti").select(*records.columns)


PUBLISH_RESEARCH_EXTRACT_SQL = BASE_CTES + f"""
, coded AS (
  SELECT a.patient_id, dc.clinic_id, string_agg(DISTINCT upper(rtrim(c.diagnosis_code)), '; ' ORDER BY upper(rtrim(c.diagnosis_code))) AS diagnosis_codes
  FROM cases c JOIN act a USING (appointment_id) JOIN dc ON dc.doctor_id = a.doctor_id GROUP BY 1, 2
), people AS (
  SELECT patient_id, {age_sql('date_of_birth', f"DATE '{DEFAULT_AS_OF}'")} AS age,
         CASE lower(rtrim(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'other' THEN 'Other' ELSE 'Unknown' END AS gender
  FROM patients
), records AS (
  SELECT clinic_id, CASE WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
           WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84' ELSE '85+' END AS age_band,
         gender, diagnosis_codes
  FROM coded JOIN people USING (patient_id) WHERE age >= 0
)
SELECT * FROM records QUALIFY count(*) OVER (PARTITION BY clinic_id, age_band, gender) >= 5
"""
