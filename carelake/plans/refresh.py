"""Recompute and write the fourteen reports from a published version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import reports as R
from carelake.plans.publish import clean_and_publish, published_data
from carelake.plans.versions import work_dir
from carelake.schema import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from carelake.session import stored
from carelake.sources.tables import ClinicData


def all_reports(d: ClinicData, as_of=DEFAULT_AS_OF, start=DEFAULT_START,
                end=DEFAULT_END) -> dict[str, DataFrame]:
    """Report name -> report. The four diagnosis reports share one join of the
    cases with their appointments, which is stored."""
    c = d.current
    active = stored(R.active_cases(d.cases, c, d.statuses, start, end), "active-cases")
    return {
        "completed_by_clinic": R.completed_by_clinic(c, d.statuses, d.staff, d.clinics),
        "monthly_volume_by_clinic": R.monthly_volume_by_clinic(c, d.statuses, d.staff, d.clinics,
                                                               start, end),
        "outcomes_by_clinic": R.outcomes_by_clinic(c, d.statuses, d.staff, d.clinics, as_of),
        "patient_volume_by_clinic": R.patient_volume_by_clinic(c, d.statuses, d.staff,
                                                               d.clinics, as_of),
        "monthly_unique_patients": R.monthly_unique_patients(c, d.statuses, d.staff, d.clinics,
                                                             as_of),
        "daily_volume_by_clinic": R.daily_volume_by_clinic(c, d.statuses, d.staff, d.clinics,
                                                           start, end),
        "busiest_doctors": R.busiest_doctors(c, d.statuses, d.staff, start, end),
        "patient_ages": R.patient_ages(d.patients, as_of),
        "age_distribution": R.age_distribution(d.patients, as_of),
        "gender_distribution": R.gender_distribution(d.patients),
        "diagnosis_share": R.diagnosis_share(d.cases, c, d.statuses, d.diagnosis_types,
                                             start, end, active),
        "diagnosis_share_by_clinic": R.diagnosis_share_by_clinic(
            d.cases, c, d.statuses, d.staff, d.clinics, d.diagnosis_types, start, end, active),
        "multi_condition_patients": R.multi_condition_patients(
            d.patients, c, d.statuses, d.cases, d.diagnosis_types, start, end, active),
        "multi_condition_patients_with_age": R.multi_condition_patients_with_age(
            d.patients, c, d.statuses, d.cases, start, end, active),
    }


def write_reports(spark: SparkSession, d: ClinicData, out: str, **params) -> DataFrame:
    """Write every report to ``<out>/<report>`` and return (report_name,
    rows) as read back from what was written."""
    out = out.rstrip("/")
    counts = []
    for name, df in all_reports(d, **params).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}")
                      .agg(F.lit(name).alias("report_name"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def refresh_clinic_reports(spark: SparkSession, root: str, published: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Refresh the reports from the latest version published under
    ``published``; without one, the tables of ``root`` are cleaned and
    published first."""
    if published is None:
        published = work_dir(spark, "published")
        clean_and_publish(spark, root, published)
    d = published_data(spark, root, published)
    return write_reports(spark, d, out or work_dir(spark, "reports"))
