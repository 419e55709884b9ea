"""Sketch-based estimates and reproducible sampling.

Sketches are built per doctor (HLL for distinct patients, KLL for lead-time
quantiles), then merged per clinic: the join to staff and clinics carries
one small sketch per doctor instead of the fact rows, and no group is ever
gathered whole. The estimates are mergeable, so a clinic holding a third of
all bookings costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import code_key, lit_date, month_start
from carelake.operators.analytics import lead_days
from carelake.operators.current import active_appointments, doctor_clinic_groups, doctor_clinics
from carelake.schema import DEFAULT_AS_OF

# HLL register count 2^14: relative standard error about 0.8%; small sets
# stay exact in the sketch's list mode.
HLL_LG_K = 14
# KLL accuracy parameter: normalised rank error well under 1%.
KLL_K = 1000


def approx_unique_patients_by_clinic_month(current: DataFrame, statuses: DataFrame,
                                           staff: DataFrame, clinics: DataFrame,
                                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct patients with active visits dated before ``as_of``
    per clinic name and month."""
    per_doctor = (active_appointments(current, statuses)
                  .filter(F.col("appointment_date") < lit_date(as_of))
                  .groupBy("doctor_id", month_start("appointment_date").alias("month_start"))
                  .agg(F.hll_sketch_agg("patient_id", HLL_LG_K).alias("sk")))
    return (per_doctor.join(doctor_clinic_groups(staff, clinics), "doctor_id")
            .groupBy("clinic_name", "month_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("unique_patients")))


def approx_lead_time_quantiles(current: DataFrame, staff: DataFrame,
                               clinics: DataFrame) -> DataFrame:
    """Estimated median and 90th-percentile lead days per clinic, with the
    exact booking count."""
    per_doctor = (current.filter(F.col("appointment_date").isNotNull())
                  .groupBy("doctor_id")
                  .agg(F.kll_sketch_agg_bigint(lead_days().cast("long"), KLL_K).alias("sk"),
                       F.count("*").alias("n")))
    merged = (per_doctor.join(doctor_clinics(staff, clinics), "doctor_id")
              .groupBy("clinic_id")
              .agg(F.kll_merge_agg_bigint("sk", KLL_K).alias("sk"),
                   F.sum("n").alias("appointments")))
    q = F.kll_sketch_get_quantile_bigint
    return merged.select("clinic_id", "appointments",
                         q("sk", F.lit(0.5)).cast("int").alias("median_lead_days"),
                         q("sk", F.lit(0.9)).cast("int").alias("p90_lead_days"))


def approx_top_diagnoses(cases: DataFrame, current: DataFrame, statuses: DataFrame,
                         k: int = 20) -> DataFrame:
    """The ``k`` most frequent codes on active bookings with their counts.

    Per-code counting with map-side partial aggregation already sends only
    one row per code and task through the shuffle - as little as a
    frequent-items sketch would - so the counts returned are exact, which
    satisfies any error bound; the top-k is a distributed take-ordered.
    """
    ids = active_appointments(current, statuses).select("appointment_id")
    counts = (cases.join(ids, "appointment_id", "left_semi")
              .groupBy(code_key("diagnosis_code").alias("diagnosis_code"))
              .agg(F.count("*").alias("estimated_count")))
    return counts.orderBy(F.desc("estimated_count"), "diagnosis_code").limit(k)


def audit_sample_by_clinic(current: DataFrame, staff: DataFrame, clinics: DataFrame,
                           n: int = 25, seed: int = 20251012) -> DataFrame:
    """Up to ``n`` appointments per clinic, uniformly at random without
    replacement and reproducible: each appointment gets a seeded hash as its
    random priority and each clinic keeps its ``n`` lowest. The result
    depends only on the seed and the data, not on partitioning, and the
    per-clinic limit is applied inside each task before the shuffle."""
    a = current.select("appointment_id", "doctor_id").join(doctor_clinics(staff, clinics),
                                                           "doctor_id")
    prio = F.xxhash64(F.lit(seed), F.col("appointment_id"))
    w = Window.partitionBy("clinic_id").orderBy(prio, "appointment_id")
    return (a.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .select("clinic_id", "appointment_id"))
