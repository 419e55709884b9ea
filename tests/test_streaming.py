"""Streaming jobs over a feed split into files that arrive out of order:
the final tables must equal the batch computation on the same rows."""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators import checks, current
from carelake.plans.merge import merge_appointment_batches
from carelake.schema import RAW_SCHEMAS
from carelake.sources.tables import ClinicData
from carelake.streaming import jobs

LOOKUPS = ["clinics", "staff", "patients", "statuses", "diagnosis_types", "prescriptions"]


@pytest.fixture(scope="module")
def shuffled_root(spark, small_root):
    """A folder whose appointment and case feeds come in three files each,
    newest versions first, so older versions arrive late."""
    root = tempfile.mkdtemp(prefix="carelake-stream-")
    d = ClinicData(spark, small_root)
    for t in LOOKUPS:
        d.table(t).write.parquet(f"{root}/{t}.parquet")
    feed = d.feed.withColumn("_part", F.ntile(3).over(
        Window.orderBy(F.desc("loaded_at"), "appointment_id")))
    for i in (1, 2, 3):
        (feed.filter(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{root}/appointments.parquet"))
    cases = d.cases.withColumn("_part", F.col("case_id") % 3)
    for i in (0, 1, 2):
        (cases.filter(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{root}/cases.parquet"))
    return root


def test_upserts_equal_batch_merge(spark, shuffled_root):
    got = jobs.stream_appointment_upserts(spark, shuffled_root)
    want = merge_appointment_batches(spark, shuffled_root, unit="quarter")
    assert sorted(got.collect()) == sorted(want.collect())

    daily = jobs.stream_daily_clinic_volume(spark, shuffled_root)
    d = ClinicData(spark, shuffled_root)
    cur = current.current_appointments(d.feed)
    exp = (current.active_appointments(cur, d.statuses).filter("appointment_date IS NOT NULL")
           .join(current.doctor_clinics(d.staff, d.clinics), "doctor_id")
           .groupBy("clinic_id", "appointment_date").agg(F.count("*").alias("active_appointments")))
    assert sorted(daily.collect()) == sorted(exp.collect())

    alerts = jobs.stream_double_booking_alerts(spark, shuffled_root)
    pairs = jobs.slot_pairs(current.active_appointments(cur, d.statuses))
    assert sorted(alerts.collect()) == sorted(pairs.collect())

    case_alerts = jobs.stream_inactive_case_alerts(spark, shuffled_root)
    exp_cases = checks.inactive_diagnoses(d.cases, cur, d.statuses)
    assert case_alerts.count() == exp_cases.count()
    assert sorted((r.appointment_id, r.status_name, r.diagnosis_code) for r in case_alerts.collect()) \
        == sorted(tuple(r) for r in exp_cases.collect())


def test_streams_store_each_row_once_however_many_files(spark, small_root):
    root, out = tempfile.mkdtemp(prefix="carelake-files-"), tempfile.mkdtemp(prefix="carelake-out-")
    d = ClinicData(spark, small_root)
    for t in LOOKUPS:
        d.table(t).write.parquet(f"{root}/{t}.parquet")
    d.feed.repartition(20, "loaded_at").write.parquet(f"{root}/appointments.parquet")
    d.cases.repartition(20, "case_id").write.parquet(f"{root}/cases.parquet")
    for name in ("appointment_upserts", "daily_clinic_volume", "double_booking_alerts", "inactive_case_alerts"):
        got = getattr(jobs, f"stream_{name}")(spark, root, f"{out}/{name}")
        assert sorted(got.collect()) == sorted(getattr(jobs, f"stream_{name}")(spark, small_root).collect())
        stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.parquet")
        rows = stored.schema(d.feed.select("appointment_id", "patient_id").schema).parquet(f"{out}/{name}/current")
        assert rows.where("patient_id IS NOT NULL").count() <= d.feed.count()


def test_sums_stand_for_the_batches_before_them(spark):
    rows = [(i % 5, 1, 1, date(2025, 1, 1 + i % 28), "9:00", 1, datetime(2025, 1, 1), datetime(2025, 1, 1, 0, (i * 7) % 60))
            for i in range(18)]
    table = jobs.StreamedAppointments(spark, tempfile.mkdtemp(prefix="carelake-sums-") + "/t")
    for epoch, row in enumerate(rows):
        table.take(spark.createDataFrame([row], RAW_SCHEMAS["appointments"]), epoch)
    assert table.all().count() == 5 + 2
    latest = {i: max(r[7] for r in rows if r[0] == i) for i in range(5)}
    assert {r.appointment_id: r.loaded_at for r in table.current().collect()} == latest
    assert table.before(15).count() == 15
