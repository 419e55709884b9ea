"""Hand-built rows for the boundaries and quirks of each rule. All names,
phones and ids below are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions.exprs import age_years, parse_time, percent_3
from carelake.operators import checks, current, repairs, reports, scheduling
from carelake.plans import tables_jobs
from carelake.schema import CURRENT_SCHEMA, RAW_SCHEMAS
from carelake.session import partitions_for

D = dt.date
TS = dt.datetime(2025, 1, 1, 9, 0)


def appts(spark, rows):
    """rows: (id, patient, doctor, date, seconds, status)."""
    return spark.createDataFrame([(i, p, d, day, t, s, TS, TS) for i, p, d, day, t, s in rows],
                                 CURRENT_SCHEMA)


def statuses(spark):
    names = ["Scheduled", "Confirmed", "Checked_In", "Completed", "Cancelled", "No-Show",
             "Rescheduled", "Transferred"]
    return spark.createDataFrame(list(enumerate(names, 1)), RAW_SCHEMAS["statuses"])


def test_parse_time(spark):
    texts = ["9:30", "09:30", "09:30:15", "23:59:59", "24:00", "25:10", "9.30", "TBD", "noon",
             "09:60", "9:30:00", " 09:30", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_time("t")).collect()]
    assert got == [34200, 34200, 34215, 86399, None, None, None, None, None, None, None, None,
                   None]


def test_age_leap_day_and_future(spark):
    df = spark.createDataFrame([(D(2000, 2, 29),), (D(2026, 1, 1),), (None,)], "dob date")
    feb = [r[0] for r in df.select(age_years("dob", "2025-02-28")).collect()]
    mar = [r[0] for r in df.select(age_years("dob", "2025-03-01")).collect()]
    assert feb[0] == 24 and mar[0] == 25
    assert feb[1] == -1 and feb[2] is None


def test_percent_rounds_half_up(spark):
    row = spark.range(1).select(percent_3(F.lit(1), F.lit(64)).alias("p")).first()
    assert row.p == Decimal("1.563")


def test_latest_version_wins_whatever_the_order(spark):
    schema = RAW_SCHEMAS["appointments"]
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [(1, 10, 100, D(2025, 3, 3), "09:00", 1, early, late),
            (1, 10, 100, D(2025, 3, 3), "9:00", 4, early, early),
            (1, 10, 100, D(2025, 3, 3), "09:00", 1, early, late)]
    for order in (rows, rows[::-1]):
        cur = current.current_appointments(spark.createDataFrame(order, schema)).collect()
        assert len(cur) == 1 and cur[0].status_id == 1 and cur[0].appointment_time == 32400


def test_double_bookings_count_canceled_rows(spark):
    a = appts(spark, [(1, 10, 100, D(2025, 3, 3), 32400, 4), (2, 11, 100, D(2025, 3, 3), 32400, 5),
                      (3, 12, 100, D(2025, 3, 3), None, 4), (4, 12, 100, D(2025, 3, 3), None, 4),
                      (5, 13, 101, D(2025, 3, 4), 32400, 1), (6, 13, 102, D(2025, 3, 4), 32400, 5)])
    assert sorted(r.appointment_id for r in checks.doctor_double_bookings(a).collect()) == [1, 2]
    slots = checks.patient_double_bookings(a).collect()
    assert [(r.patient_id, r.duplicate_count) for r in slots] == [(13, 2)]


def test_after_hours_boundaries(spark):
    a = appts(spark, [(1, 1, 1, D(2025, 3, 3), 28740, 1), (2, 1, 1, D(2025, 3, 3), 28800, 1),
                      (3, 1, 1, D(2025, 3, 3), 61200, 1), (4, 1, 1, D(2025, 3, 3), 61260, 1),
                      (5, 1, 1, D(2025, 3, 3), None, 1)])
    assert sorted(r.appointment_id for r in checks.after_hours_appointments(a).collect()) == [1, 4]


def test_weekend_conflicts_doctor_or_patient(spark):
    sat = D(2025, 5, 31)
    mon = D(2025, 6, 2)
    a = appts(spark, [(1, 10, 100, sat, 32400, 1), (2, 99, 100, mon, 32400, 5),   # doctor
                      (3, 11, 101, sat, 36000, 1), (4, 11, 199, mon, 36000, 1),   # patient
                      (5, 12, 102, sat, 39600, 1), (6, 12, 102, mon, 39600, 1),   # both
                      (7, 13, 103, sat, 39600, 1)])                               # free
    got = sorted(r.appointment_id for r in checks.weekend_shift_conflicts(a).collect())
    assert got == [1, 3, 5]
    moved = {r.appointment_id: r.appointment_date
             for r in repairs.shift_weekends_skip_conflicts(a).collect()}
    assert moved[7] == mon and moved[1] == sat


def test_weekend_shift_and_month_start(spark):
    a = appts(spark, [(1, 1, 1, D(2025, 5, 31), 32400, 1), (2, 1, 1, D(2025, 6, 1), 32400, 1),
                      (3, 1, 1, None, 32400, 1)])
    out = {r.appointment_id: r.appointment_date
           for r in repairs.shift_weekend_appointments(a).collect()}
    assert out == {1: D(2025, 6, 2), 2: D(2025, 6, 3), 3: None}
    again = repairs.shift_weekend_appointments(repairs.shift_weekend_appointments(a))
    assert checks.weekend_appointments(again).count() == 0


def _patients(spark, rows):
    return spark.createDataFrame([(pid, "A", "B", dob, "Female", "555", None)
                                  for pid, dob in rows], RAW_SCHEMAS["patients"])


def test_birth_date_plan_per_patient(spark):
    p = _patients(spark, [(1, D(2025, 7, 7)), (2, D(2025, 7, 1)), (3, D(1990, 1, 1))])
    a = appts(spark, [(10, 1, 5, D(2025, 7, 1), 1, 1), (11, 1, 5, D(2025, 7, 2), 1, 1),
                      (12, 1, 5, D(2025, 7, 3), 1, 1), (13, 1, 5, D(2025, 7, 7), 1, 1),
                      (20, 2, 5, D(2025, 6, 1), 1, 1), (30, 3, 5, D(2025, 6, 1), 1, 1)])
    plan = {r.appointment_id: (r.rn, r.new_appointment_date)
            for r in repairs.plan_birth_date_fixes(a, p).collect()}
    assert plan == {10: (1, D(2025, 8, 6)), 11: (2, D(2025, 8, 20)), 12: (3, D(2025, 9, 3)),
                    20: (1, D(2025, 7, 31))}
    fixed = repairs.apply_birth_date_fixes(a, p)
    assert checks.appointments_before_birth(fixed, p).count() == 0
    assert fixed.count() == a.count()


def test_busiest_doctors_keeps_ties(spark):
    counts = [9, 9, 8, 7, 6, 5, 5, 4]
    rows, i = [], 0
    for doc, n in enumerate(counts, 100):
        for _ in range(n):
            i += 1
            rows.append((i, 1, doc, D(2025, 4, 1), 32400, 1))
    staff = spark.createDataFrame([(d, "F", f"L{d}", "Spec", "555", f"{d}@x.test", 1)
                                   for d in range(100, 108)], RAW_SCHEMAS["staff"])
    out = reports.busiest_doctors(appts(spark, rows), statuses(spark), staff).collect()
    assert len(out) == 7


def test_age_bands(spark):
    # births chosen for ages -1, 17, 18, 84 and 85 on 2025-10-12
    p = _patients(spark, [(1, D(2026, 1, 1)), (2, D(2008, 1, 1)), (3, D(2007, 1, 1)),
                          (4, D(1941, 1, 1)), (5, D(1940, 1, 1)), (6, None)])
    r = reports.age_distribution(p).first().asDict()
    assert r["patients_0_to_17"] == 1 and r["patients_18_to_24"] == 1
    assert r["patients_75_to_84"] == 1 and r["patients_over_85"] == 1
    assert sum(v for v in r.values()) == 4
    empty = reports.age_distribution(p.limit(0)).first()
    assert all(v is None for v in empty)


def test_monthly_volume_keeps_idle_doctors_and_empty_clinics(spark):
    clinics = spark.createDataFrame([(1, "North", "a", "c", "1", "p1"), (2, "north ", "a", "c", "1", "p2"),
                                     (3, "South", "a", "c", "1", "p3")], RAW_SCHEMAS["clinics"])
    staff = spark.createDataFrame([(100, "F", "L", "S", "5", "e1", 1), (101, "F", "L", "S", "5", "e2", 2)],
                                  RAW_SCHEMAS["staff"])
    a = appts(spark, [(1, 1, 100, D(2025, 3, 3), 1, 4), (2, 1, 100, D(2025, 4, 3), 1, 5)])
    out = {(r.clinic_name, r.month_start): r.appointments_count
           for r in reports.monthly_volume_by_clinic(a, statuses(spark), staff, clinics).collect()}
    assert out == {("North", D(2025, 3, 1)): 1, ("North", D(2025, 4, 1)): 0,
                   ("North", None): 0, ("South", None): 0}


def test_outcomes_unknown_label_counts_only_in_total(spark):
    clinics = spark.createDataFrame([(1, "North", "a", "c", "1", "p1")], RAW_SCHEMAS["clinics"])
    staff = spark.createDataFrame([(100, "F", "L", "S", "5", "e1", 1)], RAW_SCHEMAS["staff"])
    a = appts(spark, [(1, 1, 100, D(2025, 10, 12), 1, 8), (2, 1, 100, D(2025, 10, 13), 1, 4),
                      (3, 1, 100, D(2025, 1, 3), 1, 4), (4, 1, 100, D(2025, 1, 3), 1, 9)])
    r = reports.outcomes_by_clinic(a, statuses(spark), staff, clinics).first()
    assert (r.total_appointments, r.completed_count, r.pending_count) == (2, 1, 0)


def test_repeated_correction_keys_are_rejected(spark):
    a = appts(spark, [(1, 10, 100, D(2025, 3, 3), 1, 1)])
    bad = spark.createDataFrame([(100, 10, 1), (100, 10, 2)], "doctor_id long, patient_id long, new_time int")
    with pytest.raises(repairs.RepeatedCorrectionKeys):
        repairs.apply_time_corrections(a, bad)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    cases = spark.createDataFrame([(i, f"C{i % 3}", 1000 + i % 7) for i in range(200)],
                                  RAW_SCHEMAS["cases"])
    one = {r.case_id: r.new_case_id for r in repairs.assign_case_ids(cases.coalesce(1)).collect()}
    many = {r.case_id: r.new_case_id
            for r in repairs.assign_case_ids(cases.repartition(13), seed=1).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 201))
    later = repairs.assign_case_ids(cases, seed=201).agg(F.min("new_case_id")).first()[0]
    assert later == 201


def test_append_rows_and_scan(spark, small_root):
    from carelake.sources.tables import ClinicData, SchemaMismatch, append_rows, scan
    d = ClinicData(spark, small_root)
    both = append_rows(d.statuses, d.statuses.select("status_name", "status_id"))
    assert both.count() == 2 * d.statuses.count()
    with pytest.raises(SchemaMismatch):
        append_rows(d.statuses, d.statuses.select("status_id"))
    assert [r.status_id for r in scan(d, "statuses", 3).collect()] == [1, 2, 3]


def test_generic_domain_and_row_checks(spark):
    from carelake.operators.constraints import check_domain, check_row
    df = spark.createDataFrame([("male",), (" Female",), ("Unknown",), (None,)], "g string")
    assert [r.g for r in check_domain(df, "g", ["Male", "Female", "Other"]).collect()] == \
        [" Female", "Unknown"]
    p = spark.createDataFrame([(D(2025, 1, 2), D(2025, 1, 1)), (D(2025, 1, 1), D(2025, 1, 1)),
                               (D(2025, 1, 1), None)], "issue_date date, expiration_date date")
    bad = check_row(p, F.col("expiration_date") >= F.col("issue_date")).collect()
    assert len(bad) == 1


def test_schema_mismatch_fails_the_load(spark):
    from carelake.sources.tables import SchemaMismatch, load_table
    wrong = spark.createDataFrame([("x", "Scheduled")], "status_id string, status_name string")
    with pytest.raises(SchemaMismatch):
        load_table(wrong, "statuses")
    with pytest.raises(SchemaMismatch):
        load_table(wrong.select("status_name"), "statuses")


def test_history_is_spread_by_its_size(spark, monkeypatch):
    rows = [(i % 50, 1, 1, None, "9:00", 1, None, dt.datetime(2025, 1, 1 + i % 3)) for i in range(400)]
    feed = spark.createDataFrame(rows, RAW_SCHEMAS["appointments"])
    assert partitions_for(feed, 10) == 40
    assert partitions_for(feed) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(tables_jobs, "partitions_for", lambda table: partitions_for(table, 10))
    history = tables_jobs.update_history(spark.createDataFrame([], tables_jobs.HISTORY_SCHEMA), feed)
    assert history.rdd.getNumPartitions() >= 40
    assert history.count() == len({(r[0], r[7]) for r in rows}) and history.where("is_current").count() == 50


def test_double_bookings_are_the_same_however_they_are_dealt(spark):
    made = appts(spark, [(i, 1, i % 3, D(2025, 3, 3 + i % 2), 32400 + 900 * (i % 4), 1) for i in range(60)])
    got = [sorted(scheduling.resolve_doctor_double_bookings(made, statuses(spark), parts).collect()) for parts in (None, 40)]
    assert got[0] == got[1] and len(got[0]) == 60 - 12
