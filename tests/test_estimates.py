"""Estimates against exact answers, sampling laws, the rescheduling rule
against a one-at-a-time brute force, and held-out quality of the risk model."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake.operators import analytics, estimates, models, reports, scheduling
from carelake.operators.current import labelled_statuses
from carelake.schema import CURRENT_SCHEMA, RAW_SCHEMAS
from carelake.sources.tables import ClinicData


def test_approx_unique_patients_within_bounds(spark, mid_root):
    d = ClinicData(spark, mid_root)
    est = {(r.clinic_name, r.month_start): r.unique_patients for r in
           estimates.approx_unique_patients_by_clinic_month(
               d.current, d.statuses, d.staff, d.clinics).collect()}
    exact = {(r.clinic_name, r.month_start): r.unique_patients for r in
             reports.monthly_unique_patients(d.current, d.statuses, d.staff, d.clinics).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 20 else 0.1 * n)


def test_approx_quantiles_within_rank_error(spark, mid_root):
    d = ClinicData(spark, mid_root)
    h = analytics.lead_time_histogram(d.current, d.staff, d.clinics).collect()
    by_clinic = {}
    for r in h:
        by_clinic.setdefault(r.clinic_id, []).append((r.lead_days, r.n))
    for r in estimates.approx_lead_time_quantiles(d.current, d.staff, d.clinics).collect():
        hist = by_clinic[r.clinic_id]
        total = sum(n for _, n in hist)
        assert r.appointments == total
        for q, v in ((0.5, r.median_lead_days), (0.9, r.p90_lead_days)):
            below = sum(n for x, n in hist if x < v) / total
            at_most = sum(n for x, n in hist if x <= v) / total
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_approx_top_diagnoses_within_bounds(spark, mid_root):
    d = ClinicData(spark, mid_root)
    got = {r.diagnosis_code: r.estimated_count
           for r in estimates.approx_top_diagnoses(d.cases, d.current, d.statuses).collect()}
    full = estimates.approx_top_diagnoses(d.cases, d.current, d.statuses, k=10_000).collect()
    exact = {r.diagnosis_code: r.estimated_count for r in full}
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(got) <= 20
    for code, c in got.items():
        assert abs(c - exact[code]) <= 0.005 * n
    for code, c in exact.items():
        if c > twentieth + 0.01 * n:
            assert code in got


def test_audit_sample_laws(spark, mid_root):
    d = ClinicData(spark, mid_root)
    a = estimates.audit_sample_by_clinic(d.current, d.staff, d.clinics, n=10, seed=3)
    b = estimates.audit_sample_by_clinic(d.current.repartition(5), d.staff, d.clinics, n=10, seed=3)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    per = {}
    for r in rows:
        per[r.clinic_id] = per.get(r.clinic_id, 0) + 1
    assert max(per.values()) <= 10
    assert len({r.appointment_id for r in rows}) == len(rows)
    other = estimates.audit_sample_by_clinic(d.current, d.staff, d.clinics, n=10, seed=4)
    assert sorted(rows) != sorted(other.collect())


def _brute_force_resolve(rows):
    """One booking at a time, exactly as the rule reads (small input only)."""
    grid = list(range(8 * 3600, 17 * 3600, 900))
    by_day = {}
    for i, doc, day, t in rows:
        by_day.setdefault((doc, day), []).append((i, t))
    out = {}
    for (doc, day), items in by_day.items():
        keep, clash = {}, []
        for i, t in sorted(items):
            if t in keep:
                clash.append((i, t))
            else:
                keep[t] = i
        held = set(keep)
        for i, t in clash:
            new = next((g for g in grid if g not in held), None)
            if new is not None:
                held.add(new)
            out[i] = (t, new)
    return out


def test_resolve_matches_one_at_a_time(spark):
    # made-up bookings: one day with a full grid and a clash, one with two clashes
    day1, day2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    rows = [(i, 100, day1, 8 * 3600 + 900 * i) for i in range(36)]
    rows += [(100, 100, day1, 8 * 3600), (101, 100, day2, 9 * 3600), (102, 100, day2, 9 * 3600),
             (103, 100, day2, 9 * 3600), (104, 100, day2, 8 * 3600), (105, 101, day2, 7 * 3600),
             (106, 101, day2, 7 * 3600)]
    ts = dt.datetime(2025, 1, 1)
    cur = spark.createDataFrame([(i, 1, doc, day, t, 1, ts, ts) for i, doc, day, t in rows],
                                CURRENT_SCHEMA)
    sts = spark.createDataFrame([(1, "Scheduled")], RAW_SCHEMAS["statuses"])
    got = {r.appointment_id: (r.old_time, r.new_time)
           for r in scheduling.resolve_doctor_double_bookings(cur, sts).collect()}
    assert got == _brute_force_resolve(rows)
    assert got[100] == (8 * 3600, None)


def test_resolve_on_table_matches_brute_force(spark, small_root):
    d = ClinicData(spark, small_root)
    act = (d.current.join(labelled_statuses(d.statuses).filter("is_active").select("status_id"),
                          "status_id", "left_semi")
           .filter("appointment_date IS NOT NULL AND appointment_time IS NOT NULL"))
    rows = [(r.appointment_id, r.doctor_id, r.appointment_date, r.appointment_time)
            for r in act.collect()]
    got = {r.appointment_id: (r.old_time, r.new_time) for r in
           scheduling.resolve_doctor_double_bookings(d.current, d.statuses).collect()}
    assert got == _brute_force_resolve(rows)


def test_risk_model_held_out_auc(spark, mid_root):
    d = ClinicData(spark, mid_root)
    scored = models.no_show_risk_model(d.current, d.statuses, d.patients)
    labels = (models.risk_features(d.current, d.statuses, d.patients)
              .select("appointment_id", "label"))
    joined = scored.join(labels, "appointment_id")
    assert joined.count() == scored.count() >= 2000
    assert scored.filter((F.col("no_show_probability") < 0)
                         | (F.col("no_show_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_probability",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_forecast_covers_horizon(spark, small_root):
    d = ClinicData(spark, small_root)
    f = models.appointment_demand_forecast(d.current, d.statuses, d.staff, d.clinics)
    days = {r.forecast_date for r in f.select("forecast_date").distinct().collect()}
    assert days == {dt.date(2025, 10, 12) + dt.timedelta(days=i) for i in range(1, 29)}
    assert f.filter(F.col("expected_appointments") < 0).count() == 0
