"""Weekend bookings moved one at a time, and research extracts without small groups."""

import datetime as dt
import tempfile

import pytest

from carelake.operators import research, scheduling, sweeps
from carelake.plans import research_jobs
from carelake.sources.tables import ClinicData
from conftest import DATA_DIR


def one_at_a_time(bookings, max_days):
    """Moves weekend bookings by ascending id, each to its first free weekday."""
    known = [b for b in bookings if b.appointment_date and b.appointment_time is not None]
    slots = lambda b, day: {("doctor", b.doctor_id, day, b.appointment_time), ("patient", b.patient_id, day, b.appointment_time)}
    held = set().union(*(slots(b, b.appointment_date) for b in known if b.appointment_date.weekday() < 5))
    out = []
    for b in sorted((b for b in known if b.appointment_date.weekday() >= 5), key=lambda b: b.appointment_id):
        days = (b.appointment_date + dt.timedelta(n) for n in range(2, max_days + 1))
        new = next((d for d in days if d.weekday() < 5 and not held & slots(b, d)), None)
        held |= slots(b, new) if new else set()
        out.append((b.appointment_id, b.appointment_date, new))
    return out


@pytest.mark.parametrize("max_days", [14, 3])
def test_weekend_bookings_equal_moving_them_one_at_a_time(spark, max_days):
    current = ClinicData(spark, f"{DATA_DIR}/odd").settled().current
    found = scheduling.shift_weekends_to_free_slot(current, max_days).collect()
    assert sorted(map(tuple, found)) == one_at_a_time(current.collect(), max_days)


def test_long_chains_of_rivals(spark):
    """Few doctors, patients and times, so that almost every booking waits for others."""
    start = dt.date(2025, 3, 1)
    rows = [(i * 7919 % 1_009, i % 3, i % 4 if i % 2 else 9, start + dt.timedelta(i * 31 % 40), 600 * (i % 2)) for i in range(400)]
    rows += [(2_000, None, 1, start, 0), (2_001, 1, 1, None, 0), (2_002, 1, 1, start, None)]
    current = spark.createDataFrame(rows[:-3] + rows[-2:], "appointment_id long, doctor_id long, patient_id long, appointment_date date, appointment_time int")
    found = scheduling.shift_weekends_to_free_slot(current).collect()
    want = one_at_a_time(current.collect(), 14)
    assert sorted(map(tuple, found)) == want and any(new is None for *_, new in want)


def test_no_bookings_on_weekends(spark):
    current = spark.createDataFrame([(1, 1, 1, dt.date(2025, 3, 3), 0)], "appointment_id long, doctor_id long, patient_id long, appointment_date date, appointment_time int")
    assert scheduling.shift_weekends_to_free_slot(current).count() == 0


@pytest.fixture
def records(spark):
    """Two groups, of five records and of four."""
    rows = [(1, "18-24", "Female", f"A0{i % 2}") for i in range(5)] + [(1, "85+", "Male", "B10") for _ in range(4)]
    return spark.createDataFrame(rows, "clinic_id long, age_band string, gender string, diagnosis_codes string")


def test_small_groups_are_left_out_and_equal_records_stay(records):
    out = research_jobs.publish_extract(records, tempfile.mkdtemp())
    assert sorted(r.diagnosis_codes for r in out.collect()) == ["A00", "A00", "A00", "A01", "A01"]


def test_lift_of_codes_worked_out_by_hand(spark):
    """Of four patients three have A, two B and one of them both; one has only C."""
    cases = spark.createDataFrame([(1, "a"), (1, "A "), (2, "A"), (3, "A"), (3, "b"), (4, "B"), (5, "C"), (3, "A")], "appointment_id long, diagnosis_code string")
    current = spark.createDataFrame([(1, 10, 1), (2, 11, 1), (3, 12, 1), (4, 13, 1), (5, 14, 2)], "appointment_id long, patient_id long, status_id long")
    statuses = spark.createDataFrame([(1, "Completed"), (2, "Cancelled")], "status_id long, status_name string")
    found = research.diagnosis_cooccurrence(cases, current, statuses).collect()
    assert list(map(tuple, found)) == [("A", "B", 1, 1 * 4 / (3 * 2))]


def test_prescriptions_running_on_shared_days(spark):
    day = lambda n: dt.date(2025, 5, n)
    made = [(1, day(1), day(3)), (1, day(3), day(5)), (1, day(4), day(4)), (1, day(9), None), (1, day(9), day(8)), (2, day(7), day(7)), (3, day(1), day(2))]
    prescriptions = spark.createDataFrame(made, "appointment_id long, issue_date date, expiration_date date")
    current = spark.createDataFrame([(1, 10), (2, 10)], "appointment_id long, patient_id long")
    found = sweeps.peak_concurrent_prescriptions(prescriptions, current).collect()
    assert list(map(tuple, found)) == [(10, 4, 2, day(3))]
