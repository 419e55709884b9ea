"""Deliveries taken in, stopped, repeated and withdrawn, against a replay row by row."""

import datetime as dt
import tempfile

import pytest

from carelake.functions.exprs import parse_time
from carelake.plans import deliveries as D
from carelake.schema import DELIVERIES
from carelake.sources.tables import load_table
from carelake.streaming import notices as N
from conftest import DATA_DIR

ODD = f"{DATA_DIR}/odd"


@pytest.fixture(scope="module")
def batches(spark):
    """The deliveries of the odd tables, columns in order."""
    return [load_table(spark.read.parquet(f"{ODD}/{name}.parquet"), "appointments") for name in DELIVERIES]


def replay(batches, left_out=()):
    """Takes in one delivery after the other, one row at a time."""
    held, first = {}, {}
    for number, batch in enumerate(batches, 1):
        if number in left_out:
            continue
        newest = {}
        for r in batch.withColumn("appointment_time", parse_time("appointment_time")).collect():
            if r.appointment_id not in newest or r.loaded_at > newest[r.appointment_id].loaded_at:
                newest[r.appointment_id] = r
        for i, r in newest.items():
            first.setdefault(i, number)
            if i not in held or r.loaded_at > held[i][0].loaded_at:
                held[i] = r, number
    return sorted((*r, first[i], number) for i, (r, number) in held.items())


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def same(df, want):
    assert rows(df) == sorted(want, key=str)


def test_deliveries_equal_a_replay_and_repeats_change_nothing(spark, batches):
    out = tempfile.mkdtemp()
    table = D.DeliveredAppointments(spark, out, sum_every=2)
    for number, (name, batch) in enumerate(zip(DELIVERIES, batches), 1):
        table.take(batch, name)
        table.take(batch.repartition(3), name)
        same(table.held(), replay(batches[:number]))
    lines = table.ledger().where("event = 'taken'").orderBy("delivery").collect()
    assert [r.delivery for r in lines] == [1, 2, 3, 4]
    assert sum(r.added for r in lines) == table.held().count()
    assert all(r.appointments >= r.added + r.replaced > 0 for r in lines)
    assert table.ledger().where("event = 'summed'").count() == 2


def test_a_stopped_delivery_is_taken_in_whole_by_the_next_run(spark, batches, monkeypatch):
    out = tempfile.mkdtemp()
    table = D.DeliveredAppointments(spark, out)
    table.take(batches[0], DELIVERIES[0])
    with monkeypatch.context() as m:
        m.setattr(D.DeliveredAppointments, "_record", lambda *_, **__: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.take(batches[1], DELIVERIES[1])
    same(table.held(), replay(batches[:1]))
    same(D.ingest_appointment_deliveries(spark, ODD, out), replay(batches))


@pytest.mark.parametrize("sum_every", [2, 100])
def test_a_withdrawn_delivery_never_came(spark, batches, sum_every):
    table = D.DeliveredAppointments(spark, tempfile.mkdtemp(), sum_every)
    for name, batch in zip(DELIVERIES, batches):
        table.take(batch, name)
    before = {r.appointment_id: r for r in table.held().collect()}
    table.withdraw(3)
    table.withdraw(3)
    table.take(batches[2], DELIVERIES[2])
    want = replay(batches, left_out=[3])
    same(table.held(), want)
    after = {r[0]: r for r in want}
    line, = table.ledger().where("event = 'withdrawn'").collect()
    assert line.removed == len(before.keys() - after.keys()) > 0
    assert line.restored == sum(r[7] < before[i].loaded_at for i, r in after.items()) > 0
    with pytest.raises(LookupError):
        table.withdraw(9)


def test_taking_in_a_small_delivery_writes_little(spark, batches):
    """What a delivery writes depends on its own rows, not on those held before."""
    table = D.DeliveredAppointments(spark, tempfile.mkdtemp())
    table.take(batches[0], DELIVERIES[0])
    files = set(table.held().inputFiles())
    table.take(batches[1].limit(5), "five rows")
    new = set(table.held().inputFiles()) - files
    assert files < set(table.held().inputFiles()) and spark.read.parquet(*new).count() <= 5


@pytest.mark.parametrize("stop_at", range(4))
def test_notices_after_a_stop_within_any_delivery(spark, monkeypatch, stop_at):
    out, commit = tempfile.mkdtemp(), N.Notices.commit

    def stop(self, version, tag):
        if version == stop_at + 1:
            raise RuntimeError("stopped before the commit")
        commit(self, version, tag)

    with monkeypatch.context() as m:
        m.setattr(N.Notices, "commit", stop)
        with pytest.raises(Exception, match="stopped before the commit"):
            N.stream_reschedule_notices(spark, ODD, out)
    found = N.stream_reschedule_notices(spark, ODD, out)
    assert rows(found) == rows(N.stream_reschedule_notices(spark, ODD)) == rows(N.stream_reschedule_notices(spark, ODD, out))


def test_a_notice_needs_a_newer_version_with_another_date_or_time(spark):
    day, at = dt.date(2025, 3, 3), [dt.datetime(2025, 1, i) for i in range(1, 9)]
    version = "struct<loaded_at:timestamp_ntz,order:int,patient_id:long,appointment_date:date,appointment_time:int>"
    cases = [[(at[1], -1, 5, day, 60)], [(at[1], -1, 5, day, 60), (at[2], -2, 5, day, 60)],
             [(at[1], -1, 5, day, 60), (at[2], -2, 5, day, None)], [(at[3], -1, 5, day, 60), (at[2], -2, 5, day, 90)],
             [(at[1], -1, 5, None, None), (at[2], -2, 5, None, None)], [(at[1], -1, 5, day, 60), (at[1], -2, 5, day, 90)],
             [(at[1], -1, 5, day, 60), (at[2], -2, 5, day, 90), (at[3], -2, 5, day, 60)]]
    table = spark.createDataFrame(list(enumerate(cases)), f"appointment_id long, versions array<{version}>")
    assert list(map(tuple, N.moved_appointments(table).collect())) == [(2, 2, 5, day, 60, day, None)]
