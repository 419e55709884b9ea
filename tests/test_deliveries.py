"""Jobs that keep tables up to date must take in what later deliveries add."""

import tempfile

import pytest
from pyspark.sql import functions as F

from carelake.functions.exprs import parse_time
from carelake.operators.current import current_appointments
from carelake.plans import check_jobs, nightly, tables_jobs
from carelake.plans.merge import BUCKETS, current_table, merge_appointment_batches, merge_batch, merge_feed
from carelake.plans.versions import feed_batches
from carelake.schema import TABLE_NAMES
from carelake.sources.tables import ClinicData, SchemaMismatch, read_raw


@pytest.fixture(scope="module")
def deliveries(spark, small_root):
    """The same tables as delivered three times: part of the feed, the rest with
    late and repeated rows, and all of it again."""
    d, roots = ClinicData(spark, small_root), []
    part = F.pmod(F.xxhash64("appointment_id", "loaded_at"), F.lit(3))
    for feed in (d.feed.where(part == 0), d.feed.where(part < 2).unionByName(d.feed.limit(20)), d.feed):
        root = tempfile.mkdtemp(prefix="carelake-delivery-")
        for t in TABLE_NAMES:
            (feed if t == "appointments" else d.table(t)).write.parquet(f"{root}/{t}.parquet")
        roots.append(root)
    return roots


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_and_monthly_refresh_equal_a_full_run(spark, deliveries):
    out, monthly = tempfile.mkdtemp(), tempfile.mkdtemp()
    for root in deliveries:
        d = ClinicData(spark, root)
        assert rows(merge_appointment_batches(spark, root, out)) == rows(
            current_appointments(d.feed).select(*merge_appointment_batches(spark, root, out).columns))
        found = tables_jobs.incremental_month_refresh(spark, root, monthly)
        assert rows(found) == rows(tables_jobs.monthly_active_counts(
            d.current, d.statuses, d.staff, d.clinics).select(*found.columns))


@pytest.mark.parametrize("stop_in", ["write", "commit"])
def test_monthly_refresh_after_a_stop_and_a_further_delivery(spark, deliveries, monkeypatch, stop_in):
    """The merge is done, its months are not, and then the batch grows."""
    out = tempfile.mkdtemp()
    tables_jobs.incremental_month_refresh(spark, deliveries[0], out)
    with monkeypatch.context() as m:
        m.setattr(tables_jobs.MonthlyCounts, stop_in, lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            tables_jobs.incremental_month_refresh(spark, deliveries[1], out)
    found = tables_jobs.incremental_month_refresh(spark, deliveries[2], out)
    assert rows(found) == rows(tables_jobs.incremental_month_refresh(spark, deliveries[2]))


def test_monthly_refresh_keeps_the_files_of_other_months(spark, small_root):
    """One booking moves from its month to a later one, of which only it is there."""
    out = tempfile.mkdtemp()
    was = tables_jobs.incremental_month_refresh(spark, small_root, out)
    result, table, d = tables_jobs.MonthlyCounts(spark, f"{out}/monthly"), current_table(spark, f"{out}/current"), ClinicData(spark, small_root)
    one = d.feed.where("appointment_date IS NOT NULL").orderBy("appointment_id").limit(1).withColumn(
        "loaded_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    month = one.select(F.expr("year(appointment_date) * 100 + month(appointment_date)")).first()[0]
    version = merge_batch(table, one.withColumn("appointment_date", F.lit("2031-05-05").cast("date")), "one booking")
    files = set(was.inputFiles())
    tables_jobs.refresh_months(result, table, version, d)
    assert result.commits().orderBy(F.desc("version")).first()["buckets"] == [month, 203105]
    assert files & set(result.read().inputFiles())
    assert rows(result.read()) == rows(tables_jobs.monthly_active_counts(table.read(), d.statuses, d.staff, d.clinics)
                                       .select(*result.read().columns))


def test_second_night_publishes_new_rows_and_a_stopped_one_resumes(spark, deliveries):
    out = tempfile.mkdtemp()
    nightly.nightly_clinic_run(spark, deliveries[0], out)
    for stage in ("load", "merge", "publish"):
        log = nightly.nightly_clinic_run(spark, deliveries[2], out, stop_after=stage)
        assert log.agg(F.max_by("tag", "version")).first()[0] == stage
    log = nightly.nightly_clinic_run(spark, deliveries[2], out)
    assert [r.tag for r in log.orderBy("version").collect()] == list(nightly.STAGES)
    current = current_table(spark, f"{out}/current").read()
    assert current.count() == ClinicData(spark, deliveries[2]).current.count()


def test_a_batch_of_one_appointment_rewrites_one_bucket(spark, small_root):
    out = tempfile.mkdtemp()
    merge_appointment_batches(spark, small_root, out)
    table, feed = current_table(spark, out), ClinicData(spark, small_root).feed
    before, files = table.read(), set(table.read().inputFiles())
    one = feed.limit(1).withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    version = merge_batch(table, one, "one appointment")
    after = table.read()
    assert {f.split("bucket=")[0][-8:-1] for f in set(after.inputFiles()) - files} == {f"v{version:06d}"}
    assert len({f.split("bucket=")[1].split("/")[0] for f in files - set(after.inputFiles())}) == 1 < BUCKETS
    assert after.count() == before.count() == table.read(version - 1).count()
    assert after.filter("loaded_at = '2030-01-01'").count() == 1


def test_history_closes_the_version_before(spark, deliveries):
    out = tempfile.mkdtemp()
    tables_jobs.appointment_version_history(spark, deliveries[0], out)
    grown = tables_jobs.appointment_version_history(spark, deliveries[2], out)
    assert rows(grown) == rows(tables_jobs.appointment_version_history(spark, deliveries[2]))


def test_quarantine_writes_both_parts(spark, small_root):
    out = tempfile.mkdtemp()
    found = check_jobs.quarantine_bad_appointments(spark, small_root, out)
    bad, good = (spark.read.parquet(f"{out}/{part}") for part in ("quarantined", "passed"))
    assert found.select("appointment_id").distinct().count() == bad.count() > 0
    assert bad.count() + good.count() == ClinicData(spark, small_root).current.count()


def test_changed_schema_fails_every_load(spark, small_root):
    root = tempfile.mkdtemp()
    staff = ClinicData(spark, small_root).staff
    staff.write.parquet(f"{root}/staff.parquet")
    read_raw(spark, root, "staff")
    staff.drop("email").write.mode("overwrite").parquet(f"{root}/staff.parquet")
    with pytest.raises(SchemaMismatch, match="email"):
        read_raw(spark, root, "staff")


def test_time_followed_by_a_line_break_is_no_time(spark):
    got = spark.createDataFrame([("09:30",), ("09:30\n",), ("9:30\n",)], "t string").select(parse_time("t")).collect()
    assert [r[0] for r in got] == [9 * 3600 + 1800, None, None]


def test_waiting_batches_are_merged_in_one_version(spark, deliveries):
    """Catching up on several years writes the table once and records every year."""
    table = current_table(spark, tempfile.mkdtemp())
    for version, root in enumerate((deliveries[0], deliveries[2]), 1):
        feed = ClinicData(spark, root).feed
        merged = merge_feed(spark, feed, table, "year")
        tags = {tag for _, tag in feed_batches(feed, "year")}
        assert len(tags) > 1 and tags <= table.tags()
        assert table.latest() == version
        assert rows(merged) == rows(current_appointments(feed).select(*merged.columns))
    merge_feed(spark, feed, table, "year")
    assert table.latest() == version
