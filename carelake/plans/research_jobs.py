"""Research jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import research as R
from carelake.plans.publish import VerificationFailed
from carelake.plans.versions import VersionedTable, work_dir
from carelake.schema import DEFAULT_AS_OF
from carelake.session import stored
from carelake.sources.tables import ClinicData


def diagnosis_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    d = ClinicData(spark, root)
    return R.diagnosis_cooccurrence(d.cases, d.current, d.statuses)


def publish_extract(records: DataFrame, out: str, k: int = 5) -> DataFrame:
    """Publish those of ``records`` whose group at least ``k`` share as a new version under
    ``out``. What was written is counted again; unless it keeps the rule, the version stays
    unpublished, and readers see the one before."""
    table = VersionedTable(records.sparkSession, out, records.schema)
    version = (table.latest() or 0) + 1
    table.write(R.without_small_groups(records, k), version)
    if not R.small_groups(table.read(version), k).isEmpty():
        raise VerificationFailed(f"version {version} not published: a group has fewer than {k} records")
    table.commit(version, f"extract:{version}")
    return table.read(version)


def publish_research_extract(spark: SparkSession, root: str, out: str | None = None,
                             as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Each patient's diagnoses per clinic, by age band and gender, without small groups."""
    d = ClinicData(spark, root)
    records = R.research_records(d.cases, d.current, d.statuses, d.staff, d.clinics, d.patients, as_of)
    return publish_extract(stored(records, "research-records"), out or work_dir(spark, "research"), k)
