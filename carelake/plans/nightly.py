"""The nightly run: load, merge, check, repair and publish, refresh.

Every stage writes its output under one folder and then records itself in an
append-only stage log. Started again after a stop, a run skips the stages it has
logged and carries on from the first unfinished one; stages themselves resume
(merge) or rewrite their own uncommitted output. Once a run has finished, the
next call starts a new one on whatever is delivered by then; the current and the
published appointments carry over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.merge import current_table, merge_feed
from carelake.plans.publish import VerificationFailed, publish, published_data
from carelake.plans.quality import scan
from carelake.plans.refresh import write_reports
from carelake.plans.tables_jobs import load_raw_tables
from carelake.plans.versions import VersionedTable, work_dir
from carelake.sources.tables import ClinicData

STAGES = ("load", "merge", "check", "publish", "refresh")


def nightly_clinic_run(spark: SparkSession, root: str, out: str | None = None,
                       unit: str = "year", stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the nightly pipeline for the tables of ``root`` under
    ``out``; returns this run's stage log (version, tag = stage, committed_at).
    ``stop_after`` ends the run early after that stage."""
    out = (out or work_dir(spark, "nightly")).rstrip("/")
    log = VersionedTable(spark, f"{out}/_stages")
    tags = log.tags()
    run = sum(t.endswith(f"/{STAGES[-1]}") for t in tags) + 1
    done = {t.split("/")[1] for t in tags if t.startswith(f"{run}/")}
    raw_layout = "{root}/{name}"

    def finish(stage: str) -> bool:
        log.commit((run - 1) * len(STAGES) + STAGES.index(stage) + 1, f"{run}/{stage}")
        return stage == stop_after

    def logged() -> DataFrame:
        return log.commits().filter(F.col("tag").startswith(f"{run}/")).withColumn(
            "tag", F.substring_index("tag", "/", -1))

    if "load" not in done:
        load_raw_tables(spark, root, f"{out}/raw").collect()
        if finish("load"):
            return logged()
    raw = ClinicData(spark, f"{out}/raw", layout=raw_layout)
    cur = current_table(spark, f"{out}/current")
    if "merge" not in done:
        merge_feed(spark, raw.feed, cur, unit)
        if finish("merge"):
            return logged()
    merged = ClinicData(spark, f"{out}/raw", layout=raw_layout,
                        overrides={"current": cur.read_or_empty()})
    if "check" not in done:
        scan(merged).write.mode("overwrite").parquet(f"{out}/quality")
        if finish("check"):
            return logged()
    if "publish" not in done:
        res = publish(spark, merged, f"{out}/published")
        if not res.published:
            raise VerificationFailed(f"version {res.version} not published: {res.remaining}")
        if finish("publish"):
            return logged()
    if "refresh" not in done:
        d = published_data(spark, f"{out}/raw", f"{out}/published", raw_layout)
        write_reports(spark, d, f"{out}/reports").collect()
        finish("refresh")
    return logged()
