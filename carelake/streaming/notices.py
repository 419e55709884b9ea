"""Reschedule notices from the stream of appointment deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.exprs import parse_time
from carelake.plans.deliveries import delivered_sql
from carelake.plans.versions import AppendedTable, path_exists, work_dir
from carelake.schema import DELIVERIES, RAW_SCHEMAS
from carelake.sources.tables import table_path
from carelake.streaming.feeds import run_batches

NOTICE_SCHEMA = T.StructType([
    T.StructField("delivery_no", T.IntegerType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("old_date", T.DateType()),
    T.StructField("old_time", T.IntegerType()),
    T.StructField("new_date", T.DateType()),
    T.StructField("new_time", T.IntegerType()),
])


def delivered_versions(stream: DataFrame) -> DataFrame:
    """The versions of every appointment so far, kept by Spark from one delivery to the
    next. Arrays of structs compare by their first fields, so that the largest version is
    the one held: the latest loaded, and of equal ones the first delivered."""
    path = F.col("_metadata.file_path")
    number = F.coalesce(*[F.when(path.rlike(rf"/{name}\.parquet(/|$)"), i) for i, name in enumerate(DELIVERIES, 1)])
    version = F.struct("loaded_at", (-number).alias("order"), "patient_id", "appointment_date",
                       parse_time("appointment_time").alias("appointment_time"))
    return stream.groupBy("appointment_id").agg(F.collect_set(version).alias("versions"))


def moved_appointments(versions: DataFrame) -> DataFrame:
    """Notices for the appointments that the latest delivery moved to another date or time."""
    number = -F.array_min(F.transform("versions", lambda v: v["order"]))
    was: Column = F.array_max(F.filter("versions", lambda v: -v["order"] < F.col("delivery_no")))
    return (versions.withColumn("delivery_no", number).withColumn("was", was).withColumn("now", F.array_max("versions"))
            .where("was IS NOT NULL AND NOT (was.appointment_date <=> now.appointment_date"
                   " AND was.appointment_time <=> now.appointment_time)")
            .select("delivery_no", "appointment_id", "now.patient_id", F.col("was.appointment_date").alias("old_date"),
                    F.col("was.appointment_time").alias("old_time"), F.col("now.appointment_date").alias("new_date"),
                    F.col("now.appointment_time").alias("new_time")))


def delivery_stream(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """The named tables of ``root``, files or folders, as one stream. A file stays part of
    the stream however old it is."""
    return (spark.readStream.schema(RAW_SCHEMAS["appointments"]).option("maxFileAge", "36500d")
            .parquet(table_path(root, "{" + ",".join(names) + "}")))


class Notices(AppendedTable):
    """Notices, of which every version holds those of one delivery."""


def stream_reschedule_notices(spark: SparkSession, root: str, out: str | None = None,
                              names: tuple[str, ...] = DELIVERIES) -> DataFrame:
    """A notice for every appointment that a delivery moves to another date or time.

    Each table of ``names`` that lies in ``root`` is one delivery of the stream. With the
    same ``out`` the stream goes on where it stopped: after a stop within a delivery, that
    delivery's notices are written once more in their own place."""
    out = (out or work_dir(spark, "reschedule_notices")).rstrip("/")
    notices = Notices(spark, f"{out}/notices", NOTICE_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch:{epoch}"
        if tag not in notices.tags():
            notices.write(moved_appointments(batch), epoch + 1)
            notices.commit(epoch + 1, tag)

    there = [name for name in names if path_exists(spark, table_path(root, name))]
    # One delivery more at a time. A batch that was stopped is repeated by the stream, which
    # must then still read that batch's files.
    for number in range(len(notices.tags()) + 1, len(there) + 1):
        run_batches(delivered_versions(delivery_stream(spark, root, there[:number])), handle, f"{out}/_checkpoint", mode="update")
    return notices.all()


def _notices_sql() -> str:
    held = "\nUNION ALL\n".join(
        f"SELECT * FROM (SELECT DISTINCT ON (appointment_id) {i} AS after, * FROM ({delivered_sql(list(range(1, i + 1)))})"
        f" ORDER BY appointment_id, loaded_at DESC, n)" for i in range(1, len(DELIVERIES) + 1))
    return f"""
WITH held AS ({held})
SELECT CAST(b.after AS INTEGER) AS delivery_no, b.appointment_id, b.patient_id, a.appointment_date AS old_date,
       a.appointment_time AS old_time, b.appointment_date AS new_date, b.appointment_time AS new_time
FROM held a JOIN held b ON a.appointment_id = b.appointment_id AND b.after = a.after + 1
WHERE a.appointment_date IS DISTINCT FROM b.appointment_date OR a.appointment_time IS DISTINCT FROM b.appointment_time
"""


STREAM_RESCHEDULE_NOTICES_SQL = _notices_sql()
