"""Appointment deliveries, taken in one by one and kept apart.

Each delivery is stored once, as its latest version of every appointment it brings, in a
folder that is never changed. A ledger lists the deliveries taken in, with what each
added and replaced. The current table is what the listed deliveries add up to, so that
taking one in writes no more than the delivery itself, and taking one back out writes
only a line. Now and then the sum so far is stored too, which keeps reading cheap.

A delivery counts once its ledger line is written. A run that stops earlier leaves the
table as it was, and the next run takes the delivery in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.sqlparts import parse_time_sql
from carelake.operators.current import latest_versions, parse_feed_times
from carelake.plans.versions import path_exists, read_or_none, work_dir
from carelake.schema import CURRENT_SCHEMA, DELIVERIES
from carelake.sources.tables import load_table, table_path

HELD_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [
    T.StructField("first_delivery", T.IntegerType()),
    T.StructField("row_delivery", T.IntegerType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("event", T.StringType()),  # taken, withdrawn or summed
    T.StructField("delivery", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("appointments", T.LongType()),
    T.StructField("added", T.LongType()),
    T.StructField("replaced", T.LongType()),
    T.StructField("removed", T.LongType()),
    T.StructField("restored", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


def held_rows(rows: DataFrame) -> DataFrame:
    """Per appointment the version with the latest ``loaded_at``, from the first
    delivery that brought it, and the first delivery of the appointment."""
    own = Window.partitionBy("appointment_id")
    latest = F.row_number().over(own.orderBy(F.desc("loaded_at"), "row_delivery"))
    return (rows.withColumn("first_delivery", F.min("first_delivery").over(own)).withColumn("_rn", latest)
            .where("_rn = 1").select(*HELD_SCHEMA.fieldNames()))


def fingerprint(rows: DataFrame) -> str:
    """The same for the same rows in any order."""
    r = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{r[0]}:{r[1]}"


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


class DeliveredAppointments:
    """The deliveries kept under ``root``, and the current table they add up to."""

    def __init__(self, spark: SparkSession, root: str, sum_every: int = 8):
        self.spark, self.root, self.sum_every = spark, root.rstrip("/"), sum_every

    def ledger(self) -> DataFrame:
        found = read_or_none(self.spark, f"{self.root}/ledger", LEDGER_SCHEMA)
        return self.spark.createDataFrame([], LEDGER_SCHEMA) if found is None else found

    def _lines(self) -> list[Row]:
        return self.ledger().orderBy("step").collect()  # a line per delivery or withdrawal

    def _record(self, lines: list[Row], **values) -> None:
        line = {"step": len(lines) + 1} | values
        (self.spark.range(0, 1, 1, 1)
         .select(*[(F.localtimestamp() if f.name == "recorded_at" else F.lit(line.get(f.name))).cast(f.dataType).alias(f.name)
                   for f in LEDGER_SCHEMA])
         .write.mode("append").parquet(f"{self.root}/ledger"))

    def _write(self, rows: DataFrame, name: str) -> str:
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return path

    def _held(self, lines: list[Row]) -> DataFrame:
        withdrawn = {r.delivery for r in lines if r.event == "withdrawn"}
        # A sum holds for as long as nothing is withdrawn after it.
        sums = [i for i, r in enumerate(lines) if r.event == "summed" and all(x.event != "withdrawn" for x in lines[i:])]
        paths = [lines[i].path for i in sums[-1:]] + [
            r.path for r in lines[sums[-1] if sums else 0:] if r.event == "taken" and r.delivery not in withdrawn]
        if not paths:
            return self.spark.createDataFrame([], HELD_SCHEMA)
        return held_rows(self.spark.read.schema(HELD_SCHEMA).parquet(*paths))

    def held(self) -> DataFrame:
        """One row per appointment in any delivery that was not withdrawn."""
        return self._held(self._lines())

    def take(self, rows: DataFrame, name: str) -> None:
        """Take in the next delivery, ``rows`` of the feed's columns. One with the name
        and rows of an earlier delivery changes nothing, also if that was withdrawn."""
        lines, mark = self._lines(), fingerprint(rows)
        if any((r.name, r.fingerprint) == (name, mark) for r in lines):
            return
        number = sum(r.event == "taken" for r in lines) + 1
        newest = parse_feed_times(latest_versions(rows)).withColumn("first_delivery", F.lit(number)).withColumn(
            "row_delivery", F.lit(number))
        path = self._write(newest, f"delivery-{number:06d}")
        before = self._held(lines).select("appointment_id", F.col("loaded_at").alias("was"))
        done = (self.spark.read.schema(HELD_SCHEMA).parquet(path).join(before, "appointment_id", "left")
                .agg(F.count("*").alias("appointments"), _count(F.col("was").isNull()).alias("added"),
                     _count(F.col("was") < F.col("loaded_at")).alias("replaced")).first())
        self._record(lines, event="taken", delivery=number, name=name, fingerprint=mark, path=path, **done.asDict())
        if number % self.sum_every == 0:
            lines = self._lines()
            self._record(lines, event="summed", path=self._write(self._held(lines), f"sum-{number:06d}"))

    def withdraw(self, delivery: int) -> None:
        """Take a delivery back out, as if it had never come: appointments that no other
        brought go, and versions it had replaced are back. A second time changes nothing."""
        lines = self._lines()
        if not any(r.event == "taken" and r.delivery == delivery for r in lines):
            raise LookupError(f"no delivery {delivery} was taken in")
        if any(r.event == "withdrawn" and r.delivery == delivery for r in lines):
            return
        before = self._held(lines).where(F.col("row_delivery") == delivery).select("appointment_id", F.col("loaded_at").alias("was"))
        after = self._held([*lines, Row(event="withdrawn", delivery=delivery)]).select("appointment_id", "loaded_at")
        done = before.join(after, "appointment_id", "left").agg(
            _count(F.col("loaded_at").isNull()).alias("removed"), _count(F.col("loaded_at") < F.col("was")).alias("restored")).first()
        self._record(lines, event="withdrawn", delivery=delivery, **done.asDict())


def take_all(spark: SparkSession, root: str, out: str, names: tuple[str, ...] = DELIVERIES) -> DeliveredAppointments:
    """Take in those of ``names`` that lie in folder ``root``, in this order."""
    table = DeliveredAppointments(spark, out)
    for name in names:
        path = table_path(root, name)
        if path_exists(spark, path):
            table.take(load_table(spark.read.parquet(path), "appointments"), name)
    return table


def ingest_appointment_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current appointments after all deliveries of ``root``, each with the first
    delivery that had it and the one that supplied its row. Called again with the same
    ``out``, the job takes in only what is new."""
    return take_all(spark, root, out or work_dir(spark, "deliveries")).held()


def withdraw_appointment_delivery(spark: SparkSession, root: str, out: str | None = None, delivery: int = 3) -> DataFrame:
    """The current appointments without what a faulty ``delivery`` brought."""
    table = take_all(spark, root, out or work_dir(spark, "deliveries"))
    table.withdraw(delivery)
    return table.held().drop("first_delivery")


def delivered_sql(numbers: list[int]) -> str:
    """All rows of the numbered deliveries, with their number ``n`` and parsed times."""
    return "\nUNION ALL\n".join(
        f"""SELECT {i} AS n, appointment_id, patient_id, doctor_id, appointment_date,
       {parse_time_sql('appointment_time')} AS appointment_time, status_id, booked_at, loaded_at
FROM {DELIVERIES[i - 1]}""" for i in numbers)


INGEST_APPOINTMENT_DELIVERIES_SQL = f"""
SELECT r.* EXCLUDE (n), f.first_delivery, r.n AS row_delivery
FROM (SELECT DISTINCT ON (appointment_id) * FROM ({delivered_sql([1, 2, 3, 4])})
      ORDER BY appointment_id, loaded_at DESC, n) r
JOIN (SELECT appointment_id, CAST(min(n) AS INTEGER) AS first_delivery
      FROM ({delivered_sql([1, 2, 3, 4])}) GROUP BY 1) f USING (appointment_id)
"""

WITHDRAW_APPOINTMENT_DELIVERY_SQL = f"""
SELECT DISTINCT ON (appointment_id) * EXCLUDE (n), n AS row_delivery FROM ({delivered_sql([1, 2, 4])})
ORDER BY appointment_id, loaded_at DESC, n
"""
