"""Rescheduling: clashing bookings onto free quarter-hour slots, and weekend bookings
onto free weekdays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import is_weekday, is_weekend
from carelake.operators.current import active_appointments
from carelake.session import stored

# Bookable slots: every quarter hour from 08:00 to 16:45, in seconds.
FIRST_SLOT, LAST_SLOT, SLOT_STEP = 8 * 3600, 16 * 3600 + 45 * 60, 15 * 60


def resolve_doctor_double_bookings(current: DataFrame, statuses: DataFrame, parts: int | None = None) -> DataFrame:
    """Move clashing active bookings of a doctor to the earliest free slot of
    the same day, one after another by ascending ``appointment_id``.

    Per (doctor, date, time) the lowest id keeps its time; the others clash.
    Handling clashes one at a time, each taking the earliest slot nobody
    holds, gives the k-th clashing booking of a doctor's day the k-th free
    slot of that day (free: not held by a kept booking). So the sequential
    rule is computed with two rankings and an equi-join, per doctor-day,
    with no loop; a day with more clashes than free slots leaves the rest
    at null. With ``parts``, the bookings are dealt once by doctor and day
    over so many partitions, and every later step works within them.
    """
    a = (active_appointments(current, statuses)
         .filter(F.col("appointment_date").isNotNull() & F.col("appointment_time").isNotNull())
         .select("appointment_id", "doctor_id", "appointment_date", "appointment_time"))
    day = ["doctor_id", "appointment_date"]
    if parts:
        a = a.repartition(parts, *day)
    slot_rank = F.row_number().over(Window.partitionBy(*day, "appointment_time")
                                    .orderBy("appointment_id"))
    ranked = a.withColumn("_r", slot_rank)
    kept_times = ranked.filter(F.col("_r") == 1).select(*day, "appointment_time")
    clashing = (ranked.filter(F.col("_r") > 1)
                .withColumn("k", F.row_number().over(Window.partitionBy(*day)
                                                     .orderBy("appointment_id"))))
    days = clashing.select(*day).distinct()
    grid = days.select(*day, F.explode(F.sequence(F.lit(FIRST_SLOT), F.lit(LAST_SLOT),
                                                  F.lit(SLOT_STEP))).alias("appointment_time"))
    free = (grid.join(kept_times, [*day, "appointment_time"], "left_anti")
            .withColumn("k", F.row_number().over(Window.partitionBy(*day)
                                                 .orderBy("appointment_time")))
            .withColumnRenamed("appointment_time", "new_time"))
    return (clashing.join(free, [*day, "k"], "left")
            .select("appointment_id", "doctor_id", "appointment_date",
                    F.col("appointment_time").alias("old_time"),
                    F.col("new_time").cast("int").alias("new_time")))


DOCTOR_SLOT = ["appointment_time", "doctor_id", "day"]
PATIENT_SLOT = ["appointment_time", "patient_id", "day"]


def _settle_unrivalled(days: DataFrame) -> DataFrame:
    """Bookings whose earliest day no booking with a lower id could still take."""
    lowest = lambda slot: F.min("appointment_id").over(Window.partitionBy(*slot))
    free = (lowest(DOCTOR_SLOT) == F.col("appointment_id")) & (lowest(PATIENT_SLOT) == F.col("appointment_id"))
    return (days.withColumn("free", free).groupBy("appointment_id")
            .agg(F.min(F.struct("day", "free", "appointment_time", "doctor_id", "patient_id")).alias("first"))
            .select("appointment_id", "first.*").where("free").drop("free"))


def shift_weekends_to_free_slot(current: DataFrame, max_days: int = 14) -> DataFrame:
    """Move each weekend booking to the first weekday, from two to ``max_days`` days later,
    on which its doctor and its patient are both free at that time.

    The rule handles bookings one at a time by ascending ``appointment_id``. What one gets
    depends only on rivals with a lower id: bookings at the same time of day that share its
    doctor or patient. So in each round all bookings are settled at once whose earliest free
    day no such rival could still take, and the days they take are struck off for the others.
    A patient with very many bookings fits each date and time once, so that most of them soon
    have no day left, and rounds are few. Bookings without any free day get null."""
    a = current.where("appointment_date IS NOT NULL AND appointment_time IS NOT NULL").select(
        "appointment_id", "doctor_id", "patient_id", "appointment_time", "appointment_date")
    weekend = a.where(is_weekend("appointment_date"))
    held = a.where(is_weekday("appointment_date")).withColumnRenamed("appointment_date", "day")
    days = (weekend.withColumn("day", F.explode(F.sequence(F.date_add("appointment_date", 2), F.date_add("appointment_date", max_days))))
            .where(is_weekday("day")).drop("appointment_date")
            .join(held.select(*DOCTOR_SLOT).distinct(), DOCTOR_SLOT, "left_anti")
            .join(held.select(*PATIENT_SLOT).distinct(), PATIENT_SLOT, "left_anti"))
    days, found = stored(days, "free-days"), None
    while found is None or not days.isEmpty():
        now = stored(_settle_unrivalled(days), "settled")
        days = stored(days.join(now, "appointment_id", "left_anti").join(now, DOCTOR_SLOT, "left_anti")
                      .join(now, PATIENT_SLOT, "left_anti"), "free-days")
        now = now.select("appointment_id", "day")
        found = now if found is None else found.unionByName(now)
    return weekend.join(found, "appointment_id", "left").select(
        "appointment_id", F.col("appointment_date").alias("old_date"), F.col("day").alias("new_date"))
