"""Reports that sweep over time: rows become changes at the days or months where they
start and stop to count, and running sums of the changes give the counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import month_start
from carelake.functions.sqlparts import BASE_CTES
from carelake.operators.current import labelled_statuses
from carelake.schema import COMPLETED_KEY


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def monthly_completion_triangle(feed: DataFrame, statuses: DataFrame, months: int = 12) -> DataFrame:
    """How many appointments of each month were known as completed at the end of that
    month and of each of the next ``months``.

    A version counts from the first month end after it was loaded up to the one before
    which a newer version was loaded. So it is one more at the former and one less at the
    latter, and no month end is computed on its own. Copies of a version start and stop at
    once and need no removal. The changes are as few as months times month ends."""
    versions = feed.select("appointment_id", "appointment_date", "status_id", "loaded_at").withColumn(
        "next", F.lead("loaded_at").over(Window.partitionBy("appointment_id").orderBy("loaded_at")))
    done = labelled_statuses(statuses).where(F.col("status_key") == COMPLETED_KEY).select("status_id", F.lit(1).alias("done"))
    own = _month_number("appointment_date")
    known, gone = (F.when(F.col(c).isNotNull(), F.greatest(F.lit(0), _month_number(c) - own)) for c in ("loaded_at", "next"))
    # Versions without a change keep their month in the report.
    change = F.when(F.col("done").isNull(), F.array(F.struct(F.lit(0).alias("months_after"), F.lit(0).alias("change")))).otherwise(
        F.array(F.struct(known.alias("months_after"), F.lit(1).alias("change")), F.struct(gone.alias("months_after"), F.lit(-1).alias("change"))))
    changes = (versions.where("appointment_date IS NOT NULL").join(done, "status_id", "left")
               .select(month_start("appointment_date").alias("month_start"), F.inline(change))
               .groupBy("month_start", "months_after").agg(F.sum("change").alias("change")))
    grid = changes.select("month_start").distinct().select(
        "month_start", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("months_after"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("month_start").orderBy("months_after"))
    return grid.join(changes, ["month_start", "months_after"], "left").select(
        "month_start", "months_after", running.alias("completed_known"))


MONTHLY_COMPLETION_TRIANGLE_SQL = BASE_CTES + """
, grid AS (
  SELECT month_start, CAST(m AS INTEGER) AS months_after, month_start + to_months(CAST(m AS INTEGER) + 1) AS cutoff
  FROM (SELECT DISTINCT CAST(date_trunc('month', appointment_date) AS DATE) AS month_start FROM appointments
        WHERE appointment_date IS NOT NULL), range(13) r(m)
), known AS (
  SELECT cutoff, appointment_id, arg_max({'d': appointment_date, 's': status_id}, loaded_at) AS v
  FROM (SELECT DISTINCT cutoff FROM grid) JOIN appointments ON loaded_at < cutoff GROUP BY 1, 2
), counted AS (
  SELECT cutoff, CAST(date_trunc('month', v.d) AS DATE) AS month_start, count(*) AS n
  FROM known JOIN st ON st.status_id = v.s WHERE st.status_key = 'completed' GROUP BY 1, 2
)
SELECT month_start, months_after, CAST(COALESCE(n, 0) AS BIGINT) AS completed_known
FROM grid LEFT JOIN counted USING (cutoff, month_start)
"""


def peak_concurrent_prescriptions(prescriptions: DataFrame, current: DataFrame) -> DataFrame:
    """The most prescriptions each patient had running on one day, and the first such day.

    Changes are summed per patient and day before they are put in order, so that even a
    patient with very many prescriptions has no more rows than there are days."""
    running = (prescriptions.where("issue_date <= expiration_date")
               .select("appointment_id", "issue_date", "expiration_date")
               .join(current.select("appointment_id", "patient_id"), "appointment_id"))
    changes = running.select("patient_id", F.inline(F.array(
        F.struct(F.col("issue_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("expiration_date", 1).alias("day"), F.lit(-1).alias("change")))))
    daily = changes.groupBy("patient_id", "day").agg(
        F.sum("change").alias("change"), F.sum(F.greatest("change", F.lit(0))).alias("started"))
    held = daily.withColumn("n", F.sum("change").over(Window.partitionBy("patient_id").orderBy("day")))
    return held.groupBy("patient_id").agg(
        F.sum("started").alias("prescriptions"), F.max("n").alias("peak_prescriptions"),
        F.max_by(F.col("day"), F.struct("n", -F.unix_date("day"))).alias("peak_date"))


PEAK_CONCURRENT_PRESCRIPTIONS_SQL = BASE_CTES + """
, running AS (
  SELECT c.patient_id, p.issue_date, p.expiration_date FROM prescriptions p JOIN cur c USING (appointment_id)
  WHERE p.issue_date <= p.expiration_date
), daily AS (
  SELECT patient_id, day, count(*) AS n
  FROM (SELECT patient_id, CAST(unnest(generate_series(issue_date, expiration_date, INTERVAL 1 DAY)) AS DATE) AS day FROM running)
  GROUP BY 1, 2
)
SELECT patient_id, CAST(any_value(total) AS BIGINT) AS prescriptions, CAST(max(n) AS BIGINT) AS peak_prescriptions,
       arg_max(day, (n, -(day - DATE '1970-01-01'))) AS peak_date
FROM daily JOIN (SELECT patient_id, count(*) AS total FROM running GROUP BY 1) USING (patient_id) GROUP BY 1
"""
