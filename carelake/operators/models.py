"""No-show risk model and daily demand forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import age_years, lit_date
from carelake.operators.analytics import lead_days
from carelake.operators.current import active_appointments, doctor_clinics, labelled_statuses
from carelake.schema import COMPLETED_KEY, DEFAULT_AS_OF, NO_SHOW_KEY
from carelake.session import stored

FEATURES = ["lead", "log_lead", "age", "young_adult", "hour", "weekday", "weekend",
            "prior_visits", "prior_no_shows", "prior_rate", "no_history"]


def known_date() -> Column:
    """The day up to which a booking's history counts: when it was made, or the
    visit's own day if that was earlier, so that no visit counts its own outcome."""
    return F.least(F.to_date("booked_at"), "appointment_date")


def prior_outcomes(labelled: DataFrame) -> DataFrame:
    """Per (patient_id, known_date): completed and no-show outcomes of the
    patient's appointments dated strictly before that day.

    Both sides are first reduced to one row per patient and day, so the
    running sum per patient spans at most two rows per calendar day, however
    many bookings a patient (such as a walk-in placeholder) holds. On equal
    days query rows sort before outcome rows, which keeps a same-day outcome
    out of the prior counts.
    """
    days = (labelled.groupBy("patient_id", F.col("appointment_date").alias("day"))
            .agg(F.count("*").alias("n"), F.count_if("is_no_show").alias("ns"))
            .withColumn("kind", F.lit(1)))
    asks = (labelled.select("patient_id", known_date().alias("day")).distinct()
            .withColumn("n", F.lit(0).cast("long")).withColumn("ns", F.lit(0).cast("long"))
            .withColumn("kind", F.lit(0)))
    w = (Window.partitionBy("patient_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (days.unionByName(asks)
            .withColumn("prior_visits", F.sum("n").over(w))
            .withColumn("prior_no_shows", F.sum("ns").over(w))
            .filter(F.col("kind") == 0)
            .select("patient_id", F.col("day").alias("known_date"), "prior_visits",
                    "prior_no_shows"))


def risk_features(current: DataFrame, statuses: DataFrame, patients: DataFrame) -> DataFrame:
    """Completed or no-show bookings with features known at booking time and
    the label ``is_no_show``."""
    st = (labelled_statuses(statuses).filter(F.col("status_key").isin(COMPLETED_KEY, NO_SHOW_KEY))
          .select("status_id", (F.col("status_key") == NO_SHOW_KEY).alias("is_no_show")))
    labelled = (current.filter(F.col("appointment_date").isNotNull()).join(st, "status_id")
                .select("appointment_id", "patient_id", "appointment_date", "appointment_time",
                        "booked_at", "is_no_show"))
    prior = prior_outcomes(labelled)
    dob = patients.select("patient_id", "date_of_birth")
    f = (labelled.withColumn("known_date", known_date())
         .join(prior, ["patient_id", "known_date"], "left")
         .join(dob, "patient_id", "left"))
    age = age_years("date_of_birth", F.col("appointment_date"))
    lead = F.greatest(lead_days(), F.lit(0)).cast("double")
    visits = F.coalesce("prior_visits", F.lit(0)).cast("double")
    return f.select(
        "appointment_id", "appointment_date", F.col("is_no_show").cast("double").alias("label"),
        lead.alias("lead"), F.log1p(lead).alias("log_lead"),
        F.coalesce(F.least(F.greatest(age, F.lit(0)), F.lit(100)), F.lit(40)).cast("double")
        .alias("age"),
        F.coalesce(age.between(16, 29), F.lit(False)).cast("double").alias("young_adult"),
        F.coalesce(F.col("appointment_time") / 3600.0, F.lit(12.0)).alias("hour"),
        F.weekday("appointment_date").cast("double").alias("weekday"),
        (F.weekday("appointment_date") >= 5).cast("double").alias("weekend"),
        F.log1p(visits).alias("prior_visits"),
        F.log1p(F.coalesce("prior_no_shows", F.lit(0)).cast("double")).alias("prior_no_shows"),
        ((F.coalesce("prior_no_shows", F.lit(0)) + 0.2) / (visits + 1.0)).alias("prior_rate"),
        (visits == 0).cast("double").alias("no_history"))


def no_show_risk_model(current: DataFrame, statuses: DataFrame, patients: DataFrame,
                       train_before="2025-07-01", score_from="2025-07-01",
                       score_to=DEFAULT_AS_OF) -> DataFrame:
    """Train a logistic regression on bookings dated before ``train_before``
    and score those dated ``score_from`` through ``score_to``:
    (appointment_id, no_show_probability). Training runs distributed
    (tree-aggregated gradients); no row is collected."""
    feats = stored(risk_features(current, statuses, patients), "risk-features")
    train = feats.filter(F.col("appointment_date") < lit_date(train_before))
    score = feats.filter(F.col("appointment_date").between(lit_date(score_from),
                                                           lit_date(score_to)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    return model.transform(score).select(
        "appointment_id",
        vector_to_array("probability")[1].alias("no_show_probability"))


def appointment_demand_forecast(current: DataFrame, statuses: DataFrame, staff: DataFrame,
                                clinics: DataFrame, as_of=DEFAULT_AS_OF, horizon: int = 28,
                                weeks: int = 8) -> DataFrame:
    """Daily active bookings per clinic for the ``horizon`` days after
    ``as_of``: the clinic's mean for the same weekday over the ``weeks``
    weeks before ``as_of`` (days without bookings count as zero), next to
    the active bookings already on the books for that day."""
    start = _dt.date.fromisoformat(str(as_of))
    hist_from = start - _dt.timedelta(days=7 * weeks)
    active = (active_appointments(current, statuses)
              .filter(F.col("appointment_date").isNotNull())
              .join(doctor_clinics(staff, clinics), "doctor_id"))
    history = (active.filter((F.col("appointment_date") >= lit_date(hist_from))
                             & (F.col("appointment_date") < lit_date(start)))
               .groupBy("clinic_id", F.weekday("appointment_date").alias("wd"))
               .agg((F.count("*") / float(weeks)).alias("expected_appointments")))
    booked = (active.filter((F.col("appointment_date") > lit_date(start))
                            & (F.to_date("booked_at") <= lit_date(start)))
              .groupBy("clinic_id", F.col("appointment_date").alias("forecast_date"))
              .agg(F.count("*").alias("booked_appointments")))
    days = F.sequence(F.date_add(lit_date(start), 1), F.date_add(lit_date(start), horizon))
    grid = (active.select("clinic_id").distinct()
            .select("clinic_id", F.explode(days).alias("forecast_date"))
            .withColumn("wd", F.weekday("forecast_date")))
    return (grid.join(history, ["clinic_id", "wd"], "left")
            .join(booked, ["clinic_id", "forecast_date"], "left")
            .select("clinic_id", "forecast_date",
                    F.coalesce("expected_appointments", F.lit(0.0)).alias("expected_appointments"),
                    F.coalesce("booked_appointments", F.lit(0)).cast("long")
                    .alias("booked_appointments")))
