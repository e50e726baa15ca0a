"""Visits and stays: blood pressure inside and outside of visits, and readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.operators.intervals import mark_inside, merged


def visit_blood_pressure(current: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per patient: number and mean of the systolic readings taken in visits and outside of them, and the gap between the means.

    `current` are current feed readings. Visits at home or by video don't count as visits, nor do those without
    a start or an end. A reading that lies in several visits counts once; a mean of no readings is NULL.
    """
    systolic = [code for code, metric in V.METRIC_CODES.items() if metric == "systolic_bp"]
    readings = current.where(F.col("obs_code").isin(systolic) & (F.abs("value") < F.lit(float("inf"))) & F.col("effective_date").isNotNull()
                             & (F.col("patient_id") != "")).select("patient_id", "effective_date", "value")
    seen = encounters.where("start_date is not null and end_date is not null and patient_id <> ''").where(
        ~F.coalesce(F.upper("encounter_class").isin(*V.REMOTE_VISITS), F.lit(False)))
    visits = seen.select("patient_id", F.col("start_date").alias("start"), F.col("end_date").alias("end"))
    inside, outside = F.when(F.col("inside"), F.col("value")), F.when(~F.col("inside"), F.col("value"))
    return mark_inside(readings, visits, ["patient_id"], "effective_date").groupBy("patient_id").agg(
        F.count(inside).alias("nb_visit"), F.avg(inside).alias("mean_visit"), F.count(outside).alias("nb_outside"), F.avg(outside).alias("mean_outside"),
    ).withColumn("gap", F.col("mean_visit") - F.col("mean_outside"))


def hospital_readmissions(encounters: DataFrame, within_days: int = V.READMISSION_DAYS) -> DataFrame:
    """Hospital stays, the patient's next one, and whether it began within `within_days` times 24 hours of leaving.

    A stay is what overlapping or touching visits of any class form, if an inpatient visit is among them. A visit
    without an end, or with one before its start, ends as it starts. Visits without a start or a patient are left out.
    """
    inpatient = F.coalesce(F.upper("encounter_class") == V.INPATIENT, F.lit(False))
    visits = encounters.where("start_date is not null and patient_id <> ''").groupBy(
        "patient_id", F.col("start_date").alias("start"), F.greatest("start_date", "end_date").alias("end")).agg(F.max(inpatient).alias("inpatient"))
    stays = merged(visits, ["patient_id"], inpatient=F.max("inpatient")).where("inpatient")
    following = F.lead("start").over(Window.partitionBy("patient_id").orderBy("start"))
    soon = F.unix_micros("next_admission") - F.unix_micros("discharged") <= within_days * 86_400_000_000
    return stays.select("patient_id", F.col("start").alias("admitted"), F.col("end").alias("discharged"), following.alias("next_admission")).withColumn(
        "readmitted", F.coalesce(soon, F.lit(False)))
