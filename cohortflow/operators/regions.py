"""Clinical metrics of regions over the years, each reading counted where the patient lived at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXPORT = ("modified_at", "source_file", "entry_index")


def residences(patients: DataFrame) -> DataFrame:
    """`patient_id, state, since, until`: where a patient lived from one export of the record to the next.

    The first export also holds for the time before it, the last one for all time after. `patients` carry `modified_at`.
    """
    order = Window.partitionBy("patient_id").orderBy(*_EXPORT)
    exports = patients.where("patient_id <> ''").select("patient_id", "state", *_EXPORT)
    numbered = exports.select("patient_id", "state", F.when(F.row_number().over(order) > 1, F.col("modified_at")).alias("since"),
                              F.lead("modified_at").over(order).alias("until"))
    return numbered.where("since is null or until is null or since < until")  # of exports at the same time the last one holds


def regional_metric_trends(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Per year, state and metric: readings, patients, and the mean of the patients' own means.

    `readings` have `patient_id`, `metric`, `value` and `effective_date`. Residences are dealt to the years they
    last, and meet the readings there in order of time: one shuffle, by patient, year and metric, so that a closely
    monitored patient is spread as well. Readings of unknown patients are left out.
    """
    usable = readings.where((F.abs("value") < F.lit(float("inf"))) & F.col("effective_date").isNotNull() & (F.col("patient_id") != "")).select(
        "patient_id", "metric", "value", "effective_date").checkpoint()  # read twice: for the years there are, and for the means
    at = usable.select("patient_id", F.year("effective_date").alias("year"), "metric", F.col("effective_date").alias("at"),
                       F.lit(None).cast("struct<state: string>").alias("home"), "value")
    seen = at.select("year", "metric").distinct().groupBy("year").agg(F.collect_set("metric").alias("metrics"))  # a few hundred years at most
    lived = residences(patients).join(F.broadcast(seen), F.col("year").between(
        F.coalesce(F.year("since"), F.lit(-2**31)), F.coalesce(F.year("until"), F.lit(2**31 - 1))))
    homes = lived.select("patient_id", "year", F.explode("metrics").alias("metric"), F.col("since").alias("at"), F.struct("state").alias("home"),
                         F.lit(None).cast("double").alias("value"))
    before = Window.partitionBy("patient_id", "year", "metric").orderBy(F.asc_nulls_first("at"), F.col("home").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = at.unionAll(homes).withColumn("home", F.last("home", ignorenulls=True).over(before)).where("value is not null and home is not null")
    per_patient = placed.groupBy("patient_id", "year", "metric", F.col("home.state").alias("state")).agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    return per_patient.groupBy(F.col("year").cast("long").alias("year"), "state", "metric").agg(
        F.sum("n").alias("nb_readings"), F.count("*").alias("nb_patients"), F.avg("mean").alias("mean_value"))
