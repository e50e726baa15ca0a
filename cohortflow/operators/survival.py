"""How long patients stay free of a second condition, counting those whose record ends earlier for as long as they were followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.operators.features import label_matches

#: Days of follow-up whose counts are added up together.
SPAN_DAYS = 365


def free_times(master: DataFrame, conditions: DataFrame, first: str = "diabetes", second: str = "hypertension") -> DataFrame:
    """`patient_id, days, event`: from the first condition to the second (an event) or to the last export of the record.

    Left out are patients whose first condition is undated or after that export, and those who had the second
    one by then or have it without any date.
    """
    named = {flag: label_matches(F.col("condition_label"), V.CHRONIC_KEYWORDS[flag]) for flag in (first, second)}
    onset = lambda flag: F.to_date(F.min(F.when(named[flag], F.col("onset_date"))))
    days = conditions.groupBy("patient_id").agg(onset(first).alias("begin"), onset(second).alias("second"),
                                                F.coalesce(F.bool_or(named[second]), F.lit(False)).alias("has_second"))
    followed = master.select("patient_id", F.to_date("last_modified_at").alias("end")).join(days.where("begin is not null"), "patient_id")
    counted = followed.where("begin <= end and (second > begin or not has_second)")
    event = F.coalesce(F.col("second") <= F.col("end"), F.lit(False))
    return counted.select("patient_id", F.datediff(F.when(event, F.col("second")).otherwise(F.col("end")), "begin").cast("long").alias("days"), event.alias("event"))


def survival_curve(times: DataFrame) -> DataFrame:
    """Per distinct `days`: patients at risk, events, censored ones, and the share that is still free (Kaplan-Meier).

    Counts are added up within spans of a year of follow-up first, so that no window but that over the spans sees all days.
    """
    ends = times.groupBy("days").agg(F.count_if("event").alias("nb_events"), F.count_if(~F.col("event")).alias("nb_censored")).withColumn(
        "span", F.floor(F.col("days") / SPAN_DAYS)).checkpoint()
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    sums = ends.groupBy("span").agg(F.sum(F.col("nb_events") + F.col("nb_censored")).alias("n")).select(
        "span", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("beyond"))
    from_here = Window.partitionBy("span").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    risk = ends.join(sums, "span").withColumn("at_risk", F.col("beyond") + F.sum(F.col("nb_events") + F.col("nb_censored")).over(from_here)).withColumn(
        "stay", 1 - F.col("nb_events") / F.col("at_risk"))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    shares = risk.groupBy("span").agg(F.product("stay").alias("p")).select("span", F.coalesce(F.product("p").over(earlier), F.lit(1.0)).alias("before"))
    so_far = Window.partitionBy("span").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return risk.join(shares, "span").select("days", "at_risk", "nb_events", "nb_censored", (F.col("before") * F.product("stay").over(so_far)).alias("free_share"))
