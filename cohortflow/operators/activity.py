"""Distinct patients over any range of days, from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: a standard error of about 0.8 %.
SKETCH_SIZE = 14


def daily_sketches(readings: DataFrame) -> DataFrame:
    """`sender, day, patients`: a mergeable sketch of the patients each sender measured on each day of arrival (UTC)."""
    known = readings.where("patient_id <> ''")
    return known.groupBy("sender", F.to_date("received_at").alias("day")).agg(F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))


def active_patients(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Per sender and month, and per month for all senders together (sender NULL): patients measured in the `months` that end with it.

    Every sender has a row for every month that any of them has; without patients it says 0.
    """
    monthly = sketches.groupBy("sender", F.trunc("day", "month").alias("of")).agg(F.hll_union_agg("patients").alias("patients")).checkpoint()
    calendar = monthly.agg(F.explode(F.sequence(F.min("of"), F.max("of"), F.expr("interval 1 month"))).alias("month"))
    senders = monthly.select("sender").distinct()
    everyone = senders.agg(F.count("*").alias("n")).where("n > 0").select(F.lit(None).cast("string").alias("sender"))
    grid = senders.unionAll(everyone).join(F.broadcast(calendar), F.lit(True))  # one row per month
    counted = monthly.select(F.explode(F.array(F.col("sender"), F.lit(None))).alias("sender"), "patients",
                             F.explode(F.sequence("of", F.add_months("of", months - 1), F.expr("interval 1 month"))).alias("month"))
    merged = counted.groupBy("sender", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("n")).withColumnsRenamed({"sender": "_sender", "month": "_month"})
    same = F.col("sender").eqNullSafe(F.col("_sender")) & (F.col("month") == F.col("_month"))
    return grid.join(merged, same, "left").select("sender", "month", F.coalesce("n", F.lit(0)).cast("long").alias("approx_patients"))
