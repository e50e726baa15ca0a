"""Patients whose readings point to diabetes though their record doesn't name it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V


def undiagnosed_diabetes(master: DataFrame, flags: DataFrame, candidates: DataFrame, least: float = V.DIABETIC_HBA1C) -> DataFrame:
    """Living patients without a diabetes flag whose HbA1c reached `least` on two different days (UTC) or more.

    `flags` are those of `features.flags_by_vocabulary`, `candidates` the readings of
    `features.feed_and_bundle_candidates`. Undated readings don't count.
    """
    high = candidates.where((F.col("metric") == "hba1c") & (F.col("value") >= least) & F.col("effective_date").isNotNull())
    # days first, so that readings delivered again, and a closely monitored patient, are reduced before they meet
    days = high.groupBy("patient_id", F.to_date("effective_date").alias("day")).agg(F.max("value").alias("value"))
    repeated = days.groupBy("patient_id").agg(F.count("*").alias("nb_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                              F.max("value").alias("max_hba1c")).where("nb_days >= 2")
    known = flags.where("flag = 'diabetes' and flagged").select("patient_id")
    living = master.where("not deceased").select("patient_id", "full_name", "age", "city")
    return living.join(repeated, "patient_id").join(known, "patient_id", "left_anti")
