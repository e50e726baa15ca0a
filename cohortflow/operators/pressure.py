"""Episodes in which a patient's systolic pressure was repeatedly very high."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V

#: A microsecond less than 24 hours: a session window also takes in what comes exactly at its end.
_GAP = "86399999999 microseconds"


def systolic(readings: DataFrame) -> DataFrame:
    """Systolic readings of a known patient."""
    return readings.where(F.col("obs_code").isin([code for code, metric in V.METRIC_CODES.items() if metric == "systolic_bp"]) & (F.col("patient_id") != ""))


def high_readings(readings: DataFrame, least: float = V.VERY_HIGH_SYSTOLIC) -> DataFrame:
    """Dated systolic readings of `least` or more."""
    return systolic(readings).where((F.col("value") >= least) & F.col("effective_date").isNotNull())


def high_episodes(current: DataFrame, least: float = V.VERY_HIGH_SYSTOLIC, readings: int = V.ALERT_READINGS) -> DataFrame:
    """Per patient, the longest runs of readings of `least` or more, each less than 24 hours after the one before.

    Runs of fewer than `readings` are no episodes. Lower readings in between don't end a run; different readings at
    the same time all count.
    """
    runs = high_readings(current, least).groupBy("patient_id", F.session_window("effective_date", _GAP)).agg(
        F.min("effective_date").alias("first_reading"), F.max("effective_date").alias("last_reading"),
        F.count("*").alias("nb_readings"), F.max("value").alias("max_value"))
    return runs.where(F.col("nb_readings") >= readings).drop("session_window")
