"""Risk over time: who is overdue for a reading, and how the population's risk classes evolved."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.functions.numbers import pct
from cohortflow.operators import features, flatten
from cohortflow.operators.scoring import with_risk_score

SCORED_METRICS = ("bmi", "hba1c", "systolic_bp")


def overdue_follow_up(master: DataFrame, conditions: DataFrame, candidates: DataFrame, encounters: DataFrame,
                      as_of: dt.date, max_days: int = V.FOLLOW_UP_DAYS) -> DataFrame:
    """Living patients at high risk, or with both chronic conditions, whose last HbA1c reading is too old or missing.

    `master` has one row per patient; `candidates` are the readings of
    `features.feed_and_bundle_candidates`. last_hba1c and last_visit are the
    latest on or before `as_of` (UTC days); undated readings and visits don't count.
    """
    def by_then(time: Column) -> Column:
        return F.when(F.to_date(time) <= F.lit(as_of), time)

    has_hba1c = (F.col("metric") == F.lit("hba1c")) & F.col("value").isNotNull()
    pivot = features.latest_observations_pivot(
        candidates, tie_breaks=features.CANDIDATE_ORDER,
        also=[F.max(F.when(has_hba1c, by_then(F.col("effective_date")))).alias("last_hba1c")])
    living = master.filter(~F.col("deceased")).select("patient_id", "full_name", "age", "city")
    measured = features.patients_with_metrics(
        features.patients_with_flags(living, features.chronic_flags(conditions)), pivot, (*V.METRIC_COLUMNS, "last_hba1c"))
    comorbid = F.col("diabetes") & F.col("hypertension")
    overdue = F.col("last_hba1c").isNull() | (F.datediff(F.lit(as_of), F.to_date("last_hba1c")) > F.lit(max_days))
    to_follow = with_risk_score(measured).withColumn("comorbid", comorbid).filter(
        ((F.col("risk_category") == F.lit(V.RISK_HIGH)) | F.col("comorbid")) & overdue)
    visits = encounters.groupBy("patient_id").agg(F.max(by_then(F.col("start_date"))).alias("last_visit"))
    return to_follow.join(visits, "patient_id", "left").select(
        "patient_id", "full_name", "age", "city", "risk_score", "risk_category", "comorbid", "last_hba1c", "last_visit")


def _first_snapshot(time: Column, dates: Sequence[dt.date]) -> Column:
    """Index of the first date after `time`; NULL for an unknown time or one that no date follows."""
    expr = F.when(time.isNull(), F.lit(None).cast("int"))
    for i, date in enumerate(dates):
        expr = expr.when(time < F.lit(date).cast("timestamp"), F.lit(i))
    return expr


def risk_snapshots(master: DataFrame, conditions: DataFrame, candidates: DataFrame,
                   dates: Sequence[dt.date] = V.SNAPSHOT_DATES) -> DataFrame:
    """Each patient's score and class at each of some ascending dates, from what was dated before it.

    Readings are reduced to the latest one per patient, metric and interval
    between dates, so the history is shuffled once, whatever the number of
    dates. `measured` tells whether all scored metrics were known by then.
    """
    known = candidates.filter(F.col("metric").isin(*SCORED_METRICS)).withColumn(
        "since", _first_snapshot(F.col("effective_date"), dates)).filter("since is not null and value is not null")
    latest = known.groupBy("patient_id", "metric", "since").agg(
        F.max_by("value", features.reading_rank(known, features.CANDIDATE_ORDER)).alias("value"))
    cells = [(m, i) for m in SCORED_METRICS for i in range(len(dates))]
    values = latest.groupBy("patient_id").agg(*[
        F.max(F.when((F.col("metric") == F.lit(m)) & (F.col("since") == F.lit(i)), F.col("value"))).alias(f"{m}_{i}")
        for m, i in cells])
    onsets = conditions.groupBy("patient_id").agg(*[
        F.min(F.when(features.label_matches(F.col("condition_label"), words), F.col("onset_date"))).alias(f"{flag}_onset")
        for flag, words in V.CHRONIC_KEYWORDS.items()])
    patients = master.select("patient_id", "birth_date").join(values, "patient_id", "left").join(onsets, "patient_id", "left")

    def at(i: int, date: dt.date) -> Column:
        return F.struct(
            F.lit(date).alias("snapshot_date"), flatten.age_at(F.col("birth_date"), date).alias("age"),
            *[F.coalesce(*[F.col(f"{m}_{k}") for k in range(i, -1, -1)]).alias(m) for m in SCORED_METRICS],
            *[F.coalesce(F.col(f"{flag}_onset") < F.lit(date).cast("timestamp"), F.lit(False)).alias(flag)
              for flag in V.CHRONIC_KEYWORDS])

    per_date = patients.select("patient_id", F.inline(F.array(*[at(i, d) for i, d in enumerate(dates)])))
    measured = F.lit(True)
    for m in SCORED_METRICS:
        measured = measured & F.col(m).isNotNull()
    return with_risk_score(per_date).select("snapshot_date", "patient_id", "risk_score", "risk_category", measured.alias("measured"))


def risk_evolution(snapshots: DataFrame, dates: Sequence[dt.date] = V.SNAPSHOT_DATES) -> DataFrame:
    """Patients, share of the population, mean score and fully measured patients per date and class, empty classes included."""
    spark = snapshots.sparkSession
    grid = spark.createDataFrame([(d, c) for d in dates for c in V.RISK_CLASSES], "snapshot_date date, risk_category string")
    counted = snapshots.groupBy("snapshot_date", "risk_category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("risk_score").alias("mean_score"), F.count_if("measured").alias("m"))
    population = snapshots.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("population"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return grid.join(counted, ["snapshot_date", "risk_category"], "left").join(population, "snapshot_date", "left").select(
        "snapshot_date", "risk_category", n.alias("nb_patients"), pct(n, F.col("population")).alias("part_pct"),
        "mean_score", F.coalesce("m", F.lit(0)).cast("bigint").alias("nb_measured"))
