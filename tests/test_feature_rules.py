"""Flags, latest readings, joins and the risk score on small invented rows."""

from __future__ import annotations

import datetime as dt

from cohortflow import schemas as S
from cohortflow.operators import features, scoring


def test_reference_flag_cases(spark):
    rows = [("p1", "Gestational diabetes, resolved"), ("p1", "Portal hypertension"), ("p2", "Migraine"),
            ("p3", "Prediabetes"), ("p4", "HYPERTENSION"), ("p5", "Diabète de type 2"), ("p6", None)]
    got = {r["patient_id"]: (r["diabetes"], r["hypertension"])
           for r in features.chronic_flags(spark.createDataFrame(rows, "patient_id string, condition_label string")).collect()}
    assert got == {"p1": (True, True), "p2": (False, False), "p3": (True, False), "p4": (False, True),
                   "p5": (False, False), "p6": (False, False)}


def test_flags_by_vocabulary_matches_chronic_flags_for_default_words(spark):
    rows = [("p1", "Type 2 diabetes mellitus"), ("p2", "Obésité"), ("p3", None)]
    conditions = spark.createDataFrame(rows, "patient_id string, condition_label string")
    got = {(r["patient_id"], r["flag"]): r["flagged"] for r in features.flags_by_vocabulary(
        conditions, spark.createDataFrame([("diabetes", "diabetes"), ("diabetes", "Diabète"), ("obesity", "obésité"), ("obesity", "OBESITY")],
                                          "flag string, keyword string")).collect()}
    assert got == {("p1", "diabetes"): True, ("p1", "obesity"): False, ("p2", "diabetes"): False,
                   ("p2", "obesity"): True, ("p3", "diabetes"): False, ("p3", "obesity"): False}


PIVOT_INPUT = "patient_id string, obs_code string, value double, effective_date timestamp"


def test_latest_reading_rules(spark):
    def y(year):
        return dt.datetime(year, 1, 1)

    rows = [
        ("a", "39156-5", 1.0, y(2020)), ("a", "39156-5", None, y(2021)),      # newer without value loses
        ("b", "39156-5", 1.0, y(2020)), ("b", "39156-5", 9.0, None),          # undated beats dated
        ("c", "39156-5", float("nan"), y(2022)), ("c", "39156-5", 2.0, y(2019)),  # NaN is missing
        ("d", "8480-6", None, y(2020)),                                         # only NULL: row with NULL
        ("e", "1234-5", 50.0, y(2020)),                                         # unlisted code only
    ]
    obs = spark.createDataFrame(rows, PIVOT_INPUT)
    got = {(r["patient_id"], r["metric"]): r["value"]
           for r in features.latest_observations(features.metric_observations(obs)).collect()}
    assert got == {("a", "bmi"): 1.0, ("b", "bmi"): 9.0, ("c", "bmi"): 2.0, ("d", "systolic_bp"): None}
    pivot = {r["patient_id"]: r for r in features.latest_observations_pivot(features.metric_observations(obs)).collect()}
    assert set(pivot) == {"a", "b", "c", "d"}
    assert pivot["b"]["bmi"] == 9.0 and pivot["b"]["glucose"] is None


def test_ties_go_to_the_later_entry(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("p", "39156-5", 20.0, t, "f1.json", 3), ("p", "39156-5", 21.0, t, "f1.json", 7),
            ("q", "39156-5", 30.0, t, "f2.json", 9), ("q", "39156-5", 31.0, t, "f3.json", 1)]
    obs = spark.createDataFrame(rows, PIVOT_INPUT + ", source_file string, entry_index bigint")
    got = {r["patient_id"]: r["value"] for r in features.latest_observations(features.metric_observations(obs)).collect()}
    assert got == {"p": 21.0, "q": 31.0}


def test_empty_pivot_has_all_columns(spark):
    pivot = features.latest_observations_pivot(features.metric_observations(spark.createDataFrame([], PIVOT_INPUT)))
    assert pivot.columns == ["patient_id", "bmi", "diastolic_bp", "glucose", "hba1c", "systolic_bp"]
    assert pivot.count() == 0


def test_dataset_joins(spark):
    patients = spark.createDataFrame(
        [("p1", "A", "female", None, "X", "S", False, 50), ("p1", "A", "female", None, "X", "S", False, 50),
         ("p2", "B", "male", None, "Y", "S", False, 30)], S.PATIENT_COLUMNS)
    conditions = spark.createDataFrame([("p1", "Essential hypertension"), ("ghost", "Type 2 diabetes mellitus")],
                                       "patient_id string, condition_label string")
    obs = spark.createDataFrame([("p1", "39156-5", 31.0, dt.datetime(2024, 1, 1)),
                                 ("ghost", "39156-5", 40.0, dt.datetime(2024, 1, 1))], PIVOT_INPUT)
    rows = features.patient_dataset(patients, conditions, obs).collect()
    assert len(rows) == 3
    p2 = [r for r in rows if r["patient_id"] == "p2"][0]
    assert (p2["diabetes"], p2["hypertension"], p2["bmi"]) == (False, False, None)
    p1 = [r for r in rows if r["patient_id"] == "p1"]
    assert all(r["hypertension"] and r["bmi"] == 31.0 for r in p1)
    assert [c for c in rows[0].asDict()] == S.column_names(S.PATIENT_DATASET)


SCORE_INPUT = "patient_id string, age bigint, bmi double, systolic_bp double, hba1c double, diabetes boolean, hypertension boolean"


def test_reference_scores(spark):
    rows = [("a", 33, 21.4, 112.0, 5.0, False, False), ("b", 57, 33.3, 151.0, 5.9, False, True),
            ("c", 91, 41.0, 188.0, 9.9, True, True)]
    got = {r["patient_id"]: (r["risk_score"], r["risk_category"])
           for r in scoring.with_risk_score(spark.createDataFrame(rows, SCORE_INPUT)).collect()}
    assert got == {"a": (0, "faible"), "b": (9, "élevé"), "c": (16, "élevé")}


def test_missing_everything_scores_zero(spark):
    df = spark.createDataFrame([("z", None, None, None, None)],
                               "patient_id string, age bigint, bmi double, systolic_bp double, hba1c double")
    row = scoring.with_risk_score(df).first()
    assert (row["risk_score"], row["risk_category"]) == (0, "faible")


def test_point_thresholds(spark):
    ages = [39, 40, 54, 55, 69, 70]
    bmis = [24.9, 25.0, 29.9, 30.0, 34.9, 35.0]
    sbps = [129.0, 130.0, 139.0, 140.0, 159.0, 160.0]
    hba1cs = [5.6, 5.7, 6.4, 6.5, float("nan"), None]
    rows = [(str(i), ages[i], bmis[i], sbps[i], hba1cs[i], None, None) for i in range(6)]
    got = sorted(scoring.risk_points(spark.createDataFrame(rows, SCORE_INPUT)).collect(), key=lambda r: r["patient_id"])
    assert [r["age_points"] for r in got] == [0, 1, 1, 2, 2, 3]
    assert [r["bmi_points"] for r in got] == [0, 1, 1, 2, 2, 3]
    assert [r["systolic_points"] for r in got] == [0, 1, 1, 2, 2, 3]
    assert [r["hba1c_points"] for r in got] == [0, 1, 1, 3, 0, 0]
    assert all(r["flag_points"] == 0 for r in got)


def test_score_classes(spark):
    from pyspark.sql import functions as F

    from cohortflow.functions.scoring import risk_category
    df = spark.createDataFrame([(s,) for s in (0, 3, 4, 7, 8, 16)], "s bigint")
    assert [r[0] for r in df.select(risk_category(F.col("s"))).collect()] == [
        "faible", "faible", "modéré", "modéré", "élevé", "élevé"]
