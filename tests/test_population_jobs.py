"""Risk over time, overdue readings, factors, anonymous exports, cohort audits and ad hoc SQL, on invented rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from cohortflow import schemas as S
from cohortflow import vocabulary as V
from cohortflow.operators import factors, feed, follow_up, reports
from cohortflow.operators.anonymity import anonymized
from cohortflow.operators.cohorts import cohort_definition_audit, cohort_filter
from cohortflow.operators.master import master_candidates, merge_master
from cohortflow.plans import jobs
from cohortflow.plans.adhoc import query_patients
from tests.test_report_rules import dataset

CANDIDATES = ("patient_id string, metric string, value double, effective_date timestamp, from_feed boolean, "
              "message_id bigint, source_file string, entry_index bigint")


def at(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def master(spark, *people):
    """People as (id, birth date, deceased)."""
    rows = [(pid, f"Name {pid}", None, born, "Brest", None, dead, 60, "f", i, 1, at("2025-01-01"))
            for i, (pid, born, dead) in enumerate(people)]
    return spark.createDataFrame(rows, S.PATIENT_MASTER)


def conditions(spark, *rows):
    return spark.createDataFrame([(p, None, label, at(onset), None, "f", i) for i, (p, label, onset) in enumerate(rows)], S.CONDITIONS)


def candidates(spark, *rows):
    return spark.createDataFrame([(p, m, v, at(when), False, None, "f", i) for i, (p, m, v, when) in enumerate(rows)], CANDIDATES)


def test_snapshots_know_only_what_was_dated_before(spark):
    people = master(spark, ("a", dt.date(1960, 1, 1), False), ("b", None, True))
    ill = conditions(spark, ("a", "Diabetes", "2021-06-01"), ("a", "hypertension", None), ("b", "Hypertension", "2020-01-01"))
    readings = candidates(spark, ("a", "bmi", 36.0, "2019-05-01"), ("a", "bmi", 20.0, "2022-01-01"), ("a", "bmi", 31.0, "2021-12-31T23:59:59"),
                          ("a", "hba1c", 7.0, None), ("a", "hba1c", None, "2019-01-01"), ("b", "systolic_bp", 165.0, "2025-12-31"))
    found = {(r["snapshot_date"].year, r["patient_id"]): r["risk_score"] for r in follow_up.risk_snapshots(people, ill, readings).collect()}
    assert [found[y, "a"] for y in range(2020, 2027)] == [2 + 3, 2 + 3, 2 + 2 + 2, 2 + 0 + 2, 2 + 2, 2 + 2, 2 + 2]
    assert [found[y, "b"] for y in range(2020, 2027)] == [0, 2, 2, 2, 2, 2, 5]


def test_evolution_lists_empty_classes(spark):
    people = master(spark, ("a", dt.date(2000, 1, 1), False), ("b", None, False))
    rows = follow_up.risk_evolution(follow_up.risk_snapshots(people, conditions(spark), candidates(spark))).collect()
    assert len(rows) == len(V.SNAPSHOT_DATES) * 3
    low = [r for r in rows if r["risk_category"] == V.RISK_LOW]
    assert all((r["nb_patients"], r["part_pct"], r["mean_score"], r["nb_measured"]) == (2, 100.0, 0.0, 0) for r in low)
    assert all((r["nb_patients"], r["part_pct"], r["mean_score"]) == (0, 0.0, None) for r in rows if r["risk_category"] != V.RISK_LOW)


def test_overdue_readings_count_whole_days(spark):
    people = master(spark, *[(p, None, p == "dead") for p in ("fresh", "edge", "old", "none", "well", "dead")])
    ill = conditions(spark, *[(p, label, None) for p in ("fresh", "edge", "old", "none", "dead") for label in ("diabetes", "hypertension")])
    as_of = dt.date(2026, 8, 18)
    readings = candidates(spark, ("fresh", "hba1c", 6.0, "2026-08-18T23:00"), ("edge", "hba1c", 6.0, "2025-08-18T00:00"),
                          ("old", "hba1c", 6.0, "2025-08-17T23:59"), ("old", "hba1c", 6.0, "2026-09-01"), ("old", "hba1c", 6.0, None),
                          ("none", "hba1c", None, "2026-08-01"), ("none", "bmi", 22.0, "2026-08-01"))
    visits = spark.createDataFrame([("old", None, at("2026-01-05"), None, "f", 0), ("old", None, at("2027-01-05"), None, "f", 1)], S.ENCOUNTERS)
    found = {r["patient_id"]: r for r in follow_up.overdue_follow_up(people, ill, readings, visits, as_of).collect()}
    assert set(found) == {"old", "none"}
    assert found["old"]["last_hba1c"] is not None and found["old"]["last_visit"] is not None and found["old"]["comorbid"]
    assert found["none"]["last_hba1c"] is None and found["none"]["last_visit"] is None


def test_master_keeps_the_latest_export(spark):
    row = ("a", "Old", None, None, None, None, False, 1, "f1", 0)
    later = ("a", "New", None, None, None, None, False, 1, "f2", 0)
    schema = S.T.StructType([*S.PATIENTS.fields, S.T.StructField("modified_at", S.T.TimestampType())])
    patients = spark.createDataFrame([(*row, at("2025-01-01")), (*later, at("2025-01-02")), ("", *later[1:], at("2025-01-02"))], schema)
    (only,) = merge_master(master_candidates(patients)).collect()
    assert (only["full_name"], only["n_versions"]) == ("New", 2)


def fitted(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients by Newton's method on standardised factors."""
    sd = x.std(axis=0, ddof=1)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)])
    ridge = np.diag([0.0] + [2 * penalty] * (x.shape[1] - 1))
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ b)
    return b[1:]


def test_factors_match_newtons_method(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        age, bmi = rng.randint(20, 90), rng.uniform(18, 40)
        rows.append({"age": age, "gender": rng.choice(["male", "MALE", "female"]), "bmi": bmi, "systolic_bp": 120.0,
                     "hba1c": rng.uniform(4, 9) * 1e200, "diabetes": rng.random() < 1 / (1 + math.exp(3 - age / 30 - bmi / 30))})
    odd = [{"age": 50, "gender": None, "bmi": 20.0, "systolic_bp": 120.0, "hba1c": 5.0}, {"age": 50, "gender": "male"},
           {"age": 50, "gender": "male", "bmi": float("inf"), "systolic_bp": 120.0, "hba1c": 5.0}]
    found = {(r["outcome"], r["factor"]): r for r in factors.chronic_disease_factors(dataset(spark, rows + odd)).collect()}
    x = np.array([[r["age"], r["gender"].lower() == "male", r["bmi"], r["systolic_bp"], r["hba1c"] / 1e200] for r in rows], float)
    expected = np.exp(fitted(x, np.array([r["diabetes"] for r in rows], float), factors.PENALTY))
    got = [found["diabetes", f]["odds_ratio"] for f in factors.FACTORS]
    assert np.allclose(got, expected, rtol=1e-4)
    assert {r["nb_patients"] for r in found.values()} == {300}
    assert all(found["hypertension", f]["odds_ratio"] is None for f in factors.FACTORS)


def test_factors_of_nobody(spark):
    rows = factors.chronic_disease_factors(dataset(spark, [])).collect()
    assert len(rows) == 10 and all(r["nb_patients"] == 0 and r["odds_ratio"] is None for r in rows)


def test_anonymous_groups_count_patients_not_rows(spark):
    rows = [{"patient_id": f"x{i}", "age": 40, "state": None} for i in range(3)]
    rows += [{"patient_id": "same", "age": 40, "state": "Nord"}] * 5 + [{"patient_id": None, "age": 20}] * 4
    kept = anonymized(dataset(spark, rows), k=3)
    assert [(r["tranche_age"], r["gender"], r["state"]) for r in kept.collect()] == [("30-44", None, None)] * 3
    assert not {"patient_id", "full_name", "birth_date", "age", "city", "deceased"} & set(kept.columns)


def test_glucose_is_converted(spark):
    rows = [("a", "2339-0", 5.5, " MMOL/L ", 1), ("b", "2339-0", 99.0, "mg/dL", 2), ("b", "4548-4", 6.0, "mmol/L", 3),
            ("c", "2339-0", None, "mmol/L", 4), ("d", "2339-0", 100.0, None, 5)]
    current = spark.createDataFrame(rows, "patient_id string, obs_code string, value double, unit string, message_id bigint").selectExpr(
        "*", "timestamp'2025-01-01' as effective_date")
    found = {(r["patient_id"], r["metric"]): (r["value"], r["unit"], r["converted"], r["message_id"])
             for r in feed.feed_latest_converted(current).collect()}
    assert found == {("a", "glucose"): (99.0, "mg/dL", True, 1), ("b", "glucose"): (99.0, "mg/dL", False, 2),
                     ("b", "hba1c"): (6.0, "mmol/L", False, 3), ("c", "glucose"): (None, None, False, None),
                     ("d", "glucose"): (100.0, None, False, 5)}


def test_cohort_audit_explains_empty_cohorts(spark):
    people = dataset(spark, [{"age": 30, "gender": "female"}, {"age": 50, "gender": "male"}, {"gender": "other"}])
    defs = [(1, "all", None, None, None, False, False), (2, "inverted", [], 60, 20, False, False),
            (3, "case", ["Female", "zz", "Female", None], None, None, False, False), (4, "gap", None, 31, 49, False, False),
            (5, "mixed", ["male", "unknown"], 40, None, False, False), (6, "nulls", [None], None, None, False, False),
            (7, "flags", None, None, None, True, False)]
    cohorts = spark.createDataFrame(defs, "cohort_id bigint, label string, genders array<string>, age_min bigint, age_max bigint, "
                                          "only_diabetes boolean, only_hypertension boolean")
    found = {r["cohort_id"]: tuple(r)[2:] for r in cohort_definition_audit(people, cohorts).collect()}
    assert found == {
        1: (False, False, [], [], False, 2), 2: (True, True, [], [], True, 0), 3: (False, False, ["Female", "zz"], ["Female"], True, 0),
        4: (False, True, [], [], True, 0), 5: (False, False, ["unknown"], [], False, 1), 6: (False, False, [], [], True, 0),
        7: (False, False, [], [], False, 0)}
    nobody = cohort_definition_audit(dataset(spark, []), cohorts).collect()
    assert len(nobody) == 7 and all(r["no_age"] and r["never_matches"] and r["nb_patients"] == 0 for r in nobody)


def test_own_sql_sees_ages_of_the_given_day(spark):
    people = dataset(spark, [{"birth_date": dt.date(1980, 1, 1), "age": 1}])
    assert query_patients(spark, people, "SELECT age FROM patients;", dt.date(1990, 1, 1)).first()["age"] == 10
    today = dt.datetime.now(dt.timezone.utc).date()
    age = query_patients(spark, people, "SELECT age FROM patients").first()["age"]
    assert age in {(d - dt.date(1980, 1, 1)).days // 365 for d in (today, today + dt.timedelta(days=1))}
    assert reports.filter_domains(spark.table("patients")).first()["age_min"] == age
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        query_patients(spark, people, "DROP VIEW patients")


def test_jobs_agree_with_the_reports_they_extend(spark, odd_dir):
    converted = {(r["patient_id"], r["metric"]): r for r in jobs.metric_unit_conversion(spark, odd_dir).collect()}
    latest = jobs.observation_feed_latest(spark, odd_dir).collect()
    assert len(latest) == len(converted) > 0
    for r in latest:
        c = converted[r["patient_id"], r["metric"]]
        assert (c["effective_date"], c["message_id"]) == (r["effective_date"], r["message_id"])
        assert c["converted"] or c["value"] == r["value"]
    kept = defaultdict(int)
    people, defs = jobs.dataset(spark, odd_dir), jobs.tables.cohort_definitions(spark, odd_dir)
    for r in cohort_filter(people, defs).collect():
        kept[r["cohort_id"]] += 1
    for r in jobs.cohort_definition_audit(spark, odd_dir).collect():
        assert r["nb_patients"] == kept[r["cohort_id"]] and not (r["never_matches"] and r["nb_patients"])
    shares = defaultdict(int)
    for r in jobs.risk_evolution(spark, odd_dir).collect():
        shares[r["snapshot_date"]] += r["nb_patients"]
    assert len(set(shares.values())) == 1 and len(shares) == len(V.SNAPSHOT_DATES)
