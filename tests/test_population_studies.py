"""Screening, publication, case-control matching, comorbidity and activity, against plain Python on invented rows and a folder of odd ones."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow.operators import activity, comorbidity, matching, publication, screening
from cohortflow.plans import jobs
from tests.helpers import assert_same_rows
from tests.test_model_reports import pct
from tests.test_patients_over_time import collected
from tests.test_population_jobs import at, candidates, master

PEOPLE = "patient_id string, gender string, state string, age long, diabetes boolean, hypertension boolean"


# ---------------------------------------------------------------- screening

def test_high_readings_on_two_days_without_a_diagnosis(spark):
    people = master(spark, *[(p, None, p == "dead") for p in ("two", "same", "known", "dead", "low", "other")])
    flags = spark.createDataFrame([("known", "diabetes", True), ("other", "asthma", True), ("two", "diabetes", False)], "patient_id string, flag string, flagged boolean")
    rows = [(p, "hba1c", 7.0, when) for p in ("two", "known", "dead", "other", "nobody") for when in ("2024-01-01T23:59:59", "2024-01-02")]
    rows += [("two", "hba1c", 6.5, "2020-05-05"), ("two", "hba1c", 9.9, None), ("two", "hba1c", 5.0, "2025-01-01"), ("two", "bmi", 40.0, "2026-01-01"),
             ("same", "hba1c", 8.0, "2024-01-01T01:00"), ("same", "hba1c", 8.0, "2024-01-01T22:00"), ("low", "hba1c", 6.4, "2024-01-01"), ("low", "hba1c", 7.0, "2024-01-02")]
    got = {r["patient_id"]: tuple(r)[4:] for r in screening.undiagnosed_diabetes(people, flags, candidates(spark, *rows)).collect()}
    two_days = (2, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 7.0)
    assert got == {"two": (3, dt.date(2020, 5, 5), dt.date(2024, 1, 2), 7.0), "other": two_days}


# ---------------------------------------------------------------- publication

def band(age):
    return next((label for limit, label in ((30, "18-29"), (45, "30-44"), (60, "45-59"), (75, "60-74")) if age is not None and age < limit), "75+")


def plain_publication(people, k=5):
    keys = [(p["state"], band(p["age"]), p["gender"]) for p in people]
    inside = lambda group: [p for p, key in zip(people, keys) if key[: len(group)] == group]
    shown = [()] if len(people) >= k else []
    for group in shown:
        parts = sorted({key[: len(group) + 1] for key in keys if key[: len(group)] == group and len(group) < 3},
                       key=lambda part: (len(inside(part)), part[-1] is not None, part[-1] or ""))
        hidden = []
        if any(len(inside(p)) < k for p in parts):
            while parts and (len(inside(parts[0])) < k or len(hidden) < 2 or sum(len(inside(h)) for h in hidden) < k):
                hidden.append(parts.pop(0))
        shown += parts
    share = lambda rows, *flags: pct(sum(all(r[f] for f in flags) for r in rows), len(rows))
    return [dict(zip(("level", "state", "tranche_age", "gender", "nb_patients", "prevalence_diabete_pct", "prevalence_hta_pct", "comorbidite_pct"),
                     (len(g), *g, *[None] * (3 - len(g)), len(rows), share(rows, "diabetes"), share(rows, "hypertension"), share(rows, "diabetes", "hypertension"))))
            for g in shown for rows in [inside(g)]]


def invented_people(seed: int, n: int):
    pick = random.Random(seed)
    states = ["North", "South", "East", None, *"abcdef"]
    return [(f"p{i:04}", pick.choice(("female", "male", "male", None)), pick.choices(states, [40, 25, 10, 5, 2, 2, 1, 1, 1, 1])[0],
             pick.choice((None, *range(18, 95))), pick.random() < 0.3, pick.random() < 0.4) for i in range(n)]


@pytest.mark.parametrize("n", [3, 60, 500])
def test_published_groups_hide_small_ones(spark, n):
    people = spark.createDataFrame(invented_people(n, n), PEOPLE)
    got = publication.public_prevalence(people)
    assert_same_rows(got.collect(), plain_publication(collected(people)), got.columns)


def test_subtracting_totals_reveals_no_small_group(spark):
    people = spark.createDataFrame(invented_people(7, 500), PEOPLE)
    names = ("state", "tranche_age", "gender")
    shown = {(r["level"], *(r[c] for c in names[: r["level"]])): r["nb_patients"] for r in publication.public_prevalence(people).collect()}
    every = defaultdict(int)
    for p in collected(people):
        for depth in range(4):
            every[(depth, *(p["state"], band(p["age"]), p["gender"])[:depth])] += 1
    hidden = 0
    for group, n in shown.items():
        parts = [g for g in every if g[0] == group[0] + 1 and g[1 : group[0] + 1] == group[1:]]
        missing = [g for g in parts if g not in shown]
        rest = n - sum(shown.get(g, 0) for g in parts)
        assert not missing or (len(missing) >= 2 and rest >= 5)
        hidden += len(missing)
    assert hidden > 10 and min(shown.values()) >= 5


# ---------------------------------------------------------------- matching

def most_pairs(cases, controls, years):
    """Size of a largest matching, by augmenting paths."""
    serves = {}

    def place(case, tried):
        for i, age in enumerate(controls):
            if abs(age - cases[case]) <= years and i not in tried:
                tried.add(i)
                if i not in serves or place(serves[i], tried):
                    serves[i] = case
                    return True
        return False

    return sum(place(case, set()) for case in range(len(cases)))


def check_controls(rows, people):
    known = {p["patient_id"]: p for p in people if None not in (p["gender"], p["state"], p["age"])}
    assert sorted(r["patient_id"] for r in rows) == sorted(p for p, x in known.items() if x["diabetes"])
    used = [r["control_id"] for r in rows if r["control_id"]]
    assert len(used) == len(set(used))
    for r in rows:
        case, control = known[r["patient_id"]], known.get(r["control_id"])
        assert r["age"] == case["age"] and (control is None) == (r["control_id"] is None) == (r["control_age"] is None)
        assert control is None or (not control["diabetes"] and control["age"] == r["control_age"] and abs(control["age"] - case["age"]) <= 2
                                   and (control["gender"], control["state"]) == (case["gender"], case["state"]))
    groups = defaultdict(lambda: ([], []))
    for p in known.values():
        groups[p["gender"], p["state"]][p["diabetes"]].append(p["age"])
    assert len(used) == sum(most_pairs(cases, controls, 2) for controls, cases in groups.values())
    return len(used)


def test_as_many_cases_as_possible_get_a_control(spark):
    people = [(*p[:3], None if p[3] is None else 40 + p[3] % 25, i % 2 == 0, False) for i, p in enumerate(invented_people(3, 400))]
    table = spark.createDataFrame(people, PEOPLE)
    rows = matching.matched_controls(table).collect()
    assert 50 < check_controls(rows, collected(table)) < len(rows)
    assert sorted(map(str, rows)) == sorted(map(str, matching.matched_controls(table.orderBy(F.desc("patient_id")).repartition(7)).collect()))
    assert matching.matched_controls(table.where("false")).count() == 0


# ---------------------------------------------------------------- comorbidity

def plain_comorbidity(conditions_):
    own, labels = defaultdict(set), defaultdict(set)
    for c in conditions_:
        if c["patient_id"] not in ("", None) and c["condition_code"]:
            own[c["patient_id"]].add(c["condition_code"])
            labels[c["condition_code"]].add(c["condition_label"])
    n, counts = len(own), defaultdict(int)
    for codes in own.values():
        for size in range(1, len(codes) + 1):
            for some in combinations(sorted(codes), size):
                counts[some] += 1
    found = {}
    for codes, k in counts.items():
        if len(codes) > 1 and k >= 5 and 100 * k >= n:
            chance = 1.0
            for code in codes:
                chance *= counts[code,] / n
            found[codes] = (k, 100 * k / n, k / n / chance)
    return found, labels


def check_comorbidity(rows, conditions_):
    want, labels = plain_comorbidity(conditions_)
    assert {tuple(r["codes"]): r["nb_patients"] for r in rows} == {codes: k for codes, (k, _, _) in want.items()}
    for r in rows:
        assert (r["part_pct"], r["lift"]) == pytest.approx(want[tuple(r["codes"])][1:])
        assert all(label in labels[code] for code, label in zip(r["codes"], r["labels"], strict=True))
    return len(rows)


def test_frequent_sets_equal_a_full_count(spark):
    pick, rows = random.Random(8), []
    for i in range(700):
        for code in {pick.choice("abcdefgh") for _ in range(pick.randint(1, 5))} | ({"x", "y", "z"} if i % 100 < 1 else set()) | ({"v", "w"} if i < 5 else set()):
            rows += [(f"p{i}", code, None if code == "b" else f"label {code}", None, None, "f", i)] * pick.randint(1, 2)
    rows += [("", "a", "l", None, None, "f", 0), ("p1", None, "l", None, None, "f", 0), ("p2", "", "l", None, None, "f", 0)]
    table = spark.createDataFrame(rows, S.CONDITIONS)
    assert check_comorbidity(comorbidity.comorbid_conditions(table).collect(), collected(table)) > 50
    assert comorbidity.comorbid_conditions(table.where("false")).count() == 0


# ---------------------------------------------------------------- activity

def plain_activity(readings):
    seen = defaultdict(set)
    for r in readings:
        if r["patient_id"] not in ("", None):
            month = r["received_at"].year * 12 + r["received_at"].month - 1
            for sender in (r["sender"], None):
                for k in range(12):
                    seen[sender, month + k].add(r["patient_id"])
    months = [r["received_at"].year * 12 + r["received_at"].month - 1 for r in readings if r["patient_id"] not in ("", None)]
    return {(sender, dt.date(m // 12, m % 12 + 1, 1)): len(seen[sender, m])
            for sender in {s for s, _ in seen} for m in range(min(months), max(months) + 1)}


def check_activity(rows, readings):
    want = plain_activity(readings)
    got = {(r["sender"], r["month"]): r["approx_patients"] for r in rows}
    assert got.keys() == want.keys() and len(got) == len(rows)
    assert all(abs(got[key] - n) <= max(1, 0.05 * n) for key, n in want.items())


def test_trailing_years_come_from_daily_sketches(spark):
    pick, start = random.Random(2), at("2020-11-15")
    rows = [(f"p{pick.randint(0, 3000)}", pick.choice(("lab", "home")), start + dt.timedelta(days=pick.randint(0, 300))) for _ in range(6000)]
    rows += rows[:100] + [("", "silent", start), ("late", "lab", start + dt.timedelta(days=900))]
    table = spark.createDataFrame(rows, "patient_id string, sender string, received_at timestamp")
    sketches = activity.daily_sketches(table)
    assert sketches.columns == ["sender", "day", "patients"]
    rows_ = activity.active_patients(sketches).collect()
    check_activity(rows_, collected(table))
    assert any(r["approx_patients"] == 0 for r in rows_)
    assert activity.active_patients(activity.daily_sketches(table.where("false"))).count() == 0


# ---------------------------------------------------------------- the same on a folder of odd rows

def test_jobs_equal_plain_versions_on_odd_tables(spark, odd_dir):
    people = collected(jobs._flagged_master(spark, odd_dir))
    report = jobs.public_prevalence_report(spark, odd_dir)
    assert_same_rows(report.collect(), plain_publication(people), report.columns)
    assert check_controls(jobs.matched_controls(spark, odd_dir).collect(), people) > 10
    assert check_comorbidity(jobs.comorbid_conditions(spark, odd_dir).collect(), collected(jobs.fhir_conditions(spark, odd_dir))) > 3
    check_activity(jobs.active_patients(spark, odd_dir).collect(), collected(jobs._feed_readings(spark, odd_dir)))

    days, flagged = defaultdict(dict), {r["patient_id"] for r in jobs.flags_by_vocabulary(spark, odd_dir).collect() if r["flag"] == "diabetes" and r["flagged"]}
    for r in collected(jobs._metric_candidates(spark, odd_dir)):
        if r["metric"] == "hba1c" and r["value"] is not None and r["value"] >= 6.5 and r["effective_date"]:
            day = r["effective_date"].date()
            days[r["patient_id"]][day] = max(r["value"], days[r["patient_id"]].get(day, 0))
    want = [{**p, "nb_days": len(own), "first_day": min(own), "last_day": max(own), "max_hba1c": max(own.values())}
            for p in people for own in [days[p["patient_id"]]] if len(own) >= 2 and not p["deceased"] and p["patient_id"] not in flagged]
    got = jobs.undiagnosed_diabetes(spark, odd_dir)
    assert_same_rows(got.collect(), want, got.columns)
