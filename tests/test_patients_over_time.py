"""Visits, stays, people with several ids, survival and regions over time, against plain Python on invented rows and a folder of odd ones."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from cohortflow import schemas as S
from cohortflow.operators import intervals, linkage, regions, survival, visits
from cohortflow.plans import jobs
from cohortflow.sources import bundles
from tests.builders import files_df, landed
from tests.helpers import assert_same_rows
from tests.test_population_jobs import at, conditions

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def collected(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


# ---------------------------------------------------------------- intervals and visits

def test_times_inside_equal_comparing_every_interval(spark):
    pick = random.Random(1)
    lengths = (dt.timedelta(0), HOUR, 3 * DAY, 40 * DAY, 3000 * DAY, -HOUR)
    held = [(key, begin, begin + pick.choice(lengths)) for key in "ab" for _ in range(25) for begin in [START + pick.randint(0, 60_000) * HOUR]]
    times = [(i, pick.choice("abc"), START + pick.randint(-100, 62_000) * HOUR) for i in range(600)] + [(900 + i, k, b) for i, (k, b, _) in enumerate(held)]
    times += [(1000 + i, k, e) for i, (k, _, e) in enumerate(held)]
    held = [h for h in held if pick.random() < 0.4]
    got = intervals.mark_inside(spark.createDataFrame(times, "i int, k string, t timestamp"), spark.createDataFrame(held, "k string, start timestamp, end timestamp"), ["k"], "t")
    want = {i: any(k == key and begin <= t <= end for key, begin, end in held) for i, k, t in times}
    assert {r["i"]: r["inside"] for r in got.collect()} == want and 50 < sum(want.values()) < 600


def plain_visit_pressure(readings, encounters):
    seen = [e for e in encounters if e["start_date"] and e["end_date"] and (e["encounter_class"] or "").upper() not in ("VR", "HH")]
    by_patient = defaultdict(lambda: ([], []))
    for r in readings:
        if r["obs_code"] == "8480-6" and r["value"] is not None and abs(r["value"]) != float("inf") and r["effective_date"] and r["patient_id"] != "":
            inside = any(e["patient_id"] == r["patient_id"] and e["start_date"] <= r["effective_date"] <= e["end_date"] for e in seen)
            by_patient[r["patient_id"]][inside].append(r["value"])
    mean = lambda values: sum(values) / len(values) if values else None
    return [{"patient_id": p, "nb_visit": len(inside), "mean_visit": mean(inside), "nb_outside": len(outside), "mean_outside": mean(outside),
             "gap": mean(inside) - mean(outside) if inside and outside else None} for p, (outside, inside) in by_patient.items()]


def encounters(spark, *rows):
    return spark.createDataFrame([(p, c, at(a), at(b), "f", i) for i, (p, c, a, b) in enumerate(rows)], S.ENCOUNTERS)


def test_pressure_in_and_outside_of_visits(spark):
    seen = encounters(spark, ("a", "AMB", "2024-01-01T08:00", "2024-01-01T09:00"), ("a", None, "2024-01-01T08:30", "2024-01-01T10:00"), ("a", "vr", "2024-02-01", "2024-02-02"),
                      ("a", "IMP", "2024-03-01", None), ("", "AMB", "2024-01-01", "2025-01-01"), ("b", "AMB", "2023-01-01", "2025-01-01"))
    rows = [("a", 150.0, "2024-01-01T09:00"), ("a", 160.0, "2024-01-01T08:45"), ("a", 120.0, "2024-02-01T05:00"), ("a", 130.0, "2024-03-01"), ("a", None, "2024-03-01"),
            ("a", 999.0, None), ("", 140.0, "2024-05-01"), ("b", 141.0, "2024-05-01"), ("c", 142.0, "2024-05-01"), ("c", float("inf"), "2024-05-01")]
    readings = spark.createDataFrame([(p, "8480-6", v, at(t)) for p, v, t in rows] + [("a", "39156-5", 30.0, at("2024-01-01T09:00"))],
                                     "patient_id string, obs_code string, value double, effective_date timestamp")
    got = {r["patient_id"]: tuple(r)[1:] for r in visits.visit_blood_pressure(readings, seen).collect()}
    assert got == {"a": (2, 155.0, 2, 125.0, 30.0), "b": (1, 141.0, 0, None, None), "c": (0, None, 1, 142.0, None)}


def test_visits_are_joined_without_comparing_all(spark):
    readings = spark.createDataFrame([("a", "8480-6", 1.0, START)], "patient_id string, obs_code string, value double, effective_date timestamp")
    df = visits.visit_blood_pressure(readings, encounters(spark, ("a", None, "2020-01-01", "2020-01-02")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "hashpartitioning(patient_id" in plan and "_bucket" in plan


def plain_readmissions(encounters_):
    by_patient = defaultdict(set)
    for e in encounters_:
        if e["start_date"] and e["patient_id"] != "":
            end = max(e["start_date"], e["end_date"] or e["start_date"])
            by_patient[e["patient_id"]].add((e["start_date"], end, (e["encounter_class"] or "").upper() == "IMP"))
    out = []
    for patient, own in by_patient.items():
        stays = []
        for begin, end, admitted in sorted(own):
            if stays and begin <= stays[-1][1]:
                stays[-1] = [stays[-1][0], max(end, stays[-1][1]), admitted or stays[-1][2]]
            else:
                stays.append([begin, end, admitted])
        stays = [s for s in stays if s[2]]
        for stay, following in zip(stays, [*stays[1:], None]):
            out.append({"patient_id": patient, "admitted": stay[0], "discharged": stay[1], "next_admission": following and following[0],
                        "readmitted": bool(following) and following[0] - stay[1] <= 30 * DAY})
    return out


def test_stays_merge_nested_and_touching_visits(spark):
    seen = encounters(spark, ("a", "IMP", "2024-01-01", "2024-01-10"), ("a", "AMB", "2024-01-02", "2024-01-03"), ("a", "EMER", "2024-01-10", "2024-01-12"),
                      ("a", "AMB", "2024-01-20", "2024-01-21"), ("a", "imp", "2024-02-11", "2024-02-01"), ("a", "IMP", "2024-03-12T00:00:01", None),
                      ("a", "IMP", "2024-01-01", "2024-01-10"), ("", "IMP", "2024-01-01", "2024-01-10"), ("b", "AMB", "2024-01-01", None), ("b", "IMP", None, "2024-01-01"))
    got = [tuple(r)[1:] for r in visits.hospital_readmissions(seen).orderBy("admitted").collect()]
    day = lambda text: at(text).replace(tzinfo=None)
    assert got == [(day("2024-01-01"), day("2024-01-12"), day("2024-02-11"), True), (day("2024-02-11"), day("2024-02-11"), day("2024-03-12T00:00:01"), False),
                   (day("2024-03-12T00:00:01"), day("2024-03-12T00:00:01"), None, False)]


# ---------------------------------------------------------------- people with several ids

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_persons(master):
    known = {m["patient_id"]: (re.sub(r"\s", "", m["full_name"].lower()), m["birth_date"]) for m in master}
    known = {p: k for p, k in known.items() if k[0] and k[1]}
    person = {m["patient_id"]: m["patient_id"] for m in master}
    links = [(p, q) for p, (name, born) in known.items() for q, (other, then) in known.items() if p < q and (
        (born == then and edits(name, other) <= 2)
        or (name == other and (born.year == then.year) + (born.month == then.month) + (born.day == then.day) >= 2))]
    for _ in person:
        for p, q in links:
            person[p] = person[q] = min(person[p], person[q])
    return [{"patient_id": p, "person_id": q, "nb_ids": sum(x == q for x in person.values())} for p, q in person.items()]


def test_people_with_several_ids_are_found(spark):
    # made-up people; most have copies with a misspelt name or a wrong part of the birth date
    pick, people = random.Random(4), []
    for i in range(60):
        name = "".join(pick.choices("abcdeé", k=pick.choice((1, 2, 3, 7, 12, 25))))
        born = dt.date(1950 + pick.randint(0, 3), pick.randint(1, 3), pick.randint(1, 3))
        people.append((name, born))
        for _ in range(pick.randint(0, 3)):
            letters = list(name)
            for _ in range(pick.randint(0, 3)):
                spot = pick.randint(0, len(letters))
                letters[spot : spot + pick.randint(0, 1)] = pick.choice(("", "x", " Y "))
            people.append(("".join(letters), born.replace(**pick.choice(({}, {}, {"day": 28}, {"year": 1980}, {"year": 1981, "month": 12})))))
    people += [("", dt.date(1950, 1, 1)), ("", dt.date(1950, 1, 1)), ("abc", None), ("abc", None)]
    rows = [(f"p{k:03}", name, None, born, None, None, False, None, "f", 0, 1, at("2025-01-01")) for k, (name, born) in enumerate(people)]
    pick.shuffle(rows)
    master = spark.createDataFrame(rows, S.PATIENT_MASTER)
    want = plain_persons(collected(master))
    assert_same_rows(linkage.duplicate_patients(master).collect(), want, ["patient_id", "person_id", "nb_ids"])
    assert 20 < len({w["person_id"] for w in want}) < len(rows) - 20


def test_links_chain(spark):
    born = dt.date(1960, 5, 5)
    people = [("a", "Rova Rado", born), ("b", "Rova Radomm", born), ("c", "ROVA radommmm", born), ("d", "rovaradommmm", dt.date(1961, 5, 5)), ("e", "Rova", born)]
    master = spark.createDataFrame([(p, n, None, b, None, None, False, None, "f", 0, 1, at("2025-01-01")) for p, n, b in people], S.PATIENT_MASTER)
    assert {r["patient_id"]: (r["person_id"], r["nb_ids"]) for r in linkage.duplicate_patients(master).collect()} == {
        **{p: ("a", 4) for p in "abcd"}, "e": ("e", 1)}


# ---------------------------------------------------------------- survival

def plain_survival(master, conditions_):
    times, onset, named = [], defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for c in conditions_:
        for flag, word in (("d", "diabetes"), ("h", "hypertension")):
            if word in (c["condition_label"] or "").lower():
                named[c["patient_id"]].add(flag)
                onset[c["patient_id"]][flag] += [c["onset_date"].date()] if c["onset_date"] else []
    for m in master:
        own, end = onset[m["patient_id"]], m["last_modified_at"].date()
        begin, second = min(own["d"], default=None), min(own["h"], default=None)
        if not begin or begin > end or (second and second <= begin) or ("h" in named[m["patient_id"]] and not second):
            continue
        times.append(((min(second or end, end) - begin).days, bool(second) and second <= end))
    share, out = 1.0, []
    for days in sorted({t for t, _ in times}):
        risk, events = sum(t >= days for t, _ in times), times.count((days, True))
        share *= 1 - events / risk
        out.append({"days": days, "at_risk": risk, "nb_events": events, "nb_censored": times.count((days, False)), "free_share": share})
    return out


def test_survival_curve_by_hand(spark):
    times = [(d, e) for d, e in ((0, False), (5, True), (5, True), (5, False), (400, True), (400, False), (900, False), (1000, True))]
    got = survival.survival_curve(spark.createDataFrame([("p", d, e) for d, e in times], "patient_id string, days long, event boolean")).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [(0, 8, 0, 1), (5, 7, 2, 1), (400, 4, 1, 1), (900, 2, 0, 1), (1000, 1, 1, 0)]
    assert [r["free_share"] for r in got] == pytest.approx([1, 5 / 7, 5 / 7 * 3 / 4, 5 / 7 * 3 / 4, 0])


def test_follow_up_ends_at_the_second_condition_or_the_last_export(spark):
    people = [(p, p, None, None, None, None, False, None, "f", 0, 1, at("2021-01-01T10:00")) for p in "abcdefgh"]
    ill = conditions(spark, ("a", "Diabetes", "2020-01-01T23:00"), ("a", "Diabetes", None), ("b", "type 2 DIABETES", "2020-12-01"), ("h", "Diabète", "2020-01-01"), ("b", "Hypertension", "2020-12-11"),
                     ("c", "Diabetes", "2020-01-01"), ("c", "hypertension", None), ("d", "Diabetes", "2020-01-01"), ("d", "hypertension", "2020-01-01"),
                     ("e", "Diabetes", "2021-01-02"), ("f", "Diabetes", "2020-12-31"), ("f", "Hypertension", "2021-01-02"), ("g", "Hypertension", "2020-01-01"))
    got = survival.free_times(spark.createDataFrame(people, S.PATIENT_MASTER), ill).collect()
    assert sorted(map(tuple, got)) == [("a", 366, False), ("b", 10, True), ("f", 1, False)]


# ---------------------------------------------------------------- regions

def plain_trends(readings, patients):
    exports, cells = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for p in patients:
        exports[p["patient_id"]].append((p["modified_at"], p["source_file"], p["entry_index"], p["state"]))
    for r in readings:
        own = sorted(exports.get(r["patient_id"], []), key=lambda e: e[:3])
        if not own or r["patient_id"] == "" or r["value"] is None or abs(r["value"]) == float("inf") or r["effective_date"] is None:
            continue
        state = [e for e in own if e[0] <= r["effective_date"]][-1:] or own[:1]
        cells[r["effective_date"].year, state[0][3], r["metric"]][r["patient_id"]].append(r["value"])
    return [{"year": y, "state": s, "metric": m, "nb_readings": sum(map(len, own.values())), "nb_patients": len(own),
             "mean_value": sum(sum(v) / len(v) for v in own.values()) / len(own)} for (y, s, m), own in cells.items()]


def test_readings_count_where_the_patient_lived(spark):
    pick = random.Random(6)
    when = lambda: START + pick.randint(0, 1500) * DAY
    moves = [(pick.choice("abcd"), pick.choice(("North", "South", None)), when(), f"f{pick.randint(0, 2)}", i) for i in range(20)]
    moves += [(p, "East", t, f, i + 50) for p, _, t, f, i in moves[:5]]  # exported twice at the same time
    readings = [(pick.choice("abcde"), pick.choice(("bmi", "glucose")), pick.choice((None, 1.0, 2.5, 9.0)), when()) for _ in range(400)]
    readings += [(p, "bmi", 4.0, t) for p, _, t, _, _ in moves] + [("", "bmi", 1.0, START), ("a", "bmi", 1.0, None)]
    patients = spark.createDataFrame(moves, "patient_id string, state string, modified_at timestamp, source_file string, entry_index long")
    table = spark.createDataFrame(readings, "patient_id string, metric string, value double, effective_date timestamp")
    want = plain_trends(collected(table), collected(patients))
    assert_same_rows(regions.regional_metric_trends(table, patients).collect(), want, ["year", "state", "metric", "nb_readings", "nb_patients", "mean_value"])
    assert len(want) > 15


# ---------------------------------------------------------------- the same on a folder of odd rows

def test_jobs_equal_plain_versions_on_odd_tables(spark, odd_dir):
    seen, master = collected(jobs.fhir_encounters(spark, odd_dir)), collected(jobs._patient_master(spark, odd_dir))
    current = [r for r in collected(jobs.observation_feed_current(spark, odd_dir)) if r["status"] != "entered-in-error"]
    for job, want in ((jobs.visit_blood_pressure, plain_visit_pressure(current, seen)), (jobs.hospital_readmissions, plain_readmissions(seen)),
                      (jobs.duplicate_patients, plain_persons(master)),
                      (jobs.hypertension_after_diabetes, plain_survival(master, collected(jobs.fhir_conditions(spark, odd_dir))))):
        got = job(spark, odd_dir)
        assert_same_rows(got.collect(), want, got.columns)
        assert want
    metrics = {"39156-5": "bmi", "8480-6": "systolic_bp", "8462-4": "diastolic_bp", "4548-4": "hba1c"}
    readings = [{**r, "metric": metrics[r["obs_code"]]} for r in current if r["obs_code"] in metrics]
    got = jobs.regional_metric_trends(spark, odd_dir)
    want = plain_trends(readings, collected(jobs._patients_by_export(spark, odd_dir)))
    assert_same_rows([r for r in got.collect() if r["metric"] != "glucose"], want, got.columns)


def test_content_that_closes_the_list_around_it_is_no_json(spark):
    good = ['{"resourceType":"Bundle","a":[NaN]}', "[1]", "null", '"]"']
    bad = ['{"resourceType":"Bundle"}],"x":[0', '{"resourceType":"Bundle"}]],"x":[[0', '{"resourceType":"Bundle"}],[0', "1,2", "", "1 2", '{"a":1}}']
    rows = bundles.bundle_validation(files_df(spark, {landed(f"{i:02}.json"): text for i, text in enumerate(good + bad)})).orderBy("path").collect()
    assert [r["valid_json"] for r in rows] == [True] * len(good) + [False] * len(bad)
    with pytest.raises(Exception, match="not valid JSON"):
        bundles.bundle_scan(files_df(spark, {landed("x.json"): bad[0]})).collect()
    with pytest.raises(Exception, match="not valid JSON"):
        bundles.entries(files_df(spark, {landed("x.json"): bad[0]})).collect()
