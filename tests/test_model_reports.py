"""Reports, cohorts and feed figures against plain-Python computations on real table folders."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import bruteforce as M
from helpers import assert_same_rows
from cohortflow import schemas as S
from cohortflow.operators import cohorts, feed, profiles, reports
from cohortflow.plans import ingest, jobs
from cohortflow.sources import tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model_tables(folder):
    return M.flat_tables(M.read_rows(os.path.join(folder, "bundle_files.parquet")))


@pytest.fixture(scope="module")
def model_rows(model_tables):
    return M.patient_dataset(model_tables)


@pytest.fixture(scope="module")
def ds(spark, folder):
    return jobs.dataset(spark, folder)


def pct(k, n):
    """100k/n rounded half up to one decimal, exactly."""
    return None if n == 0 else math.floor(Fraction(1000 * k, n) + Fraction(1, 2)) / 10


def test_small_reports(ds, model_rows):
    n = len(model_rows)
    genders = Counter(r["gender"] for r in model_rows)
    want = [dict(gender=g, nb_patients=c, cohort_size=n) for g, c in genders.items() if g is not None]
    got = reports.gender_counts(ds).collect()
    assert_same_rows(got, want, ["gender", "nb_patients", "cohort_size"])
    assert [r["nb_patients"] for r in got] == sorted((r["nb_patients"] for r in got), reverse=True)

    scores = Counter(r["risk_score"] for r in model_rows)
    assert_same_rows(reports.risk_score_distribution(ds).collect(),
                     [dict(risk_score=s, nb_patients=c, part_pct=pct(c, n)) for s, c in scores.items()],
                     ["risk_score", "nb_patients", "part_pct"])

    ages = [r["age"] for r in model_rows if r["age"] is not None]
    dom = reports.filter_domains(ds).first()
    assert dom["genders"] == sorted(g for g in genders if g is not None)
    assert (dom["age_min"], dom["age_max"]) == (min(ages), max(ages))

    both = [r for r in model_rows if r["diabetes"] and r["hypertension"]]
    high = sum(r["risk_category"] == "élevé" for r in model_rows)
    ex = reports.executive_summary(ds).first()
    assert (ex["nb_patients"], ex["comorbidity_pct"], ex["high_risk_pct"]) == (n, pct(len(both), n), pct(high, n))
    mean_score = sum(r["risk_score"] for r in model_rows) / n
    assert ex["mean_risk_score"] == math.floor(mean_score * 10 + 0.5 + 1e-9) / 10

    sub = {r["metric"]: r for r in reports.subgroup_vs_population(ds).collect()}
    for m in ("age", "bmi", "systolic_bp", "hba1c"):
        allv = [r[m] for r in model_rows if r[m] is not None]
        subv = [r[m] for r in both if r[m] is not None]
        assert sub[m]["population_mean"] == pytest.approx(sum(allv) / len(allv) if allv else None)
        if subv:
            assert sub[m]["subgroup_mean"] == pytest.approx(sum(subv) / len(subv))


def test_reports_by_group(ds, model_rows):
    """Counts, percents and rounded means of the reports by age band, gender, risk class and city."""
    def grouped(*keys):
        groups = defaultdict(list)
        for r in model_rows:
            groups[tuple(k(r) for k in keys)].append(r)
        return groups.items()

    def mean(rows, column, digits=1):
        values = [Fraction(str(r[column])) for r in rows if r[column] is not None]
        return math.floor(sum(values) / len(values) * 10**digits + Fraction(1, 2)) / 10**digits if values else None

    def band(r):
        age = r["age"]
        return next((label for limit, label in ((30, "18-29"), (45, "30-44"), (60, "45-59"), (75, "60-74")) if age is not None and age < limit), "75+")

    def share(rows, *flags):
        return pct(sum(all(r[f] for f in flags) for r in rows), len(rows))

    def prevalence(rows):
        return share(rows, "diabetes"), share(rows, "hypertension"), share(rows, "diabetes", "hypertension")

    gender, risk, city = (lambda r, c=c: r[c] for c in ("gender", "risk_category", "city"))
    n = len(model_rows)
    high = [(c, len(rows), sum(r["risk_category"] == "élevé" for r in rows)) for (c,), rows in grouped(city) if len(rows) >= 10]
    want = {
        reports.diabetes_by_age_band: [(b, len(rows), sum(r["diabetes"] for r in rows), share(rows, "diabetes")) for (b,), rows in grouped(band)],
        reports.prevalence_by_gender: [(g, len(rows), *prevalence(rows)) for (g,), rows in grouped(gender)],
        reports.prevalence_by_age_band_and_gender: [(b, g, len(rows), *prevalence(rows)) for (b, g), rows in grouped(band, gender)],
        reports.risk_distribution: [(c, len(rows), pct(len(rows), n), mean(rows, "age"), mean(rows, "bmi")) for (c,), rows in grouped(risk)],
        reports.high_risk_cities: sorted(((c, k, m, pct(m, k)) for c, k, m in high), key=lambda t: (-t[3], t[0] is None, t[0] or ""))[:15],
        reports.clinical_means_by_risk: [(c, mean(rows, "systolic_bp"), mean(rows, "hba1c", 2), mean(rows, "glucose")) for (c,), rows in grouped(risk)],
    }
    for report, rows in want.items():
        assert Counter(tuple(r) for r in report(ds).collect()) == Counter(rows), report.__name__


def test_city_gap_and_states(ds, model_rows):
    by_city = defaultdict(list)
    for r in model_rows:
        by_city[r["city"]].append(r["risk_category"] == "élevé")
    n = len(model_rows)
    overall = 100 * sum(sum(v) for v in by_city.values()) / n
    want = [dict(city=c, nb_patients=len(v), rate_pct=100 * sum(v) / len(v), overall_pct=overall,
                 gap_points=100 * sum(v) / len(v) - overall) for c, v in by_city.items() if len(v) >= 10]
    assert_same_rows(reports.city_risk_gap(ds).collect(), want, ["city", "nb_patients", "rate_pct", "overall_pct", "gap_points"])
    by_state = defaultdict(list)
    for r in model_rows:
        by_state[r["state"]].append(r["risk_category"] == "élevé")
    ranked = sorted(((pct(sum(v), len(v)), s, len(v), sum(v)) for s, v in by_state.items() if len(v) >= 10),
                    key=lambda t: (-t[0], t[1] is None, t[1] or ""))[:15]
    got = [(r["taux_risque_eleve_pct"], r["state"], r["nb_patients"], r["nb_risque_eleve"])
           for r in reports.high_risk_states(ds).collect()]
    assert got == ranked


def test_histogram_laws(ds):
    overall = {r["bin"]: r["nb_patients"] for r in profiles.age_histogram(ds).collect()}
    split = Counter()
    for r in profiles.age_histogram_by_gender(ds).collect():
        split[r["bin"]] += r["nb_patients"]
    assert {b: c for b, c in overall.items() if c} == dict(split)
    assert sum(overall.values()) == ds.filter("age is not null").count()


def test_cohort_panels(spark, folder, ds, model_rows):
    defs = tables.cohort_definitions(spark, folder)
    members = cohorts.cohort_members(ds, defs)
    ages = [r["age"] for r in model_rows if r["age"] is not None]
    lo_all, hi_all = min(ages), max(ages)
    want_hist, want_cities = Counter(), {}
    for c in defs.collect():
        lo = c["age_min"] if c["age_min"] is not None else lo_all
        hi = c["age_max"] if c["age_max"] is not None else hi_all
        kept = [r for r in model_rows if r["age"] is not None and lo <= r["age"] <= hi
                and (not c["genders"] or r["gender"] in c["genders"])
                and (not c["only_diabetes"] or r["diabetes"]) and (not c["only_hypertension"] or r["hypertension"])]
        if kept:
            a, b = float(min(r["age"] for r in kept)), float(max(r["age"] for r in kept))
            if a == b:
                a, b = a - 0.5, b + 0.5
            w = (b - a) / 20
            for r in kept:
                k = next(k for k in range(1, 21) if r["age"] < a + k * w or k == 20)
                want_hist[(c["cohort_id"], k, r["gender"])] += 1
        cities = Counter(r["city"] for r in kept if r["city"] is not None)
        want_cities[c["cohort_id"]] = sorted(cities.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_hist = {(r["cohort_id"], r["bin"], r["gender"]): r["nb_patients"]
                for r in cohorts.cohort_age_histograms(members).collect()}
    assert got_hist == dict(want_hist)
    got_cities = defaultdict(list)
    for r in cohorts.cohort_top_cities(members).orderBy("cohort_id", "rank").collect():
        got_cities[r["cohort_id"]].append((r["city"], r["nb_patients"]))
    assert {k: v for k, v in want_cities.items() if v} == dict(got_cities)

    first = min(c["cohort_id"] for c in defs.collect())
    panels = {(r["panel"], r["item"]): r["value"] for r in cohorts.dashboard_panels(ds, defs, first).collect()}
    kpi = [r for r in cohorts.cohort_kpis(members, defs).collect() if r["cohort_id"] == first][0]
    assert panels[("kpi", "nb_patients")] == kpi["nb_patients"]
    assert sum(v for (p, _), v in panels.items() if p == "age") == kpi["nb_patients"]


def test_pseudonymized_ids(spark, folder, ds):
    out = jobs.pseudonymized_export(spark, folder)
    assert "patient_id" not in out.columns and "full_name" not in out.columns
    want = Counter(hashlib.sha256(("cohort-export-v1" + r["patient_id"]).encode()).hexdigest()
                   for r in ds.select("patient_id").collect() if r["patient_id"] is not None)
    got = Counter(r["pseudo_id"] for r in out.collect() if r["pseudo_id"] is not None)
    assert got == want


def test_feed_sketches_within_tolerance(spark, folder):
    msgs = M.read_rows(os.path.join(folder, "observation_messages.parquet"))
    rows = M.feed_rows(msgs)
    groups = defaultdict(set)
    counts = Counter()
    for r in rows:
        key = (r["sender"], r["received_at"].date().replace(day=1))
        groups[key].add(r["patient_id"])
        counts[key] += 1
    readings = feed.feed_readings(tables.observation_messages(spark, folder))
    for r in feed.feed_distinct_patients_approx(readings).collect():
        key = (r["sender"], r["month"])
        assert r["nb_messages"] == counts[key]
        assert abs(r["approx_patients"] - len(groups[key])) <= 0.05 * len(groups[key]) + 0.5
    current = [r for r in M.feed_current(rows) if r["status"] != "entered-in-error"]
    values = defaultdict(list)
    for r in M.metric_readings(current):
        if r["value"] is not None:
            values[r["metric"]].append(r["value"])
    for r in feed.metric_quartiles_approx(feed.current_readings(readings)).collect():
        v = sorted(values[r["metric"]])
        assert r["n"] == len(v)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_dataset_with_feed_matches_model(spark, folder, model_tables):
    rows = M.feed_rows(M.read_rows(os.path.join(folder, "observation_messages.parquet")))
    current = [r for r in M.feed_current(rows) if r["status"] != "entered-in-error"]
    best = {}

    def rank(r):
        t = r["effective_date"]
        return (t is None, t or M.dt.datetime.min, r["from_feed"], r.get("message_id") or 0,
                r.get("source_file") or "", r.get("entry_index") or 0)

    cands = [dict(r, from_feed=False) for r in M.metric_readings(model_tables["observations"])]
    cands += [dict(r, from_feed=True) for r in M.metric_readings(current)]
    seen = set()
    for r in cands:
        key = (r["patient_id"], r["metric"])
        seen.add(key)
        if r["value"] is not None and (key not in best or rank(r) > rank(best[key])):
            best[key] = r
    values = {k: (best[k]["value"] if k in best else None) for k in seen}
    want = M.patient_dataset(model_tables, values)
    got = jobs.patient_dataset_with_feed(spark, folder).collect()
    assert_same_rows(got, want, S.column_names(S.PATIENT_DATASET))


def test_ingest_counts_law(spark, folder, tmp_path):
    counts = ingest.ingest_bundles(spark, tables.bundle_files(spark, folder), str(tmp_path / "s"))
    totals = counts.groupBy().sum("n_patients", "n_conditions", "n_observations", "n_encounters").first()
    rc = {r["resource_table"]: r["n_rows"] for r in ingest.resource_counts(spark, str(tmp_path / "s")).collect()}
    assert list(totals) == [rc["patients"], rc["conditions"], rc["observations"], rc["encounters"]]


def test_vocabulary_jobs(spark, folder, model_tables):
    codes = {r["obs_code"]: r["metric"] for r in tables.metric_codes(spark, folder).collect() if r["obs_code"] is not None}
    want = [dict(patient_id=p, metric=m, value=v) for (p, m), v in
            M.latest(M.metric_readings(model_tables["observations"], codes)).items()]
    assert_same_rows(jobs.latest_by_metric_vocabulary(spark, folder).collect(), want, ["patient_id", "metric", "value"])
    words = {}
    for r in tables.flag_keywords(spark, folder).collect():
        if r["flag"] is not None:
            words.setdefault(r["flag"], set()).update({r["keyword"]} - {None})
    flags = {}
    for c in model_tables["conditions"]:
        label = c["condition_label"].lower() if c["condition_label"] is not None else None
        for flag, kws in words.items():
            hit = label is not None and any(k.lower() in label for k in kws)
            flags[(c["patient_id"], flag)] = flags.get((c["patient_id"], flag), False) or hit
    assert_same_rows(jobs.flags_by_vocabulary(spark, folder).collect(),
                     [dict(patient_id=p, flag=f, flagged=v) for (p, f), v in flags.items()],
                     ["patient_id", "flag", "flagged"])


def test_clinical_summary_matches_python(ds, model_rows):
    import statistics
    got = {r["column_name"]: r for r in profiles.clinical_summary(ds).collect()}
    assert set(got) == {"bmi", "systolic_bp", "diastolic_bp", "hba1c", "glucose"}
    for column, row in got.items():
        xs = sorted(r[column] for r in model_rows if r[column] is not None)
        assert row["count"] == len(xs)
        if not xs:
            continue
        assert (row["min"], row["max"]) == (xs[0], xs[-1])
        assert row["mean"] == pytest.approx(statistics.fmean(xs))
        if len(xs) > 1:
            assert row["std"] == pytest.approx(statistics.stdev(xs))
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            h = (len(xs) - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            assert q == pytest.approx(xs[lo] + (h - lo) * (xs[hi] - xs[lo]))


def test_feed_quality_matches_python(spark, folder):
    msgs = M.read_rows(os.path.join(folder, "observation_messages.parquet"))
    first = {}
    rows = Counter()
    for m in msgs:
        rows[m["sender"]] += 1
        first.setdefault(m["message_id"], m)
    want = defaultdict(lambda: Counter())
    for m in first.values():
        w = want[m["sender"]]
        r = m["resource"]
        if r is None:
            w["n_without_resource"] += 1
            continue
        w["n_corrections"] += r["status"] == "amended"
        w["n_entered_in_error"] += r["status"] == "entered-in-error"
        t = M.parse_instant(r["effectiveDateTime"])
        w["n_undated"] += t is None
        received = m["received_at"].astimezone(M.dt.timezone.utc).replace(tzinfo=None)
        w["n_late"] += t is not None and (received.replace(microsecond=0) - t.replace(microsecond=0)).total_seconds() > 5 * 86400
    got = {r["sender"]: r for r in feed.feed_quality_by_sender(tables.observation_messages(spark, folder)).collect()}
    assert set(got) == set(rows)
    for sender, row in got.items():
        w = want[sender]
        distinct = sum(1 for m in first.values() if m["sender"] == sender)
        assert (row["n_messages"], row["n_replays"]) == (rows[sender], rows[sender] - distinct)
        for name in ("n_without_resource", "n_corrections", "n_entered_in_error", "n_undated", "n_late"):
            assert row[name] == w[name], (sender, name)


def test_approximate_profile_option(ds, model_rows):
    got = {r["column_name"]: r for r in profiles.clinical_summary(ds, approx=True).collect()}
    for column, row in got.items():
        xs = sorted(r[column] for r in model_rows if r[column] is not None)
        assert row["count"] == len(xs)
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            if not xs:
                assert q is None
                continue
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - p * len(xs)) for k in ranks) <= 0.01 * len(xs) + 1
