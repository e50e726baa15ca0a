"""Reports, profiles, cohorts and the CSV export on small invented datasets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow.functions.numbers import mean_half_up, pct_half_up
from cohortflow.operators import cohorts, profiles, reports
from cohortflow.sources import csv_store


def dataset(spark, rows):
    """Dataset rows from partial dicts; unspecified columns are NULL (flags false)."""
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in S.PATIENT_DATASET.fields}
        base.update(patient_id=f"p{i}", full_name="", diabetes=False, hypertension=False, risk_score=0,
                    risk_category="faible", deceased=False)
        base.update(r)
        full.append(tuple(base[f.name] for f in S.PATIENT_DATASET.fields))
    return spark.createDataFrame(full, S.PATIENT_DATASET)


def test_exact_half_up_percent(spark):
    df = spark.createDataFrame([(17, 80), (1, 8), (1, 3), (2, 3), (0, 0)], "k bigint, n bigint")
    assert [r[0] for r in df.select(pct_half_up(F.col("k"), F.col("n"))).collect()] == [21.3, 12.5, 33.3, 66.7, None]


def test_mean_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(2.675,), (2.675,), (None,)], "v double")
    assert df.agg(mean_half_up(F.col("v"), 2)).first()[0] == 2.68


def test_two_age_bandings(spark):
    ds = dataset(spark, [{"age": a} for a in (18, 30, 75, 121, None)])
    left = [r["tranche_age"] for r in reports.age_band_rows(ds).orderBy("patient_id").collect()]
    right = [r["age_group"] for r in reports.age_group_rows(ds).orderBy("patient_id").collect()]
    assert left == ["18-29", "30-44", "75+", "75+", "75+"]
    assert right == [None, "18-29", "60-74", None, None]


def test_prevalence_by_age_group_lists_all_groups(spark):
    ds = dataset(spark, [{"age": 20, "diabetes": True}, {"age": 25}, {"age": 10}])
    got = {r["age_group"]: (r["nb_patients"], r["nb_diabetiques"], r["prevalence_pct"])
           for r in reports.prevalence_by_age_group(ds).collect()}
    assert got["18-29"] == (2, 1, 50.0) and got["75+"] == (0, 0, None) and len(got) == 5


def test_high_risk_cities_threshold_and_ties(spark):
    rows = [{"city": "Small"}] * 9
    for i in range(16):
        city = f"City{i:02d}"
        rows += [{"city": city, "risk_category": "élevé"}] + [{"city": city}] * 9
    rows += [{"city": None, "risk_category": "élevé"}] + [{"city": None}] * 9
    got = reports.high_risk_cities(dataset(spark, rows)).collect()
    assert len(got) == 15 and all(r["taux_risque_eleve_pct"] == 10.0 for r in got)
    assert [r["city"] for r in got] == [f"City{i:02d}" for i in range(15)]


def test_risk_shares_include_empty_classes(spark):
    got = {r["risk_category"]: (r["nb_patients"], r["part_pct"])
           for r in reports.risk_category_shares(dataset(spark, [{}, {}, {"risk_category": "élevé"}])).collect()}
    assert got == {"faible": (2, 66.7), "modéré": (0, 0.0), "élevé": (1, 33.3)}


def test_quartiles_are_interpolated(spark):
    ds = dataset(spark, [{"bmi": v} for v in (1.0, 2.0, 3.0, 4.0)])
    row = [r for r in profiles.clinical_summary(ds).collect() if r["column_name"] == "bmi"][0]
    assert (row["count"], row["q25"], row["q50"], row["q75"], row["min"], row["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    glucose = [r for r in profiles.clinical_summary(ds).collect() if r["column_name"] == "glucose"][0]
    assert glucose["count"] == 0 and glucose["mean"] is None and glucose["std"] is None


def test_histogram_edges(spark):
    constant = profiles.age_histogram(dataset(spark, [{"age": 40}, {"age": 40}, {"age": None}])).collect()
    assert len(constant) == 20 and sum(r["nb_patients"] for r in constant) == 2
    assert [r["nb_patients"] for r in constant if r["nb_patients"]] == [2]
    assert constant[0]["bin_start"] == 39.5 and constant[-1]["bin_end"] == 40.5
    spread = profiles.age_histogram(dataset(spark, [{"age": a} for a in (0, 5, 100)])).collect()
    assert {r["bin"]: r["nb_patients"] for r in spread if r["nb_patients"]} == {1: 1, 2: 1, 20: 1}
    assert profiles.age_histogram(dataset(spark, [{"age": None}])).count() == 0


def test_high_risk_profile_top_ties_to_smallest(spark):
    rows = [{"risk_category": "élevé", "gender": g, "city": c, "age": 70}
            for g, c in (("male", "B"), ("female", "A"), ("male", "A"), ("female", "B"))]
    got = {r["column_name"]: r for r in profiles.high_risk_profile(reports.high_risk_cohort(dataset(spark, rows))).collect()}
    assert (got["gender"]["count"], got["gender"]["unique"], got["gender"]["top"], got["gender"]["freq"]) == (4, 2, "female", 2)
    assert got["city"]["top"] == "A" and got["age"]["mean"] == 70.0 and got["age"]["top"] is None


COHORTS = ("cohort_id bigint, label string, genders array<string>, age_min bigint, age_max bigint, "
           "only_diabetes boolean, only_hypertension boolean, created_at timestamp")


def test_cohort_filter_rules(spark):
    ds = dataset(spark, [
        {"gender": "female", "age": 50, "diabetes": True}, {"gender": "male", "age": 60},
        {"gender": None, "age": 40}, {"gender": "female", "age": None}, {"gender": "Female", "age": 45},
    ])
    now = dt.datetime(2025, 1, 1)
    defs = spark.createDataFrame([
        (1, "all", None, None, None, False, False, now), (2, "empty list", [], None, None, False, False, now),
        (3, "women", ["female"], None, None, False, False, now), (4, "inverted", None, 70, 40, False, False, now),
        (5, "diabetic 45-55", None, 45, 55, True, False, now), (6, "nobody", None, 130, 140, False, False, now),
    ], COHORTS)
    members = cohorts.cohort_filter(ds, defs).collect()
    by = {}
    for m in members:
        by.setdefault(m["cohort_id"], set()).add(m["patient_id"])
    assert by[1] == {"p0", "p1", "p2", "p4"} and by[2] == by[1]
    assert by[3] == {"p0"} and by[5] == {"p0"} and 4 not in by and 6 not in by
    kpis = {r["cohort_id"]: r for r in cohorts.cohort_kpis(cohorts.cohort_members(ds, defs), defs).collect()}
    assert (kpis[6]["nb_patients"], kpis[6]["prevalence_diabete_pct"], kpis[6]["score_moyen"]) == (0, None, None)
    assert kpis[1]["prevalence_diabete_pct"] == 25.0
    shares = cohorts.cohort_risk_shares(cohorts.cohort_members(ds, defs), defs).collect()
    assert len(shares) == 18


def test_top_cities_ranks(spark):
    rows = [{"city": "B"}] * 3 + [{"city": "A"}] * 3 + [{"city": " C"}] * 2 + [{"city": None}] * 5
    got = [(r["rank"], r["city"], r["nb_patients"]) for r in reports.top_cities(dataset(spark, rows)).collect()]
    assert got == [(1, "A", 3), (2, "B", 3), (3, " C", 2)]


@pytest.mark.parametrize("city", [" Antsirabe ", "Mahajanga"])
def test_csv_round_trip(spark, tmp_out, city):
    ds = dataset(spark, [
        {"city": city, "full_name": "", "birth_date": dt.date(1980, 2, 29), "deceased": True, "bmi": 27.5,
         "risk_category": "modéré", "age": 44},
        {"city": None, "full_name": 'Quote "Name", Jr', "risk_category": "élevé"},
    ])
    csv_store.write_dataset_csv(ds, tmp_out + "/csv")
    back = csv_store.read_dataset_csv(spark, tmp_out + "/csv")
    cols = S.column_names(S.PATIENT_DATASET)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ds.select(*cols).collect()))


def test_csv_load_nulls_unknown_risk_labels(spark, tmp_out):
    header = ",".join(S.column_names(S.PATIENT_DATASET))
    line = "p1,Made Up,female,1990-01-01,Town,State,True,36,False,True,,,,,,4,moyen"
    path = tmp_out + "/legacy.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + line + "\n")
    row = csv_store.read_dataset_csv(spark, path).first()
    assert row["deceased"] is True and row["bmi"] is None and row["risk_category"] is None


def test_ad_hoc_cohort_filter(spark):
    ds = dataset(spark, [{"gender": "female", "age": 50, "diabetes": True}, {"gender": "male", "age": 60},
                         {"gender": None, "age": 40}, {"gender": "female", "age": None}])
    everyone = cohorts.select_cohort(ds)
    assert sorted(r["patient_id"] for r in everyone.collect()) == ["p0", "p1", "p2"]
    women = cohorts.select_cohort(ds, genders=["female"], age_min=45, age_max=55, only_diabetes=True)
    assert [r["patient_id"] for r in women.collect()] == ["p0"]
    empty = cohorts.cohort_summary(cohorts.select_cohort(ds, age_min=200)).first()
    assert (empty["nb_patients"], empty["prevalence_diabete_pct"], empty["score_moyen"]) == (0, None, None)


def test_single_file_export(spark, tmp_out):
    import glob
    ds = dataset(spark, [{"city": "A"}, {"city": "B"}, {"city": None}]).repartition(3)
    csv_store.write_dataset_csv(ds, tmp_out + "/one", single_file=True)
    assert len(glob.glob(tmp_out + "/one/part-*.csv")) == 1
    assert csv_store.read_dataset_csv(spark, tmp_out + "/one").count() == 3
