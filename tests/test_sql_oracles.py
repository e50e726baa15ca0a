"""The DataFrame jobs equal their DuckDB statements on a real table folder."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import assert_same_rows
from cohortflow.operators import feed, reports
from cohortflow.operators.feed_sql import METRIC_TRENDS_MONTHLY_SQL
from cohortflow.operators.reports_sql import COHORT_SQL, REPORT_SQL
from cohortflow.plans import ingest
from cohortflow.sources import tables
from cohortflow.vocabulary import REPORT_DATE


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def written_dataset(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ds"))
    ingest.build_patient_dataset(spark, tables.bundle_files(spark, folder), out, REPORT_DATE)
    return out + "/patient_dataset"


def _duck(sql: str, views: dict[str, str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()], cols


ORDERED = {"diabetes_by_age_band", "risk_distribution", "high_risk_cities", "high_risk_states", "gender_counts",
           "risk_category_shares", "prevalence_by_age_group", "top_cities", "dataset_preview"}


def _report_job(name):
    from cohortflow.operators import scoring
    from cohortflow.operators import profiles
    special = {"risk_points": scoring.risk_points, "age_band": reports.age_band_rows,
               "age_band_right_closed": reports.age_group_rows, "age_histogram": profiles.age_histogram,
               "age_histogram_by_gender": profiles.age_histogram_by_gender}
    return special.get(name) or getattr(reports, name)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_reports_equal_sql(spark, written_dataset, name):
    want, cols = _duck(REPORT_SQL[name], {"patient_dataset": written_dataset + "/*.parquet"})
    got = _report_job(name)(spark.read.parquet(written_dataset))
    assert got.columns == cols
    rows = got.collect()
    assert_same_rows(rows, want, cols)
    if name in ORDERED:
        assert [tuple(r[c] for c in cols[:2]) for r in rows] == [tuple(w[c] for c in cols[:2]) for w in want]


@pytest.mark.parametrize("name", sorted(COHORT_SQL))
def test_cohort_panels_equal_sql(spark, folder, written_dataset, name):
    from cohortflow.operators import cohorts
    views = {"patient_dataset": written_dataset + "/*.parquet",
             "cohort_definitions": os.path.join(folder, "cohort_definitions.parquet")}
    want, cols = _duck(COHORT_SQL[name], views)
    ds = spark.read.parquet(written_dataset)
    defs = tables.cohort_definitions(spark, folder)
    members = cohorts.cohort_members(ds, defs)
    job = {"cohort_filter": lambda: cohorts.cohort_filter(ds, defs),
           "cohort_kpis": lambda: cohorts.cohort_kpis(members, defs),
           "cohort_risk_shares": lambda: cohorts.cohort_risk_shares(members, defs),
           "cohort_top_cities": lambda: cohorts.cohort_top_cities(members),
           "bmi_systolic_points": lambda: cohorts.bmi_systolic_points(members),
           "cohort_age_histograms": lambda: cohorts.cohort_age_histograms(members),
           "dashboard_panels": lambda: cohorts.dashboard_panels(
               ds, defs, defs.agg({"cohort_id": "min"}).first()[0])}[name]
    got = job()
    assert got.columns == cols
    assert_same_rows(got.collect(), want, cols)


def test_metric_trends_equal_sql(spark, folder):
    want, cols = _duck(METRIC_TRENDS_MONTHLY_SQL, {"observation_messages": os.path.join(folder, "observation_messages.parquet")})
    readings = feed.feed_readings(tables.observation_messages(spark, folder))
    got = feed.metric_trends_monthly(feed.current_readings(readings))
    assert got.columns == cols
    assert_same_rows(got.collect(), want, cols)


def test_feed_quality_equals_sql(spark, folder):
    from cohortflow.operators.feed_sql import FEED_QUALITY_BY_SENDER_SQL
    want, cols = _duck(FEED_QUALITY_BY_SENDER_SQL, {"observation_messages": os.path.join(folder, "observation_messages.parquet")})
    got = feed.feed_quality_by_sender(tables.observation_messages(spark, folder))
    assert got.columns == cols
    assert_same_rows(got.collect(), want, cols)


def test_dataset_equals_sql(spark, folder, written_dataset):
    from cohortflow.operators.dataset_sql import PATIENT_DATASET_SQL
    from cohortflow import schemas as S
    want, cols = _duck(PATIENT_DATASET_SQL, {"bundle_files": os.path.join(folder, "bundle_files.parquet")})
    assert cols == S.column_names(S.PATIENT_DATASET)
    assert_same_rows(spark.read.parquet(written_dataset).collect(), want, cols)


BUILD_JOBS = ["fhir_patients", "patient_age", "chronic_flags", "latest_observations", "latest_observations_pivot",
              "patients_with_flags", "patients_with_metrics", "resource_counts", "bundle_ingest", "orphan_resources",
              "metric_unit_audit", "flags_by_vocabulary", "latest_by_metric_vocabulary", "pseudonymized_export",
              "bundle_validation", "patient_dataset_with_feed"]


@pytest.mark.parametrize("name", BUILD_JOBS)
def test_build_jobs_equal_sql(spark, folder, name):
    from cohortflow.operators import dataset_sql
    from cohortflow.plans import jobs
    views = {t: os.path.join(folder, f"{t}.parquet")
             for t in ("bundle_files", "flag_keywords", "metric_codes", "observation_messages")}
    want, cols = _duck(getattr(dataset_sql, name.upper() + "_SQL"), views)
    got = getattr(jobs, name)(spark, folder)
    assert got.columns == cols
    assert_same_rows(got.collect(), want, cols)
