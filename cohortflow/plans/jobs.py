"""Runnable jobs, one per report or table, each taking (spark, tables_dir).

`tables_dir` holds the input tables as `<name>.parquet`. Jobs that write
(staged resource tables, the dataset table, exports, quarantines) write into
fresh folders under the shared working root (see `cohortflow.session`).

Decoding the landed JSON is the costly step, so within one Spark application
the accepted bundles of a given input folder are decoded and staged once, and
the patient dataset is written once; later reports read those tables. The
flagship `patient_dataset` job always runs the whole build, and later reports
read its tables. When files were added, changed or removed since, the next
report builds again.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow import session
from cohortflow import vocabulary as V
from cohortflow.operators import cohorts as C
from cohortflow.operators import (activity, comorbidity, factors, features, feed, flatten, follow_up, matching, profiles, publication, regions, reports,
                                  screening, survival, visits)
from cohortflow.operators.anonymity import anonymized
from cohortflow.operators.linkage import duplicate_patients as _duplicate_patients
from cohortflow.operators.master import master_candidates, merge_master
from cohortflow.operators.scoring import risk_points as _risk_points
from cohortflow.plans import ingest
from cohortflow.plans.adhoc import query_patients
from cohortflow.sources import bundles, csv_store, tables
from cohortflow.streaming import feed_stream

_LOCK = threading.Lock()
_KEY_LOCKS: dict[tuple, threading.Lock] = {}
_STAGED: dict[tuple, str] = {}
_DATASETS: dict[tuple, str] = {}
_FEED_STORED: dict[str, int] = {}


def _key(spark: SparkSession, tables_dir: str) -> tuple:
    """The application, the input folder, and what its bundle files are now: names, sizes and times."""
    files = tables.table_files(spark, tables_dir, "bundle_files")
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return spark.sparkContext.applicationId, tables_dir.rstrip("/"), *state


def _once(made: dict[tuple, str], key: tuple, build: Callable[[], str]) -> str:
    """The folder for `key`, built on first use; other keys are not held up meanwhile."""
    with _LOCK:
        lock = _KEY_LOCKS.setdefault((id(made), *key), threading.Lock())
    with lock:
        if key not in made:
            made[key] = build()
        return made[key]


def staged_resources(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the staged resource tables for this input, decoding the bundles when they are new or changed."""
    session.use_utc(spark)

    def build() -> str:
        out = session.fresh_dir(spark, "staged_resources")
        ingest.write_resource_tables(tables.bundle_files(spark, tables_dir), out, V.REPORT_DATE)
        return out

    return _once(_STAGED, _key(spark, tables_dir), build)


def _resource(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return ingest.read_resource_table(spark, staged_resources(spark, tables_dir), table)


def dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient dataset table for this input folder, built and written on first use."""
    session.use_utc(spark)

    def build() -> str:
        out = session.fresh_dir(spark, "patient_dataset")
        ingest.dataset_from_staged(spark, staged_resources(spark, tables_dir)).write.parquet(out)
        return out

    return spark.read.schema(S.PATIENT_DATASET).parquet(_once(_DATASETS, _key(spark, tables_dir), build))


# ---------------------------------------------------------------- ingestion

def bundle_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return bundles.bundle_scan(tables.bundle_files(spark, tables_dir))


def bundle_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every landed file; quarantine the ones not ingested and count files per status."""
    session.use_utc(spark)
    out = session.fresh_dir(spark, "bundle_validation")
    checked = bundles.bundle_validation(tables.bundle_files(spark, tables_dir))
    checked.write.parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    flagged = result.filter(F.col("status") != F.lit("accepted")).select("path", "status", "reason")
    files = tables.bundle_files(spark, tables_dir).select("path", "modified_at", "content")
    quarantined = files.join(flagged, "path")
    quarantined.write.parquet(f"{out}/quarantine")
    result.groupBy("status").agg(F.count(F.lit(1)).alias("n_files")).write.parquet(f"{out}/status_counts")
    return result


def resources_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return bundles.resources_by_type(tables.bundle_files(spark, tables_dir))


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return bundles.entries(tables.bundle_files(spark, tables_dir))


def fhir_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.fhir_patients(_entries(spark, tables_dir), V.REPORT_DATE)


def fhir_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.fhir_conditions(_entries(spark, tables_dir))


def fhir_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.fhir_observations(_entries(spark, tables_dir))


def fhir_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.fhir_encounters(_entries(spark, tables_dir))


def bundle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ingestion: write the four resource tables into a fresh folder, return per-file counts."""
    session.use_utc(spark)
    out = session.fresh_dir(spark, "bundle_ingest")
    counts = ingest.ingest_bundles(spark, tables.bundle_files(spark, tables_dir), f"{out}/staged", V.REPORT_DATE)
    ingest.write_declared_tables(spark, f"{out}/staged", out)
    return counts


def resource_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.resource_counts(spark, staged_resources(spark, tables_dir))


# ---------------------------------------------------------------- features

def patient_age(spark: SparkSession, tables_dir: str, as_of: dt.date = V.REPORT_DATE) -> DataFrame:
    patients = _resource(spark, tables_dir, "patients")
    return patients.select("source_file", "entry_index", "patient_id", "birth_date",
                           flatten.age_at(F.col("birth_date"), as_of).alias("age"))


def metric_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.metric_observations(_resource(spark, tables_dir, "observations"))


def chronic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.chronic_flags(_resource(spark, tables_dir, "conditions"))


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.latest_observations(metric_observations(spark, tables_dir))


def latest_observations_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.latest_observations_pivot(metric_observations(spark, tables_dir))


def patients_with_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients = _resource(spark, tables_dir, "patients").select("source_file", "entry_index", "patient_id")
    return features.patients_with_flags(patients, chronic_flags(spark, tables_dir))


def patients_with_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients = _resource(spark, tables_dir, "patients").select("source_file", "entry_index", "patient_id")
    return features.patients_with_metrics(patients, latest_observations_pivot(spark, tables_dir))


def flags_by_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.flags_by_vocabulary(_resource(spark, tables_dir, "conditions"), tables.flag_keywords(spark, tables_dir))


def latest_by_metric_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = features.metric_observations_by_table(_resource(spark, tables_dir, "observations"), tables.metric_codes(spark, tables_dir))
    return features.latest_observations(readings)


def metric_unit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-metric readings per (metric, unit as written): rows, rows with a value, value range."""
    readings = features.metric_observations(_resource(spark, tables_dir, "observations"), extra=("unit",))
    return readings.groupBy("metric", "unit").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("value").alias("n_with_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def orphan_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions, readings and encounters whose patient_id matches no Patient; quarantined, then counted.

    Rows are first counted per (table, patient_id), so a hot id (such as the
    shared '' of subject-less resources) collapses before any shuffle; only
    the per-id counts are anti-joined with the Patient ids. The orphan rows for
    the quarantine are then picked with the orphan id set.
    """
    staged = staged_resources(spark, tables_dir)
    flat = ingest.read_staged(spark, staged)
    known = flat.filter(F.col("resource_table") == F.lit("patients")).select(
        F.col("p_patient_id").alias("patient_id")).distinct()
    pid = (F.when(F.col("resource_table") == F.lit("conditions"), F.col("patient_id"))
           .when(F.col("resource_table") == F.lit("observations"), F.col("o_patient_id"))
           .when(F.col("resource_table") == F.lit("encounters"), F.col("e_patient_id")))
    others = flat.filter(F.col("resource_table").isin("conditions", "observations", "encounters")).select(
        "resource_table", pid.alias("patient_id"), "source_file", "entry_index")
    counts = others.groupBy("resource_table", "patient_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = session.fresh_dir(spark, "orphan_resources")
    counts.join(known, "patient_id", "left_anti").write.parquet(f"{out}/counts")
    orphan_counts = spark.read.parquet(f"{out}/counts").select("resource_table", "patient_id", "n_rows")
    orphan_ids = orphan_counts.select("resource_table", "patient_id")
    quarantine = others.join(orphan_ids, ["resource_table", "patient_id"], "left_semi")
    quarantine.write.parquet(f"{out}/quarantine")
    return orphan_counts


# ---------------------------------------------------------------- dataset and scoring

def patient_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship build: ingest, write the dataset table and its CSV export, return the dataset.

    The tables it writes become the staged resources and dataset that later
    reports of the same input read.
    """
    session.use_utc(spark)
    out = session.fresh_dir(spark, "patient_dataset_job")
    key = _key(spark, tables_dir)  # before the build, so that files landing meanwhile make the next report build again
    files = tables.bundle_files(spark, tables_dir)
    built = ingest.build_patient_dataset(spark, files, out, V.REPORT_DATE, csv_path=session.export_dir(spark, "patient_dataset_csv", tables_dir))
    _STAGED[key], _DATASETS[key] = f"{out}/resources", f"{out}/patient_dataset"
    return built


def risk_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _risk_points(dataset(spark, tables_dir))


def dataset_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = session.export_dir(spark, "dataset_csv", tables_dir)
    csv_store.write_dataset_csv(dataset(spark, tables_dir), out)
    return csv_store.read_dataset_csv(spark, out)


def pseudonymized_export(spark: SparkSession, tables_dir: str, salt: str = V.DEFAULT_EXPORT_SALT) -> DataFrame:
    """Dataset without names or birth dates; patient_id replaced by SHA-256(salt + patient_id).

    Pseudonymous, not anonymous: age, city and the rest remain.
    """
    ds = dataset(spark, tables_dir)
    pseudo = F.sha2(F.concat(F.lit(salt), F.col("patient_id")), 256).alias("pseudo_id")
    dropped = {"patient_id", "full_name", "birth_date"}
    export = ds.select(pseudo, *[c for c in ds.columns if c not in dropped])
    out = session.fresh_dir(spark, "pseudonymized_export")
    export.write.parquet(out)
    return spark.read.parquet(out)


def anonymized_export(spark: SparkSession, tables_dir: str, k: int = V.MIN_GROUP_PATIENTS) -> DataFrame:
    """Write the dataset without identities, leaving out groups of fewer than `k` patients."""
    out = session.fresh_dir(spark, "anonymized_export")
    anonymized(dataset(spark, tables_dir), k).write.parquet(out)
    return spark.read.parquet(out)


PATIENT_LISTING_SQL = """
SELECT patient_id, gender, age, city, state, diabetes, hypertension, bmi, systolic_bp, diastolic_bp, hba1c, glucose,
       risk_score, risk_category
FROM patients
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, statement: str = PATIENT_LISTING_SQL,
              as_of: dt.date | None = V.REPORT_DATE) -> DataFrame:
    """An analyst's SELECT over the table `patients`; without one, a listing of all patients. None as date: today."""
    return query_patients(spark, dataset(spark, tables_dir), statement, as_of)


# ---------------------------------------------------------------- reports

def _report(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(dataset(spark, tables_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


age_band = _report(reports.age_band_rows)
age_band_right_closed = _report(reports.age_group_rows)
diabetes_by_age_band = _report(reports.diabetes_by_age_band)
prevalence_by_gender = _report(reports.prevalence_by_gender)
prevalence_by_age_band_and_gender = _report(reports.prevalence_by_age_band_and_gender)
risk_distribution = _report(reports.risk_distribution)
high_risk_cities = _report(reports.high_risk_cities)
high_risk_states = _report(reports.high_risk_states)
clinical_means_by_risk = _report(reports.clinical_means_by_risk)
overall_prevalence = _report(reports.overall_prevalence)
prevalence_by_age_group = _report(reports.prevalence_by_age_group)
gender_counts = _report(reports.gender_counts)
risk_category_shares = _report(reports.risk_category_shares)
high_risk_share = _report(reports.high_risk_share)
risk_score_distribution = _report(reports.risk_score_distribution)
top_cities = _report(reports.top_cities)
dataset_preview = _report(reports.dataset_preview)
executive_summary = _report(reports.executive_summary)
subgroup_vs_population = _report(reports.subgroup_vs_population)
city_risk_gap = _report(reports.city_risk_gap)
follow_up_list = _report(reports.follow_up_list)
high_risk_cohort = _report(reports.high_risk_cohort)
filter_domains = _report(reports.filter_domains)
chronic_disease_factors = _report(factors.chronic_disease_factors)
clinical_summary = _report(profiles.clinical_summary)
age_histogram = _report(profiles.age_histogram)
age_histogram_by_gender = _report(profiles.age_histogram_by_gender)


def high_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.high_risk_profile(reports.high_risk_cohort(dataset(spark, tables_dir)))


# ---------------------------------------------------------------- cohorts

def _counted_members(spark: SparkSession, tables_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Members of every cohort as cells of equal patients, and the cohorts."""
    defs = tables.cohort_definitions(spark, tables_dir)
    return C.cohort_members(C.patient_cells(dataset(spark, tables_dir), *columns), defs), defs


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cohort_filter(dataset(spark, tables_dir), tables.cohort_definitions(spark, tables_dir))


def cohort_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, defs = _counted_members(spark, tables_dir, "risk_score")
    return C.cohort_kpis(members, defs)


def cohort_risk_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, defs = _counted_members(spark, tables_dir, "risk_category")
    return C.cohort_risk_shares(members, defs)


def cohort_age_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _counted_members(spark, tables_dir)
    return C.cohort_age_histograms(members)


def cohort_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = _counted_members(spark, tables_dir, "city")
    return C.cohort_top_cities(members)


def cohort_definition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cohort_definition_audit(dataset(spark, tables_dir), tables.cohort_definitions(spark, tables_dir))


def bmi_systolic_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.bmi_systolic_points(C.cohort_members(dataset(spark, tables_dir), tables.cohort_definitions(spark, tables_dir)))


def dashboard_panels(spark: SparkSession, tables_dir: str, cohort_id: int | None = None) -> DataFrame:
    """All panels of one saved cohort; without `cohort_id`, the cohort with the smallest id."""
    defs = tables.cohort_definitions(spark, tables_dir)
    if cohort_id is None:
        cohort_id = defs.agg(F.min("cohort_id")).first()[0]
    return C.dashboard_panels(dataset(spark, tables_dir), defs, cohort_id)


# ---------------------------------------------------------------- observation feed

def _feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return feed.feed_readings(tables.observation_messages(spark, tables_dir))


def observation_feed_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the current version of every observation resource into the table keyed by resource id.

    The table stays for the application. Message ids rise with arrival, so a later run adds the versions of
    messages that came since, as a batch named after the last of them.
    """
    readings = _feed_readings(spark, tables_dir)
    root = session.export_dir(spark, "observation_feed_current", tables_dir)
    last, stored = readings.agg(F.max("message_id")).first()[0] or 0, _FEED_STORED.get(root, -1)
    if last > stored:
        feed_stream.store_versions(spark, readings.where(F.col("message_id") > stored), last, root)
        _FEED_STORED[root] = last
    return feed_stream.read_feed_current(spark, root)


def observation_feed_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_latest(feed.current_readings(_feed_readings(spark, tables_dir), feed.RANKED_COLUMNS))


def metric_unit_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_latest_converted(feed.current_readings(_feed_readings(spark, tables_dir), (*feed.RANKED_COLUMNS, "unit")))


def metric_trends_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.metric_trends_monthly(
        feed.current_readings(_feed_readings(spark, tables_dir), ("patient_id", "obs_code", "value", "effective_date")))


def metric_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.metric_quartiles_approx(feed.current_readings(_feed_readings(spark, tables_dir), ("obs_code", "value")))


def feed_distinct_patients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_distinct_patients_approx(_feed_readings(spark, tables_dir))


def patient_dataset_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset whose latest metrics also consider current feed readings; written as a table."""
    patients = _resource(spark, tables_dir, "patients")
    if patients.isEmpty():
        raise ValueError("no Patient resource found in the accepted landing files")
    current = feed.with_metric(feed.current_readings(_feed_readings(spark, tables_dir), feed.RANKED_COLUMNS))
    built = features.patient_dataset_with_feed(
        patients, _resource(spark, tables_dir, "conditions"), _resource(spark, tables_dir, "observations"), current)
    out = session.fresh_dir(spark, "patient_dataset_with_feed")
    built.write.parquet(out)
    return spark.read.schema(S.PATIENT_DATASET).parquet(out)


def feed_quality_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.use_utc(spark)
    return feed.feed_quality_by_sender(tables.observation_messages(spark, tables_dir))


# ---------------------------------------------------------------- risk over time

def _patient_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per patient id, from all staged exports."""
    return merge_master(master_candidates(_patients_by_export(spark, tables_dir)))


def _patients_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Patient row with the time of its export."""
    return flatten.table_from_flat(ingest.read_staged(spark, staged_resources(spark, tables_dir)), "patients", extra=("modified_at",))


def _metric_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the scoring metrics from bundles and from the corrected feed."""
    current = feed.current_readings(_feed_readings(spark, tables_dir), feed.RANKED_COLUMNS)
    return features.feed_and_bundle_candidates(metric_observations(spark, tables_dir), feed.with_metric(current))


def overdue_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_up.overdue_follow_up(
        _patient_master(spark, tables_dir), _resource(spark, tables_dir, "conditions"), _metric_candidates(spark, tables_dir),
        _resource(spark, tables_dir, "encounters"), V.REPORT_DATE)


def risk_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each patient's score and class at the start of every year, and count the classes."""
    out = session.fresh_dir(spark, "risk_snapshots")
    follow_up.risk_snapshots(_patient_master(spark, tables_dir), _resource(spark, tables_dir, "conditions"),
                             _metric_candidates(spark, tables_dir)).write.parquet(out)
    return follow_up.risk_evolution(spark.read.parquet(out))


# ---------------------------------------------------------------- patients over time

def visit_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = feed.current_readings(_feed_readings(spark, tables_dir), ("patient_id", "obs_code", "value", "effective_date"))
    return visits.visit_blood_pressure(current, _resource(spark, tables_dir, "encounters"))


def hospital_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.hospital_readmissions(_resource(spark, tables_dir, "encounters"))


def duplicate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _duplicate_patients(_patient_master(spark, tables_dir))


def hypertension_after_diabetes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.survival_curve(survival.free_times(_patient_master(spark, tables_dir), _resource(spark, tables_dir, "conditions")))


def regional_metric_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = feed.current_readings(_feed_readings(spark, tables_dir), ("patient_id", "obs_code", "value", "unit", "effective_date"))
    return regions.regional_metric_trends(feed.converted_units(feed.with_metric(current)), _patients_by_export(spark, tables_dir))


def undiagnosed_diabetes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.undiagnosed_diabetes(_patient_master(spark, tables_dir), flags_by_vocabulary(spark, tables_dir), _metric_candidates(spark, tables_dir))


def _flagged_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per patient id with the chronic flags."""
    return features.patients_with_flags(_patient_master(spark, tables_dir), chronic_flags(spark, tables_dir))


def public_prevalence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publication.public_prevalence(_flagged_master(spark, tables_dir))


def matched_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.matched_controls(_flagged_master(spark, tables_dir))


def comorbid_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comorbidity.comorbid_conditions(_resource(spark, tables_dir, "conditions"))


def active_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch per sender and day, and answer the trailing year of every month from them."""
    out = session.fresh_dir(spark, "daily_patients")
    activity.daily_sketches(_feed_readings(spark, tables_dir)).write.parquet(out)
    return activity.active_patients(spark.read.parquet(out))
