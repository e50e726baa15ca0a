"""The Spark jobs agree with a plain-Python model of the rules on real table folders.

The odd folder holds nulls, repeated rows and repeated keys; sf0.001 is the
smallest regular folder.
"""

from __future__ import annotations

import os

import pytest

import bruteforce as M
from helpers import assert_same_rows
from cohortflow import schemas as S
from cohortflow.operators import features, feed, flatten
from cohortflow.plans import ingest
from cohortflow.sources import bundles, tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(folder):
    files = M.read_rows(os.path.join(folder, "bundle_files.parquet"))
    return M.flat_tables(files)


@pytest.fixture(scope="module")
def staged(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("staged") / "resources")
    ingest.write_resource_tables(tables.bundle_files(spark, folder), out, M.AS_OF)
    return out


@pytest.mark.parametrize("table", ["patients", "conditions", "observations", "encounters"])
def test_flat_tables_match_model(spark, folder, model, table):
    entries = bundles.entries(tables.bundle_files(spark, folder))
    fn = {"patients": lambda e: flatten.fhir_patients(e, M.AS_OF), "conditions": flatten.fhir_conditions,
          "observations": flatten.fhir_observations, "encounters": flatten.fhir_encounters}[table]
    cols = S.column_names(S.RESOURCE_TABLE_SCHEMAS[table])
    assert_same_rows(fn(entries).collect(), model[table], cols)


@pytest.mark.parametrize("table", ["patients", "conditions", "observations", "encounters"])
def test_staged_tables_equal_direct_flattening(spark, folder, staged, model, table):
    cols = S.column_names(S.RESOURCE_TABLE_SCHEMAS[table])
    assert_same_rows(ingest.read_resource_table(spark, staged, table).collect(), model[table], cols)


def test_chronic_flags_match_model(spark, staged, model):
    got = features.chronic_flags(ingest.read_resource_table(spark, staged, "conditions")).collect()
    want = [dict(patient_id=k, **v) for k, v in M.chronic_flags(model["conditions"]).items()]
    assert_same_rows(got, want, ["patient_id", "diabetes", "hypertension"])


def test_latest_observations_match_model(spark, staged, model):
    obs = ingest.read_resource_table(spark, staged, "observations")
    got = features.latest_observations(features.metric_observations(obs)).collect()
    want = [dict(patient_id=p, metric=m, value=v) for (p, m), v in M.latest(M.metric_readings(model["observations"])).items()]
    assert_same_rows(got, want, ["patient_id", "metric", "value"])


def test_patient_dataset_matches_model(spark, staged, model):
    got = ingest.dataset_from_staged(spark, staged).collect()
    assert_same_rows(got, M.patient_dataset(model), S.column_names(S.PATIENT_DATASET))


def test_feed_current_and_latest_match_model(spark, folder):
    messages = tables.observation_messages(spark, folder)
    rows = M.feed_rows(M.read_rows(os.path.join(folder, "observation_messages.parquet")))
    readings = feed.feed_readings(messages)
    current = M.feed_current(rows)
    cols = S.column_names(S.FEED_READINGS)
    assert_same_rows(feed.current_versions(readings).collect(), current, cols)
    usable = [r for r in current if r["status"] != "entered-in-error"]
    want = []
    best = {}
    for r in M.metric_readings(usable):
        key = (r["patient_id"], r["metric"])
        best.setdefault(key, None)
        if r["value"] is None:
            continue
        rank = (r["effective_date"] is None, r["effective_date"] or M.dt.datetime.min, r["message_id"])
        if best[key] is None or rank > best[key][0]:
            best[key] = (rank, r)
    for (p, m), b in best.items():
        r = b[1] if b else {"value": None, "effective_date": None, "message_id": None}
        want.append(dict(patient_id=p, metric=m, value=r["value"], effective_date=r["effective_date"],
                         message_id=r["message_id"]))
    got = feed.feed_latest(feed.current_readings(readings)).collect()
    assert_same_rows(got, want, ["patient_id", "metric", "value", "effective_date", "message_id"])


def test_orphan_counts_match_model(spark, folder, model):
    from cohortflow.plans import jobs
    known = {p["patient_id"] for p in model["patients"]}
    want = {}
    for table in ("conditions", "observations", "encounters"):
        for row in model[table]:
            if row["patient_id"] not in known:
                want[(table, row["patient_id"])] = want.get((table, row["patient_id"]), 0) + 1
    got = {(r["resource_table"], r["patient_id"]): r["n_rows"] for r in jobs.orphan_resources(spark, folder).collect()}
    assert got == want


def _no_nan(value):
    """JSON value with NaN replaced by None, so that equal documents compare equal."""
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, dict):
        return {k: _no_nan(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_no_nan(v) for v in value]
    return value


def test_resources_by_type_match_model(spark, folder):
    import json
    files = M.read_rows(os.path.join(folder, "bundle_files.parquet"))
    want = {(s, i): r for s, i, r in M.entries(files) if r.get("resourceType") in M.TYPES}
    got = bundles.resources_by_type(tables.bundle_files(spark, folder)).collect()
    assert len(got) == len(want)
    for row in got:
        resource = want[(row["source_file"], row["entry_index"])]
        assert row["resource_type"] == resource["resourceType"]
        assert row["resource_id"] == resource.get("id")
        assert _no_nan(json.loads(row["resource_json"])) == _no_nan(resource)


def test_metric_observations_match_model(spark, staged, model):
    obs = ingest.read_resource_table(spark, staged, "observations")
    cols = ["patient_id", "obs_code", "metric", "value", "effective_date", "source_file", "entry_index"]
    assert_same_rows(features.metric_observations(obs).collect(), M.metric_readings(model["observations"]), cols)


def test_bundle_scan_matches_python(spark, folder):
    import json
    want = {}
    for f in M.read_rows(os.path.join(folder, "bundle_files.parquet")):
        if not M.ACCEPTED.match(f["path"]):
            continue
        doc = json.loads(f["content"])
        is_bundle = isinstance(doc, dict) and doc.get("resourceType") == "Bundle"
        entry = doc.get("entry") if isinstance(doc, dict) else None
        want[f["path"]] = (doc.get("type") if is_bundle else None, len(entry) if isinstance(entry, list) else 0)
    got = {r["path"]: (r["bundle_type"], r["entry_count"]) for r in bundles.bundle_scan(tables.bundle_files(spark, folder)).collect()}
    assert got == want


def test_high_risk_profile_matches_python(spark, staged, model):
    import math
    import statistics
    from collections import Counter
    from cohortflow.operators import profiles, reports
    rows = [r for r in M.patient_dataset(model) if r["risk_category"] == "élevé"]
    got = {r["column_name"]: r for r in profiles.high_risk_profile(
        reports.high_risk_cohort(ingest.dataset_from_staged(spark, staged))).collect()}
    for column in ("age", "bmi", "systolic_bp", "hba1c"):
        xs = sorted(float(r[column]) for r in rows if r[column] is not None)
        row = got[column]
        assert row["count"] == len(xs) and row["top"] is None
        if xs:
            h = (len(xs) - 1) * 0.5
            median = xs[math.floor(h)] + (h - math.floor(h)) * (xs[math.ceil(h)] - xs[math.floor(h)])
            assert row["mean"] == pytest.approx(statistics.fmean(xs)) and row["q50"] == pytest.approx(median)
    for column in ("gender", "city"):
        counts = Counter(r[column] for r in rows if r[column] is not None)
        row = got[column]
        assert (row["count"], row["unique"]) == (sum(counts.values()), len(counts))
        if counts:
            top = min(counts, key=lambda v: (-counts[v], v))
            assert (row["top"], row["freq"]) == (top, counts[top])
