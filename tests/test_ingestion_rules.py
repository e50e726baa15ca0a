"""Ingestion rules on small invented bundles: file acceptance, validation, unnesting, flattening."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from builders import bundle, condition, files_df, landed, observation, patient
from cohortflow.operators import flatten
from cohortflow.plans import ingest
from cohortflow.sources import bundles


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_file_acceptance_rule(spark):
    names = {
        landed("a.json"): True, landed("A.JSON"): False, landed("a.txt"): False, landed("a.json.part"): False,
        landed("archive/a.json"): False, landed("_export_manifest_1.json"): False, landed(".hidden.json"): False,
        landed("a (1).json"): True, landed("a_20260101.json"): True, "elsewhere/a.json": False,
    }
    df = files_df(spark, {p: "{}" for p in names})
    got = dict(_rows(df.select("path", bundles.accepted_file(df["path"]).alias("ok")), "path", "ok"))
    assert got == names


def test_validation_statuses(spark):
    docs = {
        landed("good.json"): bundle(patient("p1")),
        landed("cut.json"): bundle(patient("p1"))[:25],  # made-up truncated upload
        landed("manifest_1.json"): json.dumps({"exportId": "x", "status": "complete"}),
        landed("bare.json"): json.dumps(patient("p2")),
        landed("noentry.json"): json.dumps({"resourceType": "Bundle", "type": "batch"}),
        landed("emptyentry.json"): json.dumps({"resourceType": "Bundle", "entry": []}),
        landed("list.json"): json.dumps([1, 2]),
        landed("nan.json"): '{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Observation",'
                            '"valueQuantity":{"value":NaN}}}]}',
        landed("x.json.part"): bundle(patient("p3"))[:10],
    }
    got = {r["path"]: (r["name_ok"], r["valid_json"], r["status"], r["reason"], r["n_entries"])
           for r in bundles.bundle_validation(files_df(spark, docs)).collect()}
    assert got[landed("good.json")] == (True, True, "accepted", None, 1)
    assert got[landed("cut.json")] == (True, False, "rejected", "invalid_json", None)
    assert got[landed("manifest_1.json")][2:4] == ("rejected", "not_bundle")
    assert got[landed("bare.json")][2:4] == ("rejected", "not_bundle")
    assert got[landed("noentry.json")] == (True, True, "rejected", "no_entry", None)
    assert got[landed("emptyentry.json")] == (True, True, "rejected", "no_entry", 0)
    assert got[landed("list.json")][1:4] == (True, "rejected", "not_bundle")
    assert got[landed("nan.json")] == (True, True, "accepted", None, 1)
    assert got[landed("x.json.part")] == (False, False, "ignored", "name", None)


def test_scan_counts_entries_and_ignores_unaccepted_broken_files(spark):
    docs = {
        landed("b.json"): bundle(patient("p1"), condition("Patient/p1", "Asthma"), with_null_entries=True),
        landed("bare.json"): json.dumps(patient("p2")),
        landed("x.json.part"): bundle(patient("p3"))[:10],  # truncated, but not an accepted name
    }
    got = {r["path"]: (r["bundle_type"], r["entry_count"]) for r in bundles.bundle_scan(files_df(spark, docs)).collect()}
    assert got == {landed("b.json"): ("collection", 4), landed("bare.json"): (None, 0)}


def test_ingestion_fails_on_invalid_accepted_file(spark, tmp_out):
    docs = {landed("ok.json"): bundle(patient("p1")), landed("cut.json"): bundle(patient("p1"))[:30]}
    with pytest.raises(Exception, match="not valid JSON"):
        ingest.write_resource_tables(files_df(spark, docs), tmp_out + "/s")


def test_empty_input_keeps_four_typed_tables(spark, tmp_out):
    ingest.write_resource_tables(files_df(spark, {}), tmp_out + "/s")
    for table in ("patients", "conditions", "observations", "encounters"):
        df = ingest.read_resource_table(spark, tmp_out + "/s", table)
        assert df.count() == 0 and "patient_id" in df.columns
    counts = dict(_rows(ingest.resource_counts(spark, tmp_out + "/s"), "resource_table", "n_rows"))
    assert counts == {"patients": 0, "conditions": 0, "observations": 0, "encounters": 0}


def test_resources_by_type_keeps_four_types_as_json(spark):
    org = {"resourceType": "Organization", "name": "Clinique Imaginaire"}
    obs = observation("Patient/p1", "39156-5", float("nan"), "kg/m2", "2023-05-10")
    docs = {landed("b.json"): bundle(patient("p1"), org, condition("Patient/p1", "Asthma"), obs, with_null_entries=True)}
    rows = bundles.resources_by_type(files_df(spark, docs)).orderBy("entry_index").collect()
    assert [(r["entry_index"], r["resource_type"]) for r in rows] == [(0, "Patient"), (2, "Condition"), (3, "Observation")]
    assert json.loads(rows[0]["resource_json"]) == patient("p1")
    restored = json.loads(rows[2]["resource_json"])
    assert restored["valueQuantity"]["unit"] == "kg/m2" and restored["valueQuantity"]["value"] != restored["valueQuantity"]["value"]


def _flat(spark, *resources):
    return bundles.entries(files_df(spark, {landed("b.json"): bundle(*resources)}))


def test_patient_flattening(spark):
    entries = _flat(
        spark,
        patient("p1", name=[{"given": ["Ottilie"], "family": "Brandvik"}], gender="female", birthDate="1984-11-23",
                address=[{"city": "Lillevik", "state": "Nordfylke"}]),
        patient("p2", gender="male", birthDate="2003-02-07"),
        patient("p3", name=[], deceasedDateTime=""),
        patient("p4", name=None, address=None, deceasedDateTime="2017-08-30"),
        patient("p5", name=[{"given": ["Odd", "Arne"], "family": "Moe"}, {"family": "Other"}], deceasedBoolean=True),
        patient("p6", name=[{"family": "Solo"}], birthDate="1961-02-30"),
        patient("p7", birthDate="1949-09-06"), patient("p8", birthDate="1970-09-02"),
        patient("p9", birthDate="2026-08-19"), patient("p10", birthDate="1990"), patient("p11", birthDate="12/03/1990"),
    )
    got = {r["patient_id"]: r for r in flatten.fhir_patients(entries, dt.date(2026, 8, 18)).collect()}
    assert (got["p1"]["full_name"], got["p1"]["gender"], got["p1"]["city"], got["p1"]["state"]) == (
        "Ottilie Brandvik", "female", "Lillevik", "Nordfylke")
    assert got["p1"]["age"] > 30
    assert (got["p2"]["full_name"], got["p2"]["city"]) == ("", None)
    assert got["p3"]["full_name"] == "" and got["p3"]["deceased"] is False
    assert got["p4"]["full_name"] == "" and got["p4"]["deceased"] is True
    assert got["p5"]["full_name"] == "Odd Arne Moe" and got["p5"]["deceased"] is True
    assert got["p6"]["full_name"] == "Solo" and got["p6"]["birth_date"] is None and got["p6"]["age"] is None
    assert [got[p]["age"] for p in ("p7", "p8", "p9")] == [77, 55, -1]
    assert got["p10"]["birth_date"] == dt.date(1990, 1, 1) and got["p11"]["birth_date"] is None


def test_condition_references_labels_and_times(spark):
    entries = _flat(
        spark,
        condition("Patient/p1", "Chronic gastritis", onset="2018-10-14"),
        condition("urn:uuid:abc-123", "x"),
        condition(None, "x"),
        condition("https://records.invalid/fhir/Patient/p9", "", text="from text"),
        condition("Patient/p1", None, coding=False, text="only text", onset="2020-03-01T23:00:00-05:00"),
        condition("Patient/p1", "x", onset="2020-02-30"),
        condition("Patient/p1", "x", onset="2020-03-01T10:00:00"),
        condition("Patient/p1", "x", onset="2021"),
    )
    rows = flatten.fhir_conditions(entries).orderBy("entry_index").collect()
    assert [r["patient_id"] for r in rows[:4]] == ["p1", "abc-123", "", "https://records.invalid/fhir/p9"]
    assert rows[0]["condition_label"] == "Chronic gastritis" and rows[0]["clinical_status"] == "active"
    assert rows[0]["onset_date"] == dt.datetime(2018, 10, 14)
    assert rows[3]["condition_label"] == "from text"
    assert rows[4]["condition_code"] is None and rows[4]["condition_label"] == "only text"
    assert rows[4]["onset_date"] == dt.datetime(2020, 3, 2, 4, 0)
    assert rows[5]["onset_date"] is None and rows[6]["onset_date"] is None
    assert rows[7]["onset_date"] == dt.datetime(2021, 1, 1)


def test_observation_values(spark):
    panel = observation("Patient/p1", "85354-9", quantity=False)
    panel["component"] = [{"code": {"coding": [{"code": "8480-6"}]}, "valueQuantity": {"value": 120}}]
    entries = _flat(
        spark,
        observation("Patient/p1", "39156-5", 27.5, "kg/m2", "2023-05-10"),
        observation("Patient/p1", "39156-5", quantity=False),
        observation("Patient/p1", "39156-5", float("nan"), "kg/m2"),
        panel,
    )
    rows = flatten.fhir_observations(entries).orderBy("entry_index").collect()
    assert (rows[0]["obs_code"], rows[0]["value"], rows[0]["unit"]) == ("39156-5", 27.5, "kg/m2")
    assert rows[0]["effective_date"] == dt.datetime(2023, 5, 10)
    assert rows[1]["value"] is None and rows[2]["value"] is None and rows[3]["value"] is None


def test_encounter_flattening(spark):
    enc = {"resourceType": "Encounter", "subject": {"reference": "Patient/p1"}, "class": {"code": "AMB"},
           "period": {"start": "2023-01-01T08:00:00Z", "end": "2023-01-01T09:00:00Z"}}
    rows = flatten.fhir_encounters(_flat(spark, enc)).collect()
    assert [(r["patient_id"], r["encounter_class"], r["start_date"]) for r in rows] == [
        ("p1", "AMB", dt.datetime(2023, 1, 1, 8, 0))]


def test_per_file_counts_match_resource_counts(spark, tmp_out):
    docs = {
        landed("a.json"): bundle(patient("p1"), condition("Patient/p1", "x"), {"resourceType": "Immunization"}),
        landed("b.json"): json.dumps({"resourceType": "Bundle"}),
    }
    files = files_df(spark, docs)
    counts = {r["path"]: r for r in ingest.ingest_bundles(spark, files, tmp_out + "/s").collect()}
    assert (counts[landed("a.json")]["n_patients"], counts[landed("a.json")]["n_conditions"],
            counts[landed("a.json")]["n_other"]) == (1, 1, 1)
    assert counts[landed("b.json")]["n_patients"] == 0


def test_reading_a_folder_of_bundle_files(spark, tmp_path):
    folder = tmp_path / "bundles"
    folder.mkdir()
    (folder / "a.json").write_text(bundle(patient("p1", gender="female"), condition("Patient/p1", "Asthma")), encoding="utf-8")
    (folder / "notes.txt").write_text("not a bundle", encoding="utf-8")
    (folder / "sub").mkdir()
    (folder / "sub" / "b.json").write_text(bundle(patient("p2")), encoding="utf-8")
    files = bundles.read_bundle_directory(spark, str(folder))
    assert [r["path"] for r in files.collect()] == [landed("a.json")]
    rows = flatten.fhir_patients(bundles.entries(files)).collect()
    assert [(r["patient_id"], r["gender"]) for r in rows] == [("p1", "female")]


def test_broken_file_has_no_entry_count_even_when_entries_were_read(spark):
    whole = bundle(patient("p1"), patient("p2"))
    docs = {landed("late_cut.json"): whole[:-1]}  # made-up upload cut just before its last brace
    row = bundles.bundle_validation(files_df(spark, docs)).first()
    assert (row["valid_json"], row["reason"], row["n_entries"]) == (False, "invalid_json", None)
