"""Whole documents, exact figures, and reports that follow their input."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow.functions import numbers
from cohortflow.operators import features
from cohortflow.plans import jobs
from cohortflow.sources import bundles, csv_store

FILE = "path string, modified_at timestamp, content string"


def _bundle(*patients, **more) -> str:
    """An invented bundle with one Patient per id."""
    return json.dumps({"resourceType": "Bundle", "type": "collection", "entry": [
        {"resource": {"resourceType": "Patient", "id": p, "birthDate": "1950-01-01", **more}} for p in patients]})


@pytest.mark.parametrize(("content", "valid"), [
    (_bundle("a"), True), (_bundle("a") + "\n", True), ('{"x": NaN}', True), ("[1, 2]", True), ('"text"', True),
    (_bundle("a") + " trailing", False), (_bundle("a") + _bundle("b"), False), (_bundle("a") + "," + _bundle("b"), False), ("", False), ('{"x": 1', False)])
def test_only_one_whole_value_is_json(spark, content, valid):
    files = spark.createDataFrame([("landing/bundles/a.json", None, content)], FILE)
    row = bundles.bundle_validation(files).first()
    assert row["valid_json"] is valid
    assert (row["reason"] == "invalid_json") is not valid
    for job in (bundles.bundle_scan, bundles.entries, bundles.resources_by_type):
        if valid:
            job(files).collect()
        else:
            with pytest.raises(Exception, match="not valid JSON"):
                job(files).collect()


def test_a_name_may_not_end_in_a_line_break(spark):
    names = spark.createDataFrame([("landing/bundles/a.json",), ("landing/bundles/a.json\n",)], "path string")
    assert [r[0] for r in names.select(bundles.accepted_file(F.col("path"))).collect()] == [True, False]


def test_resource_text_keeps_words_and_numbers_apart(spark):
    resource = '{"resourceType":"Patient","id":"a","word":"NaN","said":"x: NaN, \\"NaN\\"","number":NaN,"list":[NaN,-Infinity,"Infinity"]}'
    files = spark.createDataFrame([("landing/bundles/a.json", None, '{"resourceType":"Bundle","entry":[{"resource":' + resource + "}]}")], FILE)
    text = bundles.resources_by_type(files).first()["resource_json"]
    assert repr(json.loads(text)) == repr(json.loads(resource))


def test_percents_are_exact_for_large_groups(spark):
    pairs = spark.createDataFrame([(1500, 3_000_001), (1_000_501, 3_000_003), (17, 80), (1, 0)], "k long, n long")
    assert [r[0] for r in pairs.select(numbers.pct_half_up(F.col("k"), F.col("n"))).collect()] == [0.0, 33.3, 21.3, None]


@pytest.mark.parametrize(("values", "mean"), [
    ([0.0499999], 0.0), ([0.05], 0.1), ([0.1, 0.2], 0.2), ([1e19], 1e19), ([float("inf"), 1.0], float("inf")), ([None], None), ([float("nan"), 2.0], 2.0)])
def test_means_are_exact(spark, values, mean):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert rows.agg(numbers.mean_half_up(F.col("v"))).first()[0] == mean


def test_export_keeps_line_breaks(spark, tmp_path):
    names = ["one\ntwo", "one\r\ntwo", "", None, ' "quoted" ']
    rows = [tuple(str(i) if f.name == "patient_id" else n if f.name == "full_name" else None for f in S.PATIENT_DATASET) for i, n in enumerate(names)]
    csv_store.write_dataset_csv(spark.createDataFrame(rows, S.PATIENT_DATASET), str(tmp_path / "export"))
    read = csv_store.read_dataset_csv(spark, str(tmp_path / "export"))
    assert [r["full_name"] for r in read.orderBy("patient_id").collect()] == names


def test_many_keywords(spark):
    words = spark.range(20_000).select(F.concat(F.lit("f"), F.pmod("id", F.lit(3)).cast("string")).alias("flag"),
                                       F.concat(F.lit("Word"), F.col("id").cast("string"), F.lit("!")).alias("keyword"))
    conditions = spark.createDataFrame([("p", "has word19999! here"), ("q", None), (None, "WORD3!")], "patient_id string, condition_label string")
    got = {(r["patient_id"], r["flag"]) for r in features.flags_by_vocabulary(conditions, words).collect() if r["flagged"]}
    assert got == {("p", "f1"), (None, "f0")}


def test_reports_follow_added_files(spark, tmp_path):
    table = str(tmp_path / "bundle_files.parquet")

    def land(name, *patients):
        files = [(f"landing/bundles/{name}.json", None, _bundle(*patients))]
        spark.createDataFrame(files, FILE).coalesce(1).write.mode("append").parquet(table)

    def figures():
        counts = {r["resource_table"]: r["n_rows"] for r in jobs.resource_counts(spark, str(tmp_path)).collect()}
        return jobs.high_risk_share(spark, str(tmp_path)).first()["nb_patients"], counts["patients"]

    land("one", "a")
    assert jobs.patient_dataset(spark, str(tmp_path)).count() == 1
    assert figures() == (1, 1)
    land("two", "b", "c")
    assert figures() == (3, 3)
    land("three", "d")
    assert jobs.patient_dataset(spark, str(tmp_path)).count() == 4
    assert figures() == (4, 4)


def test_ingestion_writes_declared_tables(spark, tmp_path):
    from cohortflow.plans import ingest
    files = spark.createDataFrame([("landing/bundles/a.json", None, _bundle("a"))], FILE)
    ingest.ingest_bundles(spark, files, str(tmp_path / "staged"))
    ingest.write_declared_tables(spark, str(tmp_path / "staged"), str(tmp_path / "out"))
    for table, rows in (("patients", 1), ("conditions", 0), ("observations", 0), ("encounters", 0)):
        written = spark.read.parquet(str(tmp_path / "out" / table))
        assert written.count() == rows
        assert written.dtypes == ingest.read_resource_table(spark, str(tmp_path / "staged"), table).dtypes
