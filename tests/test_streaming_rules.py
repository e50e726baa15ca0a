"""Streaming jobs on invented feed messages delivered in batches, with restarts between them."""

from __future__ import annotations

import datetime as dt
import random

from helpers import assert_same_rows
from cohortflow import schemas as S
from cohortflow.operators import feed
from cohortflow.streaming import feed_stream

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def msg(mid, rid, pid, code, value, when, status="final", version="1"):
    """A made-up feed message carrying one Observation."""
    resource = {
        "resourceType": "Observation", "id": rid, "meta": {"versionId": version, "lastUpdated": None},
        "status": status, "subject": {"reference": f"Patient/{pid}"},
        "code": {"coding": [{"system": "loinc", "code": code, "display": "x"}], "text": None},
        "valueQuantity": {"value": value, "unit": "u"}, "effectiveDateTime": when,
    }
    return (mid, T0 + dt.timedelta(minutes=mid), "made-up-sender", resource)


BATCHES = [
    [msg(1, "r1", "p", "39156-5", 30.0, "2024-01-01"), msg(2, "r2", "p", "39156-5", 28.0, "2023-01-01"),
     msg(3, "r3", "q", "8480-6", 150.0, "2024-05-01T10:00:00Z"), msg(4, "r4", "q", "8480-6", 140.0, "2024-04-01")],
    # correction lowers p's best; replay of message 3; withdrawal of q's best
    [msg(5, "r1", "p", "39156-5", 25.0, "2022-01-01", "amended", "2"), msg(3, "r3", "q", "8480-6", 150.0,
                                                                          "2024-05-01T10:00:00Z"),
     msg(6, "r3", "q", "8480-6", 150.0, "2024-05-01T10:00:00Z", "entered-in-error", "2")],
    # r2 moves from bmi to hba1c; a lone reading is withdrawn; a new undated reading wins
    [msg(7, "r2", "p", "4548-4", 6.1, "2023-01-01", "amended", "2"), msg(8, "r5", "s", "2339-0", 99.0, "2024-01-01"),
     msg(9, "r5", "s", "2339-0", 99.0, "2024-01-01", "entered-in-error", "2"),
     msg(10, "r6", "q", "8480-6", None, None), msg(11, "r7", "q", "8480-6", 133.0, None)],
    [msg(1, "r1", "p", "39156-5", 30.0, "2024-01-01")],  # a late replay of the first message
]


def test_latest_metrics_stream_handles_corrections_and_restarts(spark, tmp_path):
    landing, root, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, S.OBSERVATION_MESSAGES).write.parquet(f"{landing}/b{i}")
        query = feed_stream.start_latest_metrics_upsert(feed_stream.message_stream(spark, landing + "/*"), root, cp)
        query.awaitTermination()
        assert query.exception() is None
    got = feed_stream.read_latest_metrics(spark, root).collect()
    every = spark.createDataFrame([m for rows in BATCHES for m in rows], S.OBSERVATION_MESSAGES)
    want = feed.feed_latest(feed.current_readings(feed.feed_readings(every))).collect()
    assert_same_rows(got, want, S.column_names(S.FEED_LATEST))
    values = {(r["patient_id"], r["metric"]): r["value"] for r in got}
    assert values == {("p", "bmi"): 25.0, ("p", "hba1c"): 6.1, ("q", "systolic_bp"): 133.0}
    current = feed_stream.read_feed_current(spark, root).collect()
    assert_same_rows(current, feed.current_versions(feed.feed_readings(every)).collect(), S.column_names(S.FEED_READINGS))


def test_a_batch_groups_only_the_readings_that_came_again(spark, tmp_path, monkeypatch):
    # made-up readings of five patients in three batches; the last batch corrects one of the first
    batches = [[msg(100 * b + k, f"r{b}-{k}", f"p{k % 5}", "8480-6", 165.0 + k, f"2024-0{b + 1}-{k + 1:02d}") for k in range(20)] for b in range(3)]
    batches[2].append(msg(290, "r0-3", "p3", "8480-6", 120.0, "2025-01-01", "amended", "2"))
    original, grouped = feed.current_readings, []

    def current_readings(readings, columns=None):
        grouped.append(readings.count())
        return original(readings, columns)

    want = feed.feed_latest(original(feed.feed_readings(spark.createDataFrame(sum(batches, []), S.OBSERVATION_MESSAGES)))).collect()
    monkeypatch.setattr(feed, "current_readings", current_readings)
    starts = {"latest": feed_stream.start_latest_metrics_upsert, "alerts": feed_stream.start_pressure_alerts}
    for name, start in starts.items():
        grouped.clear()
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, S.OBSERVATION_MESSAGES).write.parquet(f"{tmp_path}/{name}/landing/b{i}")
            query = start(feed_stream.message_stream(spark, f"{tmp_path}/{name}/landing/*"), f"{tmp_path}/{name}/out", f"{tmp_path}/{name}/cp")
            query.awaitTermination()
        assert grouped == [0, 0, 2], name
    assert_same_rows(feed_stream.read_latest_metrics(spark, f"{tmp_path}/latest/out").collect(), want, S.column_names(S.FEED_LATEST))


def test_feed_ingest_drops_replays_across_restarts(spark, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i, rows in enumerate(BATCHES):
        extra = [(100 + i, T0, "made-up-sender", None)]
        spark.createDataFrame(rows + extra, S.OBSERVATION_MESSAGES).write.parquet(f"{landing}/b{i}")
        for q in feed_stream.start_feed_ingest(feed_stream.message_stream(spark, landing + "/*"), out, cp):
            q.awaitTermination()
    readings = feed_stream.read_feed_readings(spark, out)
    assert sorted(r["message_id"] for r in readings.collect()) == list(range(1, 12))
    assert spark.read.parquet(out + "/quarantine").count() == len(BATCHES)


def fail_once_after(original, table: str, number: int, state: dict):
    """`write_batch` that crashes once, right after it wrote one batch of a table."""
    def write(rows, folder, batch_id):
        original(rows, folder, batch_id)
        if folder.endswith(table) and batch_id == number and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("made-up crash in the middle of a batch")
    return write


def test_upsert_survives_a_failure_in_the_middle_of_a_batch(spark, tmp_path, monkeypatch):
    landing, root, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    state = {"failed": False}
    monkeypatch.setattr(feed_stream, "write_batch", fail_once_after(feed_stream.write_batch, "versions", 1, state))
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, S.OBSERVATION_MESSAGES).write.parquet(f"{landing}/b{i}")
        for _ in range(2):
            query = feed_stream.start_latest_metrics_upsert(feed_stream.message_stream(spark, landing + "/*"), root, cp)
            try:
                query.awaitTermination()
            except Exception:
                continue
            if query.exception() is None:
                break
    assert state["failed"]
    got = feed_stream.read_latest_metrics(spark, root).collect()
    every = spark.createDataFrame([m for rows in BATCHES for m in rows], S.OBSERVATION_MESSAGES)
    want = feed.feed_latest(feed.current_readings(feed.feed_readings(every))).collect()
    assert_same_rows(got, want, S.column_names(S.FEED_LATEST))


def test_incremental_dataset_follows_new_files_and_recovers(spark, tmp_path, monkeypatch):
    from builders import bundle, condition, landed, observation, patient
    from cohortflow.plans import ingest
    from cohortflow.streaming import bundle_stream

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    arrivals = [
        [(landed("a.json"), t, bundle(patient("a", birthDate="1960-01-01"), observation("Patient/a", "39156-5", 24.0, "kg", "2024-01-01"))),
         (landed("b.json"), t, bundle(patient("b", birthDate="1990-01-01")))],
        [(landed("a_20250601.json"), t, bundle(patient("a", birthDate="1960-01-01"),
                                                observation("Patient/a", "39156-5", 36.0, "kg", "2025-05-01"),
                                                condition("Patient/a", "Essential hypertension"))),
         (landed("x.json.part"), t, "{\"resourceType\": \"Bun")],  # made-up truncated upload, not accepted
        [(landed("b (1).json"), t, bundle(patient("b", birthDate="1990-01-01"))),
         (landed("orphan.json"), t, bundle(condition("Patient/nobody", "Type 2 diabetes mellitus")))],
    ]
    landing, root, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    state = {"failed": False}
    monkeypatch.setattr(bundle_stream, "write_batch", fail_once_after(bundle_stream.write_batch, "features", 2, state))
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, S.BUNDLE_FILES).write.parquet(f"{landing}/b{i}")
        for _ in range(2):
            query = bundle_stream.start_bundle_ingest(bundle_stream.landed_file_stream(spark, landing + "/*"), root, cp,
                                                      after_batch=bundle_stream.dataset_upsert_hook())
            try:
                query.awaitTermination()
            except Exception:
                continue
            if query.exception() is None:
                break
    assert state["failed"]
    got = bundle_stream.read_stream_dataset(spark, root).collect()
    every = spark.createDataFrame([r for rows in arrivals for r in rows], S.BUNDLE_FILES)
    staged = str(tmp_path / "full")
    ingest.write_resource_tables(every, staged)
    want = ingest.dataset_from_staged(spark, staged).collect()
    assert_same_rows(got, want, S.column_names(S.PATIENT_DATASET))
    rows_a = [r for r in got if r["patient_id"] == "a"]
    assert len(rows_a) == 2 and all(r["bmi"] == 36.0 and r["hypertension"] for r in rows_a)
    assert len([r for r in got if r["patient_id"] == "b"]) == 2


def test_feed_ingest_with_a_replay_horizon(spark, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i, rows in enumerate(BATCHES[:3]):
        spark.createDataFrame(rows, S.OBSERVATION_MESSAGES).write.parquet(f"{landing}/b{i}")
        for q in feed_stream.start_feed_ingest(feed_stream.message_stream(spark, landing + "/*"), out, cp,
                                               replay_horizon="30 days"):
            q.awaitTermination()
    ids = sorted(r["message_id"] for r in feed_stream.read_feed_readings(spark, out).collect())
    assert ids == list(range(1, 12))


def plain_episodes(messages):
    """Episodes of three and more high readings of the current versions, each less than a day after the one before."""
    current = {}
    for mid, _, _, resource in messages:
        if mid >= current.get(resource["id"], (0,))[0]:
            current[resource["id"]] = mid, resource
    high = {}
    for _, r in current.values():
        value, when = r["valueQuantity"]["value"], r["effectiveDateTime"]
        if r["status"] != "entered-in-error" and r["code"]["coding"][0]["code"] == "8480-6" and value and value >= 160 and when:
            high.setdefault(r["subject"]["reference"].removeprefix("Patient/"), []).append((dt.datetime.fromisoformat(when), value))
    found = []
    for patient, own in high.items():
        runs = []
        for when, value in sorted(own):
            if runs and when - runs[-1][-1][0] < dt.timedelta(days=1):
                runs[-1].append((when, value))
            else:
                runs.append([(when, value)])
        found += [{"patient_id": patient, "first_reading": r[0][0], "last_reading": r[-1][0], "nb_readings": len(r), "max_value": max(v for _, v in r)}
                  for r in runs if len(r) >= 3]
    return found


def test_alerts_follow_late_and_corrected_readings(spark, tmp_path, monkeypatch):
    # made-up readings of four patients, arriving in any order; some are corrected, moved to another patient or withdrawn later
    pick, sent, batches = random.Random(5), [], []
    for batch in range(4):
        rows = []
        for k in range(160):
            mid = 1000 * batch + k
            when = (T0 + dt.timedelta(hours=12 * pick.randint(0, 60))).strftime("%Y-%m-%dT%H:%M:%SZ")
            rid = pick.choice(sent)[3]["id"] if sent and pick.random() < 0.3 else f"r{mid}"
            rows.append(msg(mid, rid, pick.choice("abcd"), pick.choice(("8480-6", "8480-6", "8480-6", "8462-4")), pick.choice((None, 120.0, 160.0, 175.0, 190.0)),
                            pick.choice((None, *[when] * 9)), pick.choice(("final", "final", "amended", "entered-in-error"))))
        sent += rows
        batches.append(rows + pick.sample(sent, 5))  # replays among them
    landing, root, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    state = {"failed": False}
    monkeypatch.setattr(feed_stream, "write_batch", fail_once_after(feed_stream.write_batch, "versions", 2, state))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.OBSERVATION_MESSAGES).write.parquet(f"{landing}/b{i}")
        for _ in range(2):
            query = feed_stream.start_pressure_alerts(feed_stream.message_stream(spark, landing + "/*"), root, cp)
            try:
                query.awaitTermination()
            except Exception:
                continue
            break
        want = plain_episodes([m for some in batches[: i + 1] for m in some])
        assert_same_rows(feed_stream.read_pressure_alerts(spark, root).collect(), want, S.column_names(S.PRESSURE_EPISODES))
    assert state["failed"] and len(want) > 3
