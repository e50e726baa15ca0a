"""Builders of small landed-file tables for tests. All people, ids and places are made up."""

from __future__ import annotations

import datetime as dt
import json

from cohortflow import schemas as S

MODIFIED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def bundle(*resources, with_null_entries: bool = False) -> str:
    entries = [{"fullUrl": f"urn:uuid:{i}", "resource": r} for i, r in enumerate(resources)]
    if with_null_entries:
        entries += [{"fullUrl": "urn:uuid:none"}, {"resource": None}]
    return json.dumps({"resourceType": "Bundle", "type": "collection", "entry": entries})


def files_df(spark, docs: dict[str, str]):
    """A landed-file table from {path: content}."""
    rows = [(path, MODIFIED, content) for path, content in docs.items()]
    return spark.createDataFrame(rows, S.BUNDLE_FILES)


def landed(name: str) -> str:
    return f"landing/bundles/{name}"


def patient(pid, **fields):
    return {"resourceType": "Patient", "id": pid, **fields}


def condition(ref, display=None, text=None, code="44054006", onset=None, status="active", coding=True):
    res = {"resourceType": "Condition", "onsetDateTime": onset,
           "clinicalStatus": {"coding": [{"code": status}]}}
    if ref is not None:
        res["subject"] = {"reference": ref}
    res["code"] = {"coding": [{"code": code, "display": display}] if coding else [], "text": text}
    return res


def observation(ref, code, value=None, unit=None, when=None, quantity=True):
    res = {"resourceType": "Observation", "subject": {"reference": ref},
           "code": {"coding": [{"code": code, "display": "x"}]}}
    if quantity:
        res["valueQuantity"] = {"value": value, "unit": unit}
    if when is not None:
        res["effectiveDateTime"] = when
    return res
