"""A plain-Python model of the ingestion and dataset rules, used as a test oracle.

It decodes every landed document with the standard library, one at a time,
and applies the rules written out in the package docstrings. It is slow and
single-threaded on purpose: it shares no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

AS_OF = dt.date(2026, 8, 18)
ACCEPTED = re.compile(r"^landing/bundles/[^/_.][^/]*\.json$")
INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|([+-])(\d{2}):(\d{2}))$")
DATE = re.compile(r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?$")
CODES = {"39156-5": "bmi", "8480-6": "systolic_bp", "8462-4": "diastolic_bp", "4548-4": "hba1c", "2339-0": "glucose"}
METRICS = ("bmi", "diastolic_bp", "glucose", "hba1c", "systolic_bp")
TYPES = {"Patient": "patients", "Condition": "conditions", "Observation": "observations", "Encounter": "encounters"}


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_date(text):
    if not isinstance(text, str):
        return None
    m = DATE.match(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = INSTANT.match(text)
    if m:
        y, mo, d, h, mi, s, frac, tz, sign, oh, om = m.groups()
        micro = int(((frac or ".0")[1:] + "000000")[:6])
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micro)
        except ValueError:
            return None
        if tz != "Z":
            offset = dt.timedelta(hours=int(oh), minutes=int(om))
            t = t - offset if sign == "+" else t + offset
        return t
    day = parse_date(text)
    return dt.datetime(day.year, day.month, day.day) if day else None


def _dict(x):
    return x if isinstance(x, dict) else {}


def _first(x):
    return x[0] if isinstance(x, list) and x else None


def _str(x):
    return x if isinstance(x, str) else None


def patient_id(resource):
    ref = _str(_dict(resource.get("subject")).get("reference")) or ""
    return ref.replace("urn:uuid:", "").replace("Patient/", "")


def code_and_label(resource):
    code = _dict(resource.get("code"))
    first = _dict(_first(code.get("coding")))
    display = _str(first.get("display"))
    label = display if display not in (None, "") else _str(code.get("text"))
    return _str(first.get("code")), label


def number(x):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    x = float(x)
    return None if math.isnan(x) else x


def age_at(birth, as_of=AS_OF):
    return None if birth is None else math.floor((as_of - birth).days / 365)


def entries(files: list[dict]) -> list[tuple[str, int, dict]]:
    """(source_file, entry_index, resource) for every entry with an object resource."""
    out = []
    for f in files:
        if not ACCEPTED.match(f["path"]):
            continue
        doc = json.loads(f["content"])
        entry = doc.get("entry") if isinstance(doc, dict) else None
        if not isinstance(entry, list):
            continue
        for i, e in enumerate(entry):
            res = _dict(e).get("resource")
            if isinstance(res, dict):
                out.append((f["path"], i, res))
    return out


def flat_tables(files: list[dict]) -> dict[str, list[dict]]:
    tables = {t: [] for t in TYPES.values()}
    for source, index, r in entries(files):
        kind = r.get("resourceType")
        key = {"source_file": source, "entry_index": index}
        if kind == "Patient":
            name = _dict(_first(r.get("name")))
            given = name.get("given")
            given_text = " ".join(g for g in given if isinstance(g, str)) if isinstance(given, list) else ""
            family = _str(name.get("family")) or ""
            address = _dict(_first(r.get("address")))
            birth = parse_date(r.get("birthDate"))
            died = r.get("deceasedDateTime")
            tables["patients"].append(dict(
                patient_id=_str(r.get("id")), full_name=(given_text + " " + family).strip(" "),
                gender=_str(r.get("gender")), birth_date=birth,
                city=_str(address.get("city")), state=_str(address.get("state")),
                deceased=(isinstance(died, str) and len(died) > 0) or r.get("deceasedBoolean") is True,
                age=age_at(birth), **key))
        elif kind == "Condition":
            code, label = code_and_label(r)
            status = _dict(_first(_dict(r.get("clinicalStatus")).get("coding"))).get("code")
            tables["conditions"].append(dict(
                patient_id=patient_id(r), condition_code=code, condition_label=label,
                onset_date=parse_instant(r.get("onsetDateTime")), clinical_status=_str(status), **key))
        elif kind == "Observation":
            code, label = code_and_label(r)
            q = _dict(r.get("valueQuantity"))
            tables["observations"].append(dict(
                patient_id=patient_id(r), obs_code=code, obs_label=label, value=number(q.get("value")),
                unit=_str(q.get("unit")), effective_date=parse_instant(r.get("effectiveDateTime")), **key))
        elif kind == "Encounter":
            period = _dict(r.get("period"))
            tables["encounters"].append(dict(
                patient_id=patient_id(r), encounter_class=_str(_dict(r.get("class")).get("code")),
                start_date=parse_instant(period.get("start")), end_date=parse_instant(period.get("end")), **key))
    return tables


def chronic_flags(conditions):
    out = {}
    for c in conditions:
        label = (c["condition_label"] or "").lower() if c["condition_label"] is not None else None
        f = out.setdefault(c["patient_id"], {"diabetes": False, "hypertension": False})
        if label is not None:
            f["diabetes"] |= "diabetes" in label
            f["hypertension"] |= "hypertension" in label
    return out


def _rank(reading, tie_breaks):
    t = reading["effective_date"]
    return (t is None, t or dt.datetime.min) + tuple(reading[k] for k in tie_breaks)


def latest(readings, tie_breaks=("source_file", "entry_index")):
    """{(patient_id, metric): value} by the 'latest usable reading' rule."""
    best, seen = {}, set()
    for r in readings:
        key = (r["patient_id"], r["metric"])
        seen.add(key)
        if r["value"] is None:
            continue
        if key not in best or _rank(r, tie_breaks) > _rank(best[key], tie_breaks):
            best[key] = r
    return {k: (best[k]["value"] if k in best else None) for k in seen}


def metric_readings(observations, codes=CODES):
    return [dict(o, metric=codes[o["obs_code"]]) for o in observations if o["obs_code"] in codes]


def points(value, edges, top):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return 0
    for i, e in enumerate(edges):
        if value < e:
            return i
    return top


def hba1c_points(v):
    if v is None or math.isnan(v):
        return 0
    return 0 if v < 5.7 else 1 if v < 6.5 else 3


def score_row(row):
    s = (points(row["age"], (40, 55, 70), 3) + points(row["bmi"], (25, 30, 35), 3)
         + points(row["systolic_bp"], (130, 140, 160), 3) + hba1c_points(row["hba1c"])
         + 2 * bool(row["diabetes"]) + 2 * bool(row["hypertension"]))
    return s, ("faible" if s <= 3 else "modéré" if s <= 7 else "élevé")


def patient_dataset(tables, metric_values=None):
    flags = chronic_flags(tables["conditions"])
    if metric_values is None:
        metric_values = latest(metric_readings(tables["observations"]))
    rows = []
    for p in tables["patients"]:
        row = {k: p[k] for k in ("patient_id", "full_name", "gender", "birth_date", "city", "state", "deceased", "age")}
        f = flags.get(p["patient_id"], {})
        row["diabetes"] = f.get("diabetes", False)
        row["hypertension"] = f.get("hypertension", False)
        for m in METRICS:
            row[m] = metric_values.get((p["patient_id"], m))
        row["risk_score"], row["risk_category"] = score_row(row)
        rows.append(row)
    return rows


def feed_rows(messages):
    """One flat row per distinct message_id with a resource."""
    out = {}
    for m in messages:
        r = m["resource"]
        if r is None or m["message_id"] in out:
            continue
        code, label = code_and_label(r)
        q = _dict(r.get("valueQuantity"))
        out[m["message_id"]] = dict(
            message_id=m["message_id"], received_at=m["received_at"], sender=m["sender"],
            resource_id=r.get("id"), version_id=_dict(r.get("meta")).get("versionId"), status=r.get("status"),
            patient_id=patient_id(r), obs_code=code, obs_label=label, value=number(q.get("value")),
            unit=q.get("unit"), effective_date=parse_instant(r.get("effectiveDateTime")))
    return list(out.values())


def feed_current(rows):
    best = {}
    for r in rows:
        if r["resource_id"] is None:
            continue
        if r["resource_id"] not in best or r["message_id"] > best[r["resource_id"]]["message_id"]:
            best[r["resource_id"]] = r
    return list(best.values())
