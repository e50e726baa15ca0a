"""Declared schemas of the inputs, the resource tables and the patient dataset.

Every table keeps its declared schema even when empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- input tables

BUNDLE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

CORRUPT_FIELD = "_corrupt_record"

# Top level of a landed document. Each entry's resource stays JSON text so that
# resource types reusing a field name with another shape never break the parse.
BUNDLE_DOCUMENT = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("entry", T.ArrayType(T.StructType([T.StructField("resource", T.StringType())]))),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# Top level only, for listing and validation: entry bodies are skipped, not re-encoded.
SCAN_DOCUMENT = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("entry", T.ArrayType(T.StructType([T.StructField("fullUrl", T.StringType())]))),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

_CODING = T.ArrayType(T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("display", T.StringType()),
]))
_CODE = T.StructType([T.StructField("coding", _CODING), T.StructField("text", T.StringType())])
_REFERENCE = T.StructType([T.StructField("reference", T.StringType())])

# One schema that covers the fields read from the four resource types. It is
# applied permissively: a field of another shape becomes NULL, the rest stays.
RESOURCE = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("id", T.StringType()),
    # Patient. `name` is kept as JSON text: other resource types use the same
    # key for a plain string, which would otherwise fail the whole document.
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthDate", T.StringType()),
    T.StructField("address", T.ArrayType(T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]))),
    T.StructField("deceasedDateTime", T.StringType()),
    T.StructField("deceasedBoolean", T.BooleanType()),
    # Condition, Observation, Encounter
    T.StructField("subject", _REFERENCE),
    T.StructField("code", _CODE),
    T.StructField("onsetDateTime", T.StringType()),
    T.StructField("clinicalStatus", T.StructType([
        T.StructField("coding", T.ArrayType(T.StructType([T.StructField("code", T.StringType())]))),
    ])),
    T.StructField("valueQuantity", T.StructType([
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ])),
    T.StructField("effectiveDateTime", T.StringType()),
    T.StructField("class", T.StructType([T.StructField("code", T.StringType())])),
    T.StructField("period", T.StructType([
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
    ])),
])

# A document decoded straight into typed resources (the common, single-pass case).
TYPED_DOCUMENT = T.StructType([
    T.StructField("entry", T.ArrayType(T.StructType([T.StructField("resource", RESOURCE)]))),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# A Patient's `name` text decoded as a list of HumanName.
HUMAN_NAMES = T.ArrayType(T.StructType([
    T.StructField("given", T.ArrayType(T.StringType())),
    T.StructField("family", T.StringType()),
]))

# ---------------------------------------------------------------- resource tables

_ENTRY_KEY = [T.StructField("source_file", T.StringType()), T.StructField("entry_index", T.LongType())]

PATIENT_COLUMNS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("deceased", T.BooleanType()),
    T.StructField("age", T.LongType()),
])
PATIENTS = T.StructType(PATIENT_COLUMNS.fields + _ENTRY_KEY)

CONDITIONS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("condition_code", T.StringType()),
    T.StructField("condition_label", T.StringType()),
    T.StructField("onset_date", T.TimestampType()),
    T.StructField("clinical_status", T.StringType()),
] + _ENTRY_KEY)

OBSERVATIONS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("obs_code", T.StringType()),
    T.StructField("obs_label", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("effective_date", T.TimestampType()),
] + _ENTRY_KEY)

ENCOUNTERS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("encounter_class", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
] + _ENTRY_KEY)

RESOURCE_TABLE_SCHEMAS = {
    "patients": PATIENTS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
    "encounters": ENCOUNTERS,
}

# ---------------------------------------------------------------- patient dataset

PATIENT_DATASET = T.StructType(PATIENT_COLUMNS.fields + [
    T.StructField("diabetes", T.BooleanType()),
    T.StructField("hypertension", T.BooleanType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("diastolic_bp", T.DoubleType()),
    T.StructField("glucose", T.DoubleType()),
    T.StructField("hba1c", T.DoubleType()),
    T.StructField("systolic_bp", T.DoubleType()),
    T.StructField("risk_score", T.LongType()),
    T.StructField("risk_category", T.StringType()),
])

# ---------------------------------------------------------------- observation feed

FEED_READINGS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("obs_code", T.StringType()),
    T.StructField("obs_label", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("effective_date", T.TimestampType()),
])


OBSERVATION_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("resource", T.StructType([
        T.StructField("resourceType", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("meta", T.StructType([
            T.StructField("versionId", T.StringType()),
            T.StructField("lastUpdated", T.StringType()),
        ])),
        T.StructField("status", T.StringType()),
        T.StructField("subject", _REFERENCE),
        T.StructField("code", T.StructType([
            T.StructField("coding", T.ArrayType(T.StructType([
                T.StructField("system", T.StringType()),
                T.StructField("code", T.StringType()),
                T.StructField("display", T.StringType()),
            ]))),
            T.StructField("text", T.StringType()),
        ])),
        T.StructField("valueQuantity", T.StructType([
            T.StructField("value", T.DoubleType()),
            T.StructField("unit", T.StringType()),
        ])),
        T.StructField("effectiveDateTime", T.StringType()),
    ])),
])

FEED_LATEST = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("effective_date", T.TimestampType()),
    T.StructField("message_id", T.LongType()),
])

PATIENT_MASTER = T.StructType(PATIENTS.fields + [
    T.StructField("n_versions", T.LongType()),
    T.StructField("last_modified_at", T.TimestampType()),
])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

PRESSURE_EPISODES = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("first_reading", T.TimestampType()),
    T.StructField("last_reading", T.TimestampType()),
    T.StructField("nb_readings", T.LongType()),
    T.StructField("max_value", T.DoubleType()),
])
