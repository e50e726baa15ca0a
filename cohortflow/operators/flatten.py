"""Flatten decoded FHIR resources into the four typed resource tables.

Each function takes the entries produced by `sources.bundles.entries` (with the
decoded struct `r`) and returns its table in the declared column order, with
`source_file` and `entry_index` identifying the entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow import vocabulary as V
from cohortflow.functions import fhir

_KEY = ("source_file", "entry_index")


def age_at(birth_date: Column, as_of: dt.date | Column | None = None) -> Column:
    """Whole 365-day periods from birth to `as_of` (default: today): floor(days / 365).

    Not calendar age: it keeps counting after death, is negative for a birth
    after `as_of`, and is NULL without a birth date.
    """
    as_of_col = F.current_date() if as_of is None else as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.floor(F.datediff(as_of_col, birth_date) / F.lit(365)).cast("bigint")


def patient_columns(r: Column, as_of: dt.date | Column | None = None) -> list[Column]:
    """Patient fields of a decoded resource, in the patients table order."""
    names = F.from_json(r.getField("name"), S.HUMAN_NAMES, {"mode": "PERMISSIVE"})
    name = fhir.first(names)
    full_name = F.trim(F.concat_ws(" ", F.array_join(name.getField("given"), " "), name.getField("family")))
    address = fhir.first(r.getField("address"))
    birth_date = fhir.parse_date(r.getField("birthDate"))
    deceased = (
        F.coalesce(F.length(r.getField("deceasedDateTime")) > 0, F.lit(False))
        | F.coalesce(r.getField("deceasedBoolean"), F.lit(False))
    )
    return [
        r.getField("id").alias("patient_id"),
        F.coalesce(full_name, F.lit("")).alias("full_name"),
        r.getField("gender").alias("gender"),
        birth_date.alias("birth_date"),
        address.getField("city").alias("city"),
        address.getField("state").alias("state"),
        deceased.alias("deceased"),
        age_at(birth_date, as_of).alias("age"),
    ]


def condition_columns(r: Column) -> list[Column]:
    code = r.getField("code")
    return [
        fhir.patient_id_from_reference(r.getField("subject").getField("reference")).alias("patient_id"),
        fhir.coding_code(code).alias("condition_code"),
        fhir.coding_label(code).alias("condition_label"),
        fhir.parse_instant(r.getField("onsetDateTime")).alias("onset_date"),
        fhir.first(r.getField("clinicalStatus").getField("coding")).getField("code").alias("clinical_status"),
    ]


def observation_columns(r: Column) -> list[Column]:
    code = r.getField("code")
    quantity = r.getField("valueQuantity")
    return [
        fhir.patient_id_from_reference(r.getField("subject").getField("reference")).alias("patient_id"),
        fhir.coding_code(code).alias("obs_code"),
        fhir.coding_label(code).alias("obs_label"),
        fhir.nan_to_null(quantity.getField("value")).alias("value"),
        quantity.getField("unit").alias("unit"),
        fhir.parse_instant(r.getField("effectiveDateTime")).alias("effective_date"),
    ]


def encounter_columns(r: Column) -> list[Column]:
    period = r.getField("period")
    return [
        fhir.patient_id_from_reference(r.getField("subject").getField("reference")).alias("patient_id"),
        r.getField("class").getField("code").alias("encounter_class"),
        fhir.parse_instant(period.getField("start")).alias("start_date"),
        fhir.parse_instant(period.getField("end")).alias("end_date"),
    ]


def _of_type(entries: DataFrame, resource_type: str) -> DataFrame:
    return entries.filter(F.col("r.resourceType") == F.lit(resource_type))


def fhir_patients(entries: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    return _of_type(entries, "Patient").select(*patient_columns(F.col("r"), as_of), *_KEY)


def fhir_conditions(entries: DataFrame) -> DataFrame:
    return _of_type(entries, "Condition").select(*condition_columns(F.col("r")), *_KEY)


def fhir_observations(entries: DataFrame) -> DataFrame:
    return _of_type(entries, "Observation").select(*observation_columns(F.col("r")), *_KEY)


def fhir_encounters(entries: DataFrame) -> DataFrame:
    return _of_type(entries, "Encounter").select(*encounter_columns(F.col("r")), *_KEY)


def flat_resources(entries: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """All four tables in one pass: one row per entry with `resource_table` and every flat column.

    Entries of other resource types are kept with resource_table 'other' and
    NULL fields so that per-file counts can include them. Writing this frame
    partitioned by `resource_table` stages all four tables from a single decode
    of the landed documents.
    """
    r = F.col("r")
    rtype = r.getField("resourceType")
    table = F.lit("other")
    for resource_type, name in reversed(list(V.RESOURCE_TABLES.items())):
        table = F.when(rtype == F.lit(resource_type), F.lit(name)).otherwise(table)

    def only(resource_type: str, columns: list[Column]) -> list[Column]:
        return [F.when(rtype == F.lit(resource_type), c) for c in columns]

    def named(columns: list[Column], names: list[str]) -> list[Column]:
        return [c.alias(n) for c, n in zip(columns, names)]

    pat = named(only("Patient", patient_columns(r, as_of)), ["p_" + n for n in S.column_names(S.PATIENT_COLUMNS)])
    cond = named(only("Condition", condition_columns(r)), S.column_names(S.CONDITIONS)[:5])
    obs = named(only("Observation", observation_columns(r)), ["o_" + n for n in S.column_names(S.OBSERVATIONS)[:6]])
    enc = named(only("Encounter", encounter_columns(r)), ["e_" + n for n in S.column_names(S.ENCOUNTERS)[:4]])
    modified = [F.col("modified_at")] if "modified_at" in entries.columns else [F.lit(None).cast("timestamp").alias("modified_at")]
    return entries.select(table.alias("resource_table"), *_KEY, *modified, *pat, *cond, *obs, *enc)


def table_from_flat(flat: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select one resource table, in its declared schema, from `flat_resources` rows.

    `extra` names further staged columns to keep, such as `modified_at`.
    """
    prefix = {"patients": "p_", "conditions": "", "observations": "o_", "encounters": "e_"}[table]
    schema = S.RESOURCE_TABLE_SCHEMAS[table]
    cols = []
    for field in schema.fields:
        source = field.name if field.name in _KEY else prefix + field.name
        cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return flat.filter(F.col("resource_table") == F.lit(table)).select(*cols, *extra)
