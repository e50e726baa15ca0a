"""DuckDB SQL stating the patient dataset over the `bundle_files` table.

An independent statement of the whole build: accepted files, entries, the
Patient/Condition/Observation rules, chronic flags, the latest usable reading
of each metric, the joins and the score (ages at 2026-08-18). Reports over the
dataset are stated on top of it with `over_bundles`.
"""

from cohortflow.operators.feed_sql import _utc_time

_DATE = r"""CASE
      WHEN regexp_full_match(bd, '\d{4}-\d{2}-\d{2}') THEN try_cast(bd AS DATE)
      WHEN regexp_full_match(bd, '\d{4}-\d{2}') THEN try_cast(bd || '-01' AS DATE)
      WHEN regexp_full_match(bd, '\d{4}') THEN try_cast(bd || '-01-01' AS DATE)
    END"""

_SUBJECT = "replace(replace(coalesce(json_extract_string(r, '$.subject.reference'), ''), 'urn:uuid:', ''), 'Patient/', '')"

_LABEL = """CASE WHEN json_extract_string(r, '$.code.coding[0].display') IS NULL
                   OR json_extract_string(r, '$.code.coding[0].display') = ''
              THEN json_extract_string(r, '$.code.text')
              ELSE json_extract_string(r, '$.code.coding[0].display') END"""

# Accepted files, entries, the flat resource rows, flags and the latest reading per metric.
_BASE_CTES = rf"""
accepted AS (
  SELECT path, json_extract(content, '$.entry[*]') AS arr
  FROM bundle_files
  WHERE regexp_full_match(path, 'landing/bundles/[^/_.][^/]*\.json')
    AND json_type(content, '$.entry') = 'ARRAY'
), entries AS (
  SELECT path AS source_file, unnest(range(len(arr))) AS entry_index, unnest(arr) AS e FROM accepted
), resources AS (
  SELECT source_file, entry_index, json_extract(e, '$.resource') AS r FROM entries
  WHERE json_type(e, '$.resource') = 'OBJECT'
), patient_rows AS (
  SELECT source_file, entry_index, json_extract_string(r, '$.id') AS patient_id,
         coalesce(trim(concat_ws(' ',
           CASE WHEN json_type(r, '$.name[0].given') = 'ARRAY'
                THEN array_to_string(list_filter(json_extract_string(r, '$.name[0].given[*]'), lambda x: x IS NOT NULL), ' ')
           END,
           json_extract_string(r, '$.name[0].family'))), '') AS full_name,
         json_extract_string(r, '$.gender') AS gender,
         json_extract_string(r, '$.birthDate') AS bd,
         json_extract_string(r, '$.address[0].city') AS city,
         json_extract_string(r, '$.address[0].state') AS state,
         coalesce(length(json_extract_string(r, '$.deceasedDateTime')) > 0, false)
           OR coalesce(json_type(r, '$.deceasedBoolean') = 'BOOLEAN' AND json_extract_string(r, '$.deceasedBoolean') = 'true', false)
           AS deceased
  FROM resources WHERE json_extract_string(r, '$.resourceType') = 'Patient'
), patients AS (
  SELECT source_file, entry_index, patient_id, full_name, gender, {_DATE} AS birth_date, city, state, deceased,
         CAST(floor(date_diff('day', {_DATE}, DATE '2026-08-18') / 365.0) AS BIGINT) AS age
  FROM patient_rows
), conditions AS (
  SELECT source_file, entry_index, {_SUBJECT} AS patient_id, {_LABEL} AS condition_label
  FROM resources WHERE json_extract_string(r, '$.resourceType') = 'Condition'
), encounters AS (
  SELECT source_file, entry_index, {_SUBJECT} AS patient_id
  FROM resources WHERE json_extract_string(r, '$.resourceType') = 'Encounter'
), observations AS (
  SELECT {_SUBJECT} AS patient_id, source_file, entry_index,
         json_extract_string(r, '$.code.coding[0].code') AS obs_code,
         json_extract_string(r, '$.valueQuantity.unit') AS unit,
         CASE WHEN json_type(r, '$.valueQuantity.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(r, '$.valueQuantity.value') AS DOUBLE) END AS raw_value,
         {_utc_time("json_extract_string(r, '$.effectiveDateTime')")} AS effective_date
  FROM resources WHERE json_extract_string(r, '$.resourceType') = 'Observation'
), flags AS (
  SELECT patient_id,
         coalesce(bool_or(contains(lower(condition_label), 'diabetes')), false) AS diabetes,
         coalesce(bool_or(contains(lower(condition_label), 'hypertension')), false) AS hypertension
  FROM conditions GROUP BY patient_id
), readings AS (
  SELECT patient_id, source_file, entry_index, effective_date, unit,
         CASE obs_code WHEN '39156-5' THEN 'bmi' WHEN '8480-6' THEN 'systolic_bp' WHEN '8462-4' THEN 'diastolic_bp'
                       WHEN '4548-4' THEN 'hba1c' WHEN '2339-0' THEN 'glucose' END AS metric,
         CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value
  FROM observations WHERE obs_code IN ('39156-5', '8480-6', '8462-4', '4548-4', '2339-0')
), latest AS (
  SELECT patient_id, metric,
         first(value ORDER BY effective_date IS NULL DESC, effective_date DESC, source_file DESC, entry_index DESC)
           FILTER (WHERE value IS NOT NULL) AS value
  FROM readings GROUP BY patient_id, metric
)"""

def _metric_pivot(source: str) -> str:
    """One column per metric from (patient_id, metric, value) rows of `source`."""
    return f"""metric_pivot AS (
  SELECT patient_id,
         max(value) FILTER (WHERE metric = 'bmi') AS bmi,
         max(value) FILTER (WHERE metric = 'diastolic_bp') AS diastolic_bp,
         max(value) FILTER (WHERE metric = 'glucose') AS glucose,
         max(value) FILTER (WHERE metric = 'hba1c') AS hba1c,
         max(value) FILTER (WHERE metric = 'systolic_bp') AS systolic_bp
  FROM {source} GROUP BY patient_id
)"""


# Patients joined to flags and the metric pivot, scored: the `patient_dataset` CTE.
_FINAL_CTES = rf"""joined AS (
  SELECT p.patient_id, p.full_name, p.gender, p.birth_date, p.city, p.state, p.deceased, p.age,
         coalesce(f.diabetes, false) AS diabetes, coalesce(f.hypertension, false) AS hypertension,
         m.bmi, m.diastolic_bp, m.glucose, m.hba1c, m.systolic_bp
  FROM patients p
  LEFT JOIN flags f ON f.patient_id = p.patient_id
  LEFT JOIN metric_pivot m ON m.patient_id = p.patient_id
), scored AS (
  SELECT *, CAST(
      (CASE WHEN age IS NULL THEN 0 WHEN age < 40 THEN 0 WHEN age < 55 THEN 1 WHEN age < 70 THEN 2 ELSE 3 END)
    + (CASE WHEN bmi IS NULL THEN 0 WHEN bmi < 25 THEN 0 WHEN bmi < 30 THEN 1 WHEN bmi < 35 THEN 2 ELSE 3 END)
    + (CASE WHEN systolic_bp IS NULL THEN 0 WHEN systolic_bp < 130 THEN 0 WHEN systolic_bp < 140 THEN 1
            WHEN systolic_bp < 160 THEN 2 ELSE 3 END)
    + (CASE WHEN hba1c IS NULL THEN 0 WHEN hba1c < 5.7 THEN 0 WHEN hba1c < 6.5 THEN 1 ELSE 3 END)
    + (CASE WHEN diabetes THEN 2 ELSE 0 END) + (CASE WHEN hypertension THEN 2 ELSE 0 END) AS BIGINT) AS risk_score
  FROM joined
), patient_dataset AS (
  SELECT patient_id, full_name, gender, birth_date, city, state, deceased, age, diabetes, hypertension,
         bmi, diastolic_bp, glucose, hba1c, systolic_bp, risk_score,
         CASE WHEN risk_score <= 3 THEN 'faible' WHEN risk_score <= 7 THEN 'modéré' ELSE 'élevé' END AS risk_category
  FROM scored
)"""

PATIENT_DATASET_CTE = f"{_BASE_CTES},\n{_metric_pivot('latest')},\n{_FINAL_CTES}"

PATIENT_DATASET_SQL = f"WITH {PATIENT_DATASET_CTE}\nSELECT * FROM patient_dataset"


def over_bundles(report_sql: str) -> str:
    """A statement over a `patient_dataset` table, restated over `bundle_files`."""
    body = report_sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {PATIENT_DATASET_CTE},\n{body[5:]}"
    return f"WITH {PATIENT_DATASET_CTE}\n{body}"


def _over(sql: str) -> str:
    return f"WITH {PATIENT_DATASET_CTE}\n{sql.strip()}"


FHIR_PATIENTS_SQL = _over("""
SELECT patient_id, full_name, gender, birth_date, city, state, deceased, age, source_file, entry_index FROM patients
""")

PATIENT_AGE_SQL = _over("SELECT source_file, entry_index, patient_id, birth_date, age FROM patients")

CHRONIC_FLAGS_SQL = _over("SELECT patient_id, diabetes, hypertension FROM flags")

LATEST_OBSERVATIONS_SQL = _over("SELECT patient_id, metric, value FROM latest")

LATEST_OBSERVATIONS_PIVOT_SQL = _over("""
SELECT patient_id, bmi, diastolic_bp, glucose, hba1c, systolic_bp FROM metric_pivot
""")

PATIENTS_WITH_FLAGS_SQL = _over("""
SELECT p.source_file, p.entry_index, p.patient_id,
       coalesce(f.diabetes, false) AS diabetes, coalesce(f.hypertension, false) AS hypertension
FROM patients p LEFT JOIN flags f ON f.patient_id = p.patient_id
""")

PATIENTS_WITH_METRICS_SQL = _over("""
SELECT p.source_file, p.entry_index, p.patient_id, m.bmi, m.diastolic_bp, m.glucose, m.hba1c, m.systolic_bp
FROM patients p LEFT JOIN metric_pivot m ON m.patient_id = p.patient_id
""")

RESOURCE_COUNTS_SQL = _over("""
SELECT t.resource_table, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM (VALUES (1, 'patients'), (2, 'conditions'), (3, 'observations'), (4, 'encounters')) AS t(ord, resource_table)
LEFT JOIN (
  SELECT CASE json_extract_string(r, '$.resourceType') WHEN 'Patient' THEN 'patients' WHEN 'Condition' THEN 'conditions'
              WHEN 'Observation' THEN 'observations' WHEN 'Encounter' THEN 'encounters' END AS resource_table,
         COUNT(*) AS n
  FROM resources GROUP BY 1
) c ON c.resource_table = t.resource_table
ORDER BY t.ord
""")

BUNDLE_INGEST_SQL = _over(r"""
SELECT f.path,
       CAST(count(CASE WHEN rt = 'Patient' THEN 1 END) AS BIGINT) AS n_patients,
       CAST(count(CASE WHEN rt = 'Condition' THEN 1 END) AS BIGINT) AS n_conditions,
       CAST(count(CASE WHEN rt = 'Observation' THEN 1 END) AS BIGINT) AS n_observations,
       CAST(count(CASE WHEN rt = 'Encounter' THEN 1 END) AS BIGINT) AS n_encounters,
       CAST(count(CASE WHEN x.source_file IS NOT NULL
                        AND (rt IS NULL OR rt NOT IN ('Patient', 'Condition', 'Observation', 'Encounter')) THEN 1 END)
            AS BIGINT) AS n_other
FROM (SELECT path FROM bundle_files WHERE regexp_full_match(path, 'landing/bundles/[^/_.][^/]*\.json')) f
LEFT JOIN (SELECT source_file, json_extract_string(r, '$.resourceType') AS rt FROM resources) x ON x.source_file = f.path
GROUP BY f.path
""")

ORPHAN_RESOURCES_SQL = _over("""
SELECT resource_table, patient_id, COUNT(*) AS n_rows FROM (
  SELECT 'conditions' AS resource_table, patient_id FROM conditions
  UNION ALL SELECT 'observations', patient_id FROM observations
  UNION ALL SELECT 'encounters', patient_id FROM encounters
) o
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = o.patient_id)
GROUP BY resource_table, patient_id
""")

METRIC_UNIT_AUDIT_SQL = _over("""
SELECT metric, unit, COUNT(*) AS n_readings, COUNT(value) AS n_with_value, min(value) AS min_value,
       max(value) AS max_value
FROM readings GROUP BY metric, unit
""")

FLAGS_BY_VOCABULARY_SQL = f"""WITH {PATIENT_DATASET_CTE},
vocabulary AS (SELECT DISTINCT flag, lower(keyword) AS kw FROM flag_keywords)
SELECT c.patient_id, v.flag,
       coalesce(bool_or(c.condition_label IS NOT NULL AND contains(lower(c.condition_label), v.kw)), false) AS flagged
FROM conditions c CROSS JOIN vocabulary v
GROUP BY c.patient_id, v.flag
"""

LATEST_BY_METRIC_VOCABULARY_SQL = _over("""
SELECT o.patient_id, c.metric,
       first(o.value ORDER BY o.effective_date IS NULL DESC, o.effective_date DESC, o.source_file DESC, o.entry_index DESC)
         FILTER (WHERE o.value IS NOT NULL) AS value
FROM (SELECT *, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value FROM observations) o
JOIN metric_codes c ON c.obs_code = o.obs_code
GROUP BY o.patient_id, c.metric
""")

PSEUDONYMIZED_EXPORT_SQL = _over("""
SELECT sha256('cohort-export-v1' || patient_id) AS pseudo_id, gender, city, state, deceased, age, diabetes,
       hypertension, bmi, diastolic_bp, glucose, hba1c, systolic_bp, risk_score, risk_category
FROM patient_dataset
""")

BUNDLE_VALIDATION_SQL = r"""
WITH checked AS (
  SELECT path,
         coalesce(regexp_full_match(path, 'landing/bundles/[^/_.][^/]*\.json'), false) AS name_ok,
         coalesce(json_valid(content), false) AS valid_json,
         content
  FROM bundle_files
), shaped AS (
  SELECT *,
         valid_json AND json_type(content) = 'OBJECT' AND json_extract_string(content, '$.resourceType') = 'Bundle' AS is_bundle,
         CASE WHEN valid_json AND json_type(content) = 'OBJECT' AND json_type(content, '$.entry') = 'ARRAY'
              THEN CAST(json_array_length(content, '$.entry') AS BIGINT) END AS n_entries
  FROM checked
)
SELECT path, name_ok, valid_json,
       CASE WHEN NOT name_ok THEN 'ignored' WHEN NOT valid_json OR NOT is_bundle OR coalesce(n_entries, 0) = 0
            THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN NOT name_ok THEN 'name' WHEN NOT valid_json THEN 'invalid_json' WHEN NOT is_bundle THEN 'not_bundle'
            WHEN coalesce(n_entries, 0) = 0 THEN 'no_entry' END AS reason,
       n_entries
FROM shaped
"""

PATIENT_DATASET_WITH_FEED_SQL = f"""WITH {_BASE_CTES},
feed AS (
  SELECT DISTINCT message_id, resource.id AS resource_id, resource.status AS status,
         replace(replace(coalesce(resource.subject.reference, ''), 'urn:uuid:', ''), 'Patient/', '') AS patient_id,
         resource.code.coding[1].code AS obs_code,
         CASE WHEN isnan(resource.valueQuantity.value) THEN NULL ELSE resource.valueQuantity.value END AS value,
         {_utc_time("resource.effectiveDateTime")} AS effective_date
  FROM observation_messages WHERE resource IS NOT NULL
), feed_current AS (
  SELECT * FROM feed WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY message_id DESC) = 1
), candidates AS (
  SELECT patient_id, metric, value, effective_date, false AS from_feed, NULL::BIGINT AS message_id, source_file, entry_index
  FROM readings
  UNION ALL
  SELECT patient_id,
         CASE obs_code WHEN '39156-5' THEN 'bmi' WHEN '8480-6' THEN 'systolic_bp' WHEN '8462-4' THEN 'diastolic_bp'
                       WHEN '4548-4' THEN 'hba1c' WHEN '2339-0' THEN 'glucose' END,
         value, effective_date, true, message_id, NULL, NULL
  FROM feed_current
  WHERE coalesce(status, '') <> 'entered-in-error' AND obs_code IN ('39156-5', '8480-6', '8462-4', '4548-4', '2339-0')
), best AS (
  SELECT patient_id, metric,
         first(value ORDER BY effective_date IS NULL DESC, effective_date DESC, from_feed DESC, message_id DESC NULLS LAST,
                              source_file DESC NULLS LAST, entry_index DESC NULLS LAST) FILTER (WHERE value IS NOT NULL) AS value
  FROM candidates GROUP BY patient_id, metric
),
{_metric_pivot("best")},
{_FINAL_CTES}
SELECT * FROM patient_dataset
"""
