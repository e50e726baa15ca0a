"""DuckDB SQL stating feed reports over the `observation_messages` table.

METRIC_TRENDS_MONTHLY_SQL follows `feed.metric_trends_monthly`: replays
removed, the greatest message_id per resource id is current, entered-in-error
left out, the five scoring codes, non-NULL value and time, months of the UTC
time. FEED_QUALITY_BY_SENDER_SQL follows `feed.feed_quality_by_sender`.
"""

_INSTANT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})"


def _utc_time(text: str) -> str:
    """The FHIR time rule as a DuckDB expression over the SQL expression `text`."""
    return rf"""CASE
      WHEN regexp_full_match({text}, '{_INSTANT}') THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ))
      WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN CAST(try_cast({text} AS DATE) AS TIMESTAMP)
      WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}') THEN CAST(try_cast({text} || '-01' AS DATE) AS TIMESTAMP)
      WHEN regexp_full_match({text}, '\d{{4}}') THEN CAST(try_cast({text} || '-01-01' AS DATE) AS TIMESTAMP)
    END"""


METRIC_TRENDS_MONTHLY_SQL = f"""
WITH flat AS (
  SELECT DISTINCT message_id,
         resource.id AS resource_id,
         resource.status AS status,
         replace(replace(coalesce(resource.subject.reference, ''), 'urn:uuid:', ''), 'Patient/', '') AS patient_id,
         resource.code.coding[1].code AS obs_code,
         CASE WHEN isnan(resource.valueQuantity.value) THEN NULL ELSE resource.valueQuantity.value END AS value,
         resource.effectiveDateTime AS t
  FROM observation_messages WHERE resource IS NOT NULL
), current AS (
  SELECT * FROM flat WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY message_id DESC) = 1
), timed AS (
  SELECT *, {_utc_time("t")} AS effective_date
  FROM current WHERE coalesce(status, '') <> 'entered-in-error'
)
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month,
       CASE obs_code WHEN '39156-5' THEN 'bmi' WHEN '8480-6' THEN 'systolic_bp' WHEN '8462-4' THEN 'diastolic_bp'
                     WHEN '4548-4' THEN 'hba1c' WHEN '2339-0' THEN 'glucose' END AS metric,
       COUNT(*) AS nb_readings, COUNT(DISTINCT patient_id) AS nb_patients, AVG(value) AS mean_value
FROM timed
WHERE obs_code IN ('39156-5', '8480-6', '8462-4', '4548-4', '2339-0') AND value IS NOT NULL AND effective_date IS NOT NULL
GROUP BY ALL
"""

FEED_QUALITY_BY_SENDER_SQL = f"""
WITH per_message AS (
  SELECT sender, message_id, COUNT(*) AS copies,
         any_value(resource) AS resource, any_value(received_at) AS received_at
  FROM observation_messages GROUP BY sender, message_id
), timed AS (
  SELECT *, resource.status AS status, {_utc_time("resource.effectiveDateTime")} AS effective_date
  FROM per_message
)
SELECT sender,
       CAST(SUM(copies) AS BIGINT) AS n_messages,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS n_replays,
       COUNT(*) FILTER (WHERE resource IS NULL) AS n_without_resource,
       COUNT(*) FILTER (WHERE status = 'amended') AS n_corrections,
       COUNT(*) FILTER (WHERE status = 'entered-in-error') AS n_entered_in_error,
       COUNT(*) FILTER (WHERE resource IS NOT NULL AND effective_date IS NULL) AS n_undated,
       COUNT(*) FILTER (WHERE epoch_ms(timezone('UTC', received_at)) // 1000
                              - epoch_ms(effective_date) // 1000 > 5 * 86400) AS n_late
FROM timed GROUP BY sender
"""
