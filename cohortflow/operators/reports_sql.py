"""DuckDB SQL stating the reports over a `patient_dataset` table.

Used to check the DataFrame reports. Percents and rounded means use integer
arithmetic so that exact halves round up in both engines.
"""


def _pct(k: str, n: str) -> str:
    return f"CASE WHEN ({n}) = 0 THEN NULL ELSE CAST(((2000 * ({k}) + ({n})) // (2 * ({n}))) AS DOUBLE) / 10 END"


def _mean(x: str, d: int) -> str:
    scaled = f"SUM(CAST(round({x} * 1000000) AS HUGEINT))"
    n = f"COUNT({x})"
    unit = 10 ** d
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST((({scaled} * {2 * unit} + {n} * 1000000) // "
            f"({n} * 2000000)) AS DOUBLE) / {unit} END")


_COUNT_IF = "SUM(CASE WHEN {c} THEN 1 ELSE 0 END)"


def _n(condition: str) -> str:
    return _COUNT_IF.format(c=condition)


OVERALL_PREVALENCE_SQL = f"""
SELECT COUNT(*) AS nb_patients, {_pct(_n("diabetes"), "COUNT(*)")} AS diabetes_pct,
       {_pct(_n("hypertension"), "COUNT(*)")} AS hypertension_pct,
       {_pct(_n("diabetes AND hypertension"), "COUNT(*)")} AS both_pct
FROM patient_dataset
"""

GENDER_COUNTS_SQL = """
SELECT gender, COUNT(*) AS nb_patients, (SELECT COUNT(*) FROM patient_dataset) AS cohort_size
FROM patient_dataset WHERE gender IS NOT NULL GROUP BY gender ORDER BY nb_patients DESC, gender ASC
"""

RISK_CATEGORY_SHARES_SQL = f"""
SELECT c.risk_category, CAST(COUNT(d.risk_category) AS BIGINT) AS nb_patients,
       {_pct("COUNT(d.risk_category)", "(SELECT COUNT(*) FROM patient_dataset)")} AS part_pct
FROM (VALUES (1, 'faible'), (2, 'modéré'), (3, 'élevé')) AS c(ord, risk_category)
LEFT JOIN patient_dataset d ON d.risk_category = c.risk_category
GROUP BY c.ord, c.risk_category ORDER BY c.ord
"""

HIGH_RISK_SHARE_SQL = f"""
SELECT CAST({_n("risk_category = 'élevé'")} AS BIGINT) AS nb_risque_eleve, COUNT(*) AS nb_patients,
       {_pct(_n("risk_category = 'élevé'"), "COUNT(*)")} AS part_pct
FROM patient_dataset
"""

RISK_SCORE_DISTRIBUTION_SQL = f"""
SELECT risk_score, COUNT(*) AS nb_patients, {_pct("COUNT(*)", "(SELECT COUNT(*) FROM patient_dataset)")} AS part_pct
FROM patient_dataset GROUP BY risk_score ORDER BY risk_score
"""

AGE_BAND_RIGHT_CLOSED_SQL = """
SELECT patient_id, age,
       CASE WHEN age > 18 AND age <= 30 THEN '18-29' WHEN age > 30 AND age <= 45 THEN '30-44'
            WHEN age > 45 AND age <= 60 THEN '45-59' WHEN age > 60 AND age <= 75 THEN '60-74'
            WHEN age > 75 AND age <= 120 THEN '75+' END AS age_group
FROM patient_dataset
"""

PREVALENCE_BY_AGE_GROUP_SQL = f"""
WITH grouped AS ({AGE_BAND_RIGHT_CLOSED_SQL.replace("SELECT patient_id, age,", "SELECT diabetes,")})
SELECT g.age_group, CAST(COUNT(x.age_group) AS BIGINT) AS nb_patients,
       CAST(SUM(CASE WHEN x.diabetes THEN 1 ELSE 0 END) AS BIGINT) AS nb_diabetiques,
       CASE WHEN COUNT(x.age_group) = 0 THEN NULL
            ELSE CAST(SUM(CASE WHEN x.diabetes THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / CAST(COUNT(x.age_group) AS DOUBLE)
       END AS prevalence_pct
FROM (VALUES (1, '18-29'), (2, '30-44'), (3, '45-59'), (4, '60-74'), (5, '75+')) AS g(ord, age_group)
LEFT JOIN grouped x ON x.age_group = g.age_group
GROUP BY g.ord, g.age_group ORDER BY g.ord
"""

HIGH_RISK_COHORT_SQL = """
SELECT patient_id, age, gender, city, bmi, systolic_bp, hba1c, risk_score, risk_category
FROM patient_dataset WHERE risk_category = 'élevé'
"""

FOLLOW_UP_LIST_SQL = """
SELECT patient_id, full_name, age, city, bmi, systolic_bp, hba1c, risk_category
FROM patient_dataset WHERE bmi > 28 AND systolic_bp > 140
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT COUNT(*) AS nb_patients, {_pct(_n("diabetes"), "COUNT(*)")} AS diabetes_pct,
       {_pct(_n("hypertension"), "COUNT(*)")} AS hypertension_pct,
       {_pct(_n("diabetes AND hypertension"), "COUNT(*)")} AS comorbidity_pct,
       {_pct(_n("risk_category = 'élevé'"), "COUNT(*)")} AS high_risk_pct,
       {_mean("risk_score", 1)} AS mean_risk_score
FROM patient_dataset
"""

TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nb_patients DESC, city ASC) AS BIGINT) AS rank, city, nb_patients
FROM (SELECT city, COUNT(*) AS nb_patients FROM patient_dataset WHERE city IS NOT NULL GROUP BY city)
ORDER BY rank LIMIT 10
"""

DATASET_PREVIEW_SQL = """
SELECT patient_id, age, bmi, systolic_bp, hba1c, risk_score, risk_category FROM patient_dataset
ORDER BY patient_id ASC NULLS FIRST, age ASC NULLS FIRST, bmi ASC NULLS FIRST, systolic_bp ASC NULLS FIRST,
         hba1c ASC NULLS FIRST, risk_score ASC NULLS FIRST
LIMIT 5
"""

RISK_POINTS_SQL = """
SELECT patient_id, age_points, bmi_points, systolic_points, hba1c_points, flag_points,
       age_points + bmi_points + systolic_points + hba1c_points + flag_points AS risk_score,
       CASE WHEN age_points + bmi_points + systolic_points + hba1c_points + flag_points <= 3 THEN 'faible'
            WHEN age_points + bmi_points + systolic_points + hba1c_points + flag_points <= 7 THEN 'modéré'
            ELSE 'élevé' END AS risk_category
FROM (
  SELECT patient_id,
    CAST(CASE WHEN age IS NULL OR age < 40 THEN 0 WHEN age < 55 THEN 1 WHEN age < 70 THEN 2 ELSE 3 END AS BIGINT) AS age_points,
    CAST(CASE WHEN bmi IS NULL OR isnan(bmi) OR bmi < 25 THEN 0 WHEN bmi < 30 THEN 1 WHEN bmi < 35 THEN 2 ELSE 3 END AS BIGINT) AS bmi_points,
    CAST(CASE WHEN systolic_bp IS NULL OR isnan(systolic_bp) OR systolic_bp < 130 THEN 0 WHEN systolic_bp < 140 THEN 1
              WHEN systolic_bp < 160 THEN 2 ELSE 3 END AS BIGINT) AS systolic_points,
    CAST(CASE WHEN hba1c IS NULL OR isnan(hba1c) OR hba1c < 5.7 THEN 0 WHEN hba1c < 6.5 THEN 1 ELSE 3 END AS BIGINT) AS hba1c_points,
    CAST((CASE WHEN diabetes THEN 2 ELSE 0 END) + (CASE WHEN hypertension THEN 2 ELSE 0 END) AS BIGINT) AS flag_points
  FROM patient_dataset
)
"""

HIGH_RISK_STATES_SQL = f"""
SELECT state, COUNT(*) AS nb_patients, CAST({_n("risk_category = 'élevé'")} AS BIGINT) AS nb_risque_eleve,
       {_pct(_n("risk_category = 'élevé'"), "COUNT(*)")} AS taux_risque_eleve_pct
FROM patient_dataset GROUP BY state HAVING COUNT(*) >= 10
ORDER BY taux_risque_eleve_pct DESC, state ASC NULLS LAST LIMIT 15
"""

# Cohort membership over `patient_dataset` and `cohort_definitions`.
_MEMBERS = """
members AS (
  SELECT c.cohort_id, d.*
  FROM patient_dataset d
  JOIN cohort_definitions c
    ON d.age IS NOT NULL
   AND d.age BETWEEN coalesce(c.age_min, (SELECT min(age) FROM patient_dataset))
                 AND coalesce(c.age_max, (SELECT max(age) FROM patient_dataset))
   AND (c.genders IS NULL OR len(c.genders) = 0 OR coalesce(list_contains(c.genders, d.gender), false))
   AND (NOT c.only_diabetes OR d.diabetes)
   AND (NOT c.only_hypertension OR d.hypertension)
)"""

COHORT_FILTER_SQL = f"""
WITH {_MEMBERS}
SELECT cohort_id, patient_id, gender, age, diabetes, hypertension, risk_score FROM members
"""

COHORT_KPIS_SQL = f"""
WITH {_MEMBERS}
SELECT c.cohort_id, COUNT(m.cohort_id) AS nb_patients,
       {_pct("SUM(CASE WHEN m.diabetes THEN 1 ELSE 0 END)", "COUNT(m.cohort_id)")} AS prevalence_diabete_pct,
       {_pct("SUM(CASE WHEN m.hypertension THEN 1 ELSE 0 END)", "COUNT(m.cohort_id)")} AS prevalence_hta_pct,
       {_mean("m.risk_score", 1)} AS score_moyen
FROM cohort_definitions c LEFT JOIN members m ON m.cohort_id = c.cohort_id
GROUP BY c.cohort_id
"""

COHORT_RISK_SHARES_SQL = f"""
WITH {_MEMBERS}, sizes AS (
  SELECT c.cohort_id, COUNT(m.cohort_id) AS total FROM cohort_definitions c
  LEFT JOIN members m ON m.cohort_id = c.cohort_id GROUP BY c.cohort_id
)
SELECT s.cohort_id, k.risk_category, CAST(COUNT(m.cohort_id) AS BIGINT) AS nb_patients,
       {_pct("COUNT(m.cohort_id)", "s.total")} AS part_pct
FROM sizes s CROSS JOIN (VALUES ('faible'), ('modéré'), ('élevé')) AS k(risk_category)
LEFT JOIN members m ON m.cohort_id = s.cohort_id AND m.risk_category = k.risk_category
GROUP BY s.cohort_id, k.risk_category, s.total
"""

COHORT_TOP_CITIES_SQL = f"""
WITH {_MEMBERS}
SELECT cohort_id, rank, city, nb_patients FROM (
  SELECT cohort_id, city, nb_patients,
         CAST(row_number() OVER (PARTITION BY cohort_id ORDER BY nb_patients DESC, city ASC) AS BIGINT) AS rank
  FROM (SELECT cohort_id, city, COUNT(*) AS nb_patients FROM members WHERE city IS NOT NULL GROUP BY cohort_id, city)
) WHERE rank <= 10
"""

BMI_SYSTOLIC_POINTS_SQL = f"""
WITH {_MEMBERS}
SELECT cohort_id, bmi, systolic_bp, risk_category, age, gender FROM members
WHERE bmi IS NOT NULL AND systolic_bp IS NOT NULL
"""

REPORT_SQL = {
    "overall_prevalence": OVERALL_PREVALENCE_SQL,
    "gender_counts": GENDER_COUNTS_SQL,
    "risk_category_shares": RISK_CATEGORY_SHARES_SQL,
    "high_risk_share": HIGH_RISK_SHARE_SQL,
    "risk_score_distribution": RISK_SCORE_DISTRIBUTION_SQL,
    "age_band_right_closed": AGE_BAND_RIGHT_CLOSED_SQL,
    "prevalence_by_age_group": PREVALENCE_BY_AGE_GROUP_SQL,
    "high_risk_cohort": HIGH_RISK_COHORT_SQL,
    "follow_up_list": FOLLOW_UP_LIST_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "top_cities": TOP_CITIES_SQL,
    "dataset_preview": DATASET_PREVIEW_SQL,
    "risk_points": RISK_POINTS_SQL,
    "high_risk_states": HIGH_RISK_STATES_SQL,
}

COHORT_SQL = {
    "cohort_filter": COHORT_FILTER_SQL,
    "cohort_kpis": COHORT_KPIS_SQL,
    "cohort_risk_shares": COHORT_RISK_SHARES_SQL,
    "cohort_top_cities": COHORT_TOP_CITIES_SQL,
    "bmi_systolic_points": BMI_SYSTOLIC_POINTS_SQL,
}


def _histogram(source: str, group: str, extra_keys: str) -> str:
    """Twenty equal bins per `group` (or overall) over non-NULL ages of `source`, counted per `extra_keys`."""
    by = f"{group}, " if group else ""
    join = f"USING ({group})" if group else "ON true"
    keys = f"{extra_keys}, " if extra_keys else ""
    return f"""
bounds AS (
  SELECT {by}CAST(CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS DOUBLE) AS lo,
         CAST(CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS DOUBLE) AS hi
  FROM {source} WHERE age IS NOT NULL {"GROUP BY " + group if group else "HAVING COUNT(age) > 0"}
), guessed AS (
  SELECT s.*, b.lo, b.hi, (b.hi - b.lo) / 20 AS w,
         CAST(floor((s.age - b.lo) / ((b.hi - b.lo) / 20)) AS BIGINT) + 1 AS g
  FROM {source} s JOIN bounds b {join} WHERE s.age IS NOT NULL
), binned AS (
  SELECT *, least(greatest(CASE WHEN age < lo + (g - 1) * w THEN g - 1 WHEN age >= lo + g * w THEN g + 1 ELSE g END,
                           1), 20) AS bin
  FROM guessed
), counted AS (
  SELECT {by}{keys}bin, lo, hi, COUNT(*) AS nb_patients FROM binned GROUP BY {by}{keys}bin, lo, hi
)"""


AGE_HISTOGRAM_SQL = f"""
WITH {_histogram("patient_dataset", "", "")}
SELECT CAST(k.bin AS BIGINT) AS bin, b.lo + (k.bin - 1) * ((b.hi - b.lo) / 20) AS bin_start,
       b.lo + k.bin * ((b.hi - b.lo) / 20) AS bin_end, CAST(coalesce(c.nb_patients, 0) AS BIGINT) AS nb_patients
FROM bounds b CROSS JOIN range(1, 21) AS k(bin) LEFT JOIN counted c ON c.bin = k.bin
ORDER BY k.bin
"""

AGE_HISTOGRAM_BY_GENDER_SQL = f"""
WITH {_histogram("patient_dataset", "", "gender")}
SELECT CAST(bin AS BIGINT) AS bin, gender, lo + (bin - 1) * ((hi - lo) / 20) AS bin_start,
       lo + bin * ((hi - lo) / 20) AS bin_end, nb_patients
FROM counted
"""

CITY_RISK_GAP_SQL = """
WITH grouped AS (
  SELECT city, COUNT(*) AS nb_patients, SUM(CASE WHEN risk_category = 'élevé' THEN 1 ELSE 0 END) AS r
  FROM patient_dataset GROUP BY city
), overall AS (
  SELECT CAST(SUM(r) AS DOUBLE) * 100.0 / CAST(SUM(nb_patients) AS DOUBLE) AS overall_pct FROM grouped
)
SELECT city, nb_patients, CAST(r AS DOUBLE) * 100.0 / CAST(nb_patients AS DOUBLE) AS rate_pct, overall_pct,
       CAST(r AS DOUBLE) * 100.0 / CAST(nb_patients AS DOUBLE) - overall_pct AS gap_points
FROM grouped CROSS JOIN overall WHERE nb_patients >= 10
"""

REPORT_SQL.update({
    "age_histogram": AGE_HISTOGRAM_SQL,
    "age_histogram_by_gender": AGE_HISTOGRAM_BY_GENDER_SQL,
    "city_risk_gap": CITY_RISK_GAP_SQL,
})

COHORT_AGE_HISTOGRAMS_SQL = f"""
WITH {_MEMBERS}, {_histogram("members", "cohort_id", "gender").strip()}
SELECT cohort_id, CAST(bin AS BIGINT) AS bin, gender, lo + (bin - 1) * ((hi - lo) / 20) AS bin_start,
       lo + bin * ((hi - lo) / 20) AS bin_end, nb_patients
FROM counted
"""

DASHBOARD_PANELS_SQL = f"""
WITH {_MEMBERS.replace("JOIN cohort_definitions c", "JOIN (SELECT * FROM cohort_definitions WHERE cohort_id = (SELECT min(cohort_id) FROM cohort_definitions)) c")},
{_histogram("members", "cohort_id", "gender").strip()},
kpi AS (
  SELECT COUNT(*) AS n, SUM(CASE WHEN diabetes THEN 1 ELSE 0 END) AS d, SUM(CASE WHEN hypertension THEN 1 ELSE 0 END) AS h,
         {_mean("risk_score", 1)} AS s
  FROM members
)
SELECT 'kpi' AS panel, 'nb_patients' AS item, CAST(n AS DOUBLE) AS value FROM kpi
UNION ALL SELECT 'kpi', 'prevalence_diabete_pct', {_pct("d", "n")} FROM kpi
UNION ALL SELECT 'kpi', 'prevalence_hta_pct', {_pct("h", "n")} FROM kpi
UNION ALL SELECT 'kpi', 'score_moyen', s FROM kpi
UNION ALL SELECT 'risk', k.c, CAST(COUNT(m.cohort_id) AS DOUBLE)
  FROM (VALUES ('faible'), ('modéré'), ('élevé')) AS k(c) LEFT JOIN members m ON m.risk_category = k.c GROUP BY k.c
UNION ALL SELECT 'city', city, CAST(nb AS DOUBLE) FROM (
  SELECT city, COUNT(*) AS nb, row_number() OVER (ORDER BY COUNT(*) DESC, city ASC) AS rk
  FROM members WHERE city IS NOT NULL GROUP BY city) WHERE rk <= 10
UNION ALL SELECT 'age', CAST(bin AS VARCHAR) || '|' || coalesce(gender, 'null'), CAST(nb_patients AS DOUBLE) FROM counted
"""

COHORT_SQL.update({
    "cohort_age_histograms": COHORT_AGE_HISTOGRAMS_SQL,
    "dashboard_panels": DASHBOARD_PANELS_SQL,
})
