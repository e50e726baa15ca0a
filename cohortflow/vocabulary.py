"""Fixed vocabularies, thresholds and labels used across the package.

Every operator takes these as default arguments, so a caller can pass a
different code table, keyword list or banding without touching the code.
"""

from __future__ import annotations

import datetime as _dt

# LOINC observation codes of the five scoring metrics, code -> metric column.
METRIC_CODES: dict[str, str] = {
    "39156-5": "bmi",
    "8480-6": "systolic_bp",
    "8462-4": "diastolic_bp",
    "4548-4": "hba1c",
    "2339-0": "glucose",
}

# mg/dL of glucose in one mmol/L.
GLUCOSE_MG_DL_PER_MMOL_L = 18.0

# Metric columns of the patient dataset, in output (alphabetical) order.
METRIC_COLUMNS: tuple[str, ...] = ("bmi", "diastolic_bp", "glucose", "hba1c", "systolic_bp")

# Chronic condition flags: a label containing a keyword (ignoring case) sets the flag.
CHRONIC_KEYWORDS: dict[str, tuple[str, ...]] = {
    "diabetes": ("diabetes",),
    "hypertension": ("hypertension",),
}

# The four resource types that ingestion flattens, and their table names.
RESOURCE_TABLES: dict[str, str] = {
    "Patient": "patients",
    "Condition": "conditions",
    "Observation": "observations",
    "Encounter": "encounters",
}

# Date at which the ready-made jobs compute ages, so that their reports can be repeated.
REPORT_DATE = _dt.date(2026, 8, 18)

# Dates at which the risk evolution looks back on the population.
SNAPSHOT_DATES = tuple(_dt.date(year, 1, 1) for year in range(2020, 2027))

# An HbA1c reading older than this many days is overdue.
FOLLOW_UP_DAYS = 365

# An HbA1c of this many percent or more, seen twice, is diagnostic of diabetes.
DIABETIC_HBA1C = 6.5

# Systolic pressure of the score's top band, and how many such readings make an episode.
VERY_HIGH_SYSTOLIC = 160.0
ALERT_READINGS = 3

# Encounter classes: admitted patients, and visits by video or at the patient's home.
INPATIENT = "IMP"
REMOTE_VISITS = ("VR", "HH")

# A patient admitted again within this many days of leaving is readmitted.
READMISSION_DAYS = 30

# Patients that every combination of age band, gender and region must stand for in an anonymous export.
MIN_GROUP_PATIENTS = 5

# Risk score points: value < edge gives the index of the first edge it is under.
AGE_POINT_EDGES = (40, 55, 70)          # 0, 1, 2, else 3
BMI_POINT_EDGES = (25.0, 30.0, 35.0)    # 0, 1, 2, else 3
SYSTOLIC_POINT_EDGES = (130.0, 140.0, 160.0)  # 0, 1, 2, else 3
HBA1C_POINTS = ((5.7, 0), (6.5, 1))     # under 5.7: 0, under 6.5: 1, else 3 (no 2)
HBA1C_TOP_POINTS = 3
FLAG_POINTS = 2                          # per chronic flag that is true

# Risk classes: score 0-3 low, 4-7 moderate, 8 and above high.
RISK_LOW, RISK_MODERATE, RISK_HIGH = "faible", "modéré", "élevé"
RISK_CLASSES: tuple[str, ...] = (RISK_LOW, RISK_MODERATE, RISK_HIGH)
RISK_MODERATE_FROM = 4
RISK_HIGH_FROM = 8

# Age band labels shared by the two bandings.
AGE_BAND_LABELS: tuple[str, ...] = ("18-29", "30-44", "45-59", "60-74", "75+")
# Left-closed report banding: upper edges of the first four bands.
AGE_BAND_EDGES: tuple[int, ...] = (30, 45, 60, 75)
# Right-closed banding: (lower exclusive, upper inclusive) per label, edges 18, 30, 45, 60, 75, 120.
# An age on an edge falls in the lower band, so 30 is '18-29' and 75 is '60-74' despite the labels.
AGE_GROUP_BOUNDS: tuple[tuple[int, int], ...] = ((18, 30), (30, 45), (45, 60), (60, 75), (75, 120))

# Salt of the pseudonymised export.
DEFAULT_EXPORT_SALT = "cohort-export-v1"

# Landing folder prefix of bundle files, as listed in the file table.
LANDING_PREFIX = "landing/bundles/"
