"""The additive cardio-metabolic risk score: a teaching device, not a clinical instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import scoring as P


def _col_or_null(df: DataFrame, name: str, type_name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast(type_name)


def point_columns(df: DataFrame) -> dict[str, object]:
    """The five parts of the score; an absent input column adds 0."""
    return {
        "age_points": P.age_points(_col_or_null(df, "age", "bigint")),
        "bmi_points": P.bmi_points(_col_or_null(df, "bmi", "double")),
        "systolic_points": P.systolic_points(_col_or_null(df, "systolic_bp", "double")),
        "hba1c_points": P.hba1c_points(_col_or_null(df, "hba1c", "double")),
        "flag_points": (
            P.flag_points(_col_or_null(df, "diabetes", "boolean"))
            + P.flag_points(_col_or_null(df, "hypertension", "boolean"))
        ).cast("bigint"),
    }


def with_risk_score(df: DataFrame) -> DataFrame:
    """Add risk_score (0 to 16) and risk_category ('faible', 'modéré', 'élevé').

    Glucose and diastolic pressure play no part. A row with no data scores 0.
    """
    parts = point_columns(df)
    score = sum(parts.values()).cast("bigint")
    return df.withColumn("risk_score", score).withColumn("risk_category", P.risk_category(F.col("risk_score")))


def risk_points(dataset: DataFrame) -> DataFrame:
    """Per dataset row: patient_id, the five point parts, risk_score and risk_category."""
    parts = point_columns(dataset)
    out = dataset.select("patient_id", *[c.alias(n) for n, c in parts.items()])
    score = sum(F.col(n) for n in parts).cast("bigint")
    return out.withColumn("risk_score", score).withColumn("risk_category", P.risk_category(F.col("risk_score")))
