"""Point rules of the additive cardio-metabolic risk score.

Each rule maps one input to points with a chain of strict upper edges. A NULL
or NaN input scores 0: Spark orders NaN above every number, so the missing
test must come first or NaN would land in the top band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow import vocabulary as V


def _missing(value: Column, numeric_nan: bool) -> Column:
    return (value.isNull() | F.isnan(value)) if numeric_nan else value.isNull()


def banded_points(value: Column, edges: Sequence[float], top: int, nan_possible: bool = True) -> Column:
    """Points = index of the first edge the value is under, else `top`; missing gives 0."""
    expr = F.when(_missing(value, nan_possible), F.lit(0))
    for points, edge in enumerate(edges):
        expr = expr.when(value < F.lit(edge), F.lit(points))
    return expr.otherwise(F.lit(top)).cast("bigint")


def age_points(age: Column) -> Column:
    """Under 40: 0; under 55: 1; under 70: 2; else 3; missing: 0."""
    return banded_points(age, V.AGE_POINT_EDGES, 3, nan_possible=False)


def bmi_points(bmi: Column) -> Column:
    """Under 25: 0; under 30: 1; under 35: 2; else 3; missing or NaN: 0."""
    return banded_points(bmi, V.BMI_POINT_EDGES, 3)


def systolic_points(systolic: Column) -> Column:
    """Under 130: 0; under 140: 1; under 160: 2; else 3; missing or NaN: 0."""
    return banded_points(systolic, V.SYSTOLIC_POINT_EDGES, 3)


def hba1c_points(hba1c: Column) -> Column:
    """Under 5.7: 0; under 6.5: 1; else 3 (there is no 2-point band); missing or NaN: 0."""
    expr = F.when(_missing(hba1c, True), F.lit(0))
    for edge, points in V.HBA1C_POINTS:
        expr = expr.when(hba1c < F.lit(edge), F.lit(points))
    return expr.otherwise(F.lit(V.HBA1C_TOP_POINTS)).cast("bigint")


def flag_points(flag: Column) -> Column:
    """2 points when the flag is true; NULL counts as false."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit(V.FLAG_POINTS)).otherwise(F.lit(0)).cast("bigint")


def risk_category(score: Column) -> Column:
    """Score 0-3 'faible', 4-7 'modéré', 8 and above 'élevé'."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < F.lit(V.RISK_MODERATE_FROM), F.lit(V.RISK_LOW))
        .when(score < F.lit(V.RISK_HIGH_FROM), F.lit(V.RISK_MODERATE))
        .otherwise(F.lit(V.RISK_HIGH))
    )


def risk_class_rank(category: Column) -> Column:
    """Sort key of a risk class: low 1, moderate 2, high 3, anything else NULL."""
    expr = F.when(F.lit(False), F.lit(0))
    for rank, label in enumerate(V.RISK_CLASSES, start=1):
        expr = expr.when(category == F.lit(label), F.lit(rank))
    return expr
