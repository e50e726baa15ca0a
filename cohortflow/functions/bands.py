"""Age bandings. The two bandings share labels but disagree at the edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow import vocabulary as V


def age_band(age: Column) -> Column:
    """Left-closed report band: under 30 '18-29', ... under 75 '60-74', everything else '75+'.

    Ages of 18 and under fall in '18-29'; 75, over 120 and NULL ages in '75+'.
    """
    labels = V.AGE_BAND_LABELS
    expr = F.when(age < F.lit(V.AGE_BAND_EDGES[0]), F.lit(labels[0]))
    for edge, label in zip(V.AGE_BAND_EDGES[1:], labels[1:-1]):
        expr = expr.when(age < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_group_right_closed(age: Column) -> Column:
    """Right-closed age group: '18-29' for 18 < age <= 30, '30-44' for 30 < age <= 45, ...,
    '75+' for 75 < age <= 120, else NULL (18 and under, over 120, NULL)."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for (low, high), label in zip(V.AGE_GROUP_BOUNDS, V.AGE_BAND_LABELS):
        expr = expr.when((age > F.lit(low)) & (age <= F.lit(high)), F.lit(label))
    return expr
