"""Exports in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.functions.bands import age_band

GROUP_COLUMNS = ("tranche_age", "gender", "state")
CARRIED_COLUMNS = ("diabetes", "hypertension", *V.METRIC_COLUMNS, "risk_score", "risk_category")


def anonymized(dataset: DataFrame, k: int = V.MIN_GROUP_PATIENTS) -> DataFrame:
    """Dataset rows without identity, of which each age band, gender and region has at least `k` patients.

    A missing gender or region is a value of its own. Rows of smaller groups are
    withheld. A patient with several rows counts once, one without an id not at all.
    """
    banded = dataset.withColumn("tranche_age", age_band(F.col("age")))
    groups = banded.groupBy(*GROUP_COLUMNS).agg(F.count_distinct("patient_id").alias("n")).filter(F.col("n") >= F.lit(k))
    rows, large = banded.alias("r"), groups.alias("g")
    same = F.lit(True)
    for c in GROUP_COLUMNS:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}"))
    return rows.join(large, same, "left_semi").select(*GROUP_COLUMNS, *CARRIED_COLUMNS)
