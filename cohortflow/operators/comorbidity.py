"""Sets of conditions that patients often have together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V

LEAST_PERCENT = 1


def comorbid_conditions(conditions: DataFrame, least_patients: int = V.MIN_GROUP_PATIENTS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of two or more condition codes that enough patients all have, with their share and lift.

    Lift compares the share with what independent conditions would give. A patient has a code once, whatever its
    dates or status; `labels` hold one of each code's labels. Conditions without a patient or code are left out.
    """
    coded = conditions.where("patient_id <> '' and condition_code <> ''")
    baskets = coded.groupBy("patient_id").agg(F.collect_set("condition_code").alias("items")).checkpoint()
    n = baskets.count()
    least = max(least_patients, -(-n * least_percent // 100))
    support = (least - 0.5) / max(n, 1)  # between two counts, so that rounding can't lose a set
    frequent = FPGrowth(itemsCol="items", minSupport=min(support, 1.0)).fit(baskets).freqItemsets.where(F.col("freq") >= least).checkpoint()
    labels = coded.groupBy("condition_code").agg(F.max("condition_label").alias("label"))
    single = frequent.where(F.size("items") == 1).select(F.get("items", 0).alias("code"), F.col("freq").alias("single")).join(
        labels, F.col("code") == F.col("condition_code")).select("code", "single", "label")
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("codes"), "freq")
    parts = sets.select("codes", "freq", F.explode("codes").alias("code")).join(single, "code")
    found = parts.groupBy("codes", "freq").agg(F.array_sort(F.collect_list(F.struct("code", "label"))).alias("parts"), F.product(F.col("single") / F.lit(n)).alias("chance"))
    return found.select("codes", F.transform("parts", lambda p: p["label"]).alias("labels"), F.col("freq").alias("nb_patients"),
                        (100 * F.col("freq") / F.lit(n)).alias("part_pct"), (F.col("freq") / F.lit(n) / F.col("chance")).alias("lift"))
