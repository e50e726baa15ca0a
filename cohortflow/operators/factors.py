"""How strongly age, sex and clinical values go with the chronic conditions, the others being equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V

FACTORS = ("age", "male", "bmi", "systolic_bp", "hba1c")
#: Weight of the sum of squared coefficients in what the fit minimises, next to the mean log loss.
PENALTY = 0.005


def _standard(row, factor: str) -> Column:
    """The factor with mean 0 and sample standard deviation 1; 0 throughout if it never varies."""
    if row[f"{factor}_lo"] == row[f"{factor}_hi"]:
        return F.lit(0.0)
    return (F.col(factor) / F.lit(row[f"{factor}_unit"]) - F.lit(row[f"{factor}_mean"])) / F.lit(row[f"{factor}_sd"])


def chronic_disease_factors(dataset: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Odds ratio per standard deviation of each factor, for each chronic condition.

    One ridge logistic regression per condition over all rows that have an age,
    a gender and finite metrics; nb_patients counts them. The ratios are NULL when all
    or none of these rows have the condition.
    """
    spark = dataset.sparkSession
    rows = dataset.filter("gender is not null").select(
        F.col("age").cast("double").alias("age"), (F.lower("gender") == F.lit("male")).cast("double").alias("male"),
        "bmi", "systolic_bp", "hba1c", *[F.col(f).cast("double").alias(f) for f in V.CHRONIC_KEYWORDS])
    for factor in FACTORS:
        rows = rows.filter(F.abs(factor) < F.lit(float("inf")))  # neither NULL nor NaN, which sorts last
    spans = rows.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in V.CHRONIC_KEYWORDS], *[
        agg(f).alias(f"{f}_{name}") for f in FACTORS for agg, name in ((F.min, "lo"), (F.max, "hi"))]).first().asDict()
    n = spans["n"]
    found: list[tuple] = []
    if n:
        # values are measured in units of their greatest size first, so that squares of huge ones stay finite
        units = {f: max(abs(spans[f"{f}_lo"]), abs(spans[f"{f}_hi"])) or 1.0 for f in FACTORS}
        moments = rows.agg(*[agg(F.col(f) / F.lit(units[f])).alias(f"{f}_{name}")
                             for f in FACTORS for agg, name in ((F.avg, "mean"), (F.stddev_samp, "sd"))]).first().asDict()
        row = spans | moments | {f"{f}_unit": unit for f, unit in units.items()}
        points = rows.select(array_to_vector(F.array(*[_standard(row, f) for f in FACTORS])).alias("x"), *V.CHRONIC_KEYWORDS)
    for outcome in V.CHRONIC_KEYWORDS:
        ratios: list = [None] * len(FACTORS)
        if n and 0 < spans[outcome] < n:
            # the estimator halves its penalty
            fit = LogisticRegression(featuresCol="x", labelCol=outcome, regParam=2 * penalty, standardization=False,
                                     tol=1e-10, maxIter=500).fit(points)
            ratios = fit.coefficients.toArray().tolist()
        found += [(outcome, f, n, b) for f, b in zip(FACTORS, ratios)]
    return spark.createDataFrame(found, "outcome string, factor string, nb_patients bigint, b double").select(
        "outcome", "factor", "nb_patients", F.exp("b").alias("odds_ratio"))
