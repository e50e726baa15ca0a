"""Prevalence, risk and demographic reports over the patient dataset.

Every report counts dataset rows (a repeated Patient counts each time). Rates
are exact half-up percents (17 of 80 is 21.3). Reports over a fixed list of
labels (risk classes, age groups) are one global aggregate of conditional
counts unnested with `stack`, so empty labels appear without any join and no
row is shuffled. Shares of the whole dataset take its totals as numbers from
one global aggregate, never from a window over all groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.functions.bands import age_band, age_group_right_closed
from cohortflow.functions.numbers import count_true, mean_half_up, pct, pct_half_up
from cohortflow.functions.scoring import risk_class_rank

def _high() -> Column:
    return F.col("risk_category") == F.lit(V.RISK_HIGH)


def _diabetes() -> Column:
    return F.col("diabetes")


def _hypertension() -> Column:
    return F.col("hypertension")


def _both() -> Column:
    return F.col("diabetes") & F.col("hypertension")


def _stack(labels: Sequence[str], label_col: str, value_cols: Sequence[Sequence[Column]], names: Sequence[str]) -> Column:
    """`stack` expression: one output row per label with the given value columns."""
    args: list[Column] = [F.lit(len(labels))]
    for label, values in zip(labels, value_cols):
        args.append(F.lit(label))
        args.extend(values)
    return F.stack(*args).alias(label_col, *names)


def _dataset_totals(dataset: DataFrame) -> tuple[int, int]:
    """All rows and high-risk rows of the dataset, as two numbers from one global aggregate."""
    row = dataset.agg(F.count(F.lit(1)).alias("n"), count_true(_high()).alias("h")).first()
    return int(row["n"]), int(row["h"])


# ---------------------------------------------------------------- row-level bandings

def age_band_rows(dataset: DataFrame) -> DataFrame:
    """patient_id, age, tranche_age (left-closed report band) per dataset row."""
    return dataset.select("patient_id", "age", age_band(F.col("age")).alias("tranche_age"))


def age_group_rows(dataset: DataFrame) -> DataFrame:
    """patient_id, age, age_group (right-closed age group, or NULL) per dataset row."""
    return dataset.select("patient_id", "age", age_group_right_closed(F.col("age")).alias("age_group"))


# ---------------------------------------------------------------- SQL-style reports

def diabetes_by_age_band(dataset: DataFrame) -> DataFrame:
    """Diabetes prevalence per left-closed age band present, sorted by band label."""
    grouped = dataset.groupBy(age_band(F.col("age")).alias("tranche_age")).agg(
        F.count(F.lit(1)).alias("nb_patients"), count_true(_diabetes()).alias("nb_diabetiques")
    )
    return grouped.select(
        "tranche_age", "nb_patients", "nb_diabetiques",
        pct_half_up(F.col("nb_diabetiques"), F.col("nb_patients")).alias("prevalence_pct"),
    ).orderBy("tranche_age")


def _prevalences() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("nb_patients"),
        count_true(_diabetes()).alias("_d"),
        count_true(_hypertension()).alias("_h"),
        count_true(_both()).alias("_b"),
    ]


def _prevalence_columns() -> list[Column]:
    n = F.col("nb_patients")
    return [
        pct_half_up(F.col("_d"), n).alias("prevalence_diabete_pct"),
        pct_half_up(F.col("_h"), n).alias("prevalence_hta_pct"),
        pct_half_up(F.col("_b"), n).alias("comorbidite_pct"),
    ]


def prevalence_by_gender(dataset: DataFrame) -> DataFrame:
    """Diabetes, hypertension and comorbidity percents per gender as written (NULL is a group)."""
    grouped = dataset.groupBy("gender").agg(*_prevalences())
    return grouped.select("gender", "nb_patients", *_prevalence_columns())


def prevalence_by_age_band_and_gender(dataset: DataFrame) -> DataFrame:
    """The three percents per (left-closed age band, gender) pair with rows."""
    band = age_band(F.col("age")).alias("tranche_age")
    grouped = dataset.groupBy(band, F.col("gender")).agg(*_prevalences())
    return grouped.select("tranche_age", "gender", "nb_patients", *_prevalence_columns())


def risk_distribution(dataset: DataFrame) -> DataFrame:
    """Per risk class present, low to high: rows, share of all rows, mean age and mean BMI (1 decimal)."""
    grouped = dataset.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("nb_patients"),
        mean_half_up(F.col("age"), 1).alias("age_moyen"),
        mean_half_up(F.col("bmi"), 1).alias("imc_moyen"),
    )
    total = F.lit(_dataset_totals(dataset)[0])
    return grouped.select(
        "risk_category", "nb_patients",
        pct_half_up(F.col("nb_patients"), total).alias("part_pct"),
        "age_moyen", "imc_moyen",
    ).orderBy(risk_class_rank(F.col("risk_category")).asc_nulls_last())


def high_risk_by(dataset: DataFrame, key: str, min_rows: int = 10, top: int = 15) -> DataFrame:
    """Groups of `key` with at least `min_rows` rows, ranked by rounded high-risk percent.

    Ties go to the key ascending, NULL last; the first `top` are kept. Order is
    part of the result.
    """
    grouped = dataset.groupBy(key).agg(
        F.count(F.lit(1)).alias("nb_patients"), count_true(_high()).alias("nb_risque_eleve")
    ).filter(F.col("nb_patients") >= F.lit(min_rows))
    rated = grouped.select(
        key, "nb_patients", "nb_risque_eleve",
        pct_half_up(F.col("nb_risque_eleve"), F.col("nb_patients")).alias("taux_risque_eleve_pct"),
    )
    return rated.orderBy(F.col("taux_risque_eleve_pct").desc(), F.col(key).asc_nulls_last()).limit(top)


def high_risk_cities(dataset: DataFrame, min_rows: int = 10, top: int = 15) -> DataFrame:
    return high_risk_by(dataset, "city", min_rows, top)


def high_risk_states(dataset: DataFrame, min_rows: int = 10, top: int = 15) -> DataFrame:
    return high_risk_by(dataset, "state", min_rows, top)


def clinical_means_by_risk(dataset: DataFrame) -> DataFrame:
    """Mean systolic (1 decimal), HbA1c (2 decimals) and glucose (1 decimal) per risk class present."""
    return dataset.groupBy("risk_category").agg(
        mean_half_up(F.col("systolic_bp"), 1).alias("tension_systolique_moyenne"),
        mean_half_up(F.col("hba1c"), 2).alias("hba1c_moyenne"),
        mean_half_up(F.col("glucose"), 1).alias("glycemie_moyenne"),
    )


# ---------------------------------------------------------------- population figures

def overall_prevalence(dataset: DataFrame) -> DataFrame:
    """One row: rows and the percents with diabetes, with hypertension, and with both."""
    agg = dataset.agg(*_prevalences())
    n = F.col("nb_patients")
    return agg.select(
        "nb_patients",
        pct_half_up(F.col("_d"), n).alias("diabetes_pct"),
        pct_half_up(F.col("_h"), n).alias("hypertension_pct"),
        pct_half_up(F.col("_b"), n).alias("both_pct"),
    )


def prevalence_by_age_group(dataset: DataFrame) -> DataFrame:
    """Exactly five rows: unrounded diabetes percent per right-closed age group (NULL when empty)."""
    group = age_group_right_closed(F.col("age"))
    aggs = []
    for label in V.AGE_BAND_LABELS:
        aggs.append(F.count_if(group == F.lit(label)).alias(f"n{len(aggs)}"))
        aggs.append(count_true((group == F.lit(label)) & _diabetes()).alias(f"n{len(aggs)}"))
    row = dataset.agg(*aggs)
    values = [[F.col(f"n{2 * i}"), F.col(f"n{2 * i + 1}")] for i in range(len(V.AGE_BAND_LABELS))]
    stacked = row.select(_stack(V.AGE_BAND_LABELS, "age_group", values, ["nb_patients", "nb_diabetiques"]))
    return stacked.select(
        "age_group",
        F.col("nb_patients").cast("bigint").alias("nb_patients"),
        F.col("nb_diabetiques").cast("bigint").alias("nb_diabetiques"),
        pct(F.col("nb_diabetiques"), F.col("nb_patients")).alias("prevalence_pct"),
    )


def gender_counts(dataset: DataFrame) -> DataFrame:
    """Rows per non-NULL gender, largest first, with the size of the whole dataset on each row."""
    total = F.lit(_dataset_totals(dataset)[0]).cast("bigint")
    grouped = dataset.filter(F.col("gender").isNotNull()).groupBy("gender").agg(F.count(F.lit(1)).alias("nb_patients"))
    return (
        grouped.select("gender", "nb_patients", total.alias("cohort_size"))
        .orderBy(F.col("nb_patients").desc(), F.col("gender").asc())
    )


def risk_category_shares(dataset: DataFrame) -> DataFrame:
    """Exactly three rows, low to high: rows of each class and its percent of all rows."""
    aggs = [F.count_if(F.col("risk_category") == F.lit(c)).alias(f"c{i}") for i, c in enumerate(V.RISK_CLASSES)]
    row = dataset.agg(F.count(F.lit(1)).alias("total"), *aggs)
    stacked = row.select(
        "total",
        _stack(V.RISK_CLASSES, "risk_category", [[F.col(f"c{i}")] for i in range(len(V.RISK_CLASSES))], ["nb_patients"]),
    )
    return stacked.select(
        "risk_category",
        F.col("nb_patients").cast("bigint").alias("nb_patients"),
        pct_half_up(F.col("nb_patients"), F.col("total")).alias("part_pct"),
    )


def high_risk_share(dataset: DataFrame) -> DataFrame:
    """One row: rows in the high class, all rows, and the percent."""
    row = dataset.agg(count_true(_high()).alias("nb_risque_eleve"), F.count(F.lit(1)).alias("nb_patients"))
    return row.select("nb_risque_eleve", "nb_patients",
                      pct_half_up(F.col("nb_risque_eleve"), F.col("nb_patients")).alias("part_pct"))


def risk_score_distribution(dataset: DataFrame) -> DataFrame:
    """Rows per risk_score value present, with their percent of all rows."""
    grouped = dataset.groupBy("risk_score").agg(F.count(F.lit(1)).alias("nb_patients"))
    total = F.lit(_dataset_totals(dataset)[0])
    return grouped.select("risk_score", "nb_patients",
                          pct_half_up(F.col("nb_patients"), total).alias("part_pct")).orderBy("risk_score")


def top_cities(dataset: DataFrame, top: int = 10) -> DataFrame:
    """The `top` most frequent non-NULL cities as written, ties by city ascending, ranked from 1."""
    grouped = dataset.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("nb_patients"))
    order = [F.col("nb_patients").desc(), F.col("city").asc()]
    best = grouped.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                       "city", "nb_patients")


PREVIEW_COLUMNS = ("patient_id", "age", "bmi", "systolic_bp", "hba1c", "risk_score", "risk_category")


def dataset_preview(dataset: DataFrame, n: int = 5) -> DataFrame:
    """First `n` rows by patient_id, age, bmi, systolic_bp, hba1c, risk_score (ascending, NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ("patient_id", "age", "bmi", "systolic_bp", "hba1c", "risk_score")]
    return dataset.select(*PREVIEW_COLUMNS).orderBy(*order).limit(n)


def executive_summary(dataset: DataFrame) -> DataFrame:
    """The executive report's key figures in one row, each rounded half up to one decimal."""
    row = dataset.agg(
        F.count(F.lit(1)).alias("nb_patients"),
        count_true(_diabetes()).alias("_d"), count_true(_hypertension()).alias("_h"),
        count_true(_both()).alias("_b"), count_true(_high()).alias("_r"),
        mean_half_up(F.col("risk_score"), 1).alias("mean_risk_score"),
    )
    n = F.col("nb_patients")
    return row.select(
        "nb_patients",
        pct_half_up(F.col("_d"), n).alias("diabetes_pct"),
        pct_half_up(F.col("_h"), n).alias("hypertension_pct"),
        pct_half_up(F.col("_b"), n).alias("comorbidity_pct"),
        pct_half_up(F.col("_r"), n).alias("high_risk_pct"),
        "mean_risk_score",
    )


def subgroup_vs_population(dataset: DataFrame, metrics: Sequence[str] = ("age", "bmi", "systolic_bp", "hba1c")) -> DataFrame:
    """Mean of each metric among comorbid rows (diabetes and hypertension) against all rows; unrounded."""
    both = F.coalesce(_both(), F.lit(False))
    aggs = []
    for i, m in enumerate(metrics):
        value = F.col(m).cast("double")
        aggs.append(F.avg(F.when(both, value)).alias(f"s{i}"))
        aggs.append(F.avg(value).alias(f"p{i}"))
    row = dataset.agg(*aggs)
    stacked = row.select(_stack(metrics, "metric", [[F.col(f"s{i}"), F.col(f"p{i}")] for i in range(len(metrics))],
                                ["subgroup_mean", "population_mean"]))
    return stacked.withColumn("difference", F.col("subgroup_mean") - F.col("population_mean"))


def city_risk_gap(dataset: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per city with at least `min_rows` rows: high-risk percent, overall percent and the gap; unrounded."""
    n, high = _dataset_totals(dataset)
    grouped = dataset.groupBy("city").agg(F.count(F.lit(1)).alias("nb_patients"), count_true(_high()).alias("_r"))
    overall = pct(F.lit(high), F.lit(n))
    with_overall = grouped.select("city", "nb_patients", pct(F.col("_r"), F.col("nb_patients")).alias("rate_pct"),
                                  overall.alias("overall_pct"))
    return with_overall.filter(F.col("nb_patients") >= F.lit(min_rows)).withColumn(
        "gap_points", F.col("rate_pct") - F.col("overall_pct"))


FOLLOW_UP_COLUMNS = ("patient_id", "full_name", "age", "city", "bmi", "systolic_bp", "hba1c", "risk_category")


def follow_up_list(dataset: DataFrame, bmi_over: float = 28.0, systolic_over: float = 140.0) -> DataFrame:
    """Rows to prioritise for HbA1c follow-up: BMI over 28 and systolic over 140, both strict."""
    return dataset.filter((F.col("bmi") > F.lit(bmi_over)) & (F.col("systolic_bp") > F.lit(systolic_over))).select(
        *FOLLOW_UP_COLUMNS)


HIGH_RISK_COLUMNS = ("patient_id", "age", "gender", "city", "bmi", "systolic_bp", "hba1c", "risk_score", "risk_category")


def high_risk_cohort(dataset: DataFrame) -> DataFrame:
    """Rows in the high risk class ('élevé', score 8 or more)."""
    return dataset.filter(_high()).select(*HIGH_RISK_COLUMNS)


def filter_domains(dataset: DataFrame) -> DataFrame:
    """One row: sorted distinct non-NULL genders, and the smallest and largest age."""
    return dataset.agg(
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.min("age").cast("bigint").alias("age_min"),
        F.max("age").cast("bigint").alias("age_max"),
    )
