"""Saved dashboard cohorts: membership and the dashboard's data panels.

A cohort keeps dataset rows by an optional gender list, an inclusive age range
(open ends default to the dataset's youngest and oldest age, so NULL ages
never match) and optional diabetes-only / hypertension-only switches.

Membership is an equi-join on age: each cohort is expanded to one key per age
it admits, clipped to the dataset's age range, which bounds the key table by
cohorts x distinct ages. Gender and flag conditions are checked after the join.
Panels that only count first reduce the dataset to cells of equal patients
(`patient_cells`), so that few rows meet the cohorts, however many patients
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.session import shared_dir
from cohortflow.functions.numbers import count_true, mean_half_up, pct_half_up, ratio_half_up
from cohortflow.operators import profiles

MEMBER_COLUMNS = ("cohort_id", "patient_id", "gender", "age", "diabetes", "hypertension", "risk_score")


def _age_range(dataset: DataFrame) -> tuple[int, int] | None:
    row = dataset.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def cohort_age_keys(cohorts: DataFrame, age_lo: int, age_hi: int) -> DataFrame:
    """One row per (cohort, admitted age) within [age_lo, age_hi], with the cohort's other filters."""
    lo = F.greatest(F.coalesce(F.col("age_min"), F.lit(age_lo)), F.lit(age_lo))
    hi = F.least(F.coalesce(F.col("age_max"), F.lit(age_hi)), F.lit(age_hi))
    ages = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return cohorts.select(
        "cohort_id", "genders",
        F.coalesce(F.col("only_diabetes"), F.lit(False)).alias("only_diabetes"),
        F.coalesce(F.col("only_hypertension"), F.lit(False)).alias("only_hypertension"),
        F.explode(ages.cast("array<bigint>")).alias("age"),
    )


def _keeps() -> Column:
    genders = F.col("genders")
    gender_ok = genders.isNull() | (F.size(genders) == 0) | F.coalesce(F.array_contains(genders, F.col("gender")), F.lit(False))
    diabetes_ok = ~F.col("only_diabetes") | F.coalesce(F.col("diabetes"), F.lit(False))
    hypertension_ok = ~F.col("only_hypertension") | F.coalesce(F.col("hypertension"), F.lit(False))
    return gender_ok & diabetes_ok & hypertension_ok


def patient_cells(dataset: DataFrame, *columns: str) -> DataFrame:
    """How many patients (`n_rows`) share an age, a gender, both flags and the given columns."""
    return dataset.groupBy("age", "gender", "diabetes", "hypertension", *columns).agg(F.count(F.lit(1)).alias("n_rows"))


def _patients(members: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate: patients for whom the condition holds, in rows of patients or of cells."""
    n = F.col("n_rows") if "n_rows" in members.columns else F.lit(1)
    return F.coalesce(F.sum(n if condition is None else F.when(condition, n)), F.lit(0)).cast("bigint")


def cohort_members(dataset: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per (cohort, kept dataset row), with every dataset column and the cohort_id first.

    Repeated patients appear once per dataset row; cohorts that keep nothing give no rows.
    """
    aged = dataset.filter(F.col("age").isNotNull())
    bounds = _age_range(aged)
    if bounds is None:
        return aged.select(F.lit(None).cast("bigint").alias("cohort_id"), *aged.columns).limit(0)
    keys = cohort_age_keys(cohorts, *bounds)
    joined = aged.join(keys, "age")
    return joined.filter(_keeps()).select("cohort_id", *aged.columns)


def cohort_filter(dataset: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Members of every cohort: cohort_id, patient_id, gender, age, diabetes, hypertension, risk_score."""
    return cohort_members(dataset, cohorts).select(*MEMBER_COLUMNS)


def cohort_kpis(members: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per cohort, empty ones included: size, the two prevalences and the mean score (1 decimal)."""
    scored = F.col("risk_score").isNotNull()
    n_rows = F.col("n_rows") if "n_rows" in members.columns else F.lit(1)
    grouped = members.groupBy("cohort_id").agg(
        _patients(members).alias("nb_patients"),
        _patients(members, F.col("diabetes")).alias("_d"), _patients(members, F.col("hypertension")).alias("_h"),
        ratio_half_up(F.sum(F.col("risk_score") * n_rows), _patients(members, scored)).alias("score_moyen"),
    )
    ids = cohorts.select("cohort_id")
    joined = ids.join(grouped, "cohort_id", "left")
    n = F.coalesce(F.col("nb_patients"), F.lit(0)).cast("bigint")
    return joined.select(
        "cohort_id", n.alias("nb_patients"),
        pct_half_up(F.col("_d"), n).alias("prevalence_diabete_pct"),
        pct_half_up(F.col("_h"), n).alias("prevalence_hta_pct"),
        F.col("score_moyen"),
    )


def cohort_risk_shares(members: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Three rows per cohort (one per class, zeros included): count and percent of the cohort."""
    grouped = members.groupBy("cohort_id").agg(
        _patients(members).alias("total"),
        *[_patients(members, F.col("risk_category") == F.lit(c)).alias(f"c{i}") for i, c in enumerate(V.RISK_CLASSES)],
    )
    joined = cohorts.select("cohort_id").join(grouped, "cohort_id", "left")
    args: list[Column] = [F.lit(len(V.RISK_CLASSES))]
    for i, c in enumerate(V.RISK_CLASSES):
        args += [F.lit(c), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint")]
    stacked = joined.select("cohort_id", F.coalesce(F.col("total"), F.lit(0)).alias("total"),
                            F.stack(*args).alias("risk_category", "nb_patients"))
    return stacked.select("cohort_id", "risk_category", "nb_patients",
                          pct_half_up(F.col("nb_patients"), F.col("total")).alias("part_pct"))


def cohort_age_histograms(members: DataFrame, bins: int = 20) -> DataFrame:
    """Per cohort: counts per (bin, gender) on 20 equal bins from the cohort's youngest to oldest member."""
    bounds = members.groupBy("cohort_id").agg(F.min("age").alias("lo0"), F.max("age").alias("hi0"))
    lo, hi = profiles.widened_bounds(F.col("lo0"), F.col("hi0"))
    bounds = bounds.select("cohort_id", lo.alias("lo"), hi.alias("hi"))
    with_bounds = members.join(bounds, "cohort_id")
    b = profiles.histogram_bin(F.col("age"), F.col("lo"), F.col("hi"), bins)
    grouped = with_bounds.groupBy("cohort_id", b.alias("bin"), "gender", "lo", "hi").agg(
        _patients(members).alias("nb_patients"))
    return grouped.select(
        "cohort_id", "bin", "gender",
        profiles.bin_start(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("bin_start"),
        profiles.bin_end(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("bin_end"),
        "nb_patients",
    )


def cohort_top_cities(members: DataFrame, top: int = 10) -> DataFrame:
    """Per cohort, the `top` most frequent non-NULL cities (ties by city ascending), ranked from 1."""
    grouped = members.filter(F.col("city").isNotNull()).groupBy("cohort_id", "city").agg(
        _patients(members).alias("nb_patients"))
    w = Window.partitionBy("cohort_id").orderBy(F.col("nb_patients").desc(), F.col("city").asc())
    ranked = grouped.select("cohort_id", F.row_number().over(w).cast("bigint").alias("rank"), "city", "nb_patients")
    return ranked.filter(F.col("rank") <= F.lit(top))


def bmi_systolic_points(members: DataFrame) -> DataFrame:
    """Scatter points per cohort member with both BMI and systolic pressure."""
    return members.filter(F.col("bmi").isNotNull() & F.col("systolic_bp").isNotNull()).select(
        "cohort_id", "bmi", "systolic_bp", "risk_category", "age", "gender")


def dashboard_panels(dataset: DataFrame, cohorts: DataFrame, cohort_id: int) -> DataFrame:
    """All data panels of one cohort as (panel, item, value) rows: kpi, risk, city and age."""
    one = cohorts.filter(F.col("cohort_id") == F.lit(cohort_id))
    # Four panels read the members: materialise them once in the checkpoint folder.
    shared_dir(dataset.sparkSession)
    cells = patient_cells(dataset, "risk_score", "risk_category", "city")
    members = cohort_members(cells, one).checkpoint(eager=True)
    kpis = cohort_kpis(members, one)
    kpi_items = ("nb_patients", "prevalence_diabete_pct", "prevalence_hta_pct", "score_moyen")
    kpi = kpis.select(F.stack(F.lit(len(kpi_items)), *[x for k in kpi_items for x in (F.lit(k), F.col(k).cast("double"))])
                      .alias("item", "value")).select(F.lit("kpi").alias("panel"), "item", "value")
    risk = cohort_risk_shares(members, one).select(
        F.lit("risk").alias("panel"), F.col("risk_category").alias("item"), F.col("nb_patients").cast("double").alias("value"))
    city = cohort_top_cities(members).select(
        F.lit("city").alias("panel"), F.col("city").alias("item"), F.col("nb_patients").cast("double").alias("value"))
    age = cohort_age_histograms(members).select(
        F.lit("age").alias("panel"),
        F.concat_ws("|", F.col("bin").cast("string"), F.coalesce(F.col("gender"), F.lit("null"))).alias("item"),
        F.col("nb_patients").cast("double").alias("value"))
    return kpi.unionByName(risk).unionByName(city).unionByName(age)


def select_cohort(dataset: DataFrame, genders: list[str] | None = None, age_min: int | None = None,
                  age_max: int | None = None, only_diabetes: bool = False, only_hypertension: bool = False) -> DataFrame:
    """Ad hoc cohort: the dashboard's filter with explicit arguments, as a plain filter.

    An empty or missing gender list keeps every gender (a NULL gender never
    matches a list). Open age bounds default to the dataset's youngest and
    oldest age, so NULL ages are always dropped; a flag filter is skipped when
    its column is absent.
    """
    age = F.col("age")
    keep = age.isNotNull()
    if age_min is not None:
        keep = keep & (age >= F.lit(age_min))
    if age_max is not None:
        keep = keep & (age <= F.lit(age_max))
    if genders:
        keep = keep & F.col("gender").isin(*genders)
    if only_diabetes and "diabetes" in dataset.columns:
        keep = keep & F.coalesce(F.col("diabetes"), F.lit(False))
    if only_hypertension and "hypertension" in dataset.columns:
        keep = keep & F.coalesce(F.col("hypertension"), F.lit(False))
    return dataset.filter(keep)


def cohort_summary(members: DataFrame) -> DataFrame:
    """Headline figures of one ad hoc cohort: size, the two prevalences and the mean score (1 decimal)."""
    row = members.agg(
        F.count(F.lit(1)).alias("nb_patients"),
        count_true(F.col("diabetes")).alias("_d"), count_true(F.col("hypertension")).alias("_h"),
        mean_half_up(F.col("risk_score"), 1).alias("score_moyen"),
    )
    n = F.col("nb_patients")
    return row.select("nb_patients", pct_half_up(F.col("_d"), n).alias("prevalence_diabete_pct"),
                      pct_half_up(F.col("_h"), n).alias("prevalence_hta_pct"), "score_moyen")


#: Genders of the clinical standard, as written there.
KNOWN_GENDERS = ("female", "male", "other", "unknown")


def cohort_definition_audit(dataset: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per cohort: what in its definition keeps it from matching, and how many rows it keeps.

    inverted_range: the youngest age is above the oldest; no_age: no row has an age in range;
    absent_genders: listed genders that no row has; miscased_genders: listed ones that
    are known genders only in lower case. never_matches: no_age, or genders are listed and no row has any.
    """
    cells = patient_cells(dataset)
    aged = cells.filter(F.col("age").isNotNull())
    genders = cells.select("gender").dropna().distinct().withColumn("present", F.lit(True))
    listed = cohorts.select("cohort_id", F.explode(F.array_distinct("genders")).alias("gender")).dropna()
    checked = listed.join(genders, "gender", "left").groupBy("cohort_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("present").isNull(), F.col("gender")))).alias("absent"),
        F.bool_or(F.col("present").isNotNull()).alias("some_present"))
    bounds = _age_range(aged)
    in_range = cohorts.select("cohort_id").limit(0) if bounds is None else cohort_age_keys(cohorts, *bounds).join(
        aged.select("age").distinct(), "age").select("cohort_id").distinct()
    kept = cohort_members(cells, cohorts).groupBy("cohort_id").agg(F.sum("n_rows").alias("n"))
    none = F.array().cast("array<string>")
    miscased = F.filter("genders", lambda g: ~g.isin(*KNOWN_GENDERS) & F.lower(g).isin(*KNOWN_GENDERS))
    no_age = F.col("has_age").isNull()
    lists_genders = F.coalesce(F.size("genders") > 0, F.lit(False))
    return (
        cohorts.join(in_range.withColumn("has_age", F.lit(True)), "cohort_id", "left")
        .join(checked, "cohort_id", "left").join(kept, "cohort_id", "left")
        .select("cohort_id", "label",
                F.coalesce(F.col("age_min") > F.col("age_max"), F.lit(False)).alias("inverted_range"),
                no_age.alias("no_age"), F.coalesce("absent", none).alias("absent_genders"),
                F.coalesce(F.sort_array(F.array_distinct(miscased)), none).alias("miscased_genders"),
                (no_age | (lists_genders & ~F.coalesce("some_present", F.lit(False)))).alias("never_matches"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("nb_patients"))
    )
