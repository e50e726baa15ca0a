"""Descriptive profiles and age histograms of the patient dataset.

Counts, means, deviations and extremes are one global aggregate (partial
aggregates merged in one small final step, no row shuffle), unnested into one
row per column. Quartiles are exact and linearly interpolated, found by a
distributed selection (`exact_quantiles`) so that no task ever holds all the
distinct values of a column; `approx=True` switches to `percentile_approx`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import shared_dir

NUMERIC_STATS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
CLINICAL_METRICS = ("bmi", "systolic_bp", "diastolic_bp", "hba1c", "glucose")


QUARTILES = (0.25, 0.5, 0.75)
SELECTION_BUCKETS = 128


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float] = QUARTILES,
                    buckets: int = SELECTION_BUCKETS, few_keys: bool = False) -> DataFrame:
    """Exact linearly interpolated quantiles of `value` per `key`, one column `q<i>` per probability.

    For n sorted values x[0..n-1] and probability p, with h = (n - 1) p, the
    quantile is x[floor h] + (h - floor h) (x[ceil h] - x[floor h]). The values
    are first counted per distinct value (a hot value collapses map-side), the
    distinct values of each key are split into `buckets` ranges by approximate
    boundaries, and cumulative counts per bucket (a few rows per key) place
    every distinct value on its rank interval with a window over its own bucket
    only. Only the values at the wanted ranks leave that step. With `few_keys`
    (such as the columns of a table) the boundaries, one row per key, are
    broadcast, so that values are not dealt out by so few keys.
    """
    # The distinct-value counts are read three times below: materialise them once in the checkpoint folder.
    shared_dir(long.sparkSession)
    counted = (long.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
               .checkpoint(eager=True))
    cuts = [k / buckets for k in range(1, buckets)]
    per_key = counted.groupBy(key).agg(
        F.sum("c").alias("n"), F.percentile_approx(value, cuts, 10 * buckets).alias("edges"))
    positions = [(F.col("n") - F.lit(1)) * F.lit(p) for p in probs]
    targets = F.array_distinct(F.array(*[x for h in positions for x in (F.floor(h), F.ceil(h))]))
    per_key = per_key.select(key, "n", "edges", targets.cast("array<bigint>").alias("targets"))
    placed = counted.join(F.broadcast(per_key) if few_keys else per_key, key).withColumn(
        "bucket", F.size(F.filter("edges", lambda e: e < F.col(value))))
    sizes = placed.groupBy(key, "bucket").agg(F.sum("c").alias("bucket_rows"))
    by_key = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = sizes.select(key, "bucket", (F.sum("bucket_rows").over(by_key) - F.col("bucket_rows")).alias("start"))
    in_bucket = Window.partitionBy(key, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(starts, [key, "bucket"]).select(
        key, value, "targets",
        (F.col("start") + F.sum("c").over(in_bucket) - F.col("c")).alias("first_rank"),
        (F.col("start") + F.sum("c").over(in_bucket) - F.lit(1)).alias("last_rank"),
    )
    hits = ranked.select(key, value, F.explode(F.filter(
        "targets", lambda t: (t >= F.col("first_rank")) & (t <= F.col("last_rank")))).alias("rank"))
    at_rank = hits.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("rank", value))).alias("at"))
    out = per_key.select(key, "n").join(at_rank, key, "left")
    cols = []
    for i, h in enumerate(positions):
        lo_v = F.element_at("at", F.floor(h).cast("bigint"))
        hi_v = F.element_at("at", F.ceil(h).cast("bigint"))
        cols.append((lo_v + (h - F.floor(h)) * (hi_v - lo_v)).alias(f"q{i}"))
    return out.select(key, *cols)


def numeric_summary(df: DataFrame, columns: Sequence[str], approx: bool = False) -> DataFrame:
    """One row per column: count, mean, std (sample), min, q25, q50, q75, max over non-NULL values."""
    aggs = []
    for i, c in enumerate(columns):
        value = F.col(c).cast("double")
        aggs += [
            F.count(value).alias(f"count{i}"), F.avg(value).alias(f"mean{i}"),
            F.stddev_samp(value).alias(f"std{i}"), F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}"),
        ]
        if approx:
            aggs.append(F.percentile_approx(value, list(QUARTILES), 100_000).alias(f"q{i}"))
    row = df.agg(*aggs)
    args: list[Column] = [F.lit(len(columns))]
    for i, c in enumerate(columns):
        args += [F.lit(c), F.col(f"count{i}"), F.col(f"mean{i}"), F.col(f"std{i}"), F.col(f"min{i}"),
                 F.col(f"max{i}")]
        args += [F.col(f"q{i}").getItem(k).cast("double") for k in range(3)] if approx else []
    names = ["column_name", "count", "mean", "std", "min", "max"] + (["q25", "q50", "q75"] if approx else [])
    stacked = row.select(F.stack(*args).alias(*names)).withColumn("count", F.col("count").cast("bigint"))
    if not approx:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("kv")).select("kv.*")
        quartiles = exact_quantiles(long, "column_name", "value", few_keys=True).select(
            "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
        stacked = stacked.join(quartiles, "column_name", "left")
    return stacked.select("column_name", *NUMERIC_STATS)


def clinical_summary(dataset: DataFrame, approx: bool = False) -> DataFrame:
    """Statistics of the five clinical metrics."""
    return numeric_summary(dataset, CLINICAL_METRICS, approx)


def categorical_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: count of non-NULL values, distinct values, the most frequent (ties to the smallest), its count.

    Values are counted per distinct value first, so only one row per distinct
    value reaches the final aggregate.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    row = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("v", F.struct((-F.col("n")).alias("neg_n"), F.col("v"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    return row.select(F.lit(column).alias("column_name"), "count", "unique", "top", "freq")


def high_risk_profile(high_risk: DataFrame, approx: bool = False) -> DataFrame:
    """Six rows: statistics of age, bmi, systolic_bp, hba1c, then count/unique/top/freq of gender and city."""
    numeric = numeric_summary(high_risk, ("age", "bmi", "systolic_bp", "hba1c"), approx)
    numeric = numeric.select("*", F.lit(None).cast("bigint").alias("unique"),
                             F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"))
    parts = [numeric]
    for c in ("gender", "city"):
        parts.append(categorical_summary(high_risk, c))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    cols = ["column_name", "count", *NUMERIC_STATS[1:], "unique", "top", "freq"]
    return out.select(*cols)


# ---------------------------------------------------------------- histograms

def histogram_bin(age: Column, lo: Column, hi: Column, bins: int = 20) -> Column:
    """Bin 1..bins of `age` over [lo, hi]: bin k covers [lo + (k-1)w, lo + kw), the last also holds hi.

    The first guess from the division is corrected against the bin edges as
    they are computed, so a value on an edge lands where the edges say.
    """
    w = (hi - lo) / F.lit(bins)
    guess = F.floor((age - lo) / w) + F.lit(1)
    fixed = (
        F.when(age < lo + (guess - F.lit(1)) * w, guess - F.lit(1))
        .when(age >= lo + guess * w, guess + F.lit(1))
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("bigint")


def bin_start(b: Column, lo: Column, hi: Column, bins: int = 20) -> Column:
    return lo + (b - F.lit(1)) * ((hi - lo) / F.lit(bins))


def bin_end(b: Column, lo: Column, hi: Column, bins: int = 20) -> Column:
    return lo + b * ((hi - lo) / F.lit(bins))


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bounds as doubles, widened by 0.5 on each side when equal."""
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    same = lo_d == hi_d
    return (F.when(same, lo_d - F.lit(0.5)).otherwise(lo_d), F.when(same, hi_d + F.lit(0.5)).otherwise(hi_d))


def _age_bounds(df: DataFrame) -> tuple[float, float] | None:
    """Smallest and largest non-NULL age (two numbers read to the driver), widened when equal."""
    row = df.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def age_histogram(dataset: DataFrame, bins: int = 20) -> DataFrame:
    """Exactly `bins` rows of equal-width age bins from the youngest to the oldest row; empty bins count 0."""
    aged = dataset.filter(F.col("age").isNotNull())
    bounds = _age_bounds(aged)
    spark = dataset.sparkSession
    if bounds is None:
        return spark.createDataFrame([], "bin bigint, bin_start double, bin_end double, nb_patients bigint")
    lo, hi = F.lit(bounds[0]), F.lit(bounds[1])
    b = histogram_bin(F.col("age"), lo, hi, bins)
    row = aged.agg(*[F.count_if(b == F.lit(k)).alias(f"b{k}") for k in range(1, bins + 1)])
    args: list[Column] = [F.lit(bins)]
    for k in range(1, bins + 1):
        args += [F.lit(k).cast("bigint"), F.col(f"b{k}")]
    stacked = row.select(F.stack(*args).alias("bin", "nb_patients"))
    return stacked.select("bin", bin_start(F.col("bin"), lo, hi, bins).alias("bin_start"),
                          bin_end(F.col("bin"), lo, hi, bins).alias("bin_end"),
                          F.col("nb_patients").cast("bigint").alias("nb_patients"))


def age_histogram_by_gender(dataset: DataFrame, bins: int = 20) -> DataFrame:
    """Counts per (bin, gender) with rows, on the bins of `age_histogram` over the whole dataset."""
    aged = dataset.filter(F.col("age").isNotNull())
    bounds = _age_bounds(aged)
    if bounds is None:
        return dataset.sparkSession.createDataFrame(
            [], "bin bigint, gender string, bin_start double, bin_end double, nb_patients bigint")
    lo, hi = F.lit(bounds[0]), F.lit(bounds[1])
    grouped = aged.groupBy(histogram_bin(F.col("age"), lo, hi, bins).alias("bin"), "gender").agg(
        F.count(F.lit(1)).alias("nb_patients"))
    return grouped.select("bin", "gender", bin_start(F.col("bin"), lo, hi, bins).alias("bin_start"),
                          bin_end(F.col("bin"), lo, hi, bins).alias("bin_end"), "nb_patients")
