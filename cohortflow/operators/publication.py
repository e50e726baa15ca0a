"""Prevalence by region, age band and gender in which small groups stay hidden, even from those who subtract totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.functions.bands import age_band
from cohortflow.functions.numbers import pct_half_up

LEVELS = ("state", "tranche_age", "gender")
_COUNTS = ("n", "diabetes", "hypertension", "both")


def _published(groups: DataFrame, parents: DataFrame, depth: int, k: int) -> DataFrame:
    """The groups of one level that can be shown: those inside a shown group, less the smallest ones where any is small.

    The smallest are hidden one by one until all below `k` are, and what is hidden is two groups and `k` patients at least.
    """
    inside, name = LEVELS[: depth - 1], LEVELS[depth - 1]
    same = F.lit(True)
    for c in inside:
        same = same & F.col(f"g.{c}").eqNullSafe(F.col(f"p.{c}"))
    shown = groups.alias("g").join(parents.alias("p"), same, "left_semi") if inside else groups.join(F.broadcast(parents.select(F.lit(1)).limit(1)), F.lit(True), "left_semi")
    siblings = Window.partitionBy(*(inside or [F.lit(0)]))
    smaller = siblings.orderBy("n", F.asc_nulls_first(name)).rowsBetween(Window.unboundedPreceding, -1)
    enough = (F.col("n") >= k) & (F.col("_groups") >= 2) & (F.coalesce("_patients", F.lit(0)) >= k)
    marked = shown.withColumns({"_least": F.min("n").over(siblings), "_groups": F.count("n").over(smaller), "_patients": F.sum("n").over(smaller)})
    return marked.where((F.col("_least") >= k) | enough).drop("_least", "_groups", "_patients")


def public_prevalence(patients: DataFrame, k: int = V.MIN_GROUP_PATIENTS) -> DataFrame:
    """Patients and percent with diabetes, hypertension and both: of everyone (level 0), by state, age band and gender.

    `patients` have one row each with `state`, `age`, `gender` and both flags; a missing state or gender is a value
    of its own. Hidden groups have no row, nor has anything inside them.
    """
    cells = patients.groupBy("state", age_band(F.col("age")).alias("tranche_age"), "gender").agg(
        F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(c) for c in ("diabetes", "hypertension")],
        F.count_if(F.col("diabetes") & F.col("hypertension")).alias("both")).checkpoint()
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    levels = [cells.agg(*sums).where(F.col("n") >= k)]
    for depth in range(1, len(LEVELS) + 1):
        levels.append(_published(cells.groupBy(*LEVELS[:depth]).agg(*sums), levels[-1], depth, k).checkpoint())
    rows = [level.select(F.lit(depth).cast("long").alias("level"), *[(F.col(c) if i < depth else F.lit(None).cast("string")).alias(c) for i, c in enumerate(LEVELS)],
                         F.col("n").alias("nb_patients"), pct_half_up(F.col("diabetes"), F.col("n")).alias("prevalence_diabete_pct"),
                         pct_half_up(F.col("hypertension"), F.col("n")).alias("prevalence_hta_pct"), pct_half_up(F.col("both"), F.col("n")).alias("comorbidite_pct"))
            for depth, level in enumerate(levels)]
    return rows[0].unionAll(rows[1]).unionAll(rows[2]).unionAll(rows[3])
