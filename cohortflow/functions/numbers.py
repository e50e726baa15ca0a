"""Exact rates and rounding.

Percentages are computed in integers so that half-way cases round up exactly
(17 of 80 is 21.3), and rounded means are taken over decimals rather than
doubles for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(part: Column, whole: Column, decimals: int = 1) -> Column:
    """100 * part / whole rounded half up to `decimals`, exactly; NULL when whole is 0 or NULL."""
    return ratio_half_up(F.lit(100) * part.cast("bigint"), whole, decimals)


def ratio_half_up(part: Column, whole: Column, decimals: int = 1) -> Column:
    """part / whole, integers of which part isn't negative, rounded half up to `decimals`, exactly."""
    scale = 10 ** decimals
    k = part.cast("bigint")
    n = whole.cast("bigint")
    scaled = F.call_function("div", k * F.lit(2 * scale) + n, F.greatest(n, F.lit(1)) * F.lit(2))
    return F.when(n > 0, (scaled / F.lit(scale)).cast("double"))


def pct(part: Column, whole: Column) -> Column:
    """Unrounded 100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def mean_half_up(value: Column, decimals: int = 1) -> Column:
    """Aggregate: mean of non-NULL values rounded half up to `decimals`; NULL when none.

    The mean is taken over decimals of 14 places, so a mean that is exactly
    half-way rounds up instead of drifting under it. A group with an infinite
    value or one of 1e20 and more, which such decimals can't hold, gets the
    rounded mean of its doubles. NaN counts as missing.
    """
    number = F.when(~F.isnan(value.cast("double")), value)
    fits = F.abs(number) < F.lit(1e20)
    exact = F.round(F.avg(F.when(fits, number).cast("decimal(38,14)")), decimals).cast("double")
    return F.when(F.count_if(~fits) == 0, exact).otherwise(F.round(F.avg(number.cast("double")), decimals))


def count_true(condition: Column) -> Column:
    """Aggregate: rows where the condition is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
