"""Times and intervals: which times fall into an interval, and intervals that overlap merged into one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Widths of the time buckets, in days. An interval uses the narrowest that it doesn't exceed, so it lies in two buckets at most.
BUCKET_DAYS = (1, 32, 1024, 32_768, 4_000_000)
_DAY = 86_400_000_000


def _marked(points: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str, days: int) -> DataFrame:
    """`points` with `inside` also true where one of the intervals, none longer than `days`, holds the time."""
    bucket = lambda column: F.floor(F.unix_micros(column) / F.lit(days * _DAY))
    at = points.select(*keys, bucket(time).alias("_bucket"), F.col(time).alias("_at"), F.lit(None).cast("timestamp").alias("_until"),
                       F.struct(*points.columns).alias("_point"))
    of = intervals.select(*keys, F.explode(F.sequence(bucket("start"), bucket("end"))).alias("_bucket"), F.col("start").alias("_at"),
                          F.col("end").alias("_until"), F.lit(None).cast(at.schema["_point"].dataType).alias("_point"))
    # a time is inside when an interval that starts no later ends no earlier; starts come before points of the same time
    earlier = Window.partitionBy(*keys, "_bucket").orderBy("_at", F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = at.unionAll(of).withColumn("_latest", F.max("_until").over(earlier)).where("_point is not null")
    inside = F.col("_point.inside") | F.coalesce(F.col("_latest") >= F.col("_at"), F.lit(False))
    return swept.select(*[F.col("_point").getField(c).alias(c) for c in points.columns if c != "inside"], inside.alias("inside"))


def mark_inside(points: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """`points` plus `inside`: whether an interval (`start` to `end`, both included) of the same `keys` holds their `time`.

    Points and intervals meet in buckets of time and are swept there in order, so that no point is compared with
    every interval of its keys, and the points of one key are spread over its buckets. Keys and times must not be
    NULL; an interval that ends before it starts holds nothing.
    """
    micros = F.unix_micros("end") - F.unix_micros("start")
    width = F.lit(BUCKET_DAYS[-1])
    for days in reversed(BUCKET_DAYS[:-1]):
        width = F.when(micros <= days * _DAY, F.lit(days)).otherwise(width)
    sized = intervals.where("start <= end").select(*keys, "start", "end", width.alias("_days"))
    marked = points.withColumn("inside", F.lit(False))
    for days in sorted(row[0] for row in sized.select("_days").distinct().collect()):
        marked = _marked(marked, sized.where(F.col("_days") == days), keys, time, days)
    return marked


def merged(intervals: DataFrame, keys: Sequence[str], **totals: F.Column) -> DataFrame:
    """One row per stretch of intervals of the same `keys` that overlap or touch, directly or through others.

    `start` and `end` of the stretch, and `totals`, aggregates over its intervals.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = intervals.withColumn("_new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn(
        "_stretch", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"), *[c.alias(n) for n, c in totals.items()]).drop("_stretch")
