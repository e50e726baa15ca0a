"""Streaming jobs over the lab and device observation feed.

The feed arrives as Parquet files of messages (the observation message
schema) in a landing folder; each job reads it with Structured Streaming and
keeps its progress in a checkpoint, so it can be stopped and restarted at any
point without losing or repeating a message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas as S
from cohortflow import vocabulary as V
from cohortflow.operators import feed, pressure
from cohortflow.operators.keys import split_by_keys
from cohortflow.streaming.batches import last_batches, read_batches, write_batch


def message_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages as a stream of the Parquet files landing in `landing_dir`."""
    reader = spark.readStream.schema(S.OBSERVATION_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


# ---------------------------------------------------------------- flat readings table

def start_feed_ingest(messages: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, replay_horizon: str | None = None) -> list[StreamingQuery]:
    """Start the ingestion streams: flat replay-free readings, and a quarantine of messages without a resource.

    Replays are dropped by message_id with streaming state kept in the
    checkpoint, so a copy arriving after a restart is still dropped. By default
    that state keeps every message id ever seen (exact for any replay delay).
    When replays are known to arrive within a bounded time of the original,
    `replay_horizon` (such as "7 days") bounds the state with a watermark on
    `received_at`. The file sinks commit each micro-batch exactly once.
    Readings land in `<out_dir>/readings`, quarantined messages in
    `<out_dir>/quarantine`.
    """
    flat = feed.feed_readings(messages)
    if replay_horizon is None:
        readings = flat.dropDuplicates(["message_id"])
    else:
        readings = flat.withWatermark("received_at", replay_horizon).dropDuplicatesWithinWatermark(["message_id"])
    quarantine = messages.filter(F.col("resource").isNull())

    def start(df: DataFrame, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}").option("path", f"{out_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return [start(readings, "readings"), start(quarantine, "quarantine")]


def read_feed_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(S.FEED_READINGS).parquet(f"{out_dir}/readings")


# ---------------------------------------------------------------- latest metric upsert

_LATEST = T.StructType([*S.FEED_LATEST.fields, T.StructField("present", T.BooleanType())])
_REVISED = T.StructType([T.StructField("resource", T.LongType())])


def store_versions(spark: SparkSession, readings: DataFrame, batch_id: int, root: str) -> None:
    """Add the current versions among a batch's readings to the table keyed by resource id."""
    write_batch(feed.current_versions(readings), f"{root}/versions", batch_id)


def read_feed_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every observation resource stored so far."""
    return feed.current_versions(read_batches(spark, f"{root}/versions", S.FEED_READINGS))


def _stored(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Versions up to a batch, with a hash of their resource id."""
    return read_batches(spark, f"{root}/versions", S.FEED_READINGS, batch_id).withColumn("resource", F.xxhash64("resource_id"))


def _revised(spark: SparkSession, stored: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The resources, as hashes, that a batch brought again after an earlier one, noted with those of all batches before.

    Every other stored version is the only one of its resource and so the current one. Only hashes are shuffled to tell
    them apart; two resources with one hash are looked at again without need.
    """
    arrived, earlier = (stored.where(some).select("resource") for some in (F.col("batch_id") == batch_id, F.col("batch_id") < batch_id))
    write_batch(arrived.join(earlier, "resource", "left_semi"), f"{root}/revised", batch_id)
    return read_batches(spark, f"{root}/revised", _REVISED, batch_id)


def _current(stored: DataFrame, revised: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`columns` of the current readings among the stored versions; only resources that came again are grouped."""
    again, once = split_by_keys(stored, F.col("resource"), revised.select("resource"))
    return feed.current_readings(again, columns).unionAll(feed.without_errors(once).select(*columns))


def _upsert_latest(spark: SparkSession, messages: DataFrame, batch_id: int, root: str, codes: Mapping[str, str]) -> None:
    """Store a batch's versions, then the latest reading of every patient and metric that they touch.

    New readings only compete with the latest one so far. Where a revised reading is or ever was filed, the latest is
    found anew among all current readings, so a withdrawn best reading gives way to the next best one.
    """
    store_versions(spark, feed.feed_readings(messages), batch_id, root)
    stored = _stored(spark, root, batch_id)
    revised = _revised(spark, stored, batch_id, root)
    keys = ["patient_id", "metric"]
    key = F.xxhash64(*keys)
    now = revised.where(F.col("batch_id") == batch_id).select("resource")
    filed, _ = split_by_keys(feed.with_metric(stored, codes).select("resource", *keys), F.col("resource"), now)
    reopened = filed.join(now, "resource", "left_semi").select(*keys).distinct()
    rivals, _ = split_by_keys(feed.with_metric(_current(stored, revised, feed.RANKED_COLUMNS), codes), key, reopened.select(key.alias("key")))
    found = reopened.join(feed.feed_latest(rivals, codes).withColumn("present", F.lit(True)), keys, "left")

    ranked = F.when(F.col("value").isNotNull(), F.struct(
        F.col("effective_date").isNull().alias("undated"), "effective_date", "message_id", "value"))
    before = read_latest_metrics(spark, root, batch_id - 1).select(*keys, ranked.alias("before"))
    new = feed.feed_latest(feed.without_errors(stored.where(F.col("batch_id") == batch_id)), codes).select(*keys, ranked.alias("new"))
    best = new.join(before, keys, "left").join(reopened, keys, "left_anti").select(*keys, F.greatest("new", "before").alias("best"))
    risen = best.select(*keys, "best.value", "best.effective_date", "best.message_id", F.lit(True).alias("present"))
    write_batch(found.select(*_LATEST.fieldNames()).unionByName(risen), f"{root}/latest", batch_id)


def start_latest_metrics_upsert(messages: DataFrame, root: str, checkpoint_dir: str,
                                codes: Mapping[str, str] = V.METRIC_CODES, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps one row per (patient_id, metric) with the latest usable feed reading.

    Progress is kept in the checkpoint and readings in the table of versions, so the stream needs no state of its own.
    """
    spark = messages.sparkSession
    writer = (messages.writeStream.foreachBatch(lambda batch, number: _upsert_latest(spark, batch, number, root, codes))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_metrics(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The latest reading per (patient_id, metric): what the last batch (up to `until`) that touched it found, if there is one left."""
    found = read_batches(spark, f"{root}/latest", _LATEST, until).groupBy("patient_id", "metric").agg(
        F.max_by(F.struct(*_LATEST.fieldNames()), "batch_id").alias("row"))
    return found.where("row.present").select(*[F.col("row").getField(c).alias(c) for c in S.column_names(S.FEED_LATEST)])


# ---------------------------------------------------------------- blood pressure alerts

def _update_alerts(spark: SparkSession, messages: DataFrame, batch_id: int, root: str) -> None:
    """Store a batch's versions, then the episodes of every patient whose high readings they add to or revise."""
    store_versions(spark, feed.feed_readings(messages), batch_id, root)
    stored = _stored(spark, root, batch_id)
    revised = _revised(spark, stored, batch_id, root)
    now = revised.where(F.col("batch_id") == batch_id).select("resource")
    high = pressure.high_readings(stored)
    touched = high.where(F.col("batch_id") == batch_id).select("patient_id").unionAll(
        high.select("resource", "patient_id").join(now, "resource", "left_semi").select("patient_id")).distinct()
    current = pressure.high_readings(_current(stored, revised, ("patient_id", "obs_code", "value", "effective_date")))
    episodes = pressure.high_episodes(current.join(touched, "patient_id", "left_semi"))
    write_batch(touched.join(episodes, "patient_id", "left"), f"{root}/alerts", batch_id)


def start_pressure_alerts(messages: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the list of episodes of very high blood pressure.

    A late or corrected reading may start, extend, join, split or withdraw an episode at any time, so a batch finds
    the episodes of the patients it touches anew.
    """
    spark = messages.sparkSession
    writer = (messages.writeStream.foreachBatch(lambda batch, number: _update_alerts(spark, batch, number, root))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_pressure_alerts(spark: SparkSession, root: str) -> DataFrame:
    return last_batches(read_batches(spark, f"{root}/alerts", S.PRESSURE_EPISODES), "patient_id").where("first_reading is not null")
