"""The lab and device observation feed: flat readings, corrections, latest values, trends.

Messages can be replayed (exact copies sharing a message_id) and corrected (a
later message carrying an earlier reading's resource id with a new version).
The current version of a reading is the one with the greatest message_id for
its resource id; replays are identical, so resolving versions also removes
them without a separate de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow import vocabulary as V
from cohortflow.functions import fhir

ENTERED_IN_ERROR = "entered-in-error"
#: What ranking the readings of a metric takes.
RANKED_COLUMNS = ("message_id", "patient_id", "obs_code", "value", "effective_date")


def feed_columns(resource: Column) -> list[Column]:
    """Flat reading fields of a feed message's Observation resource (rules of the bundle flattening)."""
    code = resource.getField("code")
    quantity = resource.getField("valueQuantity")
    return [
        resource.getField("id").alias("resource_id"),
        resource.getField("meta").getField("versionId").alias("version_id"),
        resource.getField("status").alias("status"),
        fhir.patient_id_from_reference(resource.getField("subject").getField("reference")).alias("patient_id"),
        fhir.coding_code(code).alias("obs_code"),
        fhir.coding_label(code).alias("obs_label"),
        fhir.nan_to_null(quantity.getField("value")).alias("value"),
        quantity.getField("unit").alias("unit"),
        fhir.parse_instant(resource.getField("effectiveDateTime")).alias("effective_date"),
    ]


def feed_readings(messages: DataFrame) -> DataFrame:
    """One flat row per message with a resource (replays not removed), in the readings schema."""
    return messages.filter(F.col("resource").isNotNull()).select(
        "message_id", "received_at", "sender", *feed_columns(F.col("resource")))


def distinct_messages(readings: DataFrame) -> DataFrame:
    """Drop replays: one row per message_id (copies are identical, so any one is kept)."""
    return readings.dropDuplicates(["message_id"])


def current_versions(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL resource_id: the reading with the greatest message_id (all statuses kept).

    Only `columns` (default: all) are shuffled. They travel as one struct, which column pruning can't narrow.
    """
    columns = columns or S.column_names(S.FEED_READINGS)
    latest = readings.filter(F.col("resource_id").isNotNull()).groupBy("resource_id").agg(
        F.max_by(F.struct(*[c for c in columns if c != "resource_id"]), "message_id").alias("row"))
    return latest.select(*["resource_id" if c == "resource_id" else F.col("row").getField(c).alias(c) for c in columns])


def without_errors(versions: DataFrame) -> DataFrame:
    """Versions that were not entered in error."""
    return versions.filter(F.coalesce(F.col("status") != F.lit(ENTERED_IN_ERROR), F.lit(True)))


def current_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current versions without those entered in error; only `columns` when given."""
    columns = columns or S.column_names(S.FEED_READINGS)
    return without_errors(current_versions(readings, [*dict.fromkeys([*columns, "status"])])).select(*columns)


def with_metric(readings: DataFrame, codes: Mapping[str, str] = V.METRIC_CODES) -> DataFrame:
    """Readings of the listed codes (exact match) with the metric name added."""
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return readings.filter(F.col("obs_code").isin(*codes.keys())).withColumn(
        "metric", F.try_element_at(mapping, F.col("obs_code")))


def feed_latest(current: DataFrame, codes: Mapping[str, str] = V.METRIC_CODES) -> DataFrame:
    """One row per (patient_id, metric) with a current reading: the best reading with a value.

    Ranking: undated first, then later effective_date, then greater message_id.
    value, effective_date and message_id are all NULL when no reading has a value.
    """
    return _best_readings(with_metric(current, codes), "value", "effective_date", "message_id")


def _best_readings(rows: DataFrame, *columns: str) -> DataFrame:
    """`columns` of the best-ranked reading with a value, per (patient_id, metric); NULL when there is none."""
    has_value = F.col("value").isNotNull()
    key = F.when(has_value, F.struct(F.col("effective_date").isNull(), F.col("effective_date"), F.col("message_id")))
    best = rows.groupBy("patient_id", "metric").agg(F.max_by(F.struct(*columns), key).alias("best"))
    return best.select("patient_id", "metric", *[F.col("best").getField(c).alias(c) for c in columns])


def converted_units(readings: DataFrame) -> DataFrame:
    """Readings with a metric, glucose in mmol/L (any case, spaces around it) as mg/dL, and `converted`: which values were changed.

    Every other reading keeps its value and unit as written, an unknown unit included.
    """
    in_mmol = ((F.col("metric") == F.lit("glucose")) & F.col("value").isNotNull()
               & F.coalesce(F.lower(F.trim("unit")) == F.lit("mmol/l"), F.lit(False)))
    return readings.withColumn("converted", in_mmol).withColumns({
        "value": F.when(F.col("converted"), F.col("value") * F.lit(V.GLUCOSE_MG_DL_PER_MMOL_L)).otherwise(F.col("value")),
        "unit": F.when(F.col("converted"), F.lit("mg/dL")).otherwise(F.col("unit")),
    })


def feed_latest_converted(current: DataFrame, codes: Mapping[str, str] = V.METRIC_CODES) -> DataFrame:
    """`feed_latest` of readings in converted units; `converted` tells which values were changed.

    The reading is chosen by time alone, so conversion never changes which one it is.
    """
    rows = converted_units(with_metric(current, codes))
    return _best_readings(rows, "value", "unit", "converted", "effective_date", "message_id").withColumn(
        "converted", F.coalesce("converted", F.lit(False)))


def metric_trends_monthly(current: DataFrame, codes: Mapping[str, str] = V.METRIC_CODES) -> DataFrame:
    """Per calendar month (UTC) of effective_date and metric: readings, distinct patients, mean value."""
    rows = with_metric(current, codes).filter(F.col("value").isNotNull() & F.col("effective_date").isNotNull())
    month = F.trunc(F.to_date(F.col("effective_date")), "month").alias("month")
    return rows.groupBy(month, "metric").agg(
        F.count(F.lit(1)).alias("nb_readings"),
        F.count_distinct("patient_id").alias("nb_patients"),
        F.avg("value").alias("mean_value"),
    )


def metric_quartiles_approx(current: DataFrame, codes: Mapping[str, str] = V.METRIC_CODES,
                            accuracy: int = 10_000) -> DataFrame:
    """Per metric: exact count and approximate quartiles (rank error about n / accuracy) of current values."""
    rows = with_metric(current, codes).filter(F.col("value").isNotNull())
    qs = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    agg = rows.groupBy("metric").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select("metric", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def feed_distinct_patients_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sender and UTC month of arrival: exact message count and HyperLogLog++ distinct patients."""
    month = F.trunc(F.to_date(F.col("received_at")), "month")
    keyed = readings.select("sender", month.alias("month"), "message_id", "patient_id")
    unique = keyed.dropDuplicates(["message_id"])
    agg = unique.groupBy("sender", "month").agg(
        F.count(F.lit(1)).alias("nb_messages"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )
    return agg.select("sender", "month", "nb_messages", F.col("approx_patients").cast("bigint"))


LATE_AFTER_DAYS = 5


def feed_quality_by_sender(messages: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per sender: how much of its feed is replayed, corrected, withdrawn, empty, undated or late.

    n_messages counts delivered rows; n_replays the rows beyond the first of
    each message_id; n_without_resource the rows with no Observation;
    n_corrections and n_entered_in_error distinct messages with status
    'amended' or 'entered-in-error'; n_undated distinct messages whose time is
    missing or unreadable; n_late distinct messages received more than
    `late_after_days` days after their time. Replays are removed by one
    aggregate per message_id before the per-sender counts.
    """
    late_seconds = late_after_days * 86_400
    rows = messages.select(
        "message_id", "sender", "received_at",
        F.col("resource").isNull().alias("empty"),
        F.col("resource.status").alias("status"),
        fhir.parse_instant(F.col("resource.effectiveDateTime")).alias("effective_date"),
    )
    per_message = rows.groupBy("sender", "message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("empty").alias("empty"), F.first("status").alias("status"),
        F.first("effective_date").alias("effective_date"), F.first("received_at").alias("received_at"),
    )
    lag = F.unix_timestamp("received_at") - F.unix_timestamp("effective_date")
    return per_message.groupBy("sender").agg(
        F.sum("copies").alias("n_messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_replays"),
        F.count_if(F.col("empty")).alias("n_without_resource"),
        F.count_if(F.col("status") == F.lit("amended")).alias("n_corrections"),
        F.count_if(F.col("status") == F.lit(ENTERED_IN_ERROR)).alias("n_entered_in_error"),
        F.count_if(~F.col("empty") & F.col("effective_date").isNull()).alias("n_undated"),
        F.count_if(lag > F.lit(late_seconds)).alias("n_late"),
    ).select("sender", *[F.col(c).cast("bigint") for c in (
        "n_messages", "n_replays", "n_without_resource", "n_corrections", "n_entered_in_error", "n_undated", "n_late")])
