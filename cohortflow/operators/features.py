"""Per-patient features: chronic flags, latest readings, and the patient dataset.

Both reductions aggregate before any join (one row per patient on the right
side), so the joins never fan out and a hot patient or the shared '' id of
subject-less resources collapses in the map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow import vocabulary as V
from cohortflow.operators.scoring import with_risk_score
from cohortflow.sources.vocabularies import distinct_codes, distinct_keywords


def label_matches(label: Column, keywords: Sequence[str]) -> Column:
    """True when the lower-cased label contains one of the lower-cased keywords; NULL for a NULL label."""
    lowered = F.lower(label)
    match = F.lit(False)
    for keyword in keywords:
        match = match | lowered.contains(F.lit(keyword.lower()))
    return match


def chronic_flags(conditions: DataFrame, keywords: Mapping[str, Sequence[str]] = V.CHRONIC_KEYWORDS) -> DataFrame:
    """One row per distinct patient_id of the conditions with one boolean per flag.

    A flag is true when some label of the patient, lower-cased, contains one of
    its keywords (lower-cased). Accents matter; a NULL label matches nothing;
    code, onset and clinical status play no part.
    """
    aggs = [
        F.coalesce(F.bool_or(label_matches(F.col("condition_label"), words)), F.lit(False)).alias(flag)
        for flag, words in keywords.items()
    ]
    return conditions.groupBy("patient_id").agg(*aggs)


def flags_by_vocabulary(conditions: DataFrame, flag_keywords: DataFrame) -> DataFrame:
    """One row per (distinct patient_id of the conditions, flag): whether the patient is flagged.

    Same matching rule as `chronic_flags`, for a (flag, keyword) table of any size. Every distinct label is cut
    into substrings of the lengths that keywords have, and these are joined with the keywords.
    """
    keywords = distinct_keywords(flag_keywords)
    vocabulary = flag_keywords.select("flag").dropna().agg(F.sort_array(F.collect_set("flag")).alias("flags"))
    lengths = keywords.agg(F.collect_set(F.char_length("keyword")).alias("lengths"))
    own = conditions.select("patient_id", F.lower("condition_label").alias("label")).distinct()
    label, size = F.col("label"), F.char_length("label")
    parts = F.flatten(F.transform("lengths", lambda n: F.when(n == 0, F.array(F.lit(""))).when(
        n <= size, F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substring(label, i, n))).otherwise(
        F.array().cast("array<string>"))))
    labels = own.select("label").where("label is not null").distinct().crossJoin(F.broadcast(lengths))  # one row of lengths
    hits = labels.select("label", F.explode(F.array_distinct(parts)).alias("keyword")).join(keywords, "keyword").select("label", "flag").distinct()
    flagged = own.join(hits, "label").select("patient_id", "flag").distinct().withColumn("_hit", F.lit(True))
    wanted = own.select("patient_id").distinct().crossJoin(F.broadcast(vocabulary)).select("patient_id", F.explode("flags").alias("flag"))
    same = wanted["patient_id"].eqNullSafe(flagged["patient_id"]) & (wanted["flag"] == flagged["flag"])
    return wanted.join(flagged, same, "left").select(wanted["patient_id"], wanted["flag"], F.coalesce("_hit", F.lit(False)).alias("flagged"))


def metric_observations_by_table(observations: DataFrame, metric_codes: DataFrame) -> DataFrame:
    """Readings whose obs_code is in a (obs_code, metric) table of any size, with the metric name added."""
    return observations.join(distinct_codes(metric_codes), "obs_code").select(
        "patient_id", "obs_code", "metric", "value", "effective_date", "source_file", "entry_index")


def metric_observations(observations: DataFrame, codes: Mapping[str, str] = V.METRIC_CODES,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Readings whose obs_code is one of `codes` (exact match), with the metric name added.

    `extra` names further observation columns to keep (such as `unit`).
    """
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    kept = observations.filter(F.col("obs_code").isin(*codes.keys()))
    cols = ["patient_id", "obs_code"]
    out = kept.select(*cols, F.try_element_at(mapping, F.col("obs_code")).alias("metric"),
                      *[c for c in kept.columns if c not in cols])
    order = ["patient_id", "obs_code", "metric", "value", "effective_date", "source_file", "entry_index", *extra]
    return out.select(*[c for c in order if c in out.columns])


def reading_rank(df: DataFrame, tie_breaks: Sequence[str] = ("source_file", "entry_index")) -> Column:
    """Ranking key of a reading for 'latest': undated first, then later time, then tie-breaks.

    NULL when the value is NULL (or NaN), so a reading without a value never
    wins over an older one that has a value. Tie-break columns absent from the
    frame are skipped.
    """
    parts = [F.col("effective_date").isNull(), F.col("effective_date")]
    parts += [F.col(c) for c in tie_breaks if c in df.columns]
    has_value = F.col("value").isNotNull() & ~F.isnan(F.col("value"))
    return F.when(has_value, F.struct(*parts))


def latest_observations(metric_obs: DataFrame, tie_breaks: Sequence[str] = ("source_file", "entry_index")) -> DataFrame:
    """One row per (patient_id, metric) with a reading: the value of the best-ranked reading with a value.

    The value is NULL when no reading of the pair has one. `max_by` over the
    ranking key plans as a partial and a final aggregate, so the latest value is
    found without sorting readings.
    """
    key = reading_rank(metric_obs, tie_breaks)
    return metric_obs.groupBy("patient_id", "metric").agg(F.max_by("value", key).alias("value"))


def latest_observations_pivot(
    metric_obs: DataFrame,
    metrics: Sequence[str] = V.METRIC_COLUMNS,
    tie_breaks: Sequence[str] = ("source_file", "entry_index"),
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per patient with a reading of a listed metric, one column per metric.

    Built as one aggregate of conditional `max_by`s (no pivot, which would add a
    second shuffle); every metric column exists even for empty input. `also`
    holds further aggregates to take on the way.
    """
    key = reading_rank(metric_obs, tie_breaks)
    aggs = [F.max_by("value", F.when(F.col("metric") == F.lit(m), key)).alias(m) for m in metrics]
    return (
        metric_obs.filter(F.col("metric").isin(*metrics))
        .groupBy("patient_id")
        .agg(*aggs, *also)
    )


def patients_with_flags(patients: DataFrame, flags: DataFrame,
                        flag_names: Sequence[str] = tuple(V.CHRONIC_KEYWORDS)) -> DataFrame:
    """Left join on exact patient_id; a patient without flags gets false, never NULL."""
    joined = patients.join(flags, "patient_id", "left")
    return joined.select(
        *[F.col(c) for c in patients.columns],
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flag_names],
    )


def patients_with_metrics(patients: DataFrame, pivot: DataFrame,
                          metrics: Sequence[str] = V.METRIC_COLUMNS) -> DataFrame:
    """Left join on exact patient_id; unmeasured metrics stay NULL."""
    joined = patients.join(pivot, "patient_id", "left")
    return joined.select(*[F.col(c) for c in patients.columns], *[F.col(m) for m in metrics])


DATASET_PATIENT_COLUMNS = ("patient_id", "full_name", "gender", "birth_date", "city", "state", "deceased", "age")


def patient_dataset(patients: DataFrame, conditions: DataFrame, observations: DataFrame,
                    keywords: Mapping[str, Sequence[str]] = V.CHRONIC_KEYWORDS,
                    codes: Mapping[str, str] = V.METRIC_CODES) -> DataFrame:
    """One row per Patient row with chronic flags, latest metrics, risk score and class.

    Repeated Patient resources stay repeated; conditions and readings of ids
    that match no Patient drop out in the left joins.
    """
    flags = chronic_flags(conditions, keywords)
    pivot = latest_observations_pivot(metric_observations(observations, codes))
    base = patients.select(*DATASET_PATIENT_COLUMNS)
    dataset = patients_with_metrics(patients_with_flags(base, flags, tuple(keywords)), pivot)
    return with_risk_score(dataset)


#: Tie-breaks of `feed_and_bundle_candidates`, after the date.
CANDIDATE_ORDER = ("from_feed", "message_id", "source_file", "entry_index")


def feed_and_bundle_candidates(metric_obs: DataFrame, feed_current: DataFrame) -> DataFrame:
    """Metric candidates from bundles and from current feed readings, with a shared ranking key.

    Among candidates with a value: undated first, later effective_date, a feed
    reading before a bundle reading, then greater message_id, source_file and
    entry_index.
    """
    bundle = metric_obs.select(
        "patient_id", "metric", "value", "effective_date", F.lit(False).alias("from_feed"),
        F.lit(None).cast("bigint").alias("message_id"), "source_file", "entry_index")
    feed = feed_current.select(
        "patient_id", "metric", "value", "effective_date", F.lit(True).alias("from_feed"),
        "message_id", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("entry_index"))
    return bundle.unionByName(feed)


def patient_dataset_with_feed(patients: DataFrame, conditions: DataFrame, observations: DataFrame,
                              feed_current_metrics: DataFrame,
                              keywords: Mapping[str, Sequence[str]] = V.CHRONIC_KEYWORDS,
                              codes: Mapping[str, str] = V.METRIC_CODES) -> DataFrame:
    """The patient dataset with current feed readings competing with bundle readings for each metric.

    `feed_current_metrics` are current feed readings of the scoring codes with
    their metric (`operators.feed.with_metric`). Feed readings of ids without a
    Patient row drop out in the left join.
    """
    flags = chronic_flags(conditions, keywords)
    candidates = feed_and_bundle_candidates(metric_observations(observations, codes), feed_current_metrics)
    pivot = latest_observations_pivot(candidates, tie_breaks=CANDIDATE_ORDER)
    base = patients.select(*DATASET_PATIENT_COLUMNS)
    dataset = patients_with_metrics(patients_with_flags(base, flags, tuple(keywords)), pivot)
    return with_risk_score(dataset)
