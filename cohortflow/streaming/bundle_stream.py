"""Incremental ingestion of landed bundle files, and the tables kept current from it.

Landed file rows (path, modified_at, content) arrive as Parquet files in a
landing folder. Each micro-batch keeps only accepted files not seen before
(checked against the paths of earlier batches, so a file is never ingested
twice, while two paths with equal content both count), then stages their flat
resource rows. Downstream tables (the patient dataset, the patient master) get
the rows of the patients that the batch touches. All of it lies in partitions by
batch, and running a batch again replaces its own, so a restart neither loses nor
repeats a file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas as S
from cohortflow import vocabulary as V
from cohortflow.operators import features, flatten
from cohortflow.operators.master import master_candidates, merge_master
from cohortflow.operators.scoring import with_risk_score
from cohortflow.plans import ingest
from cohortflow.sources import bundles
from cohortflow.streaming.batches import last_batches, read_batches, write_batch

BatchHook = Callable[[SparkSession, int, str], None]
INGESTED_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType())])


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed file rows as a stream of the Parquet files arriving in `landing_dir`."""
    reader = spark.readStream.schema(S.BUNDLE_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_stream_staged(spark: SparkSession, root: str, as_of: dt.date | None = None,
                       batch_id: int | None = None) -> DataFrame:
    """Staged flat resource rows written by the stream so far, or by one batch only (with their batch_id)."""
    base = ingest.staged_schema(spark, as_of)
    schema = T.StructType(base.fields + [T.StructField("batch_id", T.LongType())])
    folder = f"{root}/staged" if batch_id is None else f"{root}/staged/batch_id={batch_id}"
    return spark.read.schema(schema).option("basePath", f"{root}/staged").parquet(folder)


def _ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, as_of: dt.date,
                  prefix: str) -> None:
    accepted = batch.filter(bundles.accepted_file(F.col("path"), prefix)).select("path", "modified_at")
    earlier = read_batches(spark, f"{root}/files", INGESTED_FILES, batch_id - 1).select("path")
    write_batch(accepted.join(earlier, "path", "left_anti").dropDuplicates(["path"]), f"{root}/files", batch_id)
    new = read_batches(spark, f"{root}/files", INGESTED_FILES).where(F.col("batch_id") == batch_id)
    fresh = batch.join(new.select("path"), "path", "left_semi").dropDuplicates(["path"])
    flat = flatten.flat_resources(bundles.entries(fresh, prefix), as_of)
    flat.write.mode("overwrite").partitionBy("resource_table").parquet(f"{root}/staged/batch_id={batch_id}")


def start_bundle_ingest(files: DataFrame, root: str, checkpoint_dir: str, as_of: dt.date | None = None,
                        prefix: str = V.LANDING_PREFIX, after_batch: BatchHook | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start ingesting landed files as they arrive; `after_batch(spark, batch_id, root)` runs after each batch."""
    spark = files.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(spark, batch, batch_id, root, as_of, prefix)
        if after_batch is not None:
            after_batch(spark, batch_id, root)

    writer = files.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_resource_table(spark: SparkSession, root: str, table: str, as_of: dt.date | None = None) -> DataFrame:
    return flatten.table_from_flat(read_stream_staged(spark, root, as_of), table)


def stream_file_counts(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Per ingested file: rows given to each resource table and other entries (zeros included)."""
    files = read_batches(spark, f"{root}/files", INGESTED_FILES).select("path")
    return ingest.per_file_counts(files, read_stream_staged(spark, root, as_of))


# ---------------------------------------------------------------- patient dataset, kept current

def _ids_filter(df: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    return df.join(ids, df[column].eqNullSafe(ids["tid"]), how).drop("tid")


_RANK = T.StructType([
    T.StructField("undated", T.BooleanType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("entry_index", T.LongType()),
])
_BEST = T.StructType([T.StructField("value", T.DoubleType()), T.StructField("rank", _RANK)])
FEATURES = T.StructType(
    [T.StructField("patient_id", T.StringType()), T.StructField("diabetes", T.BooleanType()),
     T.StructField("hypertension", T.BooleanType())]
    + [T.StructField(m, _BEST) for m in V.METRIC_COLUMNS]
)


def _merge_features(rows: DataFrame) -> DataFrame:
    """Reduce feature rows to one per patient: flags OR-ed, each metric the best-ranked reading with a value.

    Both reductions only grow as files arrive, so merging the previous
    per-patient features with a batch's rows gives the features of all files.
    """
    best = [F.max_by(F.col(m), F.col(m).getField("rank")).alias(m) for m in V.METRIC_COLUMNS]
    flags = [F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in V.CHRONIC_KEYWORDS]
    return rows.groupBy("patient_id").agg(*flags, *best)


def _batch_features(conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """Feature rows of one batch's conditions and readings (not yet reduced)."""
    nothing = {m: F.lit(None).cast(_BEST) for m in V.METRIC_COLUMNS}
    flag_rows = conditions.select(
        "patient_id",
        *[features.label_matches(F.col("condition_label"), words).alias(f) for f, words in V.CHRONIC_KEYWORDS.items()],
        *[c.alias(m) for m, c in nothing.items()],
    )
    readings = features.metric_observations(observations)
    rank = F.when(
        F.col("value").isNotNull() & ~F.isnan("value"),
        F.struct(F.col("effective_date").isNull().alias("undated"), F.col("effective_date").alias("at"),
                 "source_file", "entry_index"),
    )
    reading = F.struct(F.col("value"), rank.alias("rank"))
    metric_rows = readings.select(
        "patient_id",
        *[F.lit(None).cast("boolean").alias(f) for f in V.CHRONIC_KEYWORDS],
        *[F.when(F.col("metric") == F.lit(m), reading).cast(_BEST).alias(m) for m in V.METRIC_COLUMNS],
    )
    return flag_rows.unionByName(metric_rows)


def dataset_upsert_hook(as_of: dt.date | None = None) -> BatchHook:
    """After each batch, write the dataset rows of every patient id the batch touched.

    What a batch says about a patient (flags and the best reading of each metric, with its ranking key) is stored
    once and merged with what earlier batches said, so the history of conditions and readings is never read
    again. A re-export or copy adds a Patient row; new conditions or readings change that patient's flags,
    metrics and score on all their rows.
    """
    def hook(spark: SparkSession, batch_id: int, root: str) -> None:
        new = read_stream_staged(spark, root, as_of, batch_id)
        write_batch(_merge_features(_batch_features(flatten.table_from_flat(new, "conditions"), flatten.table_from_flat(new, "observations"))),
                    f"{root}/features", batch_id)
        every = read_batches(spark, f"{root}/features", FEATURES, batch_id)
        touched = (every.where(F.col("batch_id") == batch_id).select(F.col("patient_id").alias("tid"))
                   .unionByName(flatten.table_from_flat(new, "patients").select(F.col("patient_id").alias("tid"))).distinct())
        merged = _merge_features(_ids_filter(every.drop("batch_id"), "patient_id", touched, "left_semi"))
        staged = read_stream_staged(spark, root, as_of).where(F.col("batch_id") <= batch_id)
        patients = _ids_filter(flatten.table_from_flat(staged, "patients"), "patient_id", touched, "left_semi")
        scored = patients.join(merged, "patient_id", "left").select(
            *features.DATASET_PATIENT_COLUMNS,
            *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in V.CHRONIC_KEYWORDS],
            *[F.col(m).getField("value").alias(m) for m in V.METRIC_COLUMNS],
        )
        write_batch(with_risk_score(scored).select(*S.column_names(S.PATIENT_DATASET)), f"{root}/dataset", batch_id)
        if read_batches(spark, f"{root}/dataset", S.PATIENT_DATASET, batch_id).isEmpty():
            raise ValueError("no Patient resource found in the files ingested so far")
    return hook


def read_stream_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The patient dataset: each patient's rows as of the last batch that touched them."""
    return last_batches(read_batches(spark, f"{root}/dataset", S.PATIENT_DATASET), "patient_id")


# ---------------------------------------------------------------- patient master, latest export wins

def master_upsert_hook(as_of: dt.date | None = None) -> BatchHook:
    """After each batch, add its patients to the master: one row per patient id, latest export wins.

    The merge is a max (by file modified_at, then source_file, then entry_index) and a sum of version counts, so
    any order of files or runs gives the same table.
    """
    def hook(spark: SparkSession, batch_id: int, root: str) -> None:
        patients = flatten.table_from_flat(read_stream_staged(spark, root, as_of, batch_id), "patients", extra=("modified_at",))
        write_batch(merge_master(master_candidates(patients)), f"{root}/master", batch_id)
    return hook


def read_stream_master(spark: SparkSession, root: str) -> DataFrame:
    return merge_master(read_batches(spark, f"{root}/master", S.PATIENT_MASTER))
