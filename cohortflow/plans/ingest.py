"""Bundle ingestion and the patient dataset build.

Ingestion decodes each accepted landed document once and writes the four flat
resource tables together, as one Parquet table partitioned by
`resource_table`; each table is then a partition-pruned read. Per-file counts
are computed from what was written, never by decoding the documents again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import schemas as S
from cohortflow import vocabulary as V
from cohortflow.operators import features, flatten
from cohortflow.sources import bundles, csv_store


def _entries_schema() -> T.StructType:
    return T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("entry_index", T.LongType()),
        T.StructField("r", S.RESOURCE),
    ])


def staged_schema(spark: SparkSession, as_of: dt.date | None = None) -> T.StructType:
    """Schema of the staged resource table (the flat rows of `flatten.flat_resources`)."""
    empty = spark.createDataFrame([], _entries_schema())
    return flatten.flat_resources(empty, as_of).schema


def write_resource_tables(files: DataFrame, out_dir: str, as_of: dt.date | None = None,
                          prefix: str = V.LANDING_PREFIX, mode: str = "overwrite") -> None:
    """Decode the accepted files and write all four resource tables in one pass.

    Fails (naming the file) when an accepted file is not valid JSON.
    """
    flat = flatten.flat_resources(bundles.entries(files, prefix), as_of)
    flat.write.mode(mode).partitionBy("resource_table").parquet(out_dir)


def read_staged(spark: SparkSession, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return spark.read.schema(staged_schema(spark, as_of)).parquet(out_dir)


def read_resource_table(spark: SparkSession, out_dir: str, table: str,
                        as_of: dt.date | None = None) -> DataFrame:
    """One resource table in its declared schema; empty (not an error) when it has no rows."""
    return flatten.table_from_flat(read_staged(spark, out_dir, as_of), table)


def per_file_counts(files: DataFrame, staged: DataFrame, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """One row per accepted file with the rows it gave each table and its other entries.

    Only the `path` column of the file table is read here; files without
    entries get zeros.
    """
    accepted = files.select("path").filter(bundles.accepted_file(F.col("path"), prefix))
    counted = staged.groupBy(F.col("source_file").alias("path")).agg(
        *[F.count_if(F.col("resource_table") == F.lit(t)).alias("n_" + t)
          for t in ("patients", "conditions", "observations", "encounters", "other")]
    )
    joined = accepted.join(counted, "path", "left")
    return joined.select(
        "path",
        *[F.coalesce(F.col("n_" + t), F.lit(0)).cast("bigint").alias("n_" + t)
          for t in ("patients", "conditions", "observations", "encounters", "other")],
    )


def ingest_bundles(spark: SparkSession, files: DataFrame, out_dir: str,
                   as_of: dt.date | None = None, prefix: str = V.LANDING_PREFIX) -> DataFrame:
    """Whole ingestion job: write the four resource tables under `out_dir`, return per-file counts."""
    write_resource_tables(files, out_dir, as_of, prefix)
    return per_file_counts(files, read_staged(spark, out_dir, as_of), prefix)


def write_declared_tables(spark: SparkSession, staged_dir: str, out_dir: str, as_of: dt.date | None = None) -> None:
    """The four resource tables as `<out_dir>/<table>`, each in its declared schema, empty ones included."""
    for table in ("patients", "conditions", "observations", "encounters"):
        read_resource_table(spark, staged_dir, table, as_of).write.parquet(f"{out_dir}/{table}")


def resource_counts(spark: SparkSession, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Exactly four rows: each resource table and its row count, zeros included."""
    staged = read_staged(spark, out_dir, as_of).filter(F.col("resource_table") != F.lit("other"))
    counts = staged.groupBy("resource_table").agg(F.count(F.lit(1)).alias("n"))
    tables = spark.createDataFrame([(t, i) for i, t in enumerate(("patients", "conditions", "observations", "encounters"))],
                                   "resource_table string, ord int")
    return (
        tables.join(counts, "resource_table", "left")
        .orderBy("ord")
        .select("resource_table", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"))
    )


def dataset_from_staged(spark: SparkSession, staged_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The patient dataset (lazy) from staged resource tables."""
    patients = read_resource_table(spark, staged_dir, "patients", as_of)
    conditions = read_resource_table(spark, staged_dir, "conditions", as_of)
    observations = read_resource_table(spark, staged_dir, "observations", as_of)
    return features.patient_dataset(patients, conditions, observations)


def build_patient_dataset(spark: SparkSession, files: DataFrame, out_dir: str,
                          as_of: dt.date | None = None, csv_path: str | None = None,
                          prefix: str = V.LANDING_PREFIX, single_csv: bool = False) -> DataFrame:
    """Flagship job: landed bundles -> resource tables -> patient dataset table (+ CSV export).

    Writes `<out_dir>/resources` and `<out_dir>/patient_dataset`, and the CSV
    export at `csv_path` when given. Fails when the accepted files hold no
    Patient row. Returns the written dataset.
    """
    staged_dir = f"{out_dir}/resources"
    write_resource_tables(files, staged_dir, as_of, prefix)
    if read_resource_table(spark, staged_dir, "patients", as_of).isEmpty():
        raise ValueError("no Patient resource found in the accepted landing files")
    dataset_dir = f"{out_dir}/patient_dataset"
    dataset_from_staged(spark, staged_dir, as_of).write.mode("overwrite").parquet(dataset_dir)
    dataset = spark.read.schema(S.PATIENT_DATASET).parquet(dataset_dir)
    if csv_path is not None:
        csv_store.write_dataset_csv(dataset, csv_path, single_file=single_csv)
    return dataset
