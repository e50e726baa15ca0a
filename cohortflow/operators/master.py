"""The patient master: one current row per patient id, the latest export winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import schemas as S


def master_candidates(patients: DataFrame) -> DataFrame:
    """Patient rows (with their file's `modified_at`) that have an id, each counted as one version."""
    valid = F.col("patient_id").isNotNull() & (F.col("patient_id") != F.lit(""))
    return patients.filter(valid).select(*S.column_names(S.PATIENTS), F.lit(1).cast("bigint").alias("n_versions"),
                                         F.col("modified_at").alias("last_modified_at"))


def merge_master(rows: DataFrame) -> DataFrame:
    """Reduce master candidate rows to one per patient_id: the latest export's row and the summed count."""
    cols = S.column_names(S.PATIENTS) + ["last_modified_at"]
    key = F.struct("last_modified_at", "source_file", "entry_index")
    merged = rows.groupBy("patient_id").agg(
        F.max_by(F.struct(*cols), key).alias("w"), F.sum("n_versions").alias("n_versions"))
    return merged.select(*[F.col("w").getField(c).alias(c) for c in S.column_names(S.PATIENTS)],
                         F.col("n_versions").cast("bigint").alias("n_versions"),
                         F.col("w.last_modified_at").alias("last_modified_at"))
