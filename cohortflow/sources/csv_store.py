"""CSV export and re-load of the patient dataset.

The export keeps the 17 columns in order with a header. Text keeps its leading
and trailing spaces, an empty string is written quoted and a NULL as an empty
cell, so that a round trip returns the same values. Spark writes one part file
per task into the export folder; compare values, not file bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas as S
from cohortflow import vocabulary as V

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "multiLine": "true",
}


def write_dataset_csv(dataset: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the dataset as CSV with a header, replacing any earlier export at `path`.

    By default each task writes its own part file. `single_file=True` writes
    one part file for consumers that need a single CSV; it sends every row
    through one task, so keep it for small exports.
    """
    cols = S.column_names(S.PATIENT_DATASET)
    out = dataset.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


# A quoted empty cell ("") is read as this marker and turned back into '', so
# that it stays distinct from an unquoted empty cell, which is NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load an export with the declared types; a risk class other than the three known ones becomes NULL."""
    raw = (spark.read.schema(S.PATIENT_DATASET).options(**_CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
           .option("mode", "FAILFAST").csv(path))
    cols = []
    for field in S.PATIENT_DATASET.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "string":
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    restored = raw.select(*cols)
    known = F.col("risk_category").isin(*V.RISK_CLASSES)
    return restored.withColumn("risk_category", F.when(known, F.col("risk_category")))
