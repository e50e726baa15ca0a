"""SQL of an analyst's own over the patient dataset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.flatten import age_at
from cohortflow.operators.scoring import with_risk_score

TABLE = "patients"


def query_patients(spark: SparkSession, dataset: DataFrame, statement: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows of one SELECT over the dataset, which the session then offers as the temporary view `patients`.

    Ages, scores and classes are those at `as_of`, by default today (UTC).
    The statement is run as a subquery, so that nothing but a query passes.
    """
    aged = with_risk_score(dataset.withColumn("age", age_at(F.col("birth_date"), as_of)))
    aged.createOrReplaceTempView(TABLE)
    return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
