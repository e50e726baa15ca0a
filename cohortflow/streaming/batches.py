"""Tables that grow by one Parquet partition per micro-batch.

A micro-batch writes what it changed as the partition of its own number. Run
again after a failure, it replaces that partition, so nothing is lost or
repeated. Current rows are an aggregate over the partitions: for each key, what
its latest batch says, or what all batches add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType, until: int | None = None) -> DataFrame:
    """Rows of all batches, or of those up to number `until`, with their `batch_id`."""
    typed = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if until is not None and until < 0:
        return spark.createDataFrame([], typed)
    rows = spark.read.schema(typed).parquet(table)
    return rows if until is None else rows.where(F.col("batch_id") <= until)


def last_batches(rows: DataFrame, key: str) -> DataFrame:
    """Of each value of `key`, the rows of the last batch that has any."""
    last = rows.groupBy(F.col(key).alias("_key")).agg(F.max("batch_id").alias("_last"))
    return rows.join(last, F.col(key).eqNullSafe(F.col("_key")) & (F.col("batch_id") == F.col("_last")), "left_semi").drop("batch_id")
