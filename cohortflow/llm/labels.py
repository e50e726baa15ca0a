"""The labelled rows that a classifier may learn from, and the fold held out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out():
    """True for the quarter of all ids whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """At most `most_rows` labelled documents outside the held-out fold, as columns of `docs` plus `label`.

    The sample takes the smallest hashes of the id, so it is the same in every run.
    Ids with a null or contradictory label are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("_other")).where("label = _other")
             .select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label")))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
    return docs.join(F.broadcast(known), docs["doc_id"] == known["_id"]).drop("_id")
