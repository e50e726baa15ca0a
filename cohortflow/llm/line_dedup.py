"""Removal of lines that several documents share.

Lines are exploded and normalised, hashed, and counted by distinct document;
a shared line stays only in the smallest document id that holds it. The rest
of each text is put together again in its old order.

Defined cases: a null or empty text has one empty line; lines whose key is
shorter than `min_chars` always stay; a line repeated inside one document only
stays; rows that repeat a document id count as one document; columns of the
result take the place of input columns of their names; rows without an
id count together as one document that comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import ascii_lower, hash128, strip, whole_text

_LAST = 2**63 - 1


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to count: document, line position and hashed key."""
    exploded = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("version"),
        F.posexplode(F.split(whole_text(), "\n", -1)).alias("pos", "line"))
    keyed = exploded.select("doc", "version", "pos", ascii_lower(strip(F.col("line"))).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select("doc", "version", "pos", hash128(F.col("key")).alias("key"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """`docs` with `text` freed of shared lines, plus `n_lines` and `n_dropped`."""
    lines = _lines(docs, min_chars)
    # written first, so that the join is free to split a line that very many documents share
    shared = (lines.groupBy("key").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"))
              .where("keeper < last").select("key", "keeper").checkpoint())
    dropped = (lines.join(shared, "key").where("doc > keeper")
               .groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
               .agg(F.collect_set("pos").alias("_dropped")))
    parts = docs.withColumn("_lines", F.split(whole_text(), "\n", -1))
    joined = parts.join(dropped, (F.coalesce(F.col("doc_id"), F.lit(_LAST)) == F.col("_doc"))
                        & (F.xxhash64("text") == F.col("_version")), "left")
    stays = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped")))
    kept = F.array_join(F.transform(stays, lambda i: F.get(F.col("_lines"), i)), "\n")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else docs[c]
          for c in names],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
