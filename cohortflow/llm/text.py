"""Small text expressions and the row identity shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(column: str = "text") -> Column:
    """The text of a row; a null text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and nothing else; pure ASCII strings take Spark's fast path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def hash128(*columns: Column) -> Column:
    """Two independent 64-bit hashes, so that equality holds over trillions of rows."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))


def pack_columns(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and all other columns in one, so that none meets a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[docs[c] for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def unpack_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, from packed ones."""
    return packed.select(*[c if c in ("doc_id", "text") else F.col("_rest").getField(c).alias(c) for c in docs.columns])


def like_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, from packed ones with another text; `n_chars`, where there is one, is counted anew."""
    unpacked = unpack_columns(changed, docs)
    return unpacked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else unpacked
