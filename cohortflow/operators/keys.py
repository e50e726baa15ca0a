"""Narrowing a table to the rows that a join by key can meet, before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COARSE = 1 << 20


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose `key` (a long hash) may be among `keys` (one column), and rows whose key is surely not.

    Only the first part needs a join by key, so the others are never shuffled. What is broadcast
    are remainders: a million small numbers at most, whatever the input.
    """
    name = keys.columns[0]
    coarse = F.broadcast(keys.select(F.pmod(name, F.lit(_COARSE)).alias("_coarse")).distinct())
    same = F.pmod(key, F.lit(_COARSE)) == F.col("_coarse")
    return rows.join(coarse, same, "left_semi"), rows.join(coarse, same, "left_anti")
