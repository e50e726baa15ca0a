"""Vocabulary tables (flag keywords, metric codes) in the form that joins need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keywords(flag_keywords: DataFrame) -> DataFrame:
    """Distinct (flag, lower-cased keyword); rows with a NULL are left out."""
    return flag_keywords.select("flag", F.lower("keyword").alias("keyword")).dropna().distinct()


def distinct_codes(metric_codes: DataFrame) -> DataFrame:
    """Distinct (obs_code, metric); the table promises one metric for each code."""
    return metric_codes.select("obs_code", "metric").dropna(subset=["obs_code"]).distinct()
