"""Readers of the input tables, by folder and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """`path, length, modificationTime` of the table's files, from a listing alone."""
    listed = spark.read.format("binaryFile").load(f"{base_dir.rstrip('/')}/{name}.parquet")
    return listed.select("path", "length", "modificationTime")


def bundle_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bundle_files")


def observation_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observation_messages")


def cohort_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cohort_definitions")


def flag_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flag_keywords")


def metric_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_codes")
