"""Corpus jobs over the `documents` and `labels` tables: (spark, tables_folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import session
from cohortflow.llm import best_fit, fingerprints, license_scan, line_dedup, near_duplicates, packing, periodic, pieces, quality_model, quality_rules, ranked_search, suffixes, toxicity
from cohortflow.sources.tables import read_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    session.shared_dir(spark)  # registers the checkpoint folder
    return read_table(spark, base_dir, name)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edited_fingerprints(versions: DataFrame) -> DataFrame:
    """From `doc_id, text, edited, next`: fingerprints of each text and its edited version, and how alike the text is to that and to the next one."""
    return fingerprints.compare(versions, "edited", "next").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    return toxicity.toxicity_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def license_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    return license_scan.scan(_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics of each document and whether it stays in the corpus."""
    judged = quality_rules.rejected_or_kept(_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality_model.quality_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    packed = packing.pack(_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document after lines that other documents hold too are dropped."""
    kept = line_dedup.drop_shared_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), "text")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "text_sha256", (F.sha2("text", 256) == F.col("text_sha256")).alias("exact"))


def near_duplicates_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near duplicates of each document, and how many documents it is linked with."""
    return near_duplicates.near_duplicate_classes(_table(spark, base_dir, "documents")).drop("version")


def recurring_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document after passages of 400 bytes and more that occur elsewhere are removed."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    cut = suffixes.remove_recurring(docs)
    return cut.select("doc_id", (F.octet_length("kept").cast("long") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Of each document: its periodic runs, the one with the most turns, and digests of all runs and of the text without their repeats."""
    most = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    found = periodic.collapse_runs(docs).withColumn("most", most)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def best_fit_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences that cut only long documents."""
    packed = best_fit.pack(_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that match the words of each benchmark item best."""
    return ranked_search.search_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
