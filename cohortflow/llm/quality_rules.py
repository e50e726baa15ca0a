"""Rule-based quality filter whose limits follow each language and source.

Every document gets a few statistics. Mergeable quantile sketches summarise
them per language and source, and a document is rejected when a statistic lies
far outside the quartiles of its own group. A small absolute floor rejects
very short and mostly repeated texts everywhere.

Defined cases: a null text has no words and is rejected; a null language or
source is a group of its own; a group in which a statistic hardly varies uses
the least spread of `RULES`, so usual documents are never rejected for noise;
repeated rows are judged alike; other columns pass through, whatever their
names; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.keys import split_by_keys
from cohortflow.llm.text import WHITESPACE, pack_columns, strip, unpack_columns, whole_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Statistic: least interquartile spread taken for a group.
RULES = {"symbols_per_char": 0.02, "duplicate_lines_per_word": 0.03, "repeated_word_share": 0.15, "mean_word_chars": 1.0}
FENCE = 3.0
ACCURACY = 1000
GROUP = ("lang", "source")


def _words(text):
    stripped = strip(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, "[ \t-\r]+"))


def measure(docs: DataFrame) -> DataFrame:
    """`docs` plus word, symbol, duplicate-line and repeated-word counts of each whole text."""
    size = F.size("_words")
    own = docs.withColumns({"_words": _words(whole_text()), "_lines": F.split(whole_text(), "\n", -1)})
    triples = F.when(size < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    own = own.withColumns({
        "n_words": size.cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(whole_text(), "[^#*$%&|<>]+", "")).cast("long"),
        "_lines": F.filter("_lines", lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""),
        "_triples": triples})
    # windows sorted by hash bring equal ones together; their positions, sorted again, give the covered words
    own = own.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_sorted": F.when(F.size(F.array_distinct("_triples")) < F.size("_triples"), F.sort_array(
            F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    def repeated(x, k):
        return (F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False)))

    own = own.withColumn("_repeats", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x["i"])))
    covered = F.aggregate(
        "_repeats", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")),
        lambda seen: seen["n"])
    return own.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_triples", "_sorted", "_repeats")


def _statistics(measured: DataFrame) -> dict:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_char": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each statistic."""
    stats = _statistics(measured)
    sketches = measured.where("n_words > 0").groupBy(*GROUP).agg(
        *[F.percentile_approx(value, [0.25, 0.75], ACCURACY).alias(name) for name, value in stats.items()])
    limits = []
    for name, least in RULES.items():
        low, high = F.get(name, 0), F.get(name, 1)
        spread = FENCE * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - spread).alias("low"), (high + spread).alias("high")).alias(name))
    return sketches.select(*[F.col(c).alias(f"_{c}") for c in GROUP], F.struct(*limits).alias("_limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """`measured` plus `base_failed` (the absolute floor) and `kept` (the final verdict)."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name, value in _statistics(measured).items():
        usual = usual & value.between(F.col(f"_limits.{name}.low"), F.col(f"_limits.{name}.high"))
    same_group = F.lit(True)
    for c in GROUP:
        same_group = same_group & measured[c].eqNullSafe(limits[f"_{c}"])
    return (measured.join(limits, same_group, "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
            .drop("_limits", *[f"_{c}" for c in GROUP]))


def rejected_or_kept(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, without its text."""
    measured = measure(docs).drop("text").checkpoint()
    return judge(measured, group_limits(measured))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    row = F.xxhash64("doc_id", "text")
    judged = rejected_or_kept(docs.select("doc_id", "text", *GROUP).withColumn("_row", row))
    rejected = judged.where(~F.col("kept")).select("_row").distinct().checkpoint()
    maybe, good = split_by_keys(pack_columns(docs), row, rejected)
    return unpack_columns(good.unionAll(maybe.join(rejected, row == F.col("_row"), "left_anti")), docs)
