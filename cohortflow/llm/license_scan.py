"""Licence notices in documents.

Fixed phrases are found as consecutive words. Longer notices are found by an
exact set-similarity join of stretches of text with notice templates: every
stretch of twice as many words as a template has that holds at least
`containment` of its distinct words is found, wherever lines break, and words in
between, such as comment markers, do no harm. A template's words are ordered by
how many documents hold them, rarest first. Only stretches around its rarest
words (its prefix) become candidates; by the position filter such a word counts
as the rarest one that both share, and by the length filter enough of the words
after it must stand near before the stretches themselves are compared.

Defined cases: a null text has no words; a text may match several templates;
words of a template that no document holds count as missing; repeated rows are
scanned one by one; other columns are ignored; an empty table stays empty.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import whole_text

#: Phrase: label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Label: opening words of the notice, as published with the licence.
TEMPLATES = {
    "gpl-notice": "this work is licensed under the gnu general public license version 3",
    "apache-notice": "licensed under the apache license version 2 0",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
CONTAINMENT = 0.9
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_EDGES = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, lower-cased.

    `lower` also changes non-ASCII letters, which moves no word and touches no phrase.
    """
    inner = F.btrim(F.lower(text), F.lit(_EDGES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _SEPARATORS))


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """`docs` plus `n_words` and `places`: the start word and label of every phrase found."""
    own = docs.withColumn("_words", _words(whole_text()))
    own = own.withColumn("_joined", F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")))
    found = [F.when(F.contains("_joined", F.lit(f" {phrase} ")), _places(phrase.split(" "), label)).otherwise(
        F.array().cast("array<struct<word:bigint,label:string>>")) for phrase, label in phrases.items()]
    return own.withColumns({"n_words": F.size("_words").cast("long"), "places": F.concat(*found)}).drop("_words", "_joined")


def _places(parts: list[str], label: str) -> Column:
    def start(word, i):
        rest = [F.coalesce(F.get("_words", i + k) == part, F.lit(False)) for k, part in enumerate(parts[1:], 1)]
        return F.when(reduce(lambda a, b: a & b, rest, word == parts[0]), i)

    starts = F.filter(F.transform("_words", start), lambda i: i.isNotNull())
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))


def _may_hold(text: Column, sets: dict[str, list[str]], containment: float) -> Column:
    """Whether a whole text has enough words of any template; no part of it matches otherwise."""
    known = F.array(*map(F.lit, sorted({w for words in sets.values() for w in words})))
    enough = lambda held: reduce(lambda a, b: a | b, [
        F.size(F.array_intersect(held, F.array(*map(F.lit, words)))) >= math.ceil(containment * len(words)) for words in sets.values()])
    return F.exists(F.array(F.array_intersect(_words(text), known)), enough)  # as an array's element, the words are found once


def notice_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """`doc_id, label, score`: the templates found in each document and the greatest share of their words that a stretch holds."""
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    # the few texts that hold enough words of a template at all are taken apart once
    texts = docs.where(_may_hold(whole_text(), sets, containment)).select("doc_id", _words(whole_text()).alias("words")).checkpoint()
    held = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("w"))
    counts = {r["w"]: r["n"] for r in held.groupBy("w").agg(F.count("*").alias("n")).collect()}  # bounded by the templates' vocabulary
    prefixes = []
    for label, words in sets.items():
        ordered = sorted(words, key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(containment * len(words))
        width = 2 * len(templates[label].split())
        prefixes += [(w, label, ordered, ordered[at:], need, width) for at, w in enumerate(ordered[: len(ordered) - need + 1])]
    index = docs.sparkSession.createDataFrame(prefixes, "token string, label string, template array<string>, after array<string>, need int, width int")
    tokens, most = sorted({p[0] for p in prefixes}), max(p[5] for p in prefixes)
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(tokens), i)), lambda i: i.isNotNull())
    first = F.greatest(F.col("at") - most + 1, F.lit(0))
    near = texts.select("doc_id", "words", F.explode(places).alias("at")).select(
        "doc_id", F.get("words", F.col("at")).alias("token"), (F.col("at") - first).alias("own"), F.slice("words", first + 1, F.col("at") - first + most).alias("near"))
    candidates = near.join(F.broadcast(index), "token").where(F.size(F.array_intersect("near", "after")) >= F.col("need"))  # as large as the templates
    shared = F.array_max(F.transform(F.sequence(F.greatest(F.col("own") - F.col("width") + 1, F.lit(0)), "own"), lambda start: F.size(
        F.array_intersect(F.slice("near", start + 1, F.col("width")), F.col("template")))))
    found = candidates.select("doc_id", "label", "need", "template", shared.alias("shared")).where("shared >= need")
    return found.groupBy("doc_id", "label").agg(F.max(F.col("shared") / F.size("template")).alias("score"))


def scan(docs: DataFrame) -> DataFrame:
    """Per document row: word count, phrase places, and all labels with the best score."""
    own = phrase_places(docs.select("doc_id", "text")).withColumn("version", F.xxhash64("text")).drop("text")
    notices = notice_matches(docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc_id"), "text"))
    notices = notices.groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("score").alias("best"))
    notices = notices.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.version").alias("_version"), "more", "best")
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    starts = F.transform("places", lambda p: p["word"])
    labels = F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>"))))
    return own.join(notices, own["doc_id"].eqNullSafe(notices["_id"]) & (own["version"] == notices["_version"]), "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
