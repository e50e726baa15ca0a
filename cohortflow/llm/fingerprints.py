"""Merkle fingerprints of documents.

A text is cut into lines, and long lines into sentences or short runs: these
paragraphs are the leaves. The opening of every text is cut finer, whatever its
length, so that short texts have several leaves too. Eight neighbours form a section, and the section
digests form the root. Equal roots mean equal texts; where roots differ, only
the sections whose digests differ need to be looked at to locate an edit.

Likeness goes by the characters that equal paragraphs cover, so the finely cut
opening weighs no more than any other part.

Defined cases: a null text counts as empty and has one empty paragraph; two
empty texts are alike by 1; rows are handled one by one, whatever their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.text import whole_text

SECTION = 8
#: A paragraph ends at a line break or sentence end, or after 120 characters.
PARAGRAPH = r"[^.!?\n]{0,119}[.!?\n]|[^.!?\n]{1,120}"
#: Characters at the start of a text and how many of them make a leaf: two sections of eight leaves.
OPENING = ((24, 3), (96, 12))
_LENGTH = 127


def paragraph_digests(text: Column) -> Column:
    """A hash of each paragraph whose lowest seven bits are the paragraph's length in characters."""
    cut, start = [], 1
    for length, leaf in OPENING:
        cut.append(F.regexp_extract_all(F.substring(text, start, length), F.lit(f"(?s).{{1,{leaf}}}"), F.lit(0)))
        start += length
    pieces = F.concat(*cut, F.regexp_extract_all(F.substr(text, F.lit(start)), F.lit(PARAGRAPH), F.lit(0)))
    digest = lambda p: F.xxhash64(p).bitwiseAND(F.lit(~_LENGTH)).bitwiseOR(F.char_length(p).cast("long"))
    return F.when(text == "", F.array(digest(text))).otherwise(F.transform(pieces, digest))


def section_digests(paragraphs: Column) -> Column:
    last = F.ceil(F.size(paragraphs) / SECTION).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.sha2(F.array_join(
        F.transform(F.slice(paragraphs, k * SECTION + 1, SECTION), F.hex), ""), 256))


def root_digest(text: Column, sections: Column) -> Column:
    """The root covers the section digests and a digest of the whole text, so that it tells any two texts apart."""
    return F.sha2(F.concat(F.sha2(text, 256), F.array_join(sections, "")), 256)


def _characters(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda n, d: n + d.bitwiseAND(F.lit(_LENGTH)))


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' characters that lie in paragraphs of both, each distinct one counted once: 0 to 1."""
    longer = F.greatest(_characters(F.array_distinct(a)), _characters(F.array_distinct(b)))
    return F.when(longer == 0, F.lit(1.0)).otherwise(_characters(F.array_intersect(a, b)) / longer)


def differing_paragraphs(sections_a: Column, paragraphs_a: Column, sections_b: Column, paragraphs_b: Column) -> Column:
    """Positions of paragraphs that differ, found below differing sections only."""
    last = F.greatest(F.size(sections_a), F.size(sections_b)) - 1
    branches = F.filter(F.sequence(F.lit(0), last), lambda k: ~F.get(sections_a, k).eqNullSafe(F.get(sections_b, k)))
    leaves = F.flatten(F.transform(branches, lambda k: F.sequence(k * SECTION, k * SECTION + SECTION - 1)))
    return F.filter(leaves, lambda i: ~F.get(paragraphs_a, i).eqNullSafe(F.get(paragraphs_b, i)))


def fingerprint(docs: DataFrame) -> DataFrame:
    """`docs` plus `paragraphs`, `sections` and `fingerprint` (the root)."""
    return (docs.withColumn("paragraphs", paragraph_digests(whole_text()))
            .withColumn("sections", section_digests(F.col("paragraphs")))
            .withColumn("fingerprint", root_digest(whole_text(), F.col("sections"))))


def compare(texts: DataFrame, *others: str) -> DataFrame:
    """`texts` plus the `fingerprint` of `text`, and for each column of `others` its `<name>_fingerprint` and `near_<name>`, its likeness to `text`."""
    trees = texts.withColumns({f"_{c}": paragraph_digests(whole_text(c)) for c in ("text", *others)})
    root = lambda c: root_digest(whole_text(c), section_digests(F.col(f"_{c}")))
    found = {"fingerprint": root("text")}
    for c in others:
        found |= {f"{c}_fingerprint": root(c), f"near_{c}": likeness(F.col("_text"), F.col(f"_{c}"))}
    return trees.select(*[c for c in texts.columns if c not in found], *[value.alias(name) for name, value in found.items()])
