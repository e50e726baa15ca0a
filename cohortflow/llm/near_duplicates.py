"""Similarity join of documents on the Jaccard likeness of their word n-grams.

Texts with the same n-grams form one node. MinHash bands bring likely partners
together; inside a band the MinHash values of two nodes are compared a few at a
time, and a pair is dropped as soon as the posterior probability that its
likeness reaches the threshold falls below a tolerance. Nodes that remain
connected are compared exactly, all with all, in blocks of bounded size, and
every link found counts. No pair is written as a row of its own.

Defined cases: words are runs of letters and digits, ASCII case ignored; a
text of fewer words than an n-gram has one n-gram, all its words; null texts
and texts without words are like no other text; rows that repeat an id and
text are copies of each other. An id may be missing or stand for several texts,
so a class is named by the id and the text of one of its documents. Hashes of
64 bits stand for n-grams and nodes. Other columns pass through, whatever their
names; an empty table stays empty.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import arrays
from cohortflow.llm.groups import connected, deal_pairs, whole_groups
from cohortflow.llm.text import pack_columns, unpack_columns
from cohortflow.operators.graph import components

WORDS, THRESHOLD = 5, 0.8
HASHES, BAND = 128, 4
TOLERANCE, STEP = 1e-6, 16
_BUCKET_ROWS, _BLOCK_SHINGLES = 4096, 2_000_000
#: Nodes of a block, two of which meet in a task as a matrix of all their pairs.
_BLOCK_NODES = 2048
#: Any character of a word: an ASCII letter or digit, or a non-ASCII one.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(1, 2**63, HASHES, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, and where each text's begin (one more entry than texts)."""
    words, counts = arrays.word_hashes(data, offsets)
    rows, n_words = arrays.text_of_word(counts), np.diff(counts)
    factors = arrays.powers(width + 1)[1:]
    last = max(0, len(words) - width + 1)
    grams = sum((words[k : last + k] * factors[k] for k in range(width)), np.zeros(last, np.uint64))
    inner = rows[:last] == rows[width - 1 : last + width - 1]
    short = (n_words > 0) & (n_words < width)
    of_short = short[rows]
    place = np.arange(len(words)) - counts[rows]
    whole = np.zeros(len(n_words), np.uint64)
    np.add.at(whole, rows[of_short], words[of_short] * factors[place[of_short] % width])
    grams = arrays.mix(np.concatenate([grams[inner], whole[short]]))
    owners = np.concatenate([rows[:last][inner], np.flatnonzero(short)])
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.searchsorted(owners[new], np.arange(len(n_words) + 1))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """`doc_id, version, node, size, signature, bands` of each row; `node` is null without words."""
    def signed(batches):
        for batch in batches:
            for start, stop, data, offsets in arrays.text_slices(batch.column("text")):
                grams, at = shingle_sets(data, offsets, width)
                size = np.diff(at)
                full = np.flatnonzero(size)
                least = np.zeros((len(full), HASHES), np.uint32)
                node = np.zeros(stop - start, np.int64)
                if len(full):
                    for k in range(HASHES):
                        least[:, k] = np.minimum.reduceat((grams ^ _MASKS[k]) * _FACTORS[k], at[full]) >> np.uint64(32)
                    node[full] = arrays.mix(np.add.reduceat(arrays.mix(grams + np.uint64(1)), at[full])).view(np.int64)
                groups = least.reshape(len(full), -1, BAND).astype(np.uint64)
                bands = arrays.mix((groups * arrays.powers(BAND + 1)[1:]).sum(axis=2, dtype=np.uint64) + np.arange(HASHES // BAND, dtype=np.uint64))
                some = np.isin(np.arange(stop - start), full)
                ends = np.cumsum(some)
                signature = pa.array(least.astype(np.uint16).view(f"V{2 * HASHES}").ravel().tolist() or [], pa.binary())
                lists = np.concatenate([[0], ends]).astype(np.int32) * (HASHES // BAND)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[start:stop], batch.column("version")[start:stop], pa.array(node, mask=~some), pa.array(size),
                    signature.take(pa.array(ends - 1, mask=~some)), pa.ListArray.from_arrays(lists, bands.ravel().view(np.int64))],
                    ["doc_id", "version", "node", "size", "signature", "bands"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(signed, "doc_id long, version long, node long, size long, signature binary, bands array<long>")


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Per STEP hashes compared, the fewest matches with which a pair may still reach the threshold.

    With a uniform prior, P(likeness >= t | m of n match) is P(Binomial(n + 1, t) <= m).
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def likely_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Links `a, b` that connect all nodes whose likeness may reach the threshold."""
    needed = least_matches(threshold, TOLERANCE)

    def compared(batches):
        for table, cuts in whole_groups(batches, ["band", "low", "high"]):
            n = len(table)
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
            hashes = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(n, HASHES)
            label, left = np.arange(n), np.arange(n - 1)
            for distance in range(1, int(np.diff(cuts).max())):
                left = left[left + distance < n]
                left = left[group[left] == group[left + distance]]
                right = left + distance
                # rows that are connected already need no comparison
                open_pair = (label[left] != label[right]) & ((low[left] == high[left]) | (block[left] != block[right]))
                a, b = left[open_pair], right[open_pair]
                matches = np.zeros(len(a), np.int64)
                for step, least in enumerate(needed):
                    part = slice(step * STEP, (step + 1) * STEP)
                    matches += (hashes[a, part] == hashes[b, part]).sum(axis=1)
                    a, b, matches = (x[matches >= least] for x in (a, b, matches))
                label = connected(n, a, b, label)
            node, linked = table.column("node").to_numpy(), np.flatnonzero(label != np.arange(n))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])

    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "band").join(nodes.select("node", "signature"), "node")
    dealt = deal_pairs(members, "band", "node", F.ceil(F.col("n") / _BUCKET_ROWS))
    return dealt.select("band", "low", "high", "block", "node", "signature").mapInArrow(compared, "a long, b long")


def _likeness(sets: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard likeness of all pairs of sets."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    step = max(64, 8_000_000 // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        part = slice(*np.searchsorted(column, [first, first + step]))
        held = np.zeros((len(sets), min(step, int(column[-1]) + 1 - first)), np.float32)
        held[owner[part], column[part] - first] = 1
        both += held @ held.T
    return both / (sizes[:, None] + sizes[None, :] - both)


def verified_links(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """From `component, node, copies, size, text`: exact links counted per node, and the nodes they connect.

    A row `node, other, links` says that the node is connected with `other` and has so many links to documents of other nodes.
    """
    def verified(batches):
        for table, cuts in whole_groups(batches, ["component", "low", "high"]):
            node, copies, block, low, high = (table.column(c).to_numpy() for c in ("node", "copies", "block", "low", "high"))
            sets: list[np.ndarray] = []
            for _, _, data, offsets in arrays.text_slices(table.column("text")):
                grams, at = shingle_sets(data, offsets, width)
                sets += np.split(grams, at[1:-1])
            out: list[list] = [[], [], []]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                linked = _likeness(sets[start:stop]) >= np.float32(threshold) - 1e-6
                np.fill_diagonal(linked, False)
                if low[start] != high[start]:  # pairs within one block are compared where it meets itself
                    linked &= block[start:stop, None] != block[None, start:stop]
                label = connected(stop - start, *np.nonzero(np.triu(linked)))
                out[0].append(node[start:stop])
                out[1].append(node[start:stop][label])
                out[2].append(linked @ copies[start:stop])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in out], ["node", "other", "links"])

    total = texts.groupBy("component").agg(F.sum("size").alias("total"), F.count("*").alias("nodes"))
    blocks = F.greatest(F.ceil(F.col("total") / _BLOCK_SHINGLES), F.ceil(F.col("nodes") / _BLOCK_NODES))
    dealt = deal_pairs(texts.join(total, "component"), "component", "node", blocks)
    return dealt.select("component", "low", "high", "block", "node", "copies", "text").mapInArrow(verified, "node long, other long, links long")


def near_duplicate_classes(docs: DataFrame, width: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """`doc_id, version, class_id, class_version, n_links` of each row.

    `class_id` is the smallest id of the documents that links connect, null if none has an id, `n_links` the number
    of other documents whose likeness reaches the threshold, copies included. `version` is a hash of the text, for
    joining back, and `class_version` that of the document `class_id` stems from: only both tell any two classes apart.
    """
    signed = signatures(docs, width).checkpoint()
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")  # missing ids come last
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(own).alias("first"), F.any_value("size").alias("size"))
    sketches = signed.where("node is not null").select("node", "signature", "bands").dropDuplicates(["node"])
    likely = components(likely_links(sketches, threshold))
    likely = likely.unionAll(likely.select(F.col("component").alias("node"), "component")).distinct()
    wanted = nodes.join(likely, "node").select("node", "component", "copies", "size", F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")))
    texts = texts.dropDuplicates(["doc_id", "_version"]).select("component", "node", "copies", "size", "text")
    links = verified_links(texts, width, threshold).checkpoint()
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.join(groups, "node", "left").join(counted, "node", "left")
             .select("node", F.coalesce("component", "node").alias("component"), "copies", "links", "first"))
    smallest = named.groupBy("component").agg(F.min("first").alias("class"))
    named = named.join(smallest, "component").select("node", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.col("node").isNull()
    return signed.select("doc_id", "version", "node").join(named, "node", "left").select(
        "doc_id", "version", F.when(alone, F.col("doc_id")).otherwise(F.col("class.doc_id")).alias("class_id"),
        F.when(alone, F.col("version")).otherwise(F.col("class.version")).alias("class_version"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one(docs: DataFrame, width: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` with one document of every class of near duplicates, that of the smallest id, and all texts without words."""
    has_words = F.coalesce(F.col("text").rlike(_WORD_CHARACTER), F.lit(False))
    classes = near_duplicate_classes(docs, width, threshold)
    keepers = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("version") == F.col("class_version"))).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    packed = pack_columns(docs)
    kept = packed.where(has_words).join(keepers, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")))
    return unpack_columns(kept.dropDuplicates(["_id", "_version"]), docs).unionAll(docs.where(~has_words))
