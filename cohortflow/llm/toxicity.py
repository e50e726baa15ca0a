"""Toxicity scores from an FTRL-proximal logistic regression.

Features are hashed word unigrams, bigrams and skip-grams (two words with one
between them), each counted once per text. Per-coordinate learning rates and
an L1 penalty leave few non-zero weights, which every task gets as a small
array of fixed size.

Defined cases: a null or empty text has only the bias; if no row is labelled,
every score is the prior 0.5 of an untrained model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortflow.llm import arrays
from cohortflow.llm.labels import held_out, training_sample

BITS = 20
TRAINING_ROWS = 20_000
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 3.0, 0.0, 3


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slot and row number of every n-gram of some texts, repeats included."""
    words, counts = arrays.word_hashes(data, offsets)
    rows = arrays.text_of_word(counts)
    slots, owners = [words], [rows]
    for gap, salt in ((1, 3), (2, 5)):
        together = rows[:-gap] == rows[gap:]
        slots.append(arrays.mix(words[:-gap] * np.uint64(salt) + words[gap:])[together])
        owners.append(rows[:-gap][together])
    return (np.concatenate(slots) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task over the bounded sample: learns example by example and returns the non-zero weights."""
    examples: list[np.ndarray] = []
    labels: list[int] = []
    for batch in batches:
        y = batch.column("label").to_numpy()
        for start, stop, data, offsets in arrays.text_slices(batch.column("text")):
            slots, rows = _features(data, offsets)
            keys = np.unique((rows << BITS) | slots)
            cuts = np.searchsorted(keys, np.arange(1, stop - start) << BITS)
            examples += [x.astype(np.int32) for x in np.split(keys & ((1 << BITS) - 1), cuts)]
            labels += list(y[start:stop])
    size = (1 << BITS) + 1  # the last slot is the bias, which has no L1 penalty
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, L1)
    penalty[-1] = 0

    def weights(at):
        pull = z[at]
        return np.where(np.abs(pull) <= penalty[at], 0, (np.sign(pull) * penalty[at] - pull) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], size - 1)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    every = weights(np.arange(size))
    slots = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(every[slots])], ["slot", "weight"])


def fit(sample: DataFrame) -> np.ndarray:
    """Weights by feature slot, learnt from rows with `text` and `label` (0 or 1)."""
    found = sample.select("text", "label").repartition(1).mapInArrow(_train, "slot long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[found["slot"]] = found["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` without `text`, plus `score`, the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB whatever the input

    def score_batches(batches):
        w = shared.value
        for batch in batches:
            logits = np.full(batch.num_rows, w[-1], np.float64)
            for start, stop, data, offsets in arrays.text_slices(batch.column("text")):
                slots, rows = _features(data, offsets)
                active = w[slots] != 0
                keys = np.unique((rows[active] << BITS) | slots[active])
                logits[start:stop] += np.bincount(keys >> BITS, w[keys & ((1 << BITS) - 1)], stop - start)
            rest = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), scores],
                                             [*(batch.schema.names[i] for i in rest), "score"])

    schema = StructType([*docs.drop("text").schema, StructField("score", DoubleType())])
    return docs.mapInArrow(score_batches, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """`doc_id, held_out, score, predicted` of every document, with a model learnt from `labels.toxic`."""
    texts = docs.select("doc_id", "text")
    scored = score(texts, fit(training_sample(texts, labels, "toxic", TRAINING_ROWS)))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
