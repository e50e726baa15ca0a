"""Quality scores from kernel ridge regression over document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text. Every partition sums its share of the normal equations; the solved
ridge scores are then calibrated to probabilities by isotonic regression on
rows that the equations did not see.

Defined cases: a null or empty text has all statistics zero; without labelled
rows every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import arrays
from cohortflow.llm.labels import held_out, training_sample

TRAINING_ROWS = 40_000
FEATURES, GAMMA, RIDGE = 300, 0.15, 1.0
_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "blank": (9, 11, 12, 13, 32), "line": (10,),
            "stop": (33, 46, 63), "mark": (35, 36, 37, 38, 42, 60, 62, 124), "other": (*range(34, 35), *range(39, 42), *range(43, 46), 47, 58, 59, 61, 64, *range(91, 97), 123, 125, 126)}
N_STATISTICS = len(_CLASSES) + 5


def _distinct_share(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    keys = np.unique((rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    total = np.bincount(rows, minlength=n)
    return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=n) / np.maximum(total, 1)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text."""
    n, length = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    out = np.zeros((n, N_STATISTICS))
    for k, members in enumerate(_CLASSES.values()):
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        out[:, k] = np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / length)
    words, counts = arrays.word_hashes(data, offsets, blank_separated=True)
    rows, n_words = arrays.text_of_word(counts), np.diff(counts)
    out[:, -5] = np.log1p(n_words) / 4
    out[:, -4] = np.log1p(length / np.maximum(n_words, 1))
    out[:, -3] = _distinct_share(words, rows, n)
    inner = rows[:-2] == rows[2:]
    triples = arrays.mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:])[inner]
    out[:, -2] = _distinct_share(triples, rows[:-2][inner], n)
    repeated = np.bincount(rows[1:], (words[1:] == words[:-1]) & (rows[1:] == rows[:-1]), n)
    out[:, -1] = repeated / np.maximum(n_words, 1)
    return np.where((np.diff(offsets) > 0)[:, None], out, 0)


def measure(docs: DataFrame) -> DataFrame:
    """`doc_id` and `x`, the statistics of its whole text."""
    def measured(batches):
        for batch in batches:
            rows = [text_statistics(data, offsets) for _, _, data, offsets in arrays.text_slices(batch.column("text"))]
            if rows:
                x = np.concatenate(rows)
                x = pa.ListArray.from_arrays(np.arange(0, x.size + 1, N_STATISTICS, dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), x], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(measured, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


class KernelRidge:
    """Ridge weights over random Fourier features and the isotonic steps on top of them."""

    def __init__(self, mean, scale):
        random = np.random.default_rng(11)
        self.mean, self.scale = mean, scale
        self.directions = random.normal(0, np.sqrt(2 * GAMMA), (N_STATISTICS, FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = np.array([0.0, 1.0]), np.array([0.5, 0.5])

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def predict(self, x: np.ndarray) -> np.ndarray:
        raw = self.raw(x)
        # a small share of the raw score keeps the order within one isotonic step
        return 0.99 * np.interp(raw, *self.steps) + 0.01 * np.clip(raw, 0, 1)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool-adjacent-violators: mean score and mean label of each rising step."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for s, y in zip(scores[order], labels[order], strict=True):
        blocks.append([y, 1, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top, strict=True)]
    at = np.array([b[2] / b[1] for b in blocks])
    return at, np.array([(b[0] + 0.5) / (b[1] + 1) for b in blocks])


def fit(sample: DataFrame) -> KernelRidge:
    """A model from rows `doc_id, x, label`; a fifth of them calibrates the scores."""
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    moments = sample.select(F.posexplode("x").alias("k", "v")).groupBy("k").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).toPandas()
    if moments.empty:
        return KernelRidge(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    moments = moments.sort_values("k")
    model = KernelRidge(moments["m"].to_numpy(), np.maximum(moments["s"].to_numpy(), 1e-3))

    def partial_equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = model.features(_matrix(batch.column("x"))), batch.column("label").to_numpy()
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # the sample is bounded, so a few partitions hold it and a few matrices reach the driver
    parts = sample.where(~calibrates).select("x", "label").coalesce(8).mapInArrow(partial_equations, "sums binary").collect()
    total = sum(np.frombuffer(p["sums"]).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    rest = sample.where(calibrates).select("x", "label").toPandas()
    if len(rest):
        model.steps = isotonic(model.raw(np.stack(rest["x"])), rest["label"].to_numpy(np.float64))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """`doc_id, held_out, score, predicted` of every document, with a model learnt from `labels.quality`."""
    measured = measure(docs).checkpoint()
    model = fit(training_sample(measured, labels, "quality", TRAINING_ROWS).checkpoint())

    def score_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.predict(_matrix(batch.column("x"))))], ["doc_id", "score"])

    scored = measured.mapInArrow(score_batches, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
