"""Quality classifier: a factorisation machine over hashed words, structure and size of a text.

Every feature has a weight and a short vector; two features that occur together
add the product of their vectors.  With the sum of squares taken off the square
of the sum, all pairs cost no more than one pass over the features.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table
from shelfcast.llm.labelled import fold, labelled_sample, scored

#: Labelled documents that the model is fitted on at most.
SAMPLE = 4000
WORD_BUCKETS = 4096
RANK = 6
STEPS = 150
SYMBOLS, DIGITS = b"#*$%&|<>=_{}!", b"0123456789"
UPPER = bytes(range(65, 91))


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Linear part plus all pairs: half of (sum of vectors) squared less the sum of their squares."""
        return self.bias + x @ self.weights + (((x @ self.factors) ** 2).sum(1) - (x ** 2) @ (self.factors ** 2).sum(1)) / 2


def features(text: bytes) -> np.ndarray:
    """Hashed words by the root of their share, then structure and size, all between 0 and about 1."""
    words = text.split()
    counts = Counter(words)
    n, size = max(1, len(words)), max(1, len(text))
    x = np.zeros(WORD_BUCKETS + 9, np.float32)
    buckets = np.fromiter(map(crc32, counts), np.int64, len(counts)) % WORD_BUCKETS
    np.add.at(x, buckets, np.fromiter(counts.values(), np.float32, len(counts)) / n)
    np.sqrt(x, out=x)

    def share(characters: bytes) -> float:
        return (size - len(text.translate(None, characters))) / size

    lines = text.split(b"\n")
    x[WORD_BUCKETS:] = (len(counts) / n, min(1, max(counts.values(), default=0) / n), min(1, 5 * share(SYMBOLS)), share(UPPER),
                        min(1, 5 * share(DIGITS)), min(1, size / n / 20), np.log1p(size) / 20, len(set(lines)) / len(lines),
                        min(1, np.log1p(size / len(lines)) / 10))
    return x


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 5) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; both classes weigh the same.  One class alone gives a constant score."""
    share = labels.mean() if len(labels) else 0.5
    width = WORD_BUCKETS + 9
    if not len(labels) or not 0 < share < 1:
        return FactorisationMachine(8 * (share - 0.5), np.zeros(width), np.zeros((width, RANK)))
    x = np.stack([features(t) for t in texts])
    squares = x ** 2
    balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    start = np.random.default_rng(seed).normal(0, 0.05, (width, RANK)).astype(np.float32)
    values = [np.zeros(1, np.float32), np.zeros(width, np.float32), start]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, STEPS + 1):
        model = FactorisationMachine(values[0][0], values[1], values[2])
        error = ((1 / (1 + np.exp(-model.margin(x))) - labels) * balance).astype(np.float32)
        summed = x @ values[2]
        slopes = [error.sum(keepdims=True), x.T @ error + 1e-5 * values[1],
                  x.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * values[2] + 1e-5 * values[2]]
        for v, g, m, s in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g ** 2 - s)
            v -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), values[1], values[2])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Probability that a text is good: doc_id, text_key and score, one row per input row; null counts as empty."""
    def score(texts: list[bytes]) -> np.ndarray:
        margins = [model.margin(np.stack([features(t) for t in texts[i:i + 256]])) for i in range(0, len(texts), 256)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(margins or [np.zeros(0)]), -30, 30)))
    return scored(docs, score)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of the ids is held out from the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit(*labelled_sample(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), SAMPLE))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
