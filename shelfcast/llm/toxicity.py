"""Toxicity: a support vector machine over a subsequence string kernel.

Two words are alike if they share many triples of characters in the same order,
where a character may be left out between any two; an insult with inserted
characters stays close to the plain one.  The machine is trained in the space
that a few landmark words span (Nyström).  Its solution folds back into one
weight for each triple, so scoring a text is a single pass over its bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table
from shelfcast.llm.labelled import fold, labelled_sample, scored

#: Labelled documents whose sentences the model is trained on at most.
SAMPLE = 2000
TRIPLES = 1 << 13
#: Distances between the characters of a triple; each left-out character multiplies its weight by ``DECAY``.
GAPS = ((1, 1), (1, 2), (2, 1), (2, 2))
DECAY = 0.6
LANDMARKS = 600
RIDGE = 0.03
ROUNDS = 3
#: Share of toxic texts that makes a word telling.
TELLING = 0.5
SLICE = 1 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: The space between single characters, as in "b a d".
_SPACED = re.compile(rb"(?<= \w) (?=\w )")


class ToxicityModel(NamedTuple):
    triples: np.ndarray
    bias: float
    slope: float
    offset: float


def plain_words(text: bytes) -> bytes:
    """Lower case, without punctuation, single-spaced, with spelt-out words drawn together."""
    return _SPACED.sub(b"", b" " + b" ".join(text.translate(_LOWER, _MARKS).split()) + b" ")


def _triples(buffer: np.ndarray):
    """For each pair of gaps: hashed triples, their weight, and the place of a character inside the word or -1."""
    spaces = buffer == 32
    before = np.concatenate([[0], np.cumsum(spaces, dtype=np.int32)])
    code = buffer.astype(np.uint32)
    for a, b in GAPS:
        n = len(buffer) - a - b
        if n > 0:
            mixed = code[:n] * np.uint32(0x9E3779B1) ^ code[a:a + n] * np.uint32(0x85EBCA77) ^ code[a + b:] * np.uint32(0xC2B2AE3D)
            within = before[a + b:a + b + n] == before[1:n + 1]
            yield (mixed >> np.uint32(19)) & np.uint32(TRIPLES - 1), DECAY ** (a + b - 2), within


def word_margins(buffer: bytes, weights: np.ndarray) -> np.ndarray:
    """Normalised kernel expansion of each word of a plain text, in order."""
    data = np.frombuffer(buffer, np.uint8)
    total = np.zeros(len(data), np.float32)
    for triple, decay, within in _triples(data):
        total[1:len(triple) + 1] += decay * weights[triple] * within
    edges = np.flatnonzero(data == 32)
    starts, sizes = edges[:-1] + 1, np.diff(edges) - 1
    starts, sizes = starts[sizes > 0], sizes[sizes > 0]
    if not len(starts):
        return np.zeros(0, np.float32)
    norm = sum(DECAY ** (2 * (a + b - 2)) * np.maximum(0, sizes + 2 - a - b) for a, b in GAPS)
    return np.add.reduceat(total, starts) / np.sqrt(np.maximum(norm, 1))


def _vectors(words: list[bytes]) -> np.ndarray:
    """Explicit kernel features: weights of the triples of each word."""
    x = np.zeros((len(words), TRIPLES), np.float32)
    for row, word in zip(x, words):
        for triple, decay, within in _triples(np.frombuffer(b" " + word + b" ", np.uint8)):
            np.add.at(row, triple, decay * within)
        norm = sum(DECAY ** (2 * (a + b - 2)) * max(0, len(word) + 2 - a - b) for a, b in GAPS)
        row /= np.sqrt(max(norm, 1))
    return x


def _train(good: list[bytes], bad: list[bytes]) -> tuple[np.ndarray, float]:
    """Squared-hinge machine in the landmarks' space, by Newton steps; returns a weight per triple and the bias."""
    words = bad + good
    y = np.r_[np.ones(len(bad)), -np.ones(len(good))]
    vectors = _vectors(words)
    landmarks = vectors[np.linspace(0, len(words) - 1, min(LANDMARKS, len(words))).astype(int)]
    values, directions = np.linalg.eigh(landmarks @ landmarks.T)
    keep = values > 1e-3 * values[-1]
    onto = landmarks.T @ (directions[:, keep] / np.sqrt(values[keep]))
    x = np.c_[vectors @ onto, np.ones(len(words))]
    cost = np.where(y > 0, 0.5 / max(1, len(bad)), 0.5 / max(1, len(good))) * len(words)
    w = np.zeros(x.shape[1])
    for _ in range(12):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        w = np.linalg.solve(xa.T @ x[active] + RIDGE * np.eye(len(w)), xa.T @ y[active])
    return (onto @ w[:-1]).astype(np.float32), float(w[-1])


def fit(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Train on texts of which only some sentences, and few words, carry the label.

    The telling words of toxic texts are those that begin like words which few
    other texts hold.  Against them stand words of other texts: some of all
    kinds, and after each round those that the machine took for toxic.
    """
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), 0.0, 0.0, 8 * (share - 0.5))
    held = [sorted(set(plain_words(t).split())) for t in texts]
    toxic, other = Counter(), Counter()
    for words, label in zip(held, labels):
        (toxic if label else other).update({w[:n] + b" " * (n > len(w)) for w in words for n in range(4, len(w) + 2)})
    names = sorted(set().union(*held))
    number = {w: i for i, w in enumerate(names)}
    ids = [np.array([number[w] for w in words], int) for words in held]

    def telling(word: bytes) -> float:
        """Surest share of toxic texts among those with one of the word's beginnings."""
        begins = [word[:n] + b" " * (n > len(word)) for n in range(4, len(word) + 2)]
        return max(((toxic[b] - toxic[b] ** 0.5) / (toxic[b] + other[b] + 2) for b in begins), default=0.0)

    known = {number[w] for words, label in zip(held, labels) if label for w in words if telling(w) >= TELLING}
    rest = [i for i in sorted({int(w) for h, label in zip(ids, labels) if not label for w in h}) if i not in known]
    good = set(rest[::1 + len(rest) // 1500])
    buffer = b" " + b" ".join(names) + b" "
    for _ in range(ROUNDS):
        triples, bias = _train([names[w] for w in sorted(good)], [names[w] for w in sorted(known)])
        margins = word_margins(buffer, triples) + bias
        good |= {int(w) for h, label in zip(ids, labels) if not label for w in h[np.argsort(-margins[h])[:1]] if w not in known}
    best = np.array([margins[h].max() if len(h) else -3.0 for h in ids])
    values = np.unique(best)
    cuts = (values[1:] + values[:-1]) / 2 if len(values) > 1 else values

    def balance(c: float) -> float:
        return labels[best >= c].sum() / labels.sum() + (1 - labels[best < c]).sum() / (1 - labels).sum()

    cut = max(cuts, key=balance)
    return ToxicityModel(triples, bias, 4.0, -4.0 * float(cut))


def toxicity_scores(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    """Score of each text: that of its most toxic word, between 0 and 1; a text without words has a low one."""
    scores = np.full(len(texts), -3.0)
    start = 0
    while start < len(texts):
        parts, size, end = [], 0, start
        while end < len(texts) and (size < SLICE or not parts):
            parts.append(plain_words(texts[end]))
            size += len(parts[-1])
            end += 1
        counts = np.array([len(p.split()) for p in parts])
        margins = word_margins(b"".join(parts), model.triples)
        full = counts > 0
        if full.any():
            first = np.r_[0, np.cumsum(counts[full])[:-1]]
            scores[start:end][full] = np.maximum.reduceat(margins, first) + model.bias
        start = end
    return 1 / (1 + np.exp(-np.clip(model.slope * scores + model.offset, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every text: doc_id, text_key and score, one row per input row; null counts as empty."""
    return scored(docs, lambda texts: toxicity_scores(texts, model))


def without_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``most`` or more; all columns stay."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(toxicity_scores([t or b"" for t in texts], model))
    return docs.where(F.pandas_udf(score, "double")(F.col("text").cast("binary")) < most)


def fitted_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model for documents whose labels have doc_id and toxic; ids in fold 0 of 5 are left for tests."""
    known = labels.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return fit(*labelled_sample(docs, known, SAMPLE))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids is held out from the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = score_toxicity(docs, fitted_on_labels(docs, labels))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
