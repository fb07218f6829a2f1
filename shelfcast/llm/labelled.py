"""Labelled samples and folds for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``most`` texts with their labels (0 or 1), the same ones in every run.

    ``labels`` has doc_id and label.  Ids with several labels count as 1 if any is 1.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).groupBy("doc_id")
             .agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most).select("text", "label").collect())
    return [bytes(r["text"] or b"") for r in rows], np.array([int(r["label"] > 0) for r in rows], float)


def scored(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Adds ``score`` to doc_id and text_key (hash of the text), from a function over UTF-8 texts."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score(texts).astype(float))],
                                             ["doc_id", "text_key", "score"])
    kept = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    return kept.mapInArrow(rows, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, score double")
