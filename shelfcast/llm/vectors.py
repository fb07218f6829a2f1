"""Embedding tables dealt into blocks, so that a stated set of queries meets every row."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector and all its components are numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def block_count(rows: int, partitions: int, least: int, most: int) -> int:
    """Blocks of at most ``most`` rows on average: one for each partition, if that leaves ``least`` rows in each."""
    return max(1, math.ceil(rows / most), min(partitions, rows // least))


def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
    """Give each row its place ``own`` by vec_id, and a copy of it to every place ``other``.

    The columns get new identities, so that several deals of one table can be brought together.
    """
    return df.select(*(F.col(c).alias(c) for c in df.columns), F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                     F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy().astype(np.float64)
    width = max([width, *sizes])
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    result = np.zeros((len(sizes), width))
    result[np.arange(width) < sizes[:, None]] = values
    return result


def least_of_each(ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Rows to keep so that each id occurs once: of rows with equal ids the least by the other columns."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    order = np.lexsort((*reversed([c for column in columns for c in np.atleast_2d(column.T)]), ids))
    return np.sort(order[np.r_[True, ids[order][1:] != ids[order][:-1]]])


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows with the ``most`` highest scores of each group, in that order; of equal scores the smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]
