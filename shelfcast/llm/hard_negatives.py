"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own kind.

Anchors search for large inner products twice: first for their nearest rows of the
same label, the positives, then for rows of other labels that score between a
share of a positive's score and that score.  Both are exact.

Rows are dealt into blocks, and every block meets every group of anchors in a task
of its own.  There, rows of similar length form a bucket, longest first, with a
sorted list of values for each coordinate.  A score that an anchor needs allows
only some range of values in each coordinate: a whole bucket is passed over if
its rows are too short, and of the others only rows are scored that lie in the
ranges of the anchor's largest coordinates.  Where these ranges take in most of a
bucket, one matrix product scores it faster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored
from shelfcast.llm.vectors import best, block_count, dealt, finite, least_of_each, matrix

POSITIVES = NEGATIVES = 5
#: A negative scores at least this percentage of the positive's score.
LEAST_PERCENT = 80
#: Rows of a block, and anchors of a group.
LEAST_ROWS, MOST_ROWS, MOST_ANCHORS = 1 << 10, 1 << 17, 1 << 14
#: Rows of a bucket, and anchors that are compared with it at a time.
BUCKET_ROWS, TOGETHER = 1 << 13, 256
#: A bucket's shortest row has at least this share of its longest one's length.
SPREAD = 0.9
#: Coordinates whose ranges are looked up, and the share of a bucket above which ranges don't pay.
FOCUS, SELECTIVE = 3, 1 / 8


class Bucket(NamedTuple):
    rows: np.ndarray
    vectors: np.ndarray
    longest: float
    #: For each coordinate of the rows scaled to length one: its values in order, and whose they are.
    values: np.ndarray
    order: np.ndarray


def buckets(vectors: np.ndarray) -> Iterator[Bucket]:
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        longest = lengths[order[start]]
        end = min(start + BUCKET_ROWS, int(np.searchsorted(-lengths[order], -SPREAD * longest, "right")))
        rows = order[start:end]
        unit = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
        by_value = np.argsort(unit, axis=0)
        yield Bucket(rows, vectors[rows], longest, np.take_along_axis(unit, by_value, 0), by_value)
        start = end


def feasible(bucket: Bucket, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The focus coordinates of each anchor, and where in their sorted lists rows can lie that reach its least score.

    With a unit vector at the angle a to an axis, all vectors within the angle b of
    it are between a - b and a + b away from the axis.
    """
    lengths = np.linalg.norm(anchors, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (lengths * bucket.longest), -1)
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        to_axis = np.arccos(np.clip(np.nan_to_num(np.take_along_axis(anchors, focus, 1) / lengths[:, None]), -1, 1))
    around = np.arccos(np.clip(cosine, -1, 1))[:, None]
    slack = 1e-7  # for rounding; all rows found are scored exactly
    low = np.cos(np.minimum(to_axis + around, np.pi)) - slack
    high = np.cos(np.maximum(to_axis - around, 0)) + slack
    first, end = np.zeros(focus.shape, np.int64), np.full(focus.shape, len(bucket.rows))
    for f in np.unique(focus):
        at = focus == f
        first[at] = np.searchsorted(bucket.values[:, f], low[at], "left")
        end[at] = np.searchsorted(bucket.values[:, f], high[at], "right")
    end[~(cosine <= 1 + slack)] = 0  # too short, or an anchor of length zero that needs a score above zero
    return focus, first, np.maximum(first, end)


def reaching(bucket: Bucket, anchors: np.ndarray, least: np.ndarray, most: int | None = None) -> Iterator[tuple]:
    """Anchors, rows and scores of the pairs that reach the anchor's least score.

    With ``most``, pairs may be left out that are not among so many best of their anchor.
    """
    focus, first, end = feasible(bucket, anchors, least)
    sizes = (end - first).min(axis=1)
    few = sizes < SELECTIVE * len(bucket.rows)
    for a in np.flatnonzero(few & (sizes > 0)):
        narrow = np.argsort(end[a] - first[a])
        found = None
        for j in narrow:
            listed = bucket.order[first[a, j]:end[a, j], focus[a, j]]
            found = listed if found is None else np.intersect1d(found, listed, assume_unique=True)
        scores = bucket.vectors[found] @ anchors[a]
        enough = scores >= least[a]
        yield np.full(enough.sum(), a), bucket.rows[found[enough]], scores[enough]
    rest = np.flatnonzero(~few)
    for start in range(0, len(rest), TOGETHER):
        some = rest[start:start + TOGETHER]
        scores = anchors[some] @ bucket.vectors.T
        needed = least[some]
        if most and most < len(bucket.rows):
            needed = np.maximum(needed, np.partition(scores, -most, axis=1)[:, -most])
        a, r = np.nonzero(scores >= needed[:, None])
        yield some[a], bucket.rows[r], scores[a, r]


class Side(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    table: pa.Table


def side(table: pa.Table, width: int, precision: int | None) -> Side:
    vectors = matrix(table["vector"], width)
    if precision:
        vectors = np.floor(precision * vectors)
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    keep = least_of_each(ids, labels, vectors)
    return Side(ids[keep], labels[keep], vectors[keep], table.take(pa.array(keep)))


def sides(anchors: pa.Table, rows: pa.Table, precision: int | None) -> tuple[Side, Side]:
    width = max(matrix(t["vector"]).shape[1] for t in (anchors, rows))
    return side(anchors, width, precision), side(rows, width, precision)


def _positives(precision: int | None, most: int):
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, other = sides(anchors, rows, precision)
        parts = []
        for label in np.unique(own.labels):
            mine, theirs = np.flatnonzero(own.labels == label), np.flatnonzero(other.labels == label)
            least = np.full(len(mine), -np.inf)
            a, r, s = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for bucket in buckets(other.vectors[theirs]):
                for x, y, score in reaching(bucket, own.vectors[mine], least, most + 1):
                    x, y = mine[x], theirs[y]
                    keep = own.ids[x] != other.ids[y]
                    a, r, s = np.r_[a, x[keep]], np.r_[r, y[keep]], np.r_[s, score[keep]]
                keep = best(a, s, other.ids[r], most)
                a, r, s = a[keep], r[keep], s[keep]
                last = np.flatnonzero(a[most - 1:] == a[:max(0, len(a) - most + 1)]) + most - 1
                least[np.searchsorted(mine, a[last])] = s[last]  # with enough positives, lower scores are of no use
            parts.append((a, r, s))
        a, r, s = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        return pa.table({"anchor_id": own.ids[a], "positive_id": other.ids[r], "positive_score": s.astype(float)})
    return found


def _negatives(precision: int | None, most: int, percent: int):
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, other = sides(anchors, rows, precision)
        lists = own.table["positives"].combine_chunks()
        of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        positives, limits = (lists.flatten().field(k).to_numpy() for k in ("positive_id", "positive_score"))
        least = np.full(len(lists), np.inf)
        reachable = limits >= 0  # no score lies between a share of a negative number and that number
        np.minimum.at(least, of[reachable], limits[reachable] * percent / 100)
        starts = np.searchsorted(of, np.arange(len(lists) + 1))
        p, r, s = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        wanted = np.flatnonzero(np.isfinite(least))
        least[wanted] *= 1 - 1e-12  # for rounding
        for bucket in buckets(other.vectors):
            for x, y, score in reaching(bucket, own.vectors[wanted], least[wanted]):
                x = wanted[x]
                keep = own.labels[x] != other.labels[y]
                x, y, score = x[keep], y[keep], score[keep]
                for j in range(int(np.diff(starts).max(initial=0))):
                    at = starts[x] + j
                    has = at < starts[x + 1]
                    limit = limits[np.where(has, at, 0)]
                    fits = has & (percent * limit <= 100 * score) & (score <= limit)
                    near = best(at[fits], score[fits], other.ids[y[fits]], most)
                    p, r, s = np.r_[p, at[fits][near]], np.r_[r, y[fits][near]], np.r_[s, score[fits][near]]
            near = best(p, s, other.ids[r], most)
            p, r, s = p[near], r[near], s[near]
        return pa.table({"anchor_id": own.ids[of[p]], "positive_id": positives[p], "positive_score": limits[p],
                         "negative_id": other.ids[r], "negative_score": s})
    return found


def hard_negatives(rows: DataFrame, is_anchor: Column, precision: int | None = None, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``rows`` needs vec_id, label and vector; other columns are ignored.  An
    anchor's positives are the rows of its label with the largest inner products.
    For each, the negatives are the best rows of other labels whose score is at
    least ``least_percent`` of the positive's and at most equal to it.  Of equal
    scores the smaller vec_id comes first.  With ``precision``, components are
    multiplied by it and rounded down before, so that scores are whole numbers.

    Rows without vec_id or label, or with a vector that is null or holds anything
    but finite numbers, take no part.  Of rows with equal vec_id only the least by
    label and vector counts.  Shorter vectors are filled up with zeros.  Anchors
    with too few rows around them get fewer results, or none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score (doubles, exact for whole numbers up to 2 ** 53).
    """
    spark = rows.sparkSession
    valid = (rows.withColumn("is_anchor", is_anchor).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("vector"))
             .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", "is_anchor"))
    anchors = valid.where("is_anchor").drop("is_anchor")
    count = valid.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    blocks = block_count(count["rows"], int(spark.conf.get("spark.sql.shuffle.partitions")), LEAST_ROWS, MOST_ROWS)
    groups = block_count(count["anchors"], 1, 1, MOST_ANCHORS)
    place = ["block", "group"]
    candidates = dealt(valid.drop("is_anchor"), "block", blocks, "group", groups).groupBy(place)

    near = (dealt(anchors, "group", groups, "block", blocks).groupBy(place).cogroup(candidates)
            .applyInArrow(_positives(precision, positives), "anchor_id long, positive_id long, positive_score double"))
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = stored(near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
                    .groupBy(F.col("anchor_id").alias("vec_id"))
                    .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    far = (dealt(anchors.join(chosen, "vec_id"), "group", groups, "block", blocks).groupBy(place).cogroup(candidates)
           .applyInArrow(_negatives(precision, negatives, least_percent),
                         "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double"))
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, by whole-number scores.

    Every seventh row gets the next label first, so that some labels are wrong, as
    they are in practice: such rows have positives that look like negatives.
    """
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.col("embedding").alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, precision=256).withColumns(
        {c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
