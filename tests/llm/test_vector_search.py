"""Searches over embeddings against comparing everything with everything."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import hard_negatives, neighbour_graph

SCHEMA = "vec_id long, label int, vector array<float>, block string, group string, positives string"


def clustered(rows: int, seed: int, spread: float = 0.3, dims: int = 8):
    """Made-up vectors around a few centres, of quite different lengths."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, dims))
    return (centres[random.integers(0, 6, rows)] + spread * random.normal(size=(rows, dims))) * random.lognormal(0, 0.5, (rows, 1))


def table(spark, vectors, more=()):
    rows = [(i, i % 4, [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame([(*r, "b", "g", "p") for r in [*rows, *more]], SCHEMA)


ODD = [(None, 1, [1.0] * 8), (900, None, [1.0] * 8), (901, 1, None), (902, 1, [math.nan] * 8), (903, 1, [math.inf] * 8), (904, 1, [None] * 8),
       (905, 2, [0.0] * 8), (910, 2, [0.0] * 8), (906, 2, []), (920, 3, [2.0, -1.0]), (907, 1, [1.0] * 8), (907, 1, [1.0] * 8), (907, 0, [5.0] * 8),
       (930, 3, [2.0, -1.0]), (930, 3, [2.0, -1.0])]


def expected_negatives(rows, precision):
    rows = sorted({i: (i, lab, v) for i, lab, v in sorted(
        ((i, lab, [math.floor(precision * float(np.float32(x))) for x in v]) for i, lab, v in rows
         if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)), reverse=True)}.values())
    result = []
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, lab) for j, lab, w in rows if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            result += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    """In one block and in several, with selective ranges and without."""
    vectors = clustered(600, 1, spread)
    vectors[100:130] = vectors[100]
    rows = [(i, i % 4, v) for i, v in enumerate(vectors)] + ODD
    expected = expected_negatives(rows, 16)
    assert expected
    for block_rows in (1000, 200):
        monkeypatch.setattr(hard_negatives, "MOST_ROWS", block_rows)
        monkeypatch.setattr(hard_negatives, "MOST_ANCHORS", block_rows // 10)
        got = hard_negatives.hard_negatives(table(spark, vectors, ODD), F.col("vec_id") % 10 == 0, 16).collect()
        assert sorted(map(tuple, got)) == expected


def test_ranges_leave_out_only_rows_below_the_least_score():
    vectors, anchors = clustered(3000, 2, 0.05), clustered(40, 2, 0.05)
    scores = anchors @ vectors.T
    least = np.quantile(scores, 0.98, axis=1)
    found, skipped = set(), 0
    for bucket in hard_negatives.buckets(vectors):
        _, first, end = hard_negatives.feasible(bucket, anchors, least)
        skipped += int((len(bucket.rows) - (end - first).min(axis=1)).sum())
        for a, r, s in hard_negatives.reaching(bucket, anchors, least):
            found |= set(zip(a.tolist(), r.tolist()))
    assert found == set(zip(*(x.tolist() for x in np.nonzero(scores >= least[:, None]))))
    assert skipped > 0.5 * scores.size


def test_hard_negatives_without_rows(spark):
    assert hard_negatives.hard_negatives(table(spark, []), F.lit(True)).count() == 0


def expected_neighbours(rows, nearest):
    rows = sorted({i: (i, [float(np.float32(x)) for x in v]) for i, _, v in sorted(
        (r for r in rows if r[0] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2]) and any(r[2])),
        key=lambda r: r[2], reverse=True)}.values())
    return {i: sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i)[:nearest] for i, v in rows if i % 10 == 0}


@pytest.mark.parametrize("shard_rows", [5000, 400])
def test_neighbours_found_in_the_graphs(spark, monkeypatch, shard_rows):
    """Most true neighbours are found, their scores are exact, and ties go to smaller ids."""
    vectors = clustered(1200, 3).astype(np.float32)
    vectors[200:260] = vectors[200]
    monkeypatch.setattr(neighbour_graph, "MOST_ROWS", shard_rows)
    monkeypatch.setattr(neighbour_graph, "MOST_QUERIES", shard_rows // 10)
    rows = table(spark, vectors, ODD)
    index = neighbour_graph.graph_index(rows)
    assert index.select("vec_id").distinct().count() == index.count() == 1200
    got = {}
    for r in neighbour_graph.nearest_neighbours(index, rows.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    expected = expected_neighbours([(i, 0, v.tolist()) for i, v in enumerate(vectors)] + ODD, 20)
    assert got.keys() == expected.keys()
    assert all(len(x) == 20 and x == sorted(x) for x in got.values())
    found = sum(len({j for _, j in got[q]} & {j for _, j in expected[q]}) for q in expected)
    assert found >= 0.97 * 20 * len(expected)
    copies = [j for _, j in got[200]]
    assert [j for j in copies if 200 < j < 260] == list(range(201, 201 + sum(200 < j < 260 for j in copies)))


def test_neighbours_of_few_rows(spark):
    rows = table(spark, [[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    got = neighbour_graph.nearest_neighbours(neighbour_graph.graph_index(rows), rows).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.0), (1, 1, 0, 0.5), (1, 2, 2, 0.5), (2, 1, 1, 0.5), (2, 2, 0, 0.0)]
    none = rows.where("vec_id < 0")
    assert neighbour_graph.nearest_neighbours(neighbour_graph.graph_index(none), rows).count() == 0
    assert neighbour_graph.nearest_neighbours(neighbour_graph.graph_index(rows), none).count() == 0
